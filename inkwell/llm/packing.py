"""Pack documents into training sequences as a cutting-stock problem.

A pattern says how many pieces of each length fill one sequence. A linear
program over the histogram of lengths finds how often to use each pattern; a
knapsack over lengths finds the patterns worth adding. The rounded patterns
are then filled with the ranked pieces of each length in one join.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm.tokens import token_pieces
from inkwell.session import cut_lineage

CAPACITY = 1024
END_ID = 0
#: Lengths are rounded up to multiples of this to plan patterns, which costs about 1 % of padding.
STEP = 8
#: The linear program stops this close to its optimum.
TOLERANCE = 0.002
SLICES = 64


class Pattern(NamedTuple):
    """``copies[k]`` pieces of ``sizes[k]`` fill one sequence; the pattern is used ``uses`` times."""

    sizes: np.ndarray
    copies: np.ndarray
    uses: int


def best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """Copies of each size (ascending) that fit into ``capacity`` with the highest total value."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if fitting[room]:
            totals = best[room - sizes[: fitting[room]]] + values[: fitting[room]]
            top = int(totals.argmax())
            if totals[top] > best[room]:
                best[room], choice[room] = totals[top], top
    copies, room = np.zeros(len(sizes)), capacity
    while room:
        if choice[room] < 0:
            room -= 1
        else:
            copies[choice[room]] += 1
            room -= sizes[choice[room]]
    return copies, float(best[capacity])


def fractional_uses(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = TOLERANCE
) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often the linear program uses each.

    Column generation: the simplex method starts with sequences of one size
    each and takes in the best new pattern until none can save more than
    ``tolerance`` of the sequences.
    """
    fit = capacity // sizes
    patterns, inverse = np.diag(fit).astype(float), np.diag(1.0 / fit)
    # Slightly uneven demands keep the method from going round in circles.
    uses = (demand + 1e-6 * np.arange(1, len(sizes) + 1) / len(sizes)) / fit
    while True:
        column, value = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + tolerance:
            return patterns, uses
        change = inverse @ column
        falling = change > 1e-9
        leaving = int(np.where(falling, uses / np.where(falling, change, 1), np.inf).argmin())
        step = uses[leaving] / change[leaving]
        uses -= step * change
        uses[leaving] = step
        patterns[:, leaving] = column
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row


def plan_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[Pattern]:
    """Whole numbers of patterns that take up every piece exactly once.

    The linear program's uses are rounded down. The few pieces left over, at
    most some for each size, are packed largest first.
    """
    plan: list[Pattern] = []
    left = demand.astype(np.int64).copy()

    def use(copies: np.ndarray, times: int) -> None:
        chosen = np.flatnonzero(copies)
        times = min(times, int((left[chosen] // copies[chosen]).min()))
        if times:
            plan.append(Pattern(sizes[chosen], copies[chosen], times))
            left[chosen] -= times * copies[chosen]

    if len(sizes):
        patterns, uses = fractional_uses(sizes, demand, capacity)
        for column, times in zip(patterns.T, np.floor(uses + 1e-6), strict=True):
            if times >= 1:
                use(np.rint(column).astype(np.int64), int(times))
    while left.any():
        copies, room = np.zeros_like(left), capacity
        for k in np.flatnonzero(left)[::-1]:
            copies[k] = min(left[k], room // sizes[k])
            room -= copies[k] * sizes[k]
        use(copies, int(left.max()))
    return plan


def placements(plan: list[Pattern]) -> list[tuple[int, int, int, int, int, int]]:
    """Which ranks of each size go where: (size, first, last, copies, sequence, place).

    Pieces ``first`` to ``last`` of a size fill consecutive sequences from
    ``sequence`` on, ``copies`` in each, at ``place`` in the order of its sizes.
    """
    rows, ranked, sequence = [], {}, 0
    for pattern in plan:
        for place, (size, copies) in enumerate(zip(pattern.sizes.tolist(), pattern.copies.tolist(), strict=True)):
            first = ranked.get(size, 0)
            ranked[size] = first + copies * pattern.uses
            rows.append((size, first, ranked[size] - 1, copies, sequence, place))
        sequence += pattern.uses
    return rows


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document with its place in a sequence.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset. Documents of over ``capacity`` ids are cut, shorter ones stay
    whole. Sequences are numbered from 0 and filled from offset 0 without gaps;
    what is free at their end is padding. A null text counts as empty and
    packs only ``end_id``. Null and repeated ids are packed like others, and
    other columns are ignored.
    """
    spark = documents.sparkSession
    pieces = cut_lineage(
        token_pieces(documents, vocabulary, capacity, end_id).withColumns(
            {
                "size": F.ceil(F.col("length") / STEP),
                "slice": F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(SLICES)),
            }
        )
    )
    # At most ``capacity / STEP`` sizes in each slice, however many documents there are.
    counts = pieces.groupBy("size", "slice").count()
    before = Window.partitionBy("size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("size", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    histogram = sorted(tuple(row) for row in counts.groupBy("size").agg(F.sum("count")).collect())
    sizes, demand = np.array(histogram, np.int64).reshape(-1, 2).T
    places = spark.createDataFrame(
        placements(plan_patterns(sizes, demand, capacity // STEP)),
        "size bigint, first bigint, last bigint, copies bigint, sequence bigint, place bigint",
    )
    in_slice = Window.partitionBy("size", "slice").orderBy("doc_id", "start", "ids_crc32")
    placed = (
        pieces.withColumn("in_slice", F.row_number().over(in_slice) - 1)
        .join(F.broadcast(starts), ["size", "slice"])
        .withColumn("rank", F.col("in_slice") + F.col("before"))
        .join(F.broadcast(places), "size")
        .where(F.col("rank").between(F.col("first"), F.col("last")))
        .withColumn(
            "sequence_id",
            (F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("copies"))).cast("bigint"),
        )
    )
    in_sequence = Window.partitionBy("sequence_id").orderBy("place", "rank")
    return placed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        (F.sum("length").over(in_sequence) - F.col("length")).alias("offset"),
    )
