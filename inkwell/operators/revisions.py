"""Which lines each revision of a book file removed and inserted."""

from __future__ import annotations

from math import isqrt
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.sources.landing import is_book_path

CHANGES = "array<struct<old_line:int,removed:array<string>,inserted:array<string>>>"
#: Stands for the missing time of the oldest version.
UNDATED = -(2**63)


def shared_lines(old: list[str], new: list[str]) -> list[tuple[int, int]]:
    """The places, in both texts, of a longest list of lines that they share in order.

    Bit ``i`` of a row is 0 where the first ``i + 1`` old lines share one
    line more with the new lines read so far than the first ``i`` do. A row is one
    whole number, so a new line costs a few operations on it. Only every so
    many rows are kept, and those between are worked out again on the way back.
    """
    places: dict[str, int] = {}
    for i, line in enumerate(old):
        places[line] = places.get(line, 0) | 1 << i
    every = (1 << len(old)) - 1

    def read(row: int, line: str) -> int:
        hits = row & places.get(line, 0)
        return (row + hits | row - hits) & every if hits else row

    step, row, kept = isqrt(len(new)) + 1, every, []
    for j, line in enumerate(new):
        if j % step == 0:
            kept.append(row)
        row = read(row, line)
    i, shared = len(old), []
    while kept:
        start, rows = (len(kept) - 1) * step, [kept.pop()]
        for line in new[start : start + step]:
            rows.append(read(rows[-1], line))
        j = len(rows) - 1
        while i and j:
            if rows[j] >> i - 1 & 1:
                i -= 1
            elif rows[j - 1] >> i - 1 & 1:
                i, j = i - 1, j - 1
                shared.append((i, start + j))
            else:
                j -= 1
    return shared[::-1]


def changed_stretches(old: str, new: str) -> list[tuple[int, list[str], list[str]]]:
    """The fewest lines to remove and insert that turn ``old`` into ``new``, from top to bottom.

    Each stretch has the number of its first old line, from 1, the lines
    removed there and those inserted. Equal beginnings and ends are set aside
    first, so the time follows the part that changed: the product of
    its old and new lines, at some 30 of them an operation.
    """
    a, b = old.split("\n"), new.split("\n")
    head = len(commonprefix([a, b]))
    tail = len(commonprefix([a[head:][::-1], b[head:][::-1]]))
    i = j = head
    stretches = []
    middle = shared_lines(a[head : len(a) - tail], b[head : len(b) - tail])
    for x, y in [*((x + head, y + head) for x, y in middle), (len(a) - tail, len(b) - tail)]:
        if x > i or y > j:
            stretches.append((i + 1, a[i:x], b[j:y]))
        i, j = x + 1, y + 1
    return stretches


def n_lines(part: str) -> Column:
    """Lines in all ``part`` lists of the changes."""
    return F.aggregate("changes", F.lit(0).cast("bigint"), lambda n, change: n + F.size(change[part]))


def text_changes(files: DataFrame) -> DataFrame:
    """Changed lines of each revision: path, changed_at, n_removed, n_inserted, changes.

    The versions of a path are its distinct ``modified_at``, a missing one
    being the oldest; of several rows the one that landed last stands. A
    version is compared with the one before it, and equal texts give no row.
    Each comparison is a row of its own, so a path with very many versions
    spreads over all tasks.
    """
    at = F.coalesce(F.unix_micros("modified_at"), F.lit(UNDATED))
    dated = files.where(is_book_path("path") & (F.col("content") != "")).withColumn("at", at)
    in_time = Window.partitionBy("path").orderBy("at")
    steps = dated.select("path", "at").distinct().select("path", F.lag("at").over(in_time).alias("old"), F.col("at").alias("new"))
    sides = [F.struct(F.col(side).alias("at"), F.lit(side).alias("side")) for side in ("old", "new")]
    sides = steps.where("old is not null").select("path", "new", F.inline(F.array(*sides)))
    texts = dated.groupBy("path", "at").agg(F.max_by("content", "landed_at").alias("text")).join(sides, ["path", "at"])
    compared = texts.groupBy("path", "new").agg(
        *[F.max(F.when(F.col("side") == side, F.col("text"))).alias(f"{side}_text") for side in ("old", "new")]
    )
    changes = F.udf(changed_stretches, CHANGES, useArrow=True)
    return (
        compared.where("old_text <> new_text")
        .select("path", F.timestamp_micros("new").alias("changed_at"), changes("old_text", "new_text").alias("changes"))
        .select("path", "changed_at", n_lines("removed").alias("n_removed"), n_lines("inserted").alias("n_inserted"), "changes")
    )
