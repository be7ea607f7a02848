"""TF-IDF vectors as one row per book, for work on whole vectors in Arrow batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.session import cut_lineage

#: Books of a block; a task holds one block and a few books of another as matrices.
BLOCK = 512
#: Books of a block that are made a matrix at once, where two blocks are multiplied.
ROWS = 64
#: Blocks of a partition, on average.
TOGETHER = 4


def unit_vectors(weights: DataFrame, books: DataFrame) -> DataFrame:
    """(file_name, buckets, values): the weights of each book divided by their Euclidean norm.

    Zero weights are left out, and books without others have empty arrays.
    Sums run in the order of buckets, so books with equal weights have equal vectors.
    """
    listed = F.sort_array(F.collect_list(F.struct("bucket", "weight"))).alias("listed")
    vectors = weights.where("weight <> 0").groupBy("file_name").agg(listed)
    norm = F.sqrt(F.aggregate("listed", F.lit(0.0), lambda total, x: total + x["weight"] * x["weight"]))
    # As the element of an array the norm is computed once per book, not once per weight.
    scaled = F.transform(F.array(norm), lambda n: F.transform("listed", lambda x: x["weight"] / n))[0]
    unit = vectors.select("file_name", F.col("listed.bucket").alias("buckets"), scaled.alias("values"))
    return books.select("file_name").join(unit, "file_name", "left").select(
        "file_name",
        F.coalesce("buckets", F.array().cast("array<int>")).alias("buckets"),
        F.coalesce("values", F.array().cast("array<double>")).alias("values"),
    )


def dense(rows: pd.DataFrame, size: int) -> np.ndarray:
    """The vectors of some books as the rows of a matrix."""
    out = np.zeros((len(rows), size))
    counts = rows["buckets"].map(len)
    if counts.sum():
        out[np.repeat(np.arange(len(rows)), counts), np.concatenate(rows["buckets"].to_list())] = np.concatenate(rows["values"].to_list())
    return out


def blocks(vectors: DataFrame, size: int = BLOCK, by: tuple[str, ...] = ()) -> DataFrame:
    """Stored blocks of about ``size`` books that agree in ``by``: (*by, block, books).

    ``vectors`` has file_name first, the unit vector (buckets, values) and any other columns,
    and is read twice. The books of a block are in the order of their names.
    """
    counts = vectors.groupBy(*by).agg(F.count("*").alias("_books"), F.ceil(F.count("*") / size).cast("int").alias("_blocks"))
    counts = cut_lineage(counts)
    total = counts.agg(F.sum("_books")).first()[0] or 0
    placed = vectors.join(F.broadcast(counts), list(by)) if by else vectors.crossJoin(F.broadcast(counts))
    block = F.pmod(F.xxhash64("file_name"), "_blocks").cast("int").alias("block")
    listed = placed.select(*by, block, F.struct(*vectors.columns).alias("_book"))
    dealt = listed.repartition(math.ceil(total / size / TOGETHER) or 1, *by, "block")
    return cut_lineage(dealt.groupBy(*by, "block").agg(F.sort_array(F.collect_list("_book")).alias("books")))


def compared(
    a: DataFrame,
    b: DataFrame,
    condition: Column | None,
    choose: Callable[[pd.DataFrame, pd.DataFrame, np.ndarray], Iterator[pd.DataFrame]],
    schema: str,
    num_features: int,
) -> DataFrame:
    """What ``choose`` keeps of the cosines between every two blocks of ``a`` and ``b``.

    The condition speaks of the blocks as a and b. Every task reads its two
    partitions where they are stored, so no vector is copied or shuffled for
    the sake of another. ``choose`` gets the other columns of both blocks' books.
    """
    pairs = a.alias("a").join(b.alias("b").hint("shuffle_replicate_nl"), F.lit(True) if condition is None else condition)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1)):
                scores = products(left.values, right.values, num_features)
                for found in choose(facts(left.values), facts(right.values), scores):
                    # Columns without values would have no type.
                    if len(found):
                        yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    return pairs.select("a.books", "b.books").toDF("a", "b").mapInArrow(multiply, schema)


def facts(books: pa.StructArray) -> pd.DataFrame:
    """The columns of a block's books without their vectors."""
    return pd.DataFrame({f.name: books.field(f.name).to_pandas() for f in books.type if f.name not in ("buckets", "values")})


def matrix(books: pa.StructArray, size: int) -> np.ndarray:
    """The vectors of a block's books as the rows of a matrix."""
    buckets, values = books.field("buckets"), books.field("values")
    out = np.zeros((len(books), size))
    out[np.repeat(np.arange(len(books)), buckets.value_lengths()), buckets.flatten()] = values.flatten()
    return out


def products(a: pa.StructArray, b: pa.StructArray, size: int) -> np.ndarray:
    """The dot product of every book of ``a`` with every book of ``b``.

    A matrix is mostly zeros and much larger than the vectors in it, so only a few books of ``a`` are in one at a time.
    """
    columns = matrix(b, size).T
    return np.concatenate([matrix(a.slice(i, ROWS), size) @ columns for i in range(0, len(a), ROWS)])


def best_partners(a: pd.DataFrame, b: pd.DataFrame, scores: np.ndarray, k: np.ndarray | int, decimals: int = 12) -> pd.DataFrame:
    """The ``k`` books of ``b`` that are most like each one of ``a``, ties by name: file_name, other, score.

    A book is not its own partner. ``k`` may differ from book to book.
    """
    scores = np.minimum(np.round(scores, decimals), 1.0)
    a_names, b_names = a["file_name"].to_numpy(), b["file_name"].to_numpy()
    scores[a_names[:, None] == b_names] = -1.0
    wanted = np.broadcast_to(k, len(a))
    first = np.argsort(-scores, axis=1, kind="stable")[:, : wanted.max(initial=0)]
    best = np.take_along_axis(scores, first, axis=1)
    row, place = np.nonzero((np.arange(first.shape[1]) < wanted[:, None]) & (best >= 0))
    return pd.DataFrame({"file_name": a_names[row], "other": b_names[first[row, place]], "score": best[row, place]})
