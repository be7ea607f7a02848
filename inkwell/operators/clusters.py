"""Group books by vocabulary with spherical k-means.

A cluster's centre is the sum of its books' unit vectors. Centres have at most
one value per hash bucket, so they fit every task; the vectors stay where they
are, and each pass over them returns the sums of the next centres.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.operators.features import NUM_FEATURES
from inkwell.operators.vectors import dense

#: A grouping is settled when no book is closer to another centre by more than this.
SETTLED = 5e-7
#: Cosines from here on count as equal directions.
EQUAL = 1 - 1e-12


def directions(centres: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(centres, axis=1, keepdims=True)
    return np.divide(centres, norms, out=np.zeros_like(centres), where=norms > 0)


def in_blocks(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows, few enough at a time for their products to stay in the processor's cache."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def entries(books: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of buckets of each book, and the buckets and values of all of them in a row."""
    buckets, values = books["buckets"], books["values"]
    return buckets.value_lengths().to_numpy(), buckets.flatten().to_numpy(), values.flatten().to_numpy()


def cosines(books: pa.RecordBatch, centres: np.ndarray) -> np.ndarray:
    """The cosine of each book with each centre. Only the buckets that a book has are multiplied."""
    counts, buckets, values = entries(books)
    out, filled = np.zeros((len(books), len(centres))), counts > 0
    if filled.any():
        starts = (np.cumsum(counts) - counts)[filled]
        for place, centre in enumerate(directions(centres)):
            out[filled, place] = np.add.reduceat(values * centre[buckets], starts)
    return out


def closest(books: pa.RecordBatch, near: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each book by its cosines; zero vectors belong to a zero centre if there is one."""
    nearest = near.argmax(axis=1)
    nearest[entries(books)[0] == 0] = (~centres.any(axis=1)).argmax()
    return nearest


def draw(vectors: DataFrame, centres: np.ndarray) -> np.ndarray | None:
    """A vector unlike all centres, drawn with a probability that grows with its distance to them.

    The draw depends on file names only, so it is repeatable. None if every
    vector has the direction of a centre.
    """
    size, step = centres.shape[1], len(centres)

    def race(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for books in in_blocks(batches):
            near = cosines(books, centres).max(axis=1, initial=0.0)
            finish = -np.log(books["luck"].to_numpy()) / np.maximum(1 - near, 1e-300)
            finish[(near >= EQUAL) | (entries(books)[0] == 0)] = np.inf
            first = int(finish.argmin())
            if finish[first] < np.inf:
                best = books.slice(first, 1)
                yield pa.RecordBatch.from_arrays([pa.array([finish[first]]), best["buckets"], best["values"]], ["finish", "buckets", "values"])

    luck = ((F.pmod(F.xxhash64("file_name", F.lit(step)), F.lit(1 << 40)) + 1) / ((1 << 40) + 1)).alias("luck")
    first = vectors.select("buckets", "values", luck).mapInArrow(race, "finish double, buckets array<int>, values array<double>")
    row = first.orderBy("finish").limit(1).toPandas()
    return dense(row, size)[0] if len(row) else None


def summed(vectors: DataFrame, before: np.ndarray, now: np.ndarray) -> tuple[np.ndarray, float]:
    """Sums of the vectors closest to each centre, and how far the grouping is from settled.

    ``now`` holds the sums of the groups that ``before`` gave. The second value
    is the most that a book is closer to another centre of ``now`` than to its own.
    """
    count, size = now.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, gain = np.zeros(count * size), 0.0
        for books in in_blocks(batches):
            counts, buckets, values = entries(books)
            near = cosines(books, now)
            own = closest(books, cosines(books, before), before)
            gain = max(gain, (near.max(axis=1) - near[np.arange(len(books)), own]).max(initial=0.0))
            np.add.at(total, np.repeat(closest(books, near, now) * size, counts) + buckets, values)
        place = np.append(total.nonzero()[0], -1)
        columns = [place // size, place % size, np.append(total[place[:-1]], gain)]
        columns[0][-1] = columns[1][-1] = -1
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()), pa.array(columns[2])], ["cluster", "bucket", "value"])

    # At most one row per centre and bucket.
    rows = (
        vectors.select("buckets", "values")
        .mapInArrow(add, "cluster int, bucket int, value double")
        .groupBy("cluster", "bucket")
        .agg(F.sum("value").alias("sum"), F.max("value").alias("max"))
        .toPandas()
    )
    sums, own = np.zeros((count, size)), rows[rows.cluster >= 0]
    sums[own["cluster"], own["bucket"]] = own["sum"]
    return sums, rows.loc[rows.cluster < 0, "max"].max() if len(rows) else 0.0


def cluster_books(vectors: DataFrame, k: int = 10, num_features: int = NUM_FEATURES) -> DataFrame:
    """Sort books into ``k`` settled clusters: file_name, cluster, similarity.

    ``vectors`` has file_name and the unit vector (buckets, values) and is read
    many times. ``similarity`` is the cosine of a book with its cluster's
    centre. There are fewer clusters only if fewer vectors differ.
    """
    # Each task returns its share of all centres, so there are no more tasks than can run at once.
    vectors = vectors.coalesce(vectors.sparkSession.sparkContext.defaultParallelism)
    before = np.zeros((0, num_features))
    while len(before) < k and (seed := draw(vectors, before)) is not None:
        before = np.vstack([before, seed])
    if not len(before) or (len(before) < k and vectors.where(F.size("buckets") == 0).limit(1).count()):
        before = np.vstack([before, np.zeros(num_features)])
    now, _ = summed(vectors, before, before)
    while True:
        following, gain = summed(vectors, before, now)
        if gain <= SETTLED:
            break
        before, now = now, following
        for lost in np.flatnonzero(~now.any(axis=1) & before.any(axis=1)):
            # A cluster that lost all its books starts again with one that fits no other.
            before = now.copy()
            before[lost] = draw(vectors, now)
            now, _ = summed(vectors, before, before)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for books in in_blocks(batches):
            own = closest(books, cosines(books, before), before)
            similarity = cosines(books, now)[np.arange(len(books)), own]
            columns = [books["file_name"], pa.array(own, pa.int32()), pa.array(similarity)]
            yield pa.RecordBatch.from_arrays(columns, ["file_name", "cluster", "similarity"])

    return vectors.mapInArrow(place, "file_name string, cluster int, similarity double")
