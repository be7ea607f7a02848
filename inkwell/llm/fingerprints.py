"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and of each ``WINDOW``
neighbouring hashes the smallest is kept with its position, the rightmost one
on ties. Two texts that share a passage of ``GRAM + WINDOW - 1`` characters
therefore share at least one kept hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.hashing import gram_hashes

#: Together they find 20 shared characters, half of a text of 40.
GRAM = 10
WINDOW = 11
LOW_HALF = np.uint64(0xFFFFFFFF)


class Fingerprint(NamedTuple):
    """Kept hashes and the code point at which each hashed run starts."""

    hashes: np.ndarray
    positions: np.ndarray

    def __str__(self) -> str:
        """Eight hexadecimal digits for each hash and eight for its position."""
        return np.stack([self.hashes, self.positions], axis=1).astype(">u4").tobytes().hex()

    def likeness(self, other: Fingerprint) -> float:
        """Shared hashes over all hashes; two empty fingerprints are alike."""
        mine, theirs = set(self.hashes.tolist()), set(other.hashes.tolist())
        return len(mine & theirs) / len(mine | theirs) if mine or theirs else 1.0


def fingerprint(text: str, gram: int = GRAM, window: int = WINDOW) -> Fingerprint:
    """Winnow a text; A-Z count as lower case.

    A text shorter than ``gram`` is hashed as one run, and a text with fewer
    runs than ``window`` keeps its smallest hash. An empty text keeps nothing.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes = codes + np.uint64(32) * ((codes >= 65) & (codes <= 90))
    hashes = gram_hashes(codes, min(gram, len(codes))) if len(codes) else codes
    places = np.arange(len(hashes), dtype=np.uint64)
    # The position counts down in the low half, so the smallest value is the rightmost of equal hashes.
    lowest = (hashes & ~LOW_HALF) | (LOW_HALF - places)
    width, reach = min(window, len(lowest)), 1
    while reach < width:
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    kept = lowest[np.append(True, lowest[1:] != lowest[:-1])] if len(lowest) else lowest
    return Fingerprint(kept >> np.uint64(32), LOW_HALF - (kept & LOW_HALF))


def with_next_document(documents: DataFrame) -> DataFrame:
    """Lay the documents out so that each is followed by the next one by ``doc_id``.

    Returns (bucket, is_copy, doc_id, text), sorted within partitions by the
    first three. A bucket is a range of ids and lies whole in one partition;
    it ends with a copy of the document that comes next, from the following
    bucket (after the last bucket, from the first). Every text is shuffled
    once, and only one row per bucket passes through the driver. Null ids come
    after all others.
    """
    spark = documents.sparkSession
    ids = documents.select(F.col("doc_id").cast("bigint"), "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("inf"))).alias("rank")
    if ids.where("doc_id is not null").isEmpty():
        placed = ids.withColumn("bucket", F.lit(0.0))
    else:
        cuts = QuantileDiscretizer(
            numBuckets=4 * parts, inputCol="rank", outputCol="bucket", relativeError=0.1 / parts
        ).fit(ids.where("doc_id is not null").select(order))
        placed = cuts.transform(ids.select("*", order)).drop("rank")
    firsts = (
        placed.groupBy("bucket")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id")).alias("first"))
        .orderBy("bucket")
        .collect()
    )
    before = [(row["first"]["doc_id"], firsts[k - 1]["bucket"]) for k, row in enumerate(firsts)]
    copies = spark.createDataFrame(before, "first_id bigint, earlier double")
    place = F.struct(F.col("bucket"), F.lit(False).alias("is_copy"))
    copy = F.struct(F.col("earlier").alias("bucket"), F.lit(True).alias("is_copy"))
    return (
        placed.join(F.broadcast(copies), F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
        .withColumn("place", F.explode(F.when(F.col("earlier").isNull(), F.array(place)).otherwise(F.array(place, copy))))
        .select("place.*", "doc_id", "text")
        .repartition(parts, "bucket")
        .sortWithinPartitions("bucket", "is_copy", F.col("doc_id").asc_nulls_last(), "text")
    )


SCHEMA = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string,"
    " edited_fingerprint string, near_edited double, near_next double"
)


def edit_robustness(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text with its second half taken from the next document.

    One row per document: its length, both fingerprints, the digest of the
    edited text, and how alike its fingerprint is to that of the edited text
    and to that of the next document. The next document is the next by
    ``doc_id``, and the first after the last; rows with equal ids are ordered
    by text. A null text counts as empty, null ids come last, and other
    columns are ignored.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier = None
        for batch in batches:
            rows = []
            for bucket, is_copy, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = text or ""
                current = (bucket, doc_id, text, fingerprint(text))
                if earlier and earlier[0] == bucket:
                    rows.append(edited_row(*earlier[1:], *current[2:]))
                earlier = None if is_copy else current
            yield pa.RecordBatch.from_pylist(rows, schema=OUTPUT)

    return with_next_document(documents).mapInArrow(compare, SCHEMA)


def edited_row(doc_id: int | None, text: str, own: Fingerprint, following: str, after: Fingerprint) -> dict:
    """Compare a text with its edited version and with the document that follows."""
    replaced = len(text) // 2
    edited = text[: len(text) - replaced] + following[:replaced]
    changed = fingerprint(edited)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
        "fingerprint": str(own),
        "edited_fingerprint": str(changed),
        "near_edited": own.likeness(changed),
        "near_next": own.likeness(after),
    }


OUTPUT = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64())]
    + [(name, pa.string()) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    + [("near_edited", pa.float64()), ("near_next", pa.float64())]
)
