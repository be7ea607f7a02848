"""Duplicate and near-duplicate books.

* Exact duplicates group books by a SHA-256 digest of the stripped body, so
  the shuffle carries 64-byte keys instead of texts.
* Cosine near-duplicates use the bounds of the All-Pairs algorithm (Bayardo
  et al., "Scaling up all pairs similarity search", WWW 2007), which are
  exact: a pair reaching the threshold must share one of the rare buckets
  that remain after skipping as many common buckets as the bounds allow,
  so only pairs found through those buckets are verified.
* Jaccard near-duplicates use MinHash signatures banded for locality
  sensitive hashing; candidate pairs are then verified with exact set sizes.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.text import strip_boilerplate
from inkwell.operators.knn import pairs_above
from inkwell.session import cut_lineage


def body_digest_columns(text: str = "text") -> dict:
    """SHA-256 digest and length of the stripped body, the key of exact duplicates."""
    body = strip_boilerplate(F.col(text))
    return {"_h": F.sha2(body, 256), "_n": F.length(body)}


def exact_duplicate_books(keyed: DataFrame) -> DataFrame:
    """Books whose stripped bodies are identical: file_name, group_id, group_size.

    ``keyed`` holds file_name and the body digest columns ``_h`` and ``_n``
    (see :func:`body_digest_columns`), which can be computed per file version
    before the newest one is chosen.
    """
    groups = (
        keyed.groupBy("_h", "_n")
        .agg(F.min("file_name").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    return keyed.join(groups, ["_h", "_n"]).select("file_name", "group_id", "group_size")


def cosine_pairs(
    weights: DataFrame,
    threshold: float = 0.9,
    key: str = "file_name",
    books: DataFrame | None = None,
    most_each: int = 10,
) -> DataFrame:
    """All unordered pairs with cosine >= threshold: file_a < file_b, score.

    ``weights`` is (key, bucket, weight) with non-negative weights. Books
    with a zero norm pair with nothing.

    Each book's unit vector is split into a skipped part S, taken from its
    most common buckets, and a probe part P. S grows while an upper bound of
    x_S . y over every book y stays below the threshold: the smaller of
    ||x_S|| (Cauchy-Schwarz) and sum over S of x_j * max_j, where max_j is the
    largest unit weight any book has in bucket j. A pair reaching the
    threshold must then share a bucket of P, so only books found through
    their probe buckets are verified. The bucket statistics have one row
    per bucket, so they are broadcast.

    When ``books`` is given and its probe buckets may lead to more than
    ``most_each`` candidates for each book (a corpus whose books share rare words),
    listing them costs more than scoring every pair, so blocked matrix
    products score the pairs instead; both ways are exact.
    """
    w = weights.where(F.col("weight") > 0)
    norms = w.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_norm"))
    unit = w.join(norms, key).select(key, "bucket", (F.col("weight") / F.col("_norm")).alias("_u"))
    stats = unit.groupBy("bucket").agg(F.count(F.lit(1)).alias("_df"), F.max("_u").alias("_max"))
    common_first = Window.partitionBy(key).orderBy(F.desc("_df"), F.desc("bucket")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ordered = unit.join(F.broadcast(stats), "bucket").select(
        key,
        "bucket",
        F.sqrt(F.sum(F.col("_u") * F.col("_u")).over(common_first)).alias("_cs"),
        F.sum(F.col("_u") * F.col("_max")).over(common_first).alias("_mw"),
    )
    # A small margin keeps borderline buckets in the probe part despite rounding.
    probe = ordered.where(F.least("_cs", "_mw") >= threshold - 1e-9).select(F.col(key).alias("_a"), "bucket")
    postings = unit.select(F.col(key).alias("_b"), "bucket")
    if books is not None:
        probe = cut_lineage(probe)
        met = probe.groupBy("bucket").count().join(stats, "bucket").agg(F.sum(F.col("count") * F.col("_df"))).first()[0] or 0
        if met > most_each * books.count():
            return pairs_above(weights, books, threshold)
    cands = (
        probe.join(postings, "bucket")
        .where(F.col("_a") != F.col("_b"))
        .select(F.least("_a", "_b").alias("file_a"), F.greatest("_a", "_b").alias("file_b"))
        .distinct()
    )
    ua = unit.select(F.col(key).alias("file_a"), "bucket", F.col("_u").alias("_ua"))
    ub = unit.select(F.col(key).alias("file_b"), "bucket", F.col("_u").alias("_ub"))
    dots = (
        cands.join(ua, "file_a")
        .join(ub, ["file_b", "bucket"])
        .groupBy("file_a", "file_b")
        .agg(F.sum(F.col("_ua") * F.col("_ub")).alias("score"))
    )
    return dots.where(F.col("score") >= threshold).select(
        "file_a", "file_b", F.least(F.round("score", 12), F.lit(1.0)).alias("score")
    )


def band_hashes(terms: Column, bands: int, rows: int) -> Column:
    """One hash for each band of ``rows`` MinHash values of a term set: array of longs.

    Hash function i multiplies the 64-bit hash of a term by the i-th odd number of a fixed series.
    """
    factors = np.random.default_rng(0).integers(0, 1 << 63, (bands, rows, 1), np.uint64) * np.uint64(2) + np.uint64(1)

    # Rows go to Python few at a time, since each may hold the vocabulary of a whole book.
    @F.udf("array<bigint>", useArrow=False)
    def hashed(hashes: list[int]) -> list[int]:
        values = np.array(hashes, np.int64).view(np.uint64)
        least = np.array([(band * values).min(axis=1) for band in factors])
        return [int.from_bytes(blake2b(band.tobytes(), digest_size=8).digest(), "little", signed=True) for band in least]

    return hashed(F.transform(terms, lambda term: F.xxhash64(term)))


def jaccard_pairs(term_sets: DataFrame, threshold: float = 0.8, bands: int = 102, rows: int = 12) -> DataFrame:
    """Pairs of books whose term sets have Jaccard >= threshold: file_a < file_b, jaccard_est.

    ``term_sets`` holds one row per book: file_name and its distinct terms. A pair
    with similarity s becomes a candidate with probability
    1 - (1 - s^rows)^bands: 0.9993 at s = 0.8 for 102 bands of 12 rows, but
    0.02 at s = 0.5, since in a large corpus the pairs that are half alike are by far the most.
    Books with equal sets are compared as one, and candidates are verified
    with whole sets, so every reported value is exact.
    """
    digest = F.unhex(F.sha2(F.concat_ws(" ", F.sort_array("terms")), 256)).alias("set")
    named = cut_lineage(term_sets.where(F.size("terms") > 0).select("file_name", digest, "terms"))
    sets = cut_lineage(named.groupBy("set").agg(F.first("terms").alias("terms"), F.count("*").alias("books")))
    banded = cut_lineage(
        sets.select("set", F.size("terms").alias("size"), F.posexplode(band_hashes(F.col("terms"), bands, rows)).alias("band", "hash"))
    )
    a, b = (banded.select("band", "hash", F.col("set").alias(f"set_{x}"), F.col("size").alias(f"size_{x}")) for x in "ab")
    alike = F.least("size_a", "size_b") >= (threshold - 1e-9) * F.greatest("size_a", "size_b")
    found = a.join(b, ["band", "hash"]).where((F.col("set_a") < F.col("set_b")) & alike).select("set_a", "set_b").distinct()
    terms_a, terms_b = (sets.select(F.col("set").alias(f"set_{x}"), F.col("terms").alias(f"terms_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("terms_a", "terms_b"))
    scored = found.join(terms_a, "set_a").join(terms_b, "set_b").select(
        "set_a", "set_b", (shared / (F.size("terms_a") + F.size("terms_b") - shared)).alias("jaccard_est")
    )
    equal = sets.where("books > 1").select(F.col("set").alias("set_a"), F.col("set").alias("set_b"), F.lit(1.0).alias("jaccard_est"))
    names_a, names_b = (named.select(F.col("set").alias(f"set_{x}"), F.col("file_name").alias(f"name_{x}")) for x in "ab")
    return (
        scored.where(F.col("jaccard_est") >= threshold)
        .union(equal)
        .join(names_a, "set_a")
        .join(names_b, "set_b")
        .where("name_a < name_b or set_a <> set_b and name_a > name_b")
        .select(F.least("name_a", "name_b").alias("file_a"), F.greatest("name_a", "name_b").alias("file_b"), "jaccard_est")
    )
