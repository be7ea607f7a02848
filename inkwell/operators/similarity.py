"""Cosine similarity of TF-IDF vectors against one or many target books.

A book's vector is its TF-IDF weights, 0 for absent buckets. The cosine of
two books is their dot product over the product of their Euclidean norms,
0.0 when either norm is zero. Scores are rounded to 12 decimals so that the
summation order of the shuffle cannot reorder exact ties.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.operators.features import NUM_FEATURES
from inkwell.operators.vectors import best_partners, blocks, compared, unit_vectors
from inkwell.session import cut_lineage

SCORE_DECIMALS = 12


class MissingTargetError(ValueError):
    """The requested target is not a current book."""


def require_book(books: DataFrame, target: str, key: str = "file_name") -> None:
    """Fail when ``target`` is not among ``books``."""
    if books.where(F.col(key) == target).limit(1).count() == 0:
        raise MissingTargetError(f"target book {target!r} is not a current book")


def comparison_set(books: DataFrame, target: str, n: int | None = 25, key: str = "file_name") -> DataFrame:
    """The target plus the ``n`` other books with the smallest names (string order)."""
    others = books.where(F.col(key) != target).select(key)
    if n is not None:
        others = others.orderBy(key).limit(n)
    return books.where(F.col(key) == target).select(key).unionByName(others)


def target_vector(weights: DataFrame, target: str, key: str = "file_name") -> DataFrame:
    """The target's TF-IDF weights: bucket, weight."""
    return weights.where(F.col(key) == target).select("bucket", "weight")


def cosine_score(dot: Column, norm_a: Column, norm_b: Column) -> Column:
    """dot / (norm_a * norm_b), 0.0 when the quotient is undefined."""
    raw = F.coalesce(F.try_divide(dot, norm_a * norm_b), F.lit(0.0))
    return F.round(raw, SCORE_DECIMALS)


def cosine_to_target(weights: DataFrame, books: DataFrame, target: str, key: str = "file_name") -> DataFrame:
    """Score of every book other than the target: ``key``, score.

    The target vector has at most one row per bucket, so it is broadcast and
    each book's dot product and norm come out of a single aggregation.
    Books sharing no bucket, or without any term, score 0.0.
    """
    tvec = target_vector(weights, target, key).select("bucket", F.col("weight").alias("_tw"))
    t_norm = tvec.agg(F.sqrt(F.sum(F.col("_tw") * F.col("_tw")))).scalar()
    per_book = (
        weights.where(F.col(key) != target)
        .join(F.broadcast(tvec), "bucket", "left")
        .groupBy(key)
        .agg(
            F.sum(F.col("weight") * F.coalesce("_tw", F.lit(0.0))).alias("_dot"),
            F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_norm"),
        )
    )
    others = books.where(F.col(key) != target).select(key)
    return others.join(per_book, key, "left").select(
        key, cosine_score(F.col("_dot"), F.col("_norm"), t_norm).alias("score")
    )


def top_k(scores: DataFrame, k: int, key: str = "file_name") -> DataFrame:
    """The ``k`` highest scores, ties by name ascending."""
    return scores.orderBy(F.desc("score"), F.asc(key)).limit(k)


def request_status(requests: DataFrame, books: DataFrame, key: str = "file_name") -> DataFrame:
    """Deduplicated requests with the first failing check, NULL when valid.

    Reasons in order: 'no_target', 'unknown_target', 'bad_top_k'.
    """
    reqs = requests.dropDuplicates(["request_id"])
    names = books.select(F.col(key).alias("_name"))
    joined = reqs.join(names, reqs["target_name"] == names["_name"], "left")
    reason = (
        F.when(F.col("target_name").isNull() | (F.col("target_name") == ""), F.lit("no_target"))
        .when(F.col("_name").isNull(), F.lit("unknown_target"))
        .when(F.col("top_k").isNotNull() & (F.col("top_k") < 1), F.lit("bad_top_k"))
    )
    return joined.select("request_id", "target_name", "top_k", reason.alias("reason"))


def invalid_requests(status: DataFrame) -> DataFrame:
    """Requests that cannot be answered: request_id, target_name, reason."""
    return status.where(F.col("reason").isNotNull()).select("request_id", "target_name", "reason")


def numbered(names: DataFrame, key: str = "file_name") -> DataFrame:
    """``key`` and _place, its place from 1 on in the order of names.

    The names are sorted over all tasks. Only the sizes of the sorted parts
    meet in one place.
    """
    row = F.monotonically_increasing_id()
    # The id holds the part in its upper bits and the row within it in the lower 33.
    placed = cut_lineage(names.select(key).orderBy(key).select(key, row.alias("_id")))
    part, within = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    return placed.select(key, part.alias("_part"), within.alias("_row")).join(F.broadcast(starts), "_part").select(
        key, (F.col("_start") + F.col("_row") + 1).alias("_place")
    )


def answer_requests(
    status: DataFrame,
    weights: DataFrame,
    books: DataFrame,
    default_k: int = 25,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Top books of every valid request: request_id, rank, file_name, score.

    Every requested target is scored and ranked once, up to the longest list
    wanted for it, and requests then take their part of that ranking. Blocks of
    targets are multiplied with blocks of books, and only the best partners
    within each block go on to the ranking.
    """
    n_others = books.count() - 1
    valid = cut_lineage(
        status.where(F.col("reason").isNull()).select(
            "request_id",
            F.col("target_name").alias("_target"),
            F.least(F.coalesce("top_k", F.lit(default_k)), F.lit(n_others)).cast("int").alias("_k"),
        )
    )
    targets = valid.groupBy(F.col("_target").alias("file_name")).agg(F.max("_k").alias("most"))
    vectors = cut_lineage(unit_vectors(weights, books))
    wanted = cut_lineage(vectors.join(targets, "file_name"))

    def best(a: pd.DataFrame, b: pd.DataFrame, scores: np.ndarray) -> Iterator[pd.DataFrame]:
        yield best_partners(a, b, scores, a["most"].to_numpy(), SCORE_DECIMALS)

    found = compared(
        blocks(wanted), blocks(vectors), None, best, "file_name string, other string, score double", num_features
    )
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy(F.desc("score"), F.asc("other")))
    ranked = found.select(F.col("file_name").alias("_target"), F.col("other").alias("file_name"), "score", rank.alias("rank"))
    longest = valid.agg(F.max("_k")).first()[0] or 0
    return valid.join(ranked.where(F.col("rank") <= longest), "_target").where(F.col("rank") <= F.col("_k")).select(
        "request_id", F.col("rank").cast("int"), "file_name", "score"
    )
