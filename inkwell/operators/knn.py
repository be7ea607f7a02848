"""Exact similarity of all books with one another (blocked matrix product).

Books lie in stored blocks, and each unordered pair of blocks is multiplied
once. Of a product only each book's k best partners, or the pairs above a
threshold, are kept. A task holds one block and a few books of another as
matrices, whatever the size of the corpus, and vectors are read where they are
stored instead of being shuffled.
The work is still quadratic in the number of books, as exact all-pairs
ranking must be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.operators.features import NUM_FEATURES
from inkwell.operators.vectors import BLOCK, best_partners, blocks, compared, unit_vectors
from inkwell.session import cut_lineage

SCORE_DECIMALS = 12


def top_similar_all(
    weights: DataFrame, books: DataFrame, k: int = 5, block_size: int = BLOCK, num_features: int = NUM_FEATURES
) -> DataFrame:
    """For every book its ``k`` most similar other books: file_name, rank, other, score.

    Books without weight (zero norm) score 0.0 with every book and still get
    their ``k`` partners, chosen by name.
    """

    def both_ways(a: pd.DataFrame, b: pd.DataFrame, scores: np.ndarray) -> Iterator[pd.DataFrame]:
        yield best_partners(a, b, scores, k)
        if not a["file_name"].equals(b["file_name"]):
            yield best_partners(b, a, scores.T, k)

    stored = blocks(cut_lineage(unit_vectors(weights, books)), block_size)
    schema = "file_name string, other string, score double"
    partial = compared(stored, stored, F.expr("a.block <= b.block"), both_ways, schema, num_features)
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy(F.desc("score"), F.asc("other")))
    return (
        partial.select("file_name", "other", "score", rank.alias("rank"))
        .where(F.col("rank") <= k)
        .select("file_name", F.col("rank").cast("int"), "other", "score")
    )


def pairs_above(
    weights: DataFrame, books: DataFrame, threshold: float, block_size: int = BLOCK, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Every unordered pair with cosine >= threshold: file_a < file_b, score (blocked products)."""

    def above(a: pd.DataFrame, b: pd.DataFrame, scores: np.ndarray) -> Iterator[pd.DataFrame]:
        scores = np.minimum(np.round(scores, SCORE_DECIMALS), 1.0)
        if a["file_name"].equals(b["file_name"]):
            # Names are in order, so each pair of the block stands once above the diagonal.
            scores[np.tril_indices(len(a))] = -1.0
        i, j = np.nonzero((scores >= threshold) & (scores >= 0))
        names = a["file_name"].to_numpy()[i], b["file_name"].to_numpy()[j]
        swap = names[0] > names[1]
        first, second = np.where(swap, names[1], names[0]), np.where(swap, names[0], names[1])
        yield pd.DataFrame({"file_a": first, "file_b": second, "score": scores[i, j]})

    stored = blocks(cut_lineage(unit_vectors(weights, books)), block_size)
    return compared(
        stored, stored, F.expr("a.block <= b.block"), above, "file_a string, file_b string, score double", num_features
    )
