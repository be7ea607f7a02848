"""The earlier book by another author that each book resembles most.

Books lie in stored blocks of one release year. A block is compared only with
blocks of the years in the window before it, and a task holds two blocks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.operators.features import NUM_FEATURES
from inkwell.operators.graph import INFLUENCE_WINDOW
from inkwell.operators.vectors import BLOCK, blocks, compared

SCORE_DECIMALS = 9


def likely_influences(
    books: DataFrame, window: int = INFLUENCE_WINDOW, block: int = BLOCK, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Per book the most similar one by another author that is at most ``window`` years older.

    ``books`` has file_name, author, year and the unit vector (buckets, values).
    Returns file_name, author, influencer_file, influencer, years_between and
    score, the cosine rounded to 9 decimals. Ties go to the smallest file name.
    """
    names = ["file_name", "author", "influencer_file", "influencer", "years_between", "score"]

    def best(new: pd.DataFrame, old: pd.DataFrame, scores: np.ndarray) -> Iterator[pd.DataFrame]:
        scores = np.round(scores, SCORE_DECIMALS)
        scores[new["author"].to_numpy()[:, None] == old["author"].to_numpy()] = -1.0
        # Books are in the order of their names, so the first of equal scores is the right one.
        first = scores.argmax(axis=1)
        source = old.iloc[first]
        years = new["year"].to_numpy() - source["year"].to_numpy()
        columns = (new["file_name"], new["author"], source["file_name"], source["author"], years, scores[np.arange(len(new)), first])
        found = pd.DataFrame({name: np.asarray(column) for name, column in zip(names, columns)})
        yield found[found["score"] >= 0].astype({"years_between": "int32"})

    stored = blocks(books, block, by=("year",))
    found = compared(
        stored, stored, F.expr(f"a.year - b.year between 0 and {window}"), best,
        "file_name string, author string, influencer_file string, influencer string, years_between int, score double", num_features,
    )
    first = F.min_by(F.struct(*names[1:]), F.struct(-F.col("score"), "influencer_file")).alias("best")
    return found.groupBy("file_name").agg(first).select("file_name", "best.*")
