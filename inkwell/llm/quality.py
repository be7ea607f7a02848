"""Quality rules: fixed text measures, then a calibrated n-gram classifier.

The classifier is a logistic regression over hashed word and character
n-grams, trained on labelled rows and calibrated on labelled rows it did not
see. Documents are scored in Arrow batches against a fixed probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.llm.hashing import gram_hashes, word_hashes

SPACES = " \t\n\v\f\r"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

WORD_GRAMS = (1, 2)
CHARACTER_GRAMS = (2, 4)
BUCKET_BITS = 14
MIN_PROBABILITY = 0.5
#: Each training step sends one gradient per partition, so the sample gets few, however many the corpus has.
TRAINING_PARTITIONS = 8

VERDICT = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, probability double, kept boolean"
)
COLUMNS = [column.split()[0] for column in VERDICT.split(",")]


class QualityModel(NamedTuple):
    """Bucket weights of the word half and the character half, and the calibration line."""

    weights: np.ndarray
    intercept: float
    slope: float
    shift: float

    def probability(self, raw: bytes) -> float:
        margin = self.intercept + sum(
            float(self.weights[grams].mean()) for grams in gram_buckets(raw) if len(grams)
        )
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -500, 500))))


def gram_buckets(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the word n-grams and of the byte n-grams of a text."""
    words = word_hashes(raw)
    letters = np.frombuffer(raw, np.uint8).astype(np.uint64)
    shift = np.uint64(64 - BUCKET_BITS)
    halves = []
    for items, sizes, base in ((words, WORD_GRAMS, 0), (letters, CHARACTER_GRAMS, 1 << BUCKET_BITS)):
        grams = np.concatenate([gram_hashes(items, n) for n in sizes])
        halves.append((grams >> shift).astype(np.int64) + base)
    return halves[0], halves[1]


def gram_shares(raw: bytes) -> Vectors:
    """Share of each bucket among the word n-grams and among the byte n-grams."""
    size = 2 << BUCKET_BITS
    shares = np.zeros(size)
    for grams in gram_buckets(raw):
        if len(grams):
            shares += np.bincount(grams, minlength=size) / len(grams)
    filled = np.flatnonzero(shares)
    return Vectors.sparse(size, filled, shares[filled])


def repeated_words(words: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words covered by runs of ``window`` words that occur more than once in the text."""
    grams = gram_hashes(words, window)
    if len(grams) < 2:
        return 0
    order = np.sort(grams)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return 0
    starts = np.isin(grams, twice).astype(np.int64)
    covered = np.convolve(starts, np.ones(window, np.int64))
    return int((covered > 0).sum())


def text_measures(text: str, raw: bytes) -> dict[str, int]:
    """Word, symbol and repetition counts of one text."""
    words = word_hashes(raw)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS.strip("[]"))),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
    }


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = 6000
) -> QualityModel | None:
    """Train on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    A fifth of them is kept from the training and calibrates the probabilities.
    Labels other than 0 and 1 are ignored. Returns None when either part lacks
    good or bad documents, as with empty tables.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("double").alias("label"))
        .where(F.col("label").isin(0.0, 1.0) & F.col("doc_id").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    shares = F.udf(lambda text: gram_shares(text.encode()), VectorUDT())
    rows = (
        documents.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")
        .select("label", shares("text").alias("features"), F.pmod(F.hash("doc_id"), F.lit(5)).alias("fold"))
        .repartition(TRAINING_PARTITIONS)
        .persist()
    )
    try:
        seen, unseen = rows.where("fold > 0"), rows.where("fold = 0")
        if any(part.select("label").distinct().count() < 2 for part in (seen, unseen)):
            return None
        grams = LogisticRegression(regParam=0.001, maxIter=50).fit(seen)
        margin = F.udf(
            lambda v, w=grams.coefficients.toArray(), b=grams.intercept: Vectors.dense(v.dot(w) + b), VectorUDT()
        )
        line = LogisticRegression(regParam=0.01, maxIter=50).fit(
            unseen.select("label", margin("features").alias("features"))
        )
    finally:
        rows.unpersist()
    return QualityModel(
        grams.coefficients.toArray(), grams.intercept, float(line.coefficients[0]), line.intercept
    )


def judge(text: Column, model: QualityModel | None, min_probability: float = MIN_PROBABILITY) -> Column:
    """Measures and verdict of a text as a struct; see ``quality_rules``."""

    @F.pandas_udf(VERDICT)
    def score(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts.fillna(""):
            raw = text.encode()
            row = text_measures(text, raw)
            failed = row["n_words"] < MIN_WORDS or 100 * row["n_repeat_words"] > MAX_REPEAT_PERCENT * row["n_words"]
            chance = None if failed or model is None else model.probability(raw)
            kept = not failed and (chance is None or chance >= min_probability)
            rows.append(row | {"base_failed": failed, "probability": chance, "kept": kept})
        return pd.DataFrame(rows, columns=COLUMNS)

    return score(text)


def quality_rules(
    documents: DataFrame, model: QualityModel | None, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """One row per document: its measures, its probability of being good, and ``kept``.

    ``base_failed`` marks texts of under 20 words and texts with over 30 % of
    their words in repeated 8-word runs; they are never kept and get no
    probability. A null text counts as empty. Repeated rows each get their own
    row, and a null ``doc_id`` is carried along. Without a model the fixed
    measures decide alone. Other columns are ignored.
    """
    verdict = judge(F.col("text"), model, min_probability).alias("verdict")
    return documents.select(F.col("doc_id").cast("bigint"), verdict).select("doc_id", "verdict.*")
