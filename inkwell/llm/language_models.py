"""Score documents by the difference of two language models.

A target model learns from documents labelled good and a background model from
all documents. Both are bigram models over every word and word pair of the
corpus, with the same smoothing and scaled to the same number of words. A
document whose words cost the target model less than the background model is
like the target.

The counts grow with the corpus, so no process holds them all. Documents are
dealt out in chunks. Each chunk sends its counts to the ranges of hashes that
they belong to, and gets back the sums for just the words and pairs it has.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.hashing import gram_hashes, word_hashes

#: Characters of text in a chunk, on average.
CHUNK = 4_000_000
#: Chunks for each range of hashes.
CHUNKS_PER_RANGE = 4
#: Weight of the word model, in words, when a pair is rare.
PRIOR = 20.0

COUNTS = pa.schema(
    [("length", pa.int32()), ("range", pa.int32()), ("chunk", pa.int64())]
    + [(name, pa.binary()) for name in ("grams", "background", "target")]
)
SUMS = pa.schema([f for f in COUNTS if f.name != "grams"])
TOTALS = pa.schema([(name, pa.int64()) for name in ("vocabulary", "background_words", "target_words")])
SCORES = pa.schema(
    [("doc_id", pa.int64()), ("n_words", pa.int64())]
    + [(name, pa.float64()) for name in ("target_loss", "background_loss", "difference")]
)


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their bytes of equal weight side by side, which compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def table_of(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


class Chunk(NamedTuple):
    """Ids of documents, whether each is in the target, and the hashes of its words (1) and word pairs (2)."""

    ids: list[int | None]
    in_target: list[bool]
    grams: dict[int, list[np.ndarray]]

    @classmethod
    def read(cls, rows: pa.Table) -> Chunk:
        """A-Z count as lower case. A row that marks a target document has no text of its own."""
        found = list(zip(*(rows[name].to_pylist() for name in ("doc_id", "text", "is_mark")), strict=True))
        chosen = {doc_id for doc_id, _, is_mark in found if is_mark}
        documents = [(doc_id, text or "") for doc_id, text, is_mark in found if not is_mark]
        words = [word_hashes(text.encode().lower()) for _, text in documents]
        ids = [doc_id for doc_id, _ in documents]
        return cls(ids, [k in chosen for k in ids], {n: [gram_hashes(w, n) for w in words] for n in (1, 2)})

    def distinct(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The different grams in order, and the place in them of every gram of the chunk."""
        return np.unique(np.concatenate([np.empty(0, np.uint64), *self.grams[length]]), return_inverse=True)


def count_grams(rows: DataFrame, range_bits: int) -> DataFrame:
    """The counts of every chunk's words and pairs, one row per range of hashes."""

    def count(chunk: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        documents, found = Chunk.read(rows), []
        for length, grams in documents.grams.items():
            values, places = documents.distinct(length)
            in_target = np.repeat(np.array(documents.in_target, bool), [len(g) for g in grams])
            background, target = (np.bincount(p, minlength=len(values)) for p in (places, places[in_target]))
            ranges = (values >> np.uint64(64 - range_bits)).astype(np.int64)
            starts = np.flatnonzero(np.diff(ranges, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(values)], strict=False):
                steps = np.diff(values[start:end], prepend=np.uint64(0))
                parts = (packed(a) for a in (steps, background[start:end], target[start:end]))
                found.append((length, int(ranges[start]), chunk[0].as_py(), *parts))
        return table_of(found, COUNTS)

    return rows.groupBy("chunk").applyInArrow(
        count, "length int, range int, chunk bigint, grams binary, background binary, target binary"
    )


def sum_range(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Background and target sums of the different grams of a range, and the places in them of each row's grams."""
    sent = [np.cumsum(unpacked(g, np.uint64), dtype=np.uint64) for g in rows["grams"].to_pylist()]
    values, places = np.unique(np.concatenate(sent), return_inverse=True)
    background, target = (
        np.bincount(places, np.concatenate([unpacked(c) for c in rows[name].to_pylist()]), len(values)).astype(np.int64)
        for name in ("background", "target")
    )
    return background, target, np.split(places, np.cumsum([len(s) for s in sent])[:-1])


def add_up(rows: pa.Table) -> pa.Table:
    """Answer every chunk with the sums for its own grams, in the order in which it sent them."""
    background, target, places = sum_range(rows)
    keys = zip(*(rows[name].to_pylist() for name in ("length", "range", "chunk")), strict=True)
    return table_of([(*key, packed(background[p]), packed(target[p])) for key, p in zip(keys, places, strict=True)], SUMS)


def add_totals(rows: pa.Table) -> pa.Table:
    """Number of different words, and of all words in the background and in the target."""
    if rows["length"][0].as_py() != 1:
        return table_of([], TOTALS)
    background, target, _ = sum_range(rows)
    return table_of([(len(background), int(background.sum()), int(target.sum()))], TOTALS)


def score_chunk(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Mean loss per word, in nats, of every document under both models.

    A document takes its own counts out of the models that learnt from it.
    """
    documents, places, sums = Chunk.read(rows), [], []
    answers = answers.sort_by("range")
    for length, grams in documents.grams.items():
        places.append(np.split(documents.distinct(length)[1], np.cumsum([len(g) for g in grams])[:-1]) if grams else [])
        own = answers.filter(pc.equal(answers["length"], length))
        sums.append([np.concatenate([np.empty(0, np.int64), *map(unpacked, own[k].to_pylist())]) for k in ("target", "background")])
    vocabulary, n_background, n_target = (answers[k][0].as_py() if len(answers) else 0 for k in TOTALS.names)
    found = []
    for doc_id, in_target, *grams in zip(documents.ids, documents.in_target, *places, strict=True):
        n_words = len(grams[0])
        if not n_words:
            found.append((doc_id, 0, 0.0, 0.0, 0.0))
            continue
        own = [n[inverse] for _, inverse, n in (np.unique(g, return_inverse=True, return_counts=True) for g in grams)]
        losses = []
        models = ((in_target, n_target, n_background / max(1, n_target)), (True, n_background, 1.0))
        for k, (learnt, total, size) in enumerate(models):
            word, pair = ((sums[n][k][grams[n]] - learnt * own[n]) * size for n in (0, 1))
            chance = (word + 1) / ((total - learnt * n_words) * size + vocabulary)
            chance[1:] = (pair + PRIOR * chance[1:]) / (word[:-1] + PRIOR)
            losses.append(float(-np.log(chance).mean()))
        found.append((doc_id, n_words, *losses, losses[0] - losses[1]))
    return table_of(found, SCORES)


def score_documents(documents: DataFrame, target_ids: DataFrame) -> DataFrame:
    """One row per document: n_words, target_loss, background_loss and their difference.

    ``target_ids`` has the ``doc_id`` of the target documents; losses are means
    per word, and a low ``difference`` means a document like the target. A text
    that is null or has no words gets zeros. Repeated rows are scored and
    counted one by one, rows with a null id are scored but never in the target,
    and other columns are ignored. Without target documents, the target model
    knows no words.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), "text", F.lit(False).alias("is_mark"))
    marks = target_ids.select(F.col("doc_id").cast("bigint"), F.lit(None).cast("string").alias("text"), F.lit(True).alias("is_mark"))
    chunks = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // CHUNK
    # Rows without an id are dealt out by their text.
    chunk = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), "text")), F.lit(chunks).cast("bigint"))
    rows = texts.union(marks.where("doc_id is not null").distinct()).withColumn("chunk", chunk)
    by_range = count_grams(rows, max(1, (chunks // CHUNKS_PER_RANGE).bit_length())).groupBy("length", "range")
    totals = by_range.applyInArrow(add_totals, "vocabulary bigint, background_words bigint, target_words bigint")
    sums = by_range.applyInArrow(add_up, "length int, range int, chunk bigint, background binary, target binary")
    answers = sums.crossJoin(F.broadcast(totals.agg(*(F.sum(name).alias(name) for name in TOTALS.names))))
    return (
        rows.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(score_chunk, "doc_id bigint, n_words bigint, target_loss double, background_loss double, difference double")
    )
