"""Remove passages that repeat across documents by hashing their units.

A unit is a sentence or line, cut every ``MOST`` words from its end so that a
passage put into the middle of another sentence still gives equal units. Its
digest covers at least ``LEAST`` words, reaching back where the unit is short.
Every whole line is a unit too, however short and whatever stands before it.
Long sentences also give runs of words, chosen by the words alone, so that a
passage that stops in mid-sentence is found. Digests are grouped globally, the
earliest occurrence stays, and the others go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.hashing import MIX, ODD, mixed, word_hashes
from inkwell.session import cut_lineage, fresh_folder

LEAST, MOST = 8, 16
#: Digests with at least this share of all units are joined apart, so there are few of them.
COMMON_SHARE = 0.001
SEPARATORS = np.array([9, 10, 11, 12, 13, 32], np.uint32)
SENTENCE_ENDS = np.array([ord(c) for c in ".!?。！？"], np.uint32)
INVERSE = np.uint64(pow(int(ODD), -1, 2**64))

UNITS = pa.schema(
    [("doc_id", pa.int64()), ("version", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("digest", pa.int64())]
)
BLANKS = re.compile(r"[^\S\n]*")


def inner_runs(hashes: np.ndarray, closing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of runs of ``MOST`` words inside longer sentences.

    A run counts if its last word has the smallest hash of all, so it counts
    wherever it stands. ``closing`` marks the last words of sentences.
    """
    places, last = np.arange(len(hashes)), np.flatnonzero(closing)
    sentence = np.searchsorted(last, places)
    begin = np.append(0, last + 1)[sentence]
    found = (last[sentence] - begin >= MOST) & (places - begin >= MOST - 1)
    for k in range(1, MOST):
        found[k:] &= hashes[k:] < hashes[:-k]
    stop = np.flatnonzero(found) + 1
    return stop - MOST, stop


def units(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (code points) and digest of every unit; A-Z and the white space do not matter.

    Parts of lines that end within the first ``LEAST - 1`` words of the text are left out.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    inside = np.concatenate([[False], ~np.isin(codes, SEPARATORS), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    count = len(starts)
    if not count:
        return starts, ends, np.empty(0, np.uint64)
    lines = np.searchsorted(np.flatnonzero(codes == 10), starts)
    line_end = np.append(lines[1:] != lines[:-1], True)
    closing = np.isin(codes[ends - 1], SENTENCE_ENDS) | line_end
    # Words from here to the end of the sentence; a multiple of MOST ends a unit.
    last = np.flatnonzero(closing)
    to_end = last[np.searchsorted(last, np.arange(count))] - np.arange(count)
    hashes = mixed(word_hashes(text.encode().lower()))
    stop = np.flatnonzero(to_end % MOST == 0) + 1
    begin = np.append(0, stop[:-1])
    first = np.minimum(begin, stop - LEAST)
    power = np.multiply.accumulate(np.full(count, ODD))
    inverse = np.multiply.accumulate(np.full(count, INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(hashes * inverse))
    whole = first >= 0
    begin, stop, first = begin[whole], stop[whole], first[whole]
    digests = mixed((sums[stop] - sums[first]) * power[stop - 1])
    line_stop = np.flatnonzero(line_end) + 1
    line_begin = np.append(0, line_stop[:-1])
    # A line that is one unit with a digest of its own needs no second one.
    alone = np.isin(line_begin, begin[(first == begin) & line_end[stop - 1] & np.isin(begin, line_begin)])
    line_begin, line_stop = line_begin[~alone], line_stop[~alone]
    # Lines have digests apart from those of other units, which may cover the same words but cut fewer.
    line_digests = mixed(mixed((sums[line_stop] - sums[line_begin]) * power[line_stop - 1]) + ODD)
    run_begin, run_stop = inner_runs(hashes, closing)
    run_digests = mixed(mixed((sums[run_stop] - sums[run_begin]) * power[run_stop - 1]) + MIX)
    return (
        starts[np.concatenate([begin, line_begin, run_begin])],
        ends[np.concatenate([stop, line_stop, run_stop]) - 1],
        np.concatenate([digests, line_digests, run_digests]),
    )


def document_units(documents: DataFrame) -> DataFrame:
    """(doc_id, version, start, end, digest) of the units of all documents with an id; texts of one id differ in ``version``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, version, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                start, end, digest = units(text)
                ids = (np.full(len(start), k, np.int64) for k in (doc_id, version))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip((*ids, start, end, digest.astype(np.int64)), UNITS)], schema=UNITS
                )

    known = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("version"), "text"
    )
    return known.mapInArrow(cut, "doc_id bigint, version bigint, start int, end int, digest bigint")


def repeated_units(documents: DataFrame) -> DataFrame:
    """The units that an earlier one equals, with ``kept``, the earliest one.

    The units are stored once and read again. Digests that make up a notable
    share of all units are at most 1 / ``COMMON_SHARE``, so every task holds them, and
    their many rows are not dealt to one task.
    """
    spark = documents.sparkSession
    stored = fresh_folder(spark, "passages")
    found = document_units(documents)
    found.write.option("compression", "zstd").parquet(stored)
    found = spark.read.schema(found.schema).parquet(stored)
    first = F.min(F.struct("doc_id", "start", "version"))
    repeated = cut_lineage(found.groupBy("digest").agg(first.alias("kept"), F.count("*").alias("n")).where("n > 1"))
    common = F.broadcast(repeated.where(F.col("n") >= COMMON_SHARE * found.count()).drop("n"))
    others = found.join(common, "digest", "left_anti").join(repeated.drop("n"), "digest")
    both = found.join(common, "digest").unionByName(others)
    return both.where(F.struct("doc_id", "start", "version") != F.col("kept"))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per unit to remove: doc_id, start, end, kept_doc_id and kept_start.

    The occurrence with the smallest id, and then the smallest start, is the
    one that stays; it is named in the last two columns. Offsets count code
    points of the original text, and ``end`` is exclusive. Units can overlap, since
    a whole line counts beside its sentences. Texts that are null or have no
    words have no units, and rows without an id are left out. Equal rows count as one document,
    and different texts of one id as several. Other columns are ignored.
    """
    return repeated_units(documents).select(
        "doc_id", "start", "end", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start")
    )


def without(text: str | None, removed: list[tuple[int, int]] | None) -> str | None:
    """The text without the given spans.

    Lines that are left with white space only go whole. Elsewhere one separator
    goes with a span, but no line joins another.
    """
    if not text or not removed:
        return text
    merged: list[list[int]] = []
    for start, end in sorted(removed):
        if merged and not text[merged[-1][1] : start].strip():
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    parts, at = [], 0
    for start, end in merged:
        left, right = start, BLANKS.match(text, end).end()
        while left and text[left - 1].isspace() and text[left - 1] != "\n":
            left -= 1
        opens, closes = left == 0 or text[left - 1] == "\n", right == len(text) or text[right] == "\n"
        if closes:
            start, end = left, right + opens
        else:
            end = right if opens else min(end + 1, right)
        parts.append(text[at:start])
        at = end
    return "".join([*parts, text[at:]])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents with only the earliest occurrence of every passage.

    All rows and columns stay; a text that consists of repeated passages
    becomes empty. Texts that are null and rows without an id do not change.
    """
    spans = repeated_units(documents).groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "end")).alias("removed"))
    keyed = documents.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("version"), F.struct("*").alias("document"))
    joined = keyed.join(spans, ["doc_id", "version"], "left")
    text = F.udf(without, "string")("document.text", "removed")
    return joined.select(F.col("document").withField("text", text).alias("document")).select("document.*")
