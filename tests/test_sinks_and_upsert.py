"""Writers, the metadata upsert and the library's streaming jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from inkwell.operators import words as W
from inkwell.plans import metadata
from inkwell.sources import sinks

from .helpers import rows_of

SCHEMA = "path string, modified_at timestamp, size_bytes bigint, content string, landed_at timestamp"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="inkwell-test-")


def test_word_count_writer_sorts_and_refuses_existing(spark):
    out = os.path.join(scratch(), "counts")
    counts = W.word_count(spark.createDataFrame([("The cat, the CAT!",)], "line string"), "line")
    sinks.write_word_counts(counts, out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text == "CAT\t2\nTHE\t2\n"
    with pytest.raises(Exception):
        sinks.write_word_counts(counts, out)


def test_single_csv_overwrites_and_keeps_spaces(spark):
    out = os.path.join(scratch(), "meta")
    cols = ["file_name", "title", "release_year", "language", "encoding"]
    first = spark.createDataFrame([("a", "x", "", "", "")], ", ".join(f"{c} string" for c in cols))
    second = spark.createDataFrame(
        [("hdfs://h/200.txt", 'The "Gutenberg" Encyclopedia, Vol 1 ', "1995", "English", "ASCII")],
        ", ".join(f"{c} string" for c in cols),
    )
    sinks.write_single_csv(first, out)
    sinks.write_single_csv(second, out)
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(parts) == 1
    assert open(os.path.join(out, parts[0])).readline().strip() == ",".join(cols)
    assert [tuple(r) for r in sinks.read_csv_strings(spark, out, cols).collect()] == [tuple(second.first())]


def test_metadata_upsert_equals_batch_metadata_and_is_idempotent(spark, sf001):
    table = os.path.join(scratch(), "table")
    want = rows_of(metadata.book_metadata(spark, sf001).collect())
    assert rows_of(metadata.metadata_upsert(spark, sf001, table, n_batches=3).collect()) == want
    # A rerun resumes after the last version and changes nothing.
    assert rows_of(metadata.metadata_upsert(spark, sf001, table, n_batches=3).collect()) == want
    # Another batching gives the same table.
    assert rows_of(metadata.metadata_upsert(spark, sf001, None, n_batches=1).collect()) == want


def test_metadata_upsert_merges_whatever_lands_between_runs(spark, monkeypatch):
    folder, table = scratch(), os.path.join(scratch(), "table")
    batches = landing_rows()
    write_batches(spark, f"{folder}/ebook_files.parquet", batches[:1])
    metadata.metadata_upsert(spark, folder, table)
    # A new book that landed before the last one, and a write that stops before it is committed.
    early = (ROOT + "9.txt", dt.datetime(2023, 1, 1), 9, "Title: Early", dt.datetime(2023, 1, 1))
    write_batches(spark, f"{folder}/ebook_files.parquet", [*batches[1:], [early]])
    write_table = metadata.sinks.write_table

    def stops(df, path):
        write_table(df.limit(1), path)
        raise KeyboardInterrupt

    monkeypatch.setattr(metadata.sinks, "write_table", stops)
    with pytest.raises(KeyboardInterrupt):
        metadata.metadata_upsert(spark, folder, table)
    monkeypatch.setattr(metadata.sinks, "write_table", write_table)
    want = rows_of(metadata.book_metadata(spark, folder).collect())
    assert len(want) == 3
    assert rows_of(metadata.metadata_upsert(spark, folder, table).collect()) == want


ROOT = "hdfs://nn/corpus/books/"


def landing_rows():
    # Made-up file versions: a revision, a redelivery, a late older version.
    def t(d):
        return dt.datetime(2024, 1, d)

    return [
        [(ROOT + "1.txt", t(1), 9, "Release Date: May, 2001\nAuthor: Ann\nword word", t(1))],
        [(ROOT + "1.txt", t(5), 9, "Release Date: May, 2003\nAuthor: Ann\nword", t(5)),
         (ROOT + "2.txt", t(4), 9, "Release Date: May, 2003\nAuthor: Bo\nother", t(6))],
        [(ROOT + "2.txt", t(4), 9, "Release Date: May, 2003\nAuthor: Bo\nother", t(7)),
         (ROOT + "1.txt", t(2), 9, "Release Date: May, 1990\nAuthor: Ann\nlate", t(8))],
    ]


def write_batches(spark, folder, batches):
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
