"""Jobs on a folder of text files; the books are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from inkwell.operators.similarity import MissingTargetError
from inkwell.plans.text_folder import requested_books_compared, text_folder_report
from inkwell.sources import files, sinks

HEAD = "Title: {}\nAuthor: {}\nRelease Date: May, {}\nLanguage: English\n"
BOOKS = {
    "book 10.txt": HEAD.format("Sea", "Ann", 2000) + "whale ship",
    "a+b 50%.txt": HEAD.format("Ship", "Bob", 2003) + "whale ship don't",
    "c.txt": "rose\r\ngarden",
}


@pytest.fixture
def texts(tmp_path):
    for name, text in BOOKS.items():
        (tmp_path / "texts").mkdir(exist_ok=True)
        (tmp_path / "texts" / name).write_text(text, newline="")
    return str(tmp_path / "texts")


def test_both_readers_spell_paths_alike(spark, texts):
    whole = {r.path for r in files.scan_whole_files(spark, texts).collect()}
    assert {r.path for r in files.scan_text_lines(spark, texts).collect()} == whole
    assert {p.rsplit("/", 1)[1] for p in whole} == set(BOOKS)


def test_report(spark, texts, sf001, tmp_path):
    stop = spark.read.parquet(f"{sf001}/stop_words.parquet")
    out = str(tmp_path / "out")
    got = {r.file_name: r for r in text_folder_report(spark, texts, stop, "book 10.txt", out).collect()}
    assert set(got) == set(BOOKS)
    sea, ship, rose = (got[n] for n in BOOKS)
    assert (sea.title, sea.release_year, sea.score, sea.in_degree, sea.out_degree) == ("Sea", "2000", None, 0, 1)
    assert (ship.title, ship.in_degree, ship.out_degree) == ("Ship", 1, 0) and ship.score > rose.score
    assert (rose.title, rose.n_words, rose.in_degree) == ("", 2, 0)
    counts = {r.word: r["count"] for r in sinks.read_word_counts(spark, f"{out}/word_counts").collect()}
    assert counts["WHALE"] == 2 and counts["DON"] == 1
    assert sum(counts.values()) == sum(r.n_words for r in got.values())
    assert [tuple(r) for r in spark.read.parquet(f"{out}/top_authors").orderBy("direction").collect()] == [("in", 1, "Bob", 1), ("out", 1, "Ann", 1)]
    with pytest.raises(MissingTargetError):
        text_folder_report(spark, texts, stop, "10.txt")


def test_report_reads_whole_files_once(spark, texts, sf001, monkeypatch):
    read, scan = spark.sparkContext.accumulator(0), files.scan_whole_files

    @F.udf("string", useArrow=False)
    def noted(text: str) -> str:
        read.add(1)
        return text

    monkeypatch.setattr(files, "scan_whole_files", lambda *args: scan(*args).withColumn("text", noted.asNondeterministic()("text")))
    stop = spark.read.parquet(f"{sf001}/stop_words.parquet")
    assert text_folder_report(spark, texts, stop, "book 10.txt").count() == read.value == len(BOOKS)


def test_only_requested_files_are_opened(spark, texts, sf001, tmp_path):
    """A limit on the size of files that may be read makes the long one unreadable."""
    (tmp_path / "texts" / "long.txt").write_text("whale " * 5_000)
    (tmp_path / "texts" / "[x]*{y}?.txt").write_text("whale garden")
    stop = spark.read.parquet(f"{sf001}/stop_words.parquet")
    names = ["book 10.txt", "a+b 50%.txt", "[x]*{y}?.txt", "c.txt", "c.txt", None, "missing.txt", "C.txt"]
    requested = spark.createDataFrame([(n,) for n in names], "file_name string")
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 20_000)
    try:
        found = {(r.book_a, r.book_b): r.score for r in requested_books_compared(spark, texts, requested, stop).collect()}
        with pytest.raises(Exception, match="long.txt"):
            files.scan_whole_files(spark, texts).agg({"text": "max"}).collect()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    chosen = sorted(set(names[:4]))
    assert set(found) == {(a, b) for a in chosen for b in chosen if a < b}
    assert found["a+b 50%.txt", "book 10.txt"] > found["book 10.txt", "c.txt"]
    assert requested_books_compared(spark, texts, requested.where("file_name = 'no'"), stop).count() == 0
