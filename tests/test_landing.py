"""Version choice and corpus file rules on made-up landing rows."""

from __future__ import annotations

import datetime as dt

from inkwell.sources import landing

ROOT = "hdfs://nn/corpus/books/"
SCHEMA = "path string, modified_at timestamp, size_bytes bigint, content string, landed_at timestamp"


def t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def files(spark):
    # File versions made up for the test.
    rows = [
        (ROOT + "1.txt", t(1), 5, "old", t(2)),
        (ROOT + "1.txt", t(3), 5, "new", t(9)),          # newer version lands late
        (ROOT + "1.txt", t(2), 5, "older", t(20)),       # older version lands last
        (ROOT + "2.txt", None, 4, "none", t(5)),
        (ROOT + "2.txt", t(1), 4, "dated", t(1)),        # a time beats no time
        (ROOT + "3.txt", t(1), 0, "", t(1)),             # empty
        (ROOT + "_4.txt._COPYING_", t(1), 3, "tmp", t(1)),
        (ROOT + ".5.txt", t(1), 3, "hid", t(1)),
        (ROOT + "6.TXT", t(1), 3, "up", t(1)),
        (ROOT + "old/7.txt", t(1), 3, "sub", t(1)),
        (ROOT + "8.txt", t(1), 3, "a", t(1)),
        (ROOT + "8.txt", t(1), 3, "b", t(2)),            # same time: later landing wins
        (ROOT + "9.txt", t(1), 3, "x", t(1)),
        (ROOT + "9.txt", t(2), 0, "", t(2)),             # newest version emptied
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_current_books(spark):
    got = {r.file_name: r.text for r in landing.current_books(files(spark)).collect()}
    assert got == {"1.txt": "new", "2.txt": "dated", "8.txt": "b"}


def test_skipped_files_report(spark):
    got = {r.path.removeprefix(ROOT): r.reason for r in landing.skipped_files_report(files(spark)).collect()}
    assert got == {
        "3.txt": "empty",
        "_4.txt._COPYING_": "hidden",
        ".5.txt": "hidden",
        "6.TXT": "not_txt",
        "old/7.txt": "sub_folder",
        "9.txt": "empty",
    }


def test_every_path_is_a_book_or_skipped(spark):
    df = files(spark)
    books = {r.path for r in landing.current_books(df).collect()}
    skipped = {r.path for r in landing.skipped_files_report(df).collect()}
    assert books.isdisjoint(skipped)
    assert books | skipped == {r.path for r in df.select("path").distinct().collect()}


def test_file_catalog_lists_by_suffix_only(spark):
    got = {r.file_name for r in landing.file_catalog(files(spark)).collect()}
    assert got == {"1.txt", "2.txt", "3.txt", ".5.txt", "8.txt", "9.txt"}


def test_file_version_history(spark):
    rows = [
        (ROOT + "a.txt", t(1), 3, "x", t(1)),
        (ROOT + "a.txt", t(1), 3, "x", t(1)),            # exact repeat
        (ROOT + "a.txt", t(1), 3, "x", t(4)),            # redelivered late
        (ROOT + "a.txt", t(5), 4, "y", t(5)),
        (ROOT + "a.txt", None, 4, "z", t(6)),
    ]
    got = landing.file_version_history(spark.createDataFrame(rows, SCHEMA)).first()
    assert (got.n_rows, got.n_versions, got.n_repeated, got.n_late) == (5, 3, 1, 1)
    assert got.first_landed_at == t(1) and got.last_landed_at == t(6)
