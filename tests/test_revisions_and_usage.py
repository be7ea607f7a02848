"""Changed lines of revisions, phrase places, word use and growth, against plain versions."""

from __future__ import annotations

import math
import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from inkwell.operators import usage
from inkwell.operators.growth import growth
from inkwell.operators.revisions import changed_stretches, text_changes
from inkwell.operators.usage import collocations, word_pairs, word_trends
from inkwell.operators.words import word_index
from inkwell.plans import metadata

BOOKS = "file:/corpus/books/"


def apply(old: str, changes) -> str:
    lines = old.split("\n")
    for first, removed, inserted in reversed(changes):
        assert lines[first - 1 : first - 1 + len(removed)] == removed
        lines[first - 1 : first - 1 + len(removed)] = inserted
    return "\n".join(lines)


def fewest_changes(old: list[str], new: list[str]) -> int:
    last = list(range(len(new) + 1))
    for i, a in enumerate(old, 1):
        row = [i]
        for j, b in enumerate(new, 1):
            row.append(last[j - 1] if a == b else 1 + min(last[j], row[j - 1]))
        last = row
    return last[-1]


def test_changes_rebuild_the_newer_text_with_the_fewest_lines():
    rng = random.Random(4)
    for _ in range(1500):
        old, new = ("\n".join(rng.choices(["", "a", "b", "c\r", "d"], k=rng.randint(1, 14))) for _ in range(2))
        changes = changed_stretches(old, new)
        assert apply(old, changes) == new
        assert sum(len(r) + len(i) for _, r, i in changes) == fewest_changes(old.split("\n"), new.split("\n"))
        assert all(a[0] + len(a[1]) < b[0] for a, b in zip(changes, changes[1:]))


def test_long_texts_are_compared_whole():
    rng = random.Random(5)
    old = [str(rng.randrange(3000)) for _ in range(20_000)]
    new = [line for line in old if rng.random() > 0.1]
    changes = changed_stretches("\n".join(old), "\n".join(new))
    assert apply("\n".join(old), changes) == "\n".join(new)
    assert sum(len(r) + len(i) for _, r, i in changes) == len(old) - len(new)


def test_versions_follow_one_another_by_time(spark):
    day = lambda n: datetime(2020, 1, n)
    rows = [
        (BOOKS + "a.txt", day(3), "x\ny\nz", day(9)),
        (BOOKS + "a.txt", None, "x", day(8)),
        (BOOKS + "a.txt", day(2), "never current", day(2)),
        (BOOKS + "a.txt", day(2), "x\ny", day(3)),
        (BOOKS + "a.txt", day(2), "x\ny", day(3)),
        (BOOKS + "a.txt", day(4), "x\ny\nz", day(4)),
        (BOOKS + "a.txt", day(5), "", day(5)),
        (BOOKS + "a.txt", day(6), "y\nz", day(6)),
        (BOOKS + "b.txt", day(1), "one version", day(1)),
        (BOOKS + "_c.txt", day(1), "hidden", day(1)),
        (BOOKS + "_c.txt", day(2), "hidden, too", day(2)),
    ]
    files = spark.createDataFrame(rows, "path string, modified_at timestamp, content string, landed_at timestamp")
    found = {r.changed_at: (r.path, r.n_removed, r.n_inserted, [tuple(c) for c in r.changes]) for r in text_changes(files).collect()}
    assert found == {
        day(2): (BOOKS + "a.txt", 0, 1, [(2, [], ["y"])]),
        day(3): (BOOKS + "a.txt", 0, 1, [(3, [], ["z"])]),
        day(6): (BOOKS + "a.txt", 1, 0, [(1, ["x"], [])]),
    }
    assert text_changes(files.limit(0)).count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_each_revision_can_be_rebuilt(spark, tables_root, folder_name):
    folder = str(tables_root / folder_name)
    texts = {}
    for r in spark.read.parquet(f"{folder}/ebook_files.parquet").where("content <> ''").orderBy("landed_at").collect():
        texts.setdefault(r.path, {})[r.modified_at or datetime.min] = r.content
    found = {(r.path, r.changed_at): r for r in metadata.revision_text_changes(spark, folder).collect()}
    want = 0
    for path, versions in texts.items():
        times = sorted(versions)
        for before, after in zip(times, times[1:]):
            folder_of, _, name = path.rpartition("/")
            if folder_of.endswith("/corpus/books") and re.fullmatch(r"[^_.].*\.txt|\.txt", name) and name[0] not in "_.":
                if versions[before] != versions[after]:
                    want += 1
                    assert apply(versions[before], [tuple(c) for c in found[path, after].changes]) == versions[after]
    assert len(found) == want > 0


def test_words_are_indexed_book_by_book(spark):
    """Made-up books, some without a name or text, and two of the same name."""
    texts = [("b", "The sea, the SEA!"), ("a", "sea"), ("b", "the\x0b sea's"), (None, "Sea"), (None, "a sea"), ("c", None), ("d", "1 é"), ("e", "")]
    index = word_index(spark.createDataFrame(texts, "file_name string, body string"))
    assert [tuple(r) for r in index.collect()] == [
        ("A", None, [1]), ("S", "b", [3]), ("SEA", None, [1, 2]), ("SEA", "a", [1]), ("SEA", "b", [2, 2, 4]), ("THE", "b", [1, 3]), ("THE\x0b", "b", [1]),
    ]
    plan = index.orderBy("word", "file_name")._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and plan.count("Exchange") == 1


def test_collocations_and_trends_of_small_corpora(spark):
    books = spark.createDataFrame(
        [("en", 2000, "red fox red fox the red the fox the"), ("en", 2002, "red"), ("", 2001, "fox"), ("en", 2001, ""), ("de", 1, None)],
        "language string, year int, body string",
    )
    stop = spark.createDataFrame([("the",)], "word string")
    best = [tuple(r)[:5] for r in collocations(word_pairs(books), stop).collect()]
    assert best == [("en", 1, "RED", "FOX", 2), ("en", 2, "FOX", "RED", 1)]
    trends = {(r.language, r.word): tuple(r)[2:] for r in word_trends(books).collect()}
    assert trends["", "FOX"] == (1, 2001, 2001, None)
    assert trends["en", "RED"] == (4, 2000, 2002, round((1e6 - 3e6 / 9) / 2, 6))
    total = word_trends(books).where("language = 'en'").agg(F.sum("trend")).first()[0]
    assert total == pytest.approx(0, abs=1e-5)


def test_rare_pairs_are_ruled_out_by_their_count(spark):
    pairs = spark.createDataFrame(
        [("en", "A", "B", 40), ("en", "C", "D", 1), ("de", "E", "F", 1), (None, "G", "H", 1)],
        "language string, first_word string, second_word string, n_pairs bigint",
    )
    # One pair among 1,000 scores 15.814 at most, when its words stand nowhere else.
    for score, kept in ((15.814, "ACEG"), (15.9, "AEG")):
        least = spark.createDataFrame([("en", 1000, score)], "language string, n bigint, least double")
        assert sorted(r.first_word for r in usage.within_reach(pairs, least).collect()) == list(kept)


@pytest.mark.parametrize("frequent, most_languages", [(1e-5, 1000), (0.01, 1000), (0.05, 1), (2, 1000)])
def test_ruling_out_rare_pairs_loses_none(spark, monkeypatch, frequent, most_languages):
    monkeypatch.setattr(usage, "FREQUENT", frequent)
    monkeypatch.setattr(usage, "MOST_LANGUAGES", most_languages)
    rng = random.Random(7)
    counts = {}
    for language, size in (("en", 900), ("", 300), ("la", 4)):
        for _ in range(size):
            first = min(int(rng.expovariate(0.1)), 60)
            second = first + 1 if rng.random() < 0.3 else min(int(rng.expovariate(0.1)), 60)
            key = language, f"W{first}", f"W{second}"
            counts[key] = counts.get(key, 0) + 1
    rows = [(*key, n) for key, n in counts.items()] + [(None, "W1", "W2", 5)]
    pairs = spark.createDataFrame(rows, "language string, first_word string, second_word string, n_pairs bigint")
    stop = spark.createDataFrame([("w3",), ("w3",), (None,)], "word string")
    plain = {}
    for (language, first, second), o in counts.items():
        same = [(a, b, n) for (other, a, b), n in counts.items() if other == language]
        n, r, c = sum(x[2] for x in same), sum(x[2] for x in same if x[0] == first), sum(x[2] for x in same if x[1] == second)
        if o > r * c / n and "W3" not in (first, second):
            cells = [(o, r, c), (r - o, r, n - c), (c - o, n - r, c), (n - r - c + o, n - r, n - c)]
            score = 2 * sum(x * math.log(x * n / (row * column)) for x, row, column in cells if x)
            plain.setdefault(language, []).append((-round(score, 3), first, second, o))
    want = {(language, rank, *row[1:], -row[0]) for language, found in plain.items() for rank, row in enumerate(sorted(found)[:5], 1)}
    assert {tuple(r) for r in collocations(pairs, stop, 5).collect()} == want


def test_growth_follows_what_has_landed(spark):
    """Made-up books: revisions, a late older version, an emptied book and a month without landings."""
    book = lambda author, year, text: f"Author: {author}\nRelease Date: May, {year}\n{text}"
    at = lambda month, day=1: datetime(2020, month, day, 12)
    rows = [
        (BOOKS + "a.txt", at(1), book("A", 2000, "x y"), at(1)),
        (BOOKS + "b.txt", at(1), book("B", 2003, "x"), at(1)),
        (BOOKS + "b.txt", at(1), book("B", 2003, "x"), at(1)),
        (BOOKS + "a.txt", None, book("Z", 1999, "late and older"), at(2)),
        (BOOKS + "c.txt", at(2), book("A", 2003, "z"), at(2)),
        (BOOKS + "a.txt", at(4), book("A", 2009, "y"), at(4)),
        (BOOKS + "b.txt", at(4, 2), "", at(4, 2)),
        ("file:/other/d.txt", at(5), "no book", at(5)),
    ]
    files = spark.createDataFrame(rows, "path string, modified_at timestamp, content string, landed_at timestamp")
    found = [(r.month.month, *tuple(r)[1:]) for r in growth(files).collect()]
    # AUTHOR A (or B) RELEASE DATE MAY are five words of each book.
    assert sorted(found) == [
        (1, 2, 13, 8, 2, 1), (2, 3, 19, 9, 2, 3), (3, 3, 19, 9, 2, 3), (4, 2, 12, 7, 1, 0), (5, 2, 12, 7, 1, 0),
    ]
    assert growth(files.limit(0)).count() == 0
