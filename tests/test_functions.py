"""Column functions on small inputs made up for the tests (header lines, markers, words)."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from inkwell.functions import headers as H
from inkwell.functions import text as X
from inkwell.operators import features as T
from inkwell.operators import words as W


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("v")).first().v


@pytest.mark.parametrize(
    "line, expected",
    [
        ("The cat, the CAT!", {"THE": 2, "CAT": 2}),
        ("don't stop-me 42nd", {"DON": 1, "T": 1, "STOP": 1, "ME": 1, "ND": 1}),
        ("café straße", {"CAF": 1, "STRA": 1, "E": 1}),
        ("a\x0bb", {"A\x0bB": 1}),
        ("1234 ...", {}),
        ("", {}),
    ],
)
def test_word_count_tokens(spark, line, expected):
    df = spark.createDataFrame([(line,)], "line string")
    got = {r.word: r["count"] for r in W.word_count(df, "line").collect()}
    assert got == expected


@pytest.mark.parametrize(
    "text, fn, expected",
    [
        ("Title: Sea Tales\r\n  and More", H.extract_title, "Sea Tales"),
        ("Title:\n\nAuthor: Ann Lee", H.extract_title, "Author: Ann Lee"),
        ("Short Title: Sea", H.extract_title, ""),
        ("Language: Old English", H.extract_language, "Old"),
        ("Original Language: Français\nLanguage: English", H.extract_language, "Fran"),
        ("Character set encoding: ISO-8859-1", H.extract_encoding, "ISO-8859-1"),
        ("Character set encoding: ISO Latin-1", H.extract_encoding, "ISO"),
        ("Author: Ann Lee \r\nAuthor: Bo", H.extract_author, "Ann Lee "),
        ("x/y/200.txt", H.file_basename, "200.txt"),
    ],
)
def test_header_fields(spark, text, fn, expected):
    assert one(spark, text, fn) == expected


@pytest.mark.parametrize(
    "text, strict, lenient",
    [
        ("Release Date: January, 1995", "1995", 1995),
        ("Release Date: January 1995", "1995", 1995),
        ("Release Date: March 7, 2001", "", 2001),
        ("Release Date: 1999", "", 1999),
        ("Release Date: unknown [EBook #1234]", "", 1234),
        ("Release Date:\nMay 2003", "2003", None),
        ("Release Date: May 20031", "2003", None),
        ("Release date: May 2003", "", None),
    ],
)
def test_two_year_rules(spark, text, strict, lenient):
    assert one(spark, text, H.extract_release_year) == strict
    assert one(spark, text, H.extract_year) == lenient


S_ = "*** START OF THE PROJECT GUTENBERG EBOOK X ***"
E_ = "*** END OF THE PROJECT GUTENBERG EBOOK X ***"


@pytest.mark.parametrize(
    "text, expected",
    [
        (f"head{S_}\nbody\n{E_}foot", "\nbody\n"),
        (f"{S_}one{E_}{S_}two{E_}", "one"),
        (f"head{S_}body", f"head{S_}body"),
        (f"head{S_}{E_}foot", f"head{S_}{E_}foot"),
        (f"head{S_.replace('THE', 'THIS')}x{E_.replace('THE', 'THIS')}", f"head{S_.replace('THE', 'THIS')}x{E_.replace('THE', 'THIS')}"),
        ("no markers", "no markers"),
    ],
)
def test_strip_boilerplate(spark, text, expected):
    assert one(spark, text, X.strip_boilerplate) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        (" x  y  ", ["", "x", "", "y"]),
        ("x\r\ny", ["x", "", "y"]),
        ("x\x0by", ["x", "y"]),
        ("", [""]),
        ("   ", []),
    ],
)
def test_terms_follow_tokenizer(spark, text, expected):
    assert one(spark, text, X.terms) == expected


def test_terms_equal_mllib_tokenizer_on_cleaned_text(spark):
    texts = [" a b  c ", "Hello,  World!\n\nAgain\t", "...", "x", "tail   ", "\tlead", "über straße"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    cleaned = df.select(F.regexp_replace(F.lower("t"), r"[^a-z\s]", " ").alias("c"), X.terms("t").alias("ours"))
    ref = Tokenizer(inputCol="c", outputCol="ref").transform(cleaned)
    for r in ref.collect():
        assert r.ours == r.ref


def test_stop_words_keep_order_and_repeats(spark, sf001):
    stop = spark.read.parquet(f"{sf001}/stop_words.parquet")
    words = T.stop_word_list(stop)
    assert words == sorted(StopWordsRemover.loadDefaultStopWords("english"))
    books = spark.createDataFrame([("a.txt", "The whale, the whale isn't.")], "file_name string, text string")
    assert T.book_tokens(books, stop).first().tokens == ["whale", "", "whale", "isn"]


def test_stop_word_join_path_matches_inline(spark, sf001):
    stop = spark.read.parquet(f"{sf001}/stop_words.parquet")
    books = spark.createDataFrame(
        [("a.txt", "The whale, the whale isn't."), ("b.txt", "the and of"), ("c.txt", "...")],
        "file_name string, text string",
    )
    raw = books.select("file_name", X.terms(X.strip_boilerplate("text")).alias("tokens"))
    joined = {r.file_name: r.tokens for r in T._remove_by_join(raw, "file_name", "tokens", stop).collect()}
    inline = {r.file_name: r.tokens for r in T.book_tokens(books, stop).collect()}
    assert joined == inline


def test_hash_buckets(spark):
    expected = {"": 3372, "a": 6467, "ab": 6919, "abc": 7976, "abcd": 7100, "whale": 6945, "ship": 6622,
                "sea": 9617, "rose": 7586, "garden": 5936}
    tokens = spark.createDataFrame([("x", list(expected) + ["whale", "denen"])], "file_name string, tokens array<string>")
    got = {r.bucket: r.tf for r in T.hashed_term_counts(tokens).collect()}
    assert got[6945] == 3  # whale twice, and denen collides with it
    for term, bucket in expected.items():
        assert bucket in got
