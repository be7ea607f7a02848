"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from inkwell.operators import words as W
from inkwell.operators.metadata import book_fields
from inkwell.plans import graph, metadata


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, tables_root):
    return str(tables_root / request.param)


def test_top_words_bound_when_words_outnumber_the_sketch(spark):
    # Made-up skewed word column: word i appears about 4000 / (i + 1) times.
    exact = {f"W{i}": 4000 // (i + 1) for i in range(3000)}
    rows = [(w,) for w, n in exact.items() for _ in range(n)]
    words = spark.createDataFrame(rows, "word string").repartition(4)
    got = {r.word: r.count_est for r in W.approx_top_words(words, support=0.02, tracked=400).collect()}
    total, bound = len(rows), 3.5 / 400 * len(rows)
    assert {w for w, n in exact.items() if n >= 0.02 * total} <= set(got)
    assert all(exact[w] <= n <= exact[w] + bound for w, n in got.items())


def test_repeated_lines_count_once_with_a_full_bitmap(spark):
    rows = [("a", n % 90, f"w {n % 90}") for n in range(100)] + [("b", n, "x y") for n in range(50)]
    lines = spark.createDataFrame(rows, "path string, byte_offset bigint, line string")
    for slots in (64, 1 << 16):
        assert sorted(map(tuple, W.distinct_lines(lines, slots).collect())) == sorted(set(rows))


def test_approx_book_length_quantiles(spark, folder):
    sizes = sorted(r.size_bytes for r in book_fields(spark.read.parquet(f"{folder}/ebook_files.parquet"), ["size_bytes"]).collect())
    n = len(sizes)
    for r in metadata.approx_book_length_quantiles(spark, folder).collect():
        target = math.ceil(r.probability * n)
        ranks = [i + 1 for i, s in enumerate(sizes) if s == r.size_bytes_est]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_approx_distinct_authors_per_year(spark, folder):
    ay = graph.author_years(spark, folder)
    exact = {r.year: r.n for r in ay.groupBy("year").agg(F.count_distinct("author").alias("n")).collect()}
    got = {r.year: r.n_authors_est for r in graph.approx_distinct_authors_per_year(spark, folder).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= (0.05 * n if n >= 100 else 2)
