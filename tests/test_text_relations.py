"""Mentions, influences, clusters, languages and names, against plain versions."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from inkwell.operators.author_names import author_variants
from inkwell.operators.clusters import cluster_books, cosines
from inkwell.operators.languages import fit_languages, guess_languages
from inkwell.operators.text_influence import likely_influences
from inkwell.operators.vectors import blocks, compared, unit_vectors
from inkwell.plans import metadata, similarity
from inkwell.session import cut_lineage


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_author_variants_are_chains_of_single_edits(spark):
    rng = random.Random(2)
    names = {"".join(rng.choices("abé", k=rng.randint(1, 5))) for _ in range(60)} | {"Jo Ek", "JO  EK ", "Jo Eck", "Ek, Jo", " ", "x" * 300}
    books = [(n,) for n in names for _ in range(rng.randint(1, 3))] + [("",), (None,)]
    counts = Counter(n for (n,) in books)
    plain = {n: " ".join(n.lower().split()) for n in names}
    group = {n: n for n in names}
    for a, b in combinations(names, 2):
        if plain_distance(plain[a], plain[b]) <= 1:
            old, new = group[a], group[b]
            group = {n: new if g == old else g for n, g in group.items()}
    want = set()
    for name in names:
        own = [n for n in names if group[n] == group[name]]
        want.add((name, min(own, key=lambda n: (-counts[n], n)), len(own), counts[name]))
    assert set(map(tuple, author_variants(spark.createDataFrame(books, "author string")).collect())) == want


def test_misspelt_authors_are_recognised(spark):
    """Names made up for the test: typing errors of one person join, and persons stay apart."""
    rng = random.Random(3)
    person = {}
    for k in range(60):
        name = " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(4, 9))).title() for _ in range(2))
        place = rng.randrange(1, len(name))
        for spelling in (name, name.upper(), f" {name}  ", name[:place] + name[place + 1 :], name[:place] + "x" + name[place:]):
            person[spelling] = k
    found = author_variants(spark.createDataFrame([(n,) for n in person], "author string")).collect()
    joined = {frozenset((a.author, b.author)) for a, b in combinations(found, 2) if a.person == b.person}
    right = {frozenset((a, b)) for a, b in combinations(person, 2) if person[a] == person[b]}
    assert len(joined & right) / len(joined) >= 0.99 and len(joined & right) / len(right) >= 0.99


def made_up_weights(spark, books):
    """Weights of books, given as name and {bucket: weight}."""
    rows = [(name, b, float(w)) for name, weights in books.items() for b, w in weights.items()]
    names = spark.createDataFrame([(n,) for n in books], "file_name string")
    return unit_vectors(spark.createDataFrame(rows, "file_name string, bucket int, weight double"), names)


def test_unit_vectors_are_made_without_python(spark):
    found = made_up_weights(spark, {"a": {4: 4, 1: 3, 2: 0}, "b": {7: 0.1}, "zero": {1: 0}, "empty": {}})
    vectors = {"a": ([1, 4], [0.6, 0.8]), "b": ([7], [1.0]), "zero": ([], []), "empty": ([], [])}
    assert {r.file_name: (r.buckets, r["values"]) for r in found.collect()} == vectors
    assert "MapIn" not in found._jdf.queryExecution().toString()


def test_multiplying_blocks_holds_one_of_them_as_a_matrix(spark):
    """Every second product is traced, so tracing ends with the fourth and last one."""
    size = 10_000
    stored = blocks(made_up_weights(spark, {str(n): {n: 1, n + 1: 1} for n in range(600)}), 300)

    def most(a, b, scores):
        if tracemalloc.is_tracing():
            matrix = max(len(a), len(b)) * size * 8
            yield pd.DataFrame({"matrices": [tracemalloc.get_traced_memory()[1] / matrix]})
            tracemalloc.stop()
        else:
            tracemalloc.start()

    found = [r.matrices for r in compared(stored, stored, None, most, "matrices double", size).collect()]
    assert len(found) == 2 and max(found) < 1.5


def settled(found, books, size):
    """Check a grouping: nobody is closer to the centre of another cluster."""
    vectors = {}
    for name, weights in books.items():
        v = np.zeros(size)
        v[list(weights)] = list(weights.values())
        vectors[name] = v / (np.linalg.norm(v) or 1)
    centres = {c: sum(vectors[r.file_name] for r in found if r.cluster == c) for c in {r.cluster for r in found}}
    cosine = lambda v, c: v @ centres[c] / (np.linalg.norm(centres[c]) or 1)
    for r in found:
        own = cosine(vectors[r.file_name], r.cluster)
        assert abs(own - r.similarity) < 1e-9
        assert max(cosine(vectors[r.file_name], c) for c in centres) <= own + 1e-6


@pytest.mark.parametrize(("kinds", "k"), [(40, 10), (4, 10), (12, 3), (0, 5)])
def test_clusters_are_settled(spark, kinds, k):
    rng = random.Random(kinds)
    books = {"empty": {}, "blank": {}}
    for n in range(kinds):
        books[f"{n}.txt"] = {b: rng.randint(1, 9) for b in rng.sample(range(n % 5 * 8, n % 5 * 8 + 20), 7)}
        books[f"{n}-0.txt"] = books[f"{n}.txt"]
    found = cluster_books(cut_lineage(made_up_weights(spark, books)), k, 60).collect()
    assert {r.file_name for r in found} == set(books)
    settled(found, books, 60)
    cluster = {r.file_name: r.cluster for r in found}
    assert len(set(cluster.values())) == min(k, kinds + 1)
    assert all(cluster[f"{n}.txt"] == cluster[f"{n}-0.txt"] for n in range(kinds))


def test_cosines_use_only_the_buckets_of_a_book():
    books = pa.RecordBatch.from_pydict({"buckets": [[0, 2], [], [1]], "values": [[0.6, 0.8], [], [1.0]]})
    found = cosines(books, np.array([[0.0, 0.0, 2.0], [3.0, 4.0, 0.0], [0.0, 0.0, 0.0]]))
    assert np.allclose(found, [[0.8, 0.36, 0], [0, 0, 0], [0, 0.8, 0]])


def test_corpus_clusters_are_settled(spark, sf001):
    weights = {}
    for r in similarity.tfidf_weights(spark, sf001).collect():
        weights.setdefault(r.file_name, {})[r.bucket] = r.weight
    found = similarity.book_clusters(spark, sf001).collect()
    settled(found, weights, 10_000)
    assert {r.cluster for r in found} == set(range(10))


def test_small_blocks_find_the_same_influences(spark):
    rng = random.Random(5)
    books = {f"{n}.txt": {b: rng.randint(1, 9) for b in rng.sample(range(20), 5)} for n in range(60)} | {"none": {}}
    facts = {name: (f"author {rng.randint(0, 9)}", 1990 + rng.randint(0, 15)) for name in books}
    dated = spark.createDataFrame([(n, *f) for n, f in facts.items()], "file_name string, author string, year int")
    vectors = cut_lineage(dated.join(made_up_weights(spark, books), "file_name"))
    found = {r.file_name: tuple(r) for r in likely_influences(vectors, block=3, num_features=20).collect()}
    size = lambda w: sum(x * x for x in w.values()) ** 0.5 or 1
    for name, (author, year) in facts.items():
        ways = [
            (-round(sum(w * books[name].get(b, 0) for b, w in books[o].items()) / size(books[o]) / size(books[name]), 9), o)
            for o, (other, past) in facts.items()
            if other != author and 0 <= year - past <= 5
        ]
        if ways:
            score, source = min(ways)
            assert found.pop(name) == (name, author, source, facts[source][0], year - facts[source][1], pytest.approx(-score))
    assert not found


def test_influences_shuffle_no_copies_of_vectors(spark):
    """A year whose books all have one author gives nothing, and each vector stays in its block."""
    facts = [("1.txt", "a", 1990), ("2.txt", "a", 1991), ("3.txt", "b", 1980)]
    dated = spark.createDataFrame(facts, "file_name string, author string, year int")
    vectors = dated.join(made_up_weights(spark, {name: {1: 2} for name, _, _ in facts}), "file_name")
    found = likely_influences(vectors, num_features=20)
    assert "CartesianProduct" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 0


def test_languages_of_held_out_books(spark, tables_root):
    """Guesses are far better than the commonest language."""
    books = cut_lineage(metadata.book_languages(spark, str(tables_root / "sf0.1")).where("language <> ''"))
    held_out = F.pmod(F.xxhash64("file_name"), F.lit(4)) == 0
    tested = guess_languages(fit_languages(books.where(~held_out)), books.where(held_out)).select("file_name", "guess")
    right, total = tested.join(books, "file_name").agg(F.avg((F.col("guess") == F.col("language")).cast("int")), F.count("*")).first()
    commonest = books.where(held_out).groupBy("language").count().agg(F.max("count")).first()[0] / total
    assert total >= 50 and right >= 0.85 and right > commonest + 0.1


def test_only_books_without_a_language_are_guessed(spark, odd):
    guesses = metadata.missing_language_guesses(spark, odd).collect()
    languages = {r.file_name: r.language for r in metadata.book_languages(spark, odd).collect()}
    assert {r.file_name for r in guesses} == {n for n, language in languages.items() if not language}
    assert all(r.language in languages.values() and 0 < r.probability <= 1.000001 for r in guesses)
