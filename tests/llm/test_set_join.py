"""The join of similar sets against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from inkwell.llm import set_join

from .conftest import prose
from .test_corpus_operators import edited, plain_components, plain_sets


def plain_groups(rows, words, percent):
    sets = plain_sets(rows, words)
    ids = sorted(sets)
    alike = lambda a, b: 100 * len(a & b) >= percent * len(a | b)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b] and alike(sets[a], sets[b])]
    return {k: (len(sets[k]), low) for k, low in plain_components(ids, links).items()}


@pytest.mark.parametrize(("words", "percent", "common"), [(3, 90, 16), (3, 90, 2), (2, 50, 5), (5, 80, 1)])
def test_no_link_is_lost(spark, monkeypatch, words, percent, common):
    """Small limits turn most texts into crowded ones."""
    monkeypatch.setattr(set_join, "COMMON", common)
    rng = random.Random(percent + common)
    rows = [(k, prose(k % 40, 60)) for k in range(60)]
    rows += [(100 + k, edited(prose(900, 150), rng, k % 9)) for k in range(90)]
    # Texts that share a passage without being alike.
    rows += [(200 + k, f"{prose(k + 50, 30 + 3 * k)} {prose(950, 60)}") for k in range(40)]
    chain = prose(901, 200)
    for k in range(15):
        chain = edited(chain, rng, 2)
        rows.append((300 - k, chain))
    rows += [(400 + k, " ".join("abcdefghijklmnopqrst"[: k + 1])) for k in range(20)]
    rows += [(500, ""), (501, None), (502, " "), (503, "one"), (504, "One"), (505, "one two")]
    rng.shuffle(rows)
    found = set_join.jaccard_join(spark.createDataFrame(rows, "doc_id int, text string"), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(rows, words, percent)


def test_odd_documents(odd_documents, no_documents):
    assert set_join.jaccard_join(no_documents).count() == 0
    found = {r.doc_id: r.component_id for r in set_join.jaccard_join(odd_documents).collect()}
    assert found == {k: min(k, 8) if k > 7 else k for k in range(10)}
