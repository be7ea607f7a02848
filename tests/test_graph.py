"""Influence graph: band join, degrees without edges, PageRank and components.

Author names and years here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from inkwell.operators import graph as G
from inkwell.plans import graph

AY = "author string, year int"


def brute_edges(ay, window):
    return Counter(
        (a, b) for a, ya in ay for b, yb in ay if a != b and 0 <= yb - ya <= window
    )


def test_small_graph(spark):
    fields = spark.createDataFrame(
        [("A", 2000), ("A", 2000), ("A", 2002), ("B", 2000), ("C", 2005), ("D", 2006), ("E", 2020),
         ("", 2001), ("F", None)],
        AY,
    )
    ay = G.author_years(fields)
    assert ay.count() == 6
    edges = Counter(tuple(r) for r in G.influence_edges(ay).collect())
    assert edges == Counter({("A", "B"): 1, ("A", "C"): 2, ("A", "D"): 1, ("B", "A"): 2, ("B", "C"): 1, ("C", "D"): 1})
    deg = {r.author: (r.in_degree, r.out_degree) for r in G.author_degrees(ay).collect()}
    assert deg == {"A": (2, 4), "B": (1, 3), "C": (3, 1), "D": (2, 0)}
    top = [tuple(r) for r in G.top_degrees(G.author_degrees(ay), 5).collect()]
    assert top[:4] == [("in", 1, "C", 3), ("in", 2, "A", 2), ("in", 3, "D", 2), ("in", 4, "B", 1)]


author_years = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d", "e", "f"]), st.integers(1990, 2010)), min_size=0, max_size=25
).map(lambda rows: sorted(set(rows)))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=author_years, window=st.integers(0, 6))
def test_band_join_and_degrees_match_brute_force(spark, rows, window):
    ay = spark.createDataFrame(rows, AY)
    expected = brute_edges(rows, window)
    assert Counter(tuple(r) for r in G.influence_edges(ay, window).collect()) == expected
    ins = Counter(b for (_, b), n in expected.items() for _ in range(n))
    outs = Counter(a for (a, _), n in expected.items() for _ in range(n))
    got = {r.author: (r.in_degree, r.out_degree) for r in G.author_degrees(ay, window).collect()}
    assert got == {a: (ins.get(a, 0), outs.get(a, 0)) for a in set(ins) | set(outs)}


def test_degrees_by_window_grow(spark):
    rows = [("a", 2000), ("b", 2003), ("c", 2007), ("a", 2010), ("d", 2010)]
    ay = spark.createDataFrame(rows, AY)
    got = {(r.window, r.author): (r.in_degree, r.out_degree) for r in G.degrees_by_window(ay, list(range(11))).collect()}
    for w in range(11):
        e = brute_edges(rows, w)
        ins = Counter(b for (_, b), n in e.items() for _ in range(n))
        outs = Counter(a for (a, _), n in e.items() for _ in range(n))
        want = {(w, a): (ins.get(a, 0), outs.get(a, 0)) for a in set(ins) | set(outs)}
        assert {k: v for k, v in got.items() if k[0] == w} == want


def test_degrees_by_decade_match_brute_force(spark):
    # decade edges: 2009/2010 straddle a boundary, 1999 and 2004 cross one too
    rows = [("a", 1999), ("b", 2004), ("a", 2009), ("b", 2010), ("c", 2010), ("c", 2013), ("d", 2030)]
    ay = spark.createDataFrame(rows, AY)
    ins, outs = Counter(), Counter()
    for a, ya in rows:
        for b, yb in rows:
            if a != b and 0 <= yb - ya <= 5:
                outs[(a, ya // 10 * 10)] += 1
                ins[(b, yb // 10 * 10)] += 1
    want = {k: (ins.get(k, 0), outs.get(k, 0)) for k in set(ins) | set(outs)}
    got = {(r.author, r.decade): (r.in_degree, r.out_degree) for r in G.degrees_by_decade(ay).collect()}
    assert got == want
    totals = {r.author: (r.in_degree, r.out_degree) for r in G.author_degrees(ay).collect()}
    for author, (i, o) in totals.items():
        assert sum(v[0] for k, v in got.items() if k[0] == author) == i
        assert sum(v[1] for k, v in got.items() if k[0] == author) == o


def brute_pagerank(rows):
    names = sorted({a for a, _ in rows})
    if not names:
        return {}
    idx = {a: i for i, a in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for (a, b), c in brute_edges(rows, 5).items():
        m[idx[b], idx[a]] += c
    out = m.sum(axis=0)
    m = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    x = np.full(n, 1 / n)
    for _ in range(300):
        x = 0.15 / n + 0.85 * (m @ x + x[out == 0].sum() / n)
    return dict(zip(names, x))


def brute_components(rows):
    group = {a: {a} for a, _ in rows}
    for a, b in brute_edges(rows, 5):
        if group[a] is not group[b]:
            group[a] |= group[b]
            for c in group[b]:
                group[c] = group[a]
    return {a: (min(g), len(g)) for a, g in group.items()}


def check_graph_measures(spark, rows):
    ay = spark.createDataFrame(rows, AY)
    ranks, want = {r.author: r.pagerank for r in G.pagerank(ay).collect()}, brute_pagerank(rows)
    assert ranks.keys() == want.keys()
    assert all(abs(ranks[a] - want[a]) < 1e-9 for a in want)
    got = {r.author: (r.component, r.component_size) for r in G.connected_components(ay).collect()}
    assert got == brute_components(rows)
    pairs = set(brute_edges(rows, 5))
    ins, outs = Counter(b for _, b in pairs), Counter(a for a, _ in pairs)
    got = {r.author: (r.n_influencers, r.n_influenced) for r in G.distinct_neighbour_counts(ay).collect()}
    assert got == {a: (ins[a], outs[a]) for a in set(ins) | set(outs)}


scattered = st.lists(st.tuples(st.sampled_from("abcdefgh"), st.integers(0, 60)), max_size=20).map(lambda r: sorted(set(r)))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=scattered)
def test_measures_match_brute_force(spark, rows):
    check_graph_measures(spark, rows)


def test_measures_of_dangling_and_equal_authors(spark):
    check_graph_measures(spark, [("a", 2000), ("b", 2001), ("c", 2003), ("d", 2009), ("e", 2030), ("a", 2008), ("f", 2003)])


def test_component_of_a_long_chain(spark):
    # Author n has a year near the next author's, 100 years on: one chain of 90 links.
    rows = [(f"w{n:02}", year) for n in range(90) for year in (n * 100, n * 100 + 97)]
    got = {tuple(r)[1:] for r in G.connected_components(spark.createDataFrame(rows, AY)).collect()}
    assert got == {("w00", 90)}


def test_crowded_years_are_sliced(spark):
    rows = [(f"w{n}", 2000 + n % 3) for n in range(40)]
    edges = G.influence_edges(spark.createDataFrame(rows, AY), slice_rows=7)
    assert Counter(tuple(r) for r in edges.collect()) == brute_edges(rows, 5)


def test_mutual_and_neighbours(spark):
    rows = [("a", 2000), ("b", 2000), ("c", 2004), ("a", 2001)]
    ay = spark.createDataFrame(rows, AY)
    pairs = G.distinct_influence_edges(G.influence_edges(ay))
    mutual = {tuple(r) for r in G.mutual_influence_pairs(pairs).collect()}
    assert mutual == {("a", "b", 1, 2)}
    nb = {r.author: (r.n_influencers, r.n_influenced) for r in G.distinct_neighbour_counts(ay).collect()}
    assert nb == {"a": (1, 2), "b": (1, 2), "c": (2, 0)}


def test_influence_paths_are_the_shortest(spark):
    rng = random.Random(4)
    years = {f"a{k}": rng.sample(range(1900, 2000), rng.randint(1, 2)) for k in range(40)}
    years |= {"start": [1920, 1960], "late": [1890], "twin": [1920]}
    edge = lambda a, b: a != b and any(0 <= y - x <= 5 for x in years[a] for y in years[b])
    steps, front = {"start": 0}, ["start"]
    while front:
        front = [b for b in years if b not in steps and any(edge(a, b) for a in front)]
        steps |= dict.fromkeys(front, 1 + max(steps.values()))
    ay = spark.createDataFrame([(a, y) for a, ys in years.items() for y in ys], "author string, year int")
    found = G.influence_paths(ay, "start").collect()
    assert {r.author: r.n_steps for r in found} == {a: n for a, n in steps.items() if n}
    for r in found:
        assert r.chain[0] == "start" and r.chain[-1] == r.author and len(r.chain) == r.n_steps + 1
        assert all(edge(a, b) for a, b in zip(r.chain, r.chain[1:]))
    assert G.influence_paths(ay, "nobody").count() == 0


def test_corpus_influence_paths(spark, sf001):
    top = graph.influence_degree_job(spark, sf001).where("direction = 'out' and rank = 1").first()
    edges = set(map(tuple, graph.influence_edges(spark, sf001).collect()))
    found = graph.influence_paths(spark, sf001).collect()
    assert found and all(r.chain[0] == top.author for r in found)
    assert all(pair in edges for r in found for pair in zip(r.chain, r.chain[1:]))
