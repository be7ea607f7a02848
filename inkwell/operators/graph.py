"""The author influence multigraph and its measures.

Vertices are raw author strings. Every pair of distinct (author, year) rows
(a, b) with a different author and 0 <= b.year - a.year <= window gives one
edge a -> b, so an author pair appears once per qualifying pair of their
years. Degrees count those edge rows.

The edge list is produced with a bucketed equi-join instead of a theta join:
with width = window + 1, a partner's year bucket is the influencer's bucket
or the next one, so the left side is listed under both buckets and each pair
meets exactly once. Year buckets are few, so a crowded bucket is further cut
into slices by a hash of the influenced author-year, and the influencer side
is listed once per slice: the bucket then spreads over many tasks instead of
one.

Only queries that return author pairs build edges. Whether two authors are
linked depends on their years alone, so degrees, PageRank and components work
on tables with at most one row per four-digit year, or per pair of years.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.session import cut_lineage

INFLUENCE_WINDOW = 5

# Influenced author-years per slice of a year bucket in the edge join.
SLICE_ROWS = 2000


def author_years(fields: DataFrame) -> DataFrame:
    """Distinct (author, year) of books with an author and a lenient year."""
    return (
        fields.where((F.col("author") != "") & F.col("year").isNotNull())
        .select("author", "year")
        .distinct()
    )


def influence_edges(ay: DataFrame, window: int = INFLUENCE_WINDOW, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Every edge row: influencer, influenced (duplicates kept, no self-loops)."""
    width = window + 1
    bucket = F.floor(F.col("year") / width)
    # One row per year bucket, so at most 10,000.
    slices = F.broadcast(
        ay.groupBy(bucket.alias("_g")).agg(F.ceil(F.count(F.lit(1)) / slice_rows).cast("int").alias("_slices"))
    )
    left = (
        ay.select(
            F.col("author").alias("influencer"),
            F.col("year").alias("_ya"),
            F.explode(F.array(bucket, bucket + 1)).alias("_g"),
        )
        .join(slices, "_g")
        .select("influencer", "_ya", "_g", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_s"))
    )
    right = (
        ay.select(F.col("author").alias("influenced"), F.col("year").alias("_yb"), bucket.alias("_g"))
        .join(slices, "_g")
        .select("influenced", "_yb", "_g", F.pmod(F.xxhash64("influenced", "_yb"), F.col("_slices")).cast("int").alias("_s"))
    )
    gap = F.col("_yb") - F.col("_ya")
    return (
        left.join(right, ["_g", "_s"])
        .where((F.col("influencer") != F.col("influenced")) & (gap >= 0) & (gap <= window))
        .select("influencer", "influenced")
    )


def _partners_by_offset(ay: DataFrame, reach: int) -> DataFrame:
    """author, year, _d, _p: how many other author-years lie at year + _d, |_d| <= reach.

    The partners of (a, y) at offset d are the histogram count at y + d minus
    a itself when a also has that year. The histogram has one row per
    distinct four-digit year, at most 10,000, so it is broadcast.
    """
    hist = ay.groupBy("year").agg(F.count(F.lit(1)).alias("_n")).select(F.col("year").alias("_y2"), "_n")
    shifted = ay.select(
        "author", "year", F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("_d")
    ).withColumn("_y2", F.col("year") + F.col("_d"))
    with_hist = shifted.join(F.broadcast(hist), "_y2")
    own = ay.select(F.col("author").alias("_a2"), F.col("year").alias("_y2"), F.lit(1).alias("_own"))
    return with_hist.join(own, (with_hist["author"] == own["_a2"]) & (with_hist["_y2"] == own["_y2"]), "left").select(
        "author", "year", "_d", (F.col("_n") - F.coalesce("_own", F.lit(0))).alias("_p")
    )


def degrees_by_window(ay: DataFrame, windows: list[int]) -> DataFrame:
    """In- and out-degree of every author for each window: window, author, in_degree, out_degree.

    The out-degree for window w sums the partners at offsets 0..w, the
    in-degree those at offsets -w..0. Authors without edges in a window are
    left out.
    """
    partners = (
        _partners_by_offset(ay, max(windows)).groupBy("author", "_d").agg(F.sum("_p").alias("_p"))
    )
    wins = F.array(*[F.lit(w) for w in sorted(set(windows))])
    spread = partners.select(
        "author",
        "_d",
        "_p",
        F.explode(F.filter(wins, lambda w: w >= F.abs(F.col("_d")))).alias("window"),
    )
    result = spread.groupBy("window", "author").agg(
        F.sum(F.when(F.col("_d") <= 0, F.col("_p")).otherwise(0)).cast("bigint").alias("in_degree"),
        F.sum(F.when(F.col("_d") >= 0, F.col("_p")).otherwise(0)).cast("bigint").alias("out_degree"),
    )
    return result.where((F.col("in_degree") > 0) | (F.col("out_degree") > 0)).select(
        F.col("window").cast("int"), "author", "in_degree", "out_degree"
    )


def degrees_by_decade(ay: DataFrame, window: int = INFLUENCE_WINDOW) -> DataFrame:
    """Influence degrees split by the decade of the author's own release year.

    Returns author, decade, in_degree, out_degree: out_degree counts the
    edge rows leaving the author's years in that decade, in_degree those
    arriving at them. Summed over decades they give the author's degrees.
    Rows without edges are left out.
    """
    decade = (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")
    result = _partners_by_offset(ay, window).groupBy("author", decade).agg(
        F.sum(F.when(F.col("_d") <= 0, F.col("_p")).otherwise(0)).cast("bigint").alias("in_degree"),
        F.sum(F.when(F.col("_d") >= 0, F.col("_p")).otherwise(0)).cast("bigint").alias("out_degree"),
    )
    return result.where((F.col("in_degree") > 0) | (F.col("out_degree") > 0)).select(
        "author", "decade", "in_degree", "out_degree"
    )


def author_degrees(ay: DataFrame, window: int = INFLUENCE_WINDOW) -> DataFrame:
    """author, in_degree, out_degree for one window; authors without edges absent."""
    return degrees_by_window(ay, [window]).drop("window")


def in_degree(degrees: DataFrame) -> DataFrame:
    """influenced, in_degree for authors with incoming edges."""
    return degrees.where(F.col("in_degree") > 0).select(F.col("author").alias("influenced"), "in_degree")


def out_degree(degrees: DataFrame) -> DataFrame:
    """influencer, out_degree for authors with outgoing edges."""
    return degrees.where(F.col("out_degree") > 0).select(F.col("author").alias("influencer"), "out_degree")


def top_degrees(degrees: DataFrame, k: int = 5) -> DataFrame:
    """The k highest in- and out-degrees, ties by author: direction, rank, author, degree."""
    parts = []
    for direction, col in (("in", "in_degree"), ("out", "out_degree")):
        top = degrees.where(F.col(col) > 0).orderBy(F.desc(col), F.asc("author")).limit(k)
        rank = F.row_number().over(Window.orderBy(F.desc(col), F.asc("author")))
        parts.append(
            top.select(
                F.lit(direction).alias("direction"),
                rank.cast("int").alias("rank"),
                "author",
                F.col(col).cast("bigint").alias("degree"),
            )
        )
    return parts[0].unionByName(parts[1])


def distinct_influence_edges(edges: DataFrame) -> DataFrame:
    """One row per ordered author pair with its number of parallel edges."""
    return edges.groupBy("influencer", "influenced").agg(F.count(F.lit(1)).alias("n_edges"))


def _year_sets(ay: DataFrame) -> DataFrame:
    """author and years, the sorted array of the author's years (at most 10,000)."""
    return ay.groupBy("author").agg(F.sort_array(F.collect_set("year")).alias("years"))


def distinct_neighbour_counts(ay: DataFrame, window: int = INFLUENCE_WINDOW) -> DataFrame:
    """Per author: distinct influencers and distinct influenced authors.

    Authors with equal years have the same neighbours and influence each
    other. So the join runs over distinct sets of years, each with its number
    of authors. Authors without neighbours are left out.
    """
    authors = cut_lineage(_year_sets(ay))
    sets = cut_lineage(authors.groupBy("years").agg(F.count(F.lit(1)).alias("_n")))
    years = sets.select(F.col("years").alias("author"), F.explode("years").alias("year"))
    pairs = cut_lineage(influence_edges(years, window).distinct())

    def reached(side: str, other: str, name: str) -> DataFrame:
        found = pairs.join(sets.withColumnRenamed("years", other), other)
        return found.groupBy(F.col(side).alias("years")).agg(F.sum("_n").alias(name))

    counts = (
        sets.join(reached("influenced", "influencer", "_in"), "years", "left")
        .join(reached("influencer", "influenced", "_out"), "years", "left")
        .select(
            "years",
            (F.coalesce("_in", F.lit(0)) + F.col("_n") - 1).alias("n_influencers"),
            (F.coalesce("_out", F.lit(0)) + F.col("_n") - 1).alias("n_influenced"),
        )
    )
    return authors.join(counts, "years").where("n_influencers > 0 or n_influenced > 0").select(
        "author", "n_influencers", "n_influenced"
    )


def mutual_influence_pairs(pairs: DataFrame) -> DataFrame:
    """Unordered author pairs with edges both ways: author_a < author_b, edges_ab, edges_ba."""
    ab = pairs.where(F.col("influencer") < F.col("influenced")).select(
        F.col("influencer").alias("author_a"), F.col("influenced").alias("author_b"), F.col("n_edges").alias("edges_ab")
    )
    ba = pairs.where(F.col("influencer") > F.col("influenced")).select(
        F.col("influenced").alias("author_a"), F.col("influencer").alias("author_b"), F.col("n_edges").alias("edges_ba")
    )
    return ab.join(ba, ["author_a", "author_b"])


def _summed_over(years: DataFrame, value: str, offsets: range) -> DataFrame:
    """year and the sum of ``value`` over the years at the given offsets before it."""
    moved = F.explode(F.array(*[F.lit(d) for d in offsets]))
    return (
        years.select("*", moved.alias("_d"))
        .groupBy((F.col("year") + F.col("_d")).alias("year"))
        .agg(F.sum(value).alias(value))
    )


def pagerank(ay: DataFrame, window: int = INFLUENCE_WINDOW, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank of every author on the multigraph: author, pagerank.

    Parallel edges are separate links, and the rank of authors without
    outgoing edges is spread evenly over all authors. An even spread only
    scales the ranks, so they solve rank = 1 + damping * received and are
    divided by their sum at the end.

    What an author passes along each link is the same for all its links. What
    a year receives is therefore the sum of these amounts over the author-years
    up to ``window`` years before, less the author's own. This turns the
    equation into one for the amount passed on per year, with a weight for
    every pair of years that some author has both of. However many authors
    there are, these are few numbers, so one task solves it.
    """
    reach = _summed_over(ay.groupBy("year").agg(F.count(F.lit(1)).alias("_links")), "_links", range(-window, 1))
    years = F.col("years")
    own = F.aggregate(
        years,
        F.lit(0).cast("bigint"),
        lambda n, y: n + F.size(F.filter(years, lambda z: (z >= y) & (z <= y + window))),
    )
    links = ay.join(F.broadcast(reach), "year").groupBy("author").agg(
        F.sort_array(F.collect_set("year")).alias("years"), F.sum("_links").alias("_links")
    )
    authors = cut_lineage(links.select("author", "years", own.alias("_own"), (F.col("_links") - own).alias("_out")))

    share = 1 / (F.col("_out") + damping * F.col("_own"))
    passing = authors.where("_out > 0").groupBy("years").agg(F.sum(share).alias("weight"))
    pairs = (
        passing.select("years", F.explode("years").alias("year"), "weight")
        .select("year", F.explode("years").alias("other"), "weight")
        .groupBy("year", "other")
        .agg(F.sum("weight").alias("weight"))
    )

    def solve(pairs: pd.DataFrame) -> pd.DataFrame:
        # A year's weight with itself is what its authors pass on of their first 1.
        given = pairs[pairs.year == pairs.other].sort_values("year")
        known, start = given.year.to_numpy(), given.weight.to_numpy()
        to, other = np.searchsorted(known, pairs.year), np.searchsorted(known, pairs.other)
        low, high = np.searchsorted(known, known - window), np.arange(1, len(known) + 1)
        weights, amounts = damping * pairs.weight.to_numpy(), start
        while True:
            sums = np.append(0.0, np.cumsum(amounts))
            after = start + np.bincount(to, weights * (sums[high] - sums[low])[other], len(known))
            if np.abs(after - amounts).sum() <= tol * after.sum():
                return pd.DataFrame({"year": known, "_x": after})
            amounts = after

    amounts = cut_lineage(pairs.groupBy().applyInPandas(solve, "year int, _x double"))
    received = _summed_over(amounts, "_x", range(window + 1))
    gains = (
        authors.select("author", "_own", "_out", F.explode("years").alias("year"))
        .join(F.broadcast(received), "year", "left")
        .groupBy("author", "_own", "_out")
        .agg((1 + damping * F.sum(F.coalesce("_x", F.lit(0.0)))).alias("_all"))
    )
    kept = F.when(F.col("_out") > 0, F.col("_out") * share).otherwise(1.0)
    ranks = cut_lineage(gains.select("author", (F.col("_all") * kept).alias("_rank")))
    return ranks.select("author", (F.col("_rank") / ranks.agg(F.sum("_rank")).scalar()).alias("pagerank"))


def connected_components(ay: DataFrame, window: int = INFLUENCE_WINDOW) -> DataFrame:
    """Undirected components: author, component (smallest author), component_size.

    Years at most ``window`` apart link all their authors, so they form one
    period, and an author with years in several periods links these. There are
    fewer than 10,000 periods. Each round gives every period the smallest label
    among those it shares an author with, until a round changes none.
    """
    years = ay.select("year").distinct()
    order = Window.orderBy("year")
    gap = F.col("year") - F.lag("year").over(order)
    opens = years.select("year", F.when(gap <= window, None).otherwise(F.col("year")).alias("_open"))
    periods = opens.select("year", F.last("_open", ignorenulls=True).over(order).alias("_period"))
    placed = cut_lineage(ay.join(F.broadcast(periods), "year").select("author", "_period").distinct())
    firsts = cut_lineage(placed.groupBy("author").agg(F.min("_period").alias("_first")))
    shared = placed.join(firsts, "author").select("_first", "_period").distinct()
    both = cut_lineage(shared.unionByName(shared.select(F.col("_period").alias("_first"), F.col("_first").alias("_period"))).distinct())
    labels = cut_lineage(both.select("_period", F.col("_period").alias("_label")).distinct())
    while True:
        offers = both.join(F.broadcast(labels), "_period").groupBy("_first").agg(F.min("_label").alias("_offer"))
        # A period also takes the label that its new label has by now.
        jumped = offers.join(F.broadcast(labels.select(F.col("_period").alias("_offer"), "_label")), "_offer")
        lower = cut_lineage(jumped.select(F.col("_first").alias("_period"), "_label"))
        changed = not lower.exceptAll(labels).isEmpty()
        labels = lower
        if not changed:
            break
    found = cut_lineage(firsts.join(F.broadcast(labels), firsts["_first"] == labels["_period"]).select("author", "_label"))
    named = found.groupBy("_label").agg(F.min("author").alias("component"), F.count(F.lit(1)).alias("component_size"))
    return found.join(F.broadcast(named), "_label").select("author", "component", "component_size")


def influence_paths(ay: DataFrame, start: str, window: int = INFLUENCE_WINDOW) -> DataFrame:
    """The shortest chain of influence from ``start`` to every author it reaches: author, n_steps, chain.

    Each step takes the years that authors were reached in for the first time.
    One author stands for each of these years, so a step carries at most one
    chain per four-digit year, and there are no more steps than years.
    """
    spark = ay.sparkSession
    chains = "year int, chain array<string>"
    found = spark.createDataFrame([], "author string, n_steps int, chain array<string>")
    rest, seen = ay.where(F.col("author") != start), set()
    new = {r.year: [start] for r in ay.where(F.col("author") == start).collect()}
    while new:
        seen |= set(new)
        influenced = spark.createDataFrame(list(new.items()), chains).select(
            F.explode(F.sequence("year", F.col("year") + window)).alias("year"), "chain"
        )
        nearest = influenced.groupBy("year").agg(F.min("chain").alias("chain"))
        reached = cut_lineage(
            rest.join(F.broadcast(nearest), "year")
            .groupBy("author")
            .agg(F.min("chain").alias("chain"))
            .select("author", F.size("chain").alias("n_steps"), F.concat("chain", F.array("author")).alias("chain"))
        )
        found = found.union(reached)
        years = rest.join(reached, "author").groupBy("year").agg(F.min("chain").alias("chain")).collect()
        new = {r.year: r.chain for r in years if r.year not in seen}
        rest = cut_lineage(rest.join(reached, "author", "left_anti"))
    return found
