"""Join documents whose sets of shingles have a high Jaccard similarity.

Shingles are taken in the order of their hashes. If two sets are alike enough,
their first few shingles, the prefixes, have one in common; prefixes that are
longer by some shingles have as many more in common. Each document makes its
prefix as long as promises the fewest candidates, judged by how often its
shingles occur in other prefixes. Candidates must then share as many shingles
as both lengths ask for before whole sets are compared. Shingles that occur in
many texts are counted off against that number instead of making candidates.

Documents with too many such shingles, mostly near copies in large groups, form
a second, smaller join. There the rarest shingles come first, and each text is
compared with the most connected one that shares such a shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.llm.near_duplicates import confirmed, links_beside_hubs, shingle_sets, shingles, star_pairs
from inkwell.operators.components import connected_components
from inkwell.session import cut_lineage

#: A shingle in the prefixes of more texts than this makes no candidates in the first join.
COMMON = 16


def least_shared(size: int, percent: int) -> int:
    """Shingles that a set of this size shares with any set it is linked to."""
    return -(-percent * size // 100)


def shortest(size: int, percent: int) -> int:
    """Length of a prefix that has a shingle in common with the prefix of every linked set."""
    return size - least_shared(size, percent) + 1


def spare(size: int, percent: int) -> int:
    """By how much a prefix may be longer."""
    return min(shortest(size, percent) // 2, least_shared(size, percent) - 1)


def stored(size: int, percent: int) -> int:
    """Length of the stored prefix: enough to meet the longest one of any linked set."""
    if size and 100 * size < percent * (size + 1):
        return 0  # Such a small set is linked with equal ones only.
    return min(size, shortest(size, percent) + spare(100 * size // percent, percent)) if size else 0


PREFIXES = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.binary()), ("prefix", pa.list_(pa.int64()))]
)


def prefixes(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: the size of its set, a digest of the set, and its stored prefix."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                grams = shingles(text or "", words)
                digest = hashlib.blake2b(grams.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(grams), digest, grams[: stored(len(grams), percent)].astype(np.int64)))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PREFIXES)], schema=PREFIXES)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, "doc_id bigint, n_shingles bigint, content binary, prefix array<bigint>"
    )


def best_length(ranks: np.ndarray, counts: np.ndarray, size: int, percent: int, most: int) -> tuple[int, int, bool]:
    """Length of the prefix, the number of common shingles in it, and whether they crowd it.

    ``ranks`` and ``counts`` tell where other texts' shingles stand in the
    stored prefix, and how many texts have them; those in more than ``most`` are common. A candidate shares at least as many
    uncommon shingles as the prefix is longer than the shortest one, plus one, less
    the common shingles; so the number of candidates is at most the number of
    matches divided by that. Where common shingles leave nothing to share at any
    length, the prefix is crowded and the whole stored one is taken.
    """
    first = shortest(size, percent)
    lengths = first + np.arange(spare(size, percent) + 1)
    order = np.argsort(ranks)
    ranks, counts = ranks[order], counts[order]
    common = counts > most
    end = np.searchsorted(ranks, lengths)
    n_common = np.append(0, np.cumsum(common))[end]
    matches = np.append(0, np.cumsum(np.where(common, 0, counts - 1)))[end]
    needed = lengths - first + 1 - n_common
    if (needed < 1).all():
        return stored(size, percent), int(common.sum()), True
    best = np.where(needed < 1, np.inf, matches / np.maximum(needed, 1)).argmin()
    return int(lengths[best]), int(n_common[best]), False


LENGTHS = pa.schema([(name, pa.int64()) for name in ("first", "n_shingles", "length", "n_common")] + [("crowded", pa.bool_())])


def chosen_lengths(shared: DataFrame, percent: int) -> DataFrame:
    """(first, n_shingles, length, n_common, crowded): the prefix that each text chooses."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, size, *found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows.append((first, size, *best_length(*map(np.array, found), size, percent, COMMON)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, LENGTHS)], schema=LENGTHS)

    found = shared.groupBy("first", "n_shingles").agg(F.collect_list(F.struct("rank", "count")).alias("found"))
    return found.select("first", "n_shingles", F.col("found.rank").alias("ranks"), F.col("found.count").alias("counts")).mapInArrow(
        choose, "first bigint, n_shingles bigint, length bigint, n_common bigint, crowded boolean"
    )


def shortest_prefix(size: Column, percent: int) -> Column:
    """``shortest`` for a column of sizes."""
    return (size - F.ceil(F.lit(percent) * size / 100) + 1).cast("int")


def candidates(shared: DataFrame, lengths: DataFrame, percent: int) -> DataFrame:
    """Pairs (hub, member) of texts that share enough shingles of their prefixes.

    Each uncommon shingle lists its few texts, so the pairs are at most ``COMMON`` times the rows.
    """
    least = F.col("length") - shortest_prefix(F.col("n_shingles"), percent) + 1
    rows = (
        shared.where(F.col("count") <= COMMON)
        .join(lengths.drop("n_shingles"), "first")
        .where("rank < length")
        .select("token", F.struct("first", "n_shingles", least.alias("least"), "n_common", "crowded").alias("text"))
    )
    a, b = F.col("a"), F.col("b")
    alike = 100 * F.least(a["n_shingles"], b["n_shingles"]) >= percent * F.greatest(a["n_shingles"], b["n_shingles"])
    needed = F.least(a["least"], b["least"]) - F.least(a["n_common"], b["n_common"])
    return (
        rows.groupBy("token")
        .agg(F.sort_array(F.collect_list("text")).alias("texts"))
        .where(F.size("texts") > 1)
        .select("texts", F.posexplode("texts").alias("place", "a"))
        .select("a", F.explode(F.slice("texts", F.col("place") + 2, COMMON)).alias("b"))
        .where(alike & ~(a["crowded"] & b["crowded"]))
        .select(a["first"].alias("hub"), b["first"].alias("member"), needed.alias("needed"))
        .groupBy("hub", "member", "needed")
        .agg(F.count("*").alias("n"))
        .where("n >= needed")
        .select("hub", "member", F.lit(1).cast("bigint").alias("slices"))
    )


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(first, bands): the shingles of each text's shortest prefix, rarest first, that other texts have too."""
    rows = sets.select(F.col("doc_id").alias("first"), F.size("grams").alias("n_shingles"), F.explode("grams").alias("token"))
    counts = rows.groupBy("token").agg(F.count("*").alias("count")).where("count > 1")
    own = F.sort_array(F.collect_list(F.struct("count", "token"))).alias("found")
    found = rows.join(counts, "token").groupBy("first", "n_shingles").agg(own)
    # Shingles that no other text has come first, and take their places in the prefix.
    left = shortest_prefix(F.col("n_shingles"), percent) - (F.col("n_shingles") - F.size("found"))
    return found.select("first", F.slice("found", F.lit(1), F.greatest(left, F.lit(0)).cast("int"))["token"].alias("bands"))


def jaccard_join(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` % alike.

    Returns doc_id, n_shingles and component_id, one row per document. Two
    documents are linked if 100 times the size of their intersection is at least
    ``percent`` times that of their union; ``component_id`` is the smallest id
    that links lead to. A text that is null or has no words is linked with
    nothing. Rows that repeat an id are one document, taken from the row with the largest set; rows
    without an id are left out, and other columns are ignored.
    """
    known = documents.where("doc_id is not null")
    largest = F.max_by(F.struct("n_shingles", "content", "prefix"), F.struct("n_shingles", "content")).alias("s")
    signed = cut_lineage(prefixes(known, words, percent).groupBy("doc_id").agg(largest).select("doc_id", "s.*"))
    # Equal sets count once: their smallest id stands for them all.
    groups = signed.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("first"))
    texts = signed.join(groups.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    rows = texts.select(F.col("doc_id").alias("first"), "n_shingles", F.posexplode("prefix").alias("rank", "token"))
    counts = rows.groupBy("token").agg(F.count("*").alias("count")).where("count > 1")
    shared = cut_lineage(rows.join(counts, "token"))
    lengths = cut_lineage(chosen_lengths(shared, percent))
    pairs = cut_lineage(candidates(shared, lengths, percent))
    crowded = lengths.where("crowded").select(F.col("first").alias("doc_id"))
    wanted = pairs.selectExpr("explode(array(hub, member)) as doc_id").union(crowded).distinct()
    sets = shingle_sets(known, wanted, words)
    stars = star_pairs(cut_lineage(rarest_shingles(sets.join(crowded, "doc_id", "left_semi"), percent)))
    checked = cut_lineage(confirmed(stars, sets, percent))
    links = confirmed(pairs, sets, percent).union(checked).where("linked").select(F.col("hub").alias("a"), F.col("member").alias("b"))
    links = links.union(links_beside_hubs(checked, sets, percent))
    components = connected_components(links).withColumnRenamed("node", "first")
    sets.unpersist()
    return (
        signed.join(groups, "content", "left")
        .join(components, "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    )
