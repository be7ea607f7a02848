"""Near-duplicate documents by MinHash, with exact confirmation.

One hash per shingle fills all bins of a signature (one-permutation hashing);
an empty bin borrows from a randomly chosen filled one. Documents that agree on
a band of bins share a bucket, and each member of a bucket is paired with the
bucket's first document only. Full shingle sets confirm these pairs. Members
that turn out unlike the first document are compared with the rest of its
group in blocks, so that no link between two of them is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.hashing import gram_hashes, mixed, word_hashes
from inkwell.operators.components import connected_components
from inkwell.session import cut_lineage

#: A pair of similarity 0.85 shares none of 36 bands of 6 bins with a probability of 4e-8.
BANDS, ROWS = 36, 6
BINS = BANDS * ROWS
#: For each bin, the order in which it looks for a filled one.
DONORS = np.random.default_rng(7).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
#: Documents compared at once with as many others.
BLOCK = 256
#: Bits for each document in the map of those whose whole sets are needed, and the most it may have (32 MB).
BITS_EACH, MOST_BITS = 16, 1 << 28
GRAMS = pa.schema([("doc_id", pa.int64()), ("grams", pa.list_(pa.int64()))])


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; A-Z count as lower case.

    A text with fewer words is one shingle, and one without words has none.
    """
    hashes = word_hashes(text.encode().lower())
    return np.unique(gram_hashes(hashes, min(words, max(len(hashes), 1))))


def signature(grams: np.ndarray) -> np.ndarray:
    """Smallest hash in each of ``BINS`` equal ranges; empty ranges borrow one."""
    edges = np.arange(BINS, dtype=np.uint64) * np.uint64(2**64 // BINS)
    first = np.searchsorted(grams, edges)
    filled = first < np.append(first[1:], len(grams))
    empty = np.flatnonzero(~filled)
    donor = np.arange(BINS)
    donor[empty] = DONORS[empty, filled[DONORS[empty]].argmax(axis=1)]
    return grams[first[donor]]


SIGNED = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.binary()), ("bands", pa.list_(pa.int64()))]
)


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """Per document: the size of its shingle set, a digest of the set and its band hashes."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                grams = shingles(text or "", words)
                bands = None
                if len(grams):
                    # Runs of ROWS bins, of which every ROWS-th starts a band.
                    bands = (gram_hashes(signature(grams), ROWS)[::ROWS] ^ spread).astype(np.int64)
                digest = hashlib.blake2b(grams.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(grams), digest, bands))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SIGNED)], schema=SIGNED)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, content binary, bands array<bigint>"
    )


def shingle_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(doc_id, grams): the whole shingle set of each document with a wanted id.

    A bitmap sorts out most other documents where they are read, so that their
    texts are never shuffled. A join then settles the rest, and rows that
    repeat an id leave the largest set. The result is kept by doc_id in the
    executors' storage, where the joins that follow find it; unpersist it after use.
    """
    slots = min(max(64, 1 << (BITS_EACH * wanted.count()).bit_length()), MOST_BITS)
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots)).alias("slot")
    marks = (
        wanted.select(slot).select(F.expr("slot div 64 as word"), F.expr("cast(slot % 64 as int) as bit"))
        .groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(slots // 64, np.int64)
    bitmap[marks["word"]] = marks["bits"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool)
        for batch in batches:
            found = batch.filter(pa.array(marked[batch["slot"].to_numpy()]))
            grams = [shingles(text or "", words).astype(np.int64) for text in found["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([found.column(0), pa.array(grams, GRAMS.field(1).type)], schema=GRAMS)

    known = documents.select(F.col("doc_id").cast("bigint"), "text").select("doc_id", "text", slot)
    found = known.mapInArrow(cut, "doc_id bigint, grams array<bigint>").join(wanted, "doc_id", "left_semi")
    return found.groupBy("doc_id").agg(F.max_by("grams", F.size("grams")).alias("grams")).persist(StorageLevel.MEMORY_AND_DISK)


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` % alike.

    Returns doc_id, n_shingles, component_id and kept, one row per document.
    Documents are linked if 100 times the size of their intersection is at
    least ``percent`` times that of their union; ``component_id`` is the
    smallest id that links lead to, and that document is the one kept. A text
    that is null or has no words is linked with nothing. Rows that repeat an id
    are one document, taken from the row with the largest shingle set, and rows
    without an id are left out. Other columns are ignored.
    """
    known = documents.where("doc_id is not null")
    signed = cut_lineage(
        signatures(known, words).groupBy("doc_id").agg(F.max_by(F.struct("n_shingles", "content", "bands"), F.struct("n_shingles", "content")).alias("s")).select("doc_id", "s.*")
    )
    # Equal sets count once: their smallest id stands for them all.
    groups = signed.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("first"))
    pairs = cut_lineage(star_pairs(signed.join(groups.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(F.col("doc_id").alias("first"), "bands")))
    sets = shingle_sets(known, pairs.selectExpr("explode(array(hub, member)) as doc_id").distinct(), words)
    checked = cut_lineage(confirmed(pairs, sets, percent))
    links = checked.where("linked").select(F.col("hub").alias("a"), F.col("member").alias("b"))
    links = links.union(links_beside_hubs(checked, sets, percent))
    components = connected_components(links).withColumnRenamed("node", "first")
    sets.unpersist()
    return (
        signed.join(groups, "content", "left")
        .join(components, "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def star_pairs(groups: DataFrame) -> DataFrame:
    """Distinct (hub, member, slices): every member of a bucket with the bucket's hub.

    The hub is the member with the most company over all its buckets, so that
    the buckets of a group of copies mostly agree on the copy closest to all
    others. The smallest id wins a tie. ``slices`` is the number of parts that
    the members of a hub are cut into for comparison. It follows from the hub's
    company, in which a close copy counts once per band.
    """
    buckets = groups.select(F.col("first").alias("member"), F.explode("bands").alias("band"))
    sizes = buckets.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = cut_lineage(buckets.join(sizes, "band"))
    company = shared.groupBy("member").agg(F.sum("size").alias("company"))
    ranked = shared.join(company, "member").select("band", "member", F.struct("company", (-F.col("member")).alias("order")).alias("rank"))
    hubs = ranked.groupBy("band").agg(F.max("rank").alias("rank")).select(
        "band", (-F.col("rank.order")).alias("hub"), F.ceil(F.col("rank.company") / (BANDS * BLOCK)).alias("slices")
    )
    return shared.join(hubs, "band").where("member <> hub").select("hub", "member", "slices").distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs with ``linked``, decided on their whole shingle sets.

    A hub's set is copied to each of its slices, so that the members of a large
    group are compared in many tasks.
    """
    shared = F.size(F.array_intersect("grams", "hub_grams"))
    union = F.size("grams") + F.size("hub_grams") - shared
    hubs = (
        pairs.select("hub", "slices")
        .distinct()
        .join(sets.select(F.col("doc_id").alias("hub"), F.col("grams").alias("hub_grams")), "hub")
        .select("hub", "hub_grams", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("slice"))
    )
    return (
        pairs.select("hub", "member", F.pmod(F.xxhash64("member"), "slices").alias("slice"))
        .join(sets.withColumnRenamed("doc_id", "member"), "member")
        .join(hubs, ["hub", "slice"])
        .select("hub", "member", (100 * shared >= percent * union).alias("linked"))
    )


def links_beside_hubs(checked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of the members that are not linked with their hub.

    Each such member is compared with all members of the same hub. Both sides
    are cut into blocks of about ``BLOCK`` documents, and a task holds one block
    of each side at a time. What it returns connects the same documents as all
    links would, with fewer rows than documents.
    """
    sizes = (
        checked.groupBy("hub")
        .agg(F.count("*").alias("members"), F.count_if(~F.col("linked")).alias("others"))
        .where("members > 1 and others > 0")
        .select("hub", *(F.ceil(F.col(c) / BLOCK).alias(c) for c in ("members", "others")))
    )
    placed = checked.join(sizes, "hub")
    own = lambda count: F.pmod(F.xxhash64("member"), F.col(count)).alias(count)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1)).alias(count)
    left = placed.where(~F.col("linked")).select("hub", "member", own("others"), "members").select("hub", "member", "others", every("members"), F.lit(True).alias("left"))
    right = placed.select("hub", "member", own("members"), "others").select("hub", "member", "members", every("others"), F.lit(False).alias("left"))
    blocks = left.unionByName(right).join(sets.withColumnRenamed("doc_id", "member"), "member")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        links = block_links(block[block.left], block[~block.left], percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return blocks.groupBy("hub", "others", "members").applyInPandas(compare, "a bigint, b bigint")


def block_links(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links from documents on the left to documents on the right that connect all that are alike."""
    if left.empty or right.empty:
        return []
    sizes = right.grams.map(len).to_numpy()
    grams = np.concatenate(right.grams.to_numpy())
    order = np.argsort(grams, kind="stable")
    owners, grams = np.repeat(np.arange(len(right)), sizes)[order], grams[order]
    names, links, root = right.member.to_numpy(), [], {}

    def top(node: int) -> int:
        while root.get(node, node) != node:
            node = root[node]
        return node

    for member, own in zip(left.member, left.grams, strict=True):
        low, high = np.searchsorted(grams, own), np.searchsorted(grams, own, side="right")
        counts = high - low
        found = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(owners[found], minlength=len(right))
        for other in names[100 * shared >= percent * (len(own) + sizes - shared)]:
            a, b = top(int(member)), top(int(other))
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((int(member), int(other)))
    return links
