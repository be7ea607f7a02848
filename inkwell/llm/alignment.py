"""Align the tokens of two tokenizers over the bytes of each text.

Offsets at which tokens of both end cut a text into groups. Any range of bytes
gives a fragment: tokens of a group that began before it, whole groups, and
tokens of a group that goes on after it. Two neighbouring fragments join into
one, and joining is associative. So a very long text is aligned range by range
in many tasks, and a tree of joins puts its fragments together.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.bpe import read_ranks
from inkwell.llm.tokens import fast_encoder, text_groups
from inkwell.session import fresh_folder

#: Characters of a range; longer texts are aligned in several.
RANGE = 1 << 16
#: Characters of the texts that are aligned together. More would find more words repeated, but take more memory.
TOGETHER = 400_000
#: Words that the piece model encodes at once.
WORDS = 500
#: Links that are counted at once, in bytes.
COUNTED = 1 << 22
#: Fragments that one join of the tree takes.
FAN = 8
#: Both tokenizers begin a new token at a single space between two words, whatever else stands in the text.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
#: Spaces beside other white space, or at the ends of a text, which begin no word.
OTHER_SPACE = re.compile(r"\s | \s|^ | \Z")


class Tokenizer(NamedTuple):
    """Token lengths in bytes, the ids as padded digits, and the bytes of each token."""

    lengths: np.ndarray
    digits: np.ndarray
    pieces: list[bytes]


def tokenizer(pieces: list[bytes]) -> Tokenizer:
    names = np.array([str(k) for k in range(len(pieces))], "S")
    digits = np.zeros((len(pieces), names.itemsize + 1), np.uint8)
    digits[:, :-1] = names.view(np.uint8).reshape(len(pieces), -1)
    return Tokenizer(np.array([len(p) for p in pieces]), digits, pieces)


@cache
def byte_tokenizer(path: str) -> Tokenizer:
    """The tokens of a byte-level vocabulary file."""
    ranks = read_ranks(path)
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return tokenizer(pieces)


@cache
def piece_encoder(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


@cache
def piece_tokenizer(path: str) -> Tokenizer:
    """The tokens of a piece model; ``<0xHH>`` stands for a byte and U+2581 for a space."""
    model = piece_encoder(path)
    names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    if any(re.search("[^▁]▁", name) for name in names):
        raise ValueError(f"{path} has pieces that go on after a space, so long texts cannot be cut there")
    return tokenizer(
        [bytes([int(name[3:-1], 16)]) if model.is_byte(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)]
    )


class Fragment(NamedTuple):
    """The alignment of a range of bytes.

    ``closed`` says whether both tokenizers end a token at some offset of the
    range. If so, ``head`` holds the tokens up to the first such offset and ``tail``
    those after the last one; if not, all tokens are in ``head``. ``groups`` lists
    the ids of the whole groups between, and ``links`` their last two tokens.
    """

    exact: bool
    n_a: int
    n_b: int
    closed: bool
    head_a: bytes = b""
    head_b: bytes = b""
    groups: bytes = b""
    links: bytes = b""
    tail_a: bytes = b""
    tail_b: bytes = b""


#: The border before a text, where a group may begin.
BORDER = Fragment(True, 0, 0, True)
ID = np.dtype("<u4")


class Aligner:
    """Aligns texts by two tokenizers, given as the paths of a byte-level vocabulary and a piece model."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.byte_encoder, self.piece_encoder = fast_encoder(byte_path), piece_encoder(piece_path)
        self.a, self.b = byte_tokenizer(byte_path), piece_tokenizer(piece_path)
        #: A link is one number: the id of the first tokenizer times this, plus that of the second.
        self.base = len(self.b.pieces)
        self.link_type = link_type(len(self.a.pieces), self.base)

    def fragments(self, texts: list[str], ranges: list[tuple[int, int]] | None = None) -> Iterator[Fragment]:
        """One fragment per text, each of which begins with a space.

        Only tokens that end after the first and up to the second offset of
        its range count.
        """
        pieces = self.piece_encoder.encode([text[1:] for text in texts], num_threads=1)
        for k, (text, b) in enumerate(zip(texts, pieces, strict=True)):
            data = text.encode()
            exact = b"".join([self.b.pieces[i] for i in b]) == data
            if not exact:
                yield Fragment(False, 0, 0, False)
                continue
            a, b = np.array(self.byte_encoder.encode_ordinary(text), ID), np.array(b, ID)
            a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
            if ranges:
                low, high = ranges[k]
                a_own, b_own = (slice(*np.searchsorted(ends, (low, high), side="right")) for ends in (a_ends, b_ends))
                a, a_ends, b, b_ends = a[a_own], a_ends[a_own], b[b_own], b_ends[b_own]
            yield self.fragment(a, a_ends, b, b_ends)

    def whole_texts(self, texts: list[str]) -> Iterator[Fragment]:
        """One fragment per text, which stands without the space before it.

        Each different word of all texts is aligned once. Its groups are whole,
        so those of a text are those of its words in a row.
        """
        places: dict[str, int] = {}
        words = []
        for text in texts:
            parts = WORD_START.split(text) if OTHER_SPACE.search(text) else text.split(" ")
            words.append([places.setdefault(word, len(places)) for word in parts])
        # The piece model is much faster on short texts.
        parts = word_runs(places)
        joined = "".join(f" {part}" for part in parts)
        b = [k for ids in self.piece_encoder.encode(parts, num_threads=1) for k in ids]
        if b"".join([self.b.pieces[i] for i in b]) != joined.encode():
            # Some word is not given back byte by byte; the texts with it have to be found.
            yield from self.fragments([" " + text for text in texts])
            return
        a = np.concatenate([np.array(self.byte_encoder.encode_ordinary(f" {part}"), ID) for part in parts])
        b = np.array(b, ID)
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        word_ends = np.cumsum([len(word.encode()) + 1 for word in places])
        n_a, n_b = (np.diff(np.searchsorted(ends, word_ends, side="right"), prepend=0) for ends in (a_ends, b_ends))
        found = self.joined(BORDER, self.fragment(a, a_ends, b, b_ends))
        n_groups = np.searchsorted(np.intersect1d(a_ends, b_ends, assume_unique=True), word_ends, side="right")
        group_ends = np.flatnonzero(np.frombuffer(found.groups, np.uint8) == ord(";")) + 1
        groups = cut(found.groups, group_ends[n_groups - 1])
        links = cut(found.links, n_groups * self.link_type.itemsize)
        for own in words:
            yield Fragment(
                True,
                int(n_a[own].sum()),
                int(n_b[own].sum()),
                True,
                groups=b"".join([groups[k] for k in own]),
                links=b"".join([links[k] for k in own]),
            )

    def fragment(self, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Fragment:
        """The fragment of the given tokens and their end offsets."""
        a_last = np.flatnonzero(np.isin(a_ends, b_ends, assume_unique=True)) + 1
        if not len(a_last):
            return Fragment(True, len(a), len(b), False, a.tobytes(), b.tobytes())
        b_last = np.searchsorted(b_ends, a_ends[a_last - 1]) + 1
        return Fragment(
            True,
            len(a),
            len(b),
            True,
            a[: a_last[0]].tobytes(),
            b[: b_last[0]].tobytes(),
            *self.closed_groups(a[a_last[0] : a_last[-1]], a_last[1:] - a_last[0], b[b_last[0] : b_last[-1]], b_last[1:] - b_last[0]),
            a[a_last[-1] :].tobytes(),
            b[b_last[-1] :].tobytes(),
        )

    def closed_groups(self, a: np.ndarray, a_last: np.ndarray, b: np.ndarray, b_last: np.ndarray) -> tuple[bytes, bytes]:
        """Whole groups as ``a1,a2|b1;`` and their links; the groups end before the given places."""
        if not len(a_last):
            return b"", b""
        a_counts, b_counts = np.diff(a_last, prepend=0), np.diff(b_last, prepend=0)
        width = max(self.a.digits.shape[1], self.b.digits.shape[1])
        rows = np.zeros((len(a) + len(b), width), np.uint8)
        for tokens, own, counts, last, others, closing in (
            (a, self.a.digits, a_counts, a_last, b_last - b_counts, b"|"),
            (b, self.b.digits, b_counts, b_last, a_last, b";"),
        ):
            text = own[tokens]
            text[:, -1] = ord(",")
            text[last - 1, -1] = closing[0]
            rows[np.arange(len(tokens)) + np.repeat(others, counts), : own.shape[1]] = text
        rows = rows.ravel()
        links = a[a_last - 1].astype(np.uint64) * np.uint64(self.base) + b[b_last - 1]
        return rows[rows != 0].tobytes(), links.astype(self.link_type).tobytes()

    def joined(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges."""
        exact, n_a, n_b = left.exact and right.exact, left.n_a + right.n_a, left.n_b + right.n_b
        if not exact:
            return Fragment(False, 0, 0, False)
        if not left.closed:
            return right._replace(n_a=n_a, n_b=n_b, head_a=left.head_a + right.head_a, head_b=left.head_b + right.head_b)
        if not right.closed:
            return left._replace(n_a=n_a, n_b=n_b, tail_a=left.tail_a + right.head_a, tail_b=left.tail_b + right.head_b)
        a, b = np.frombuffer(left.tail_a + right.head_a, ID), np.frombuffer(left.tail_b + right.head_b, ID)
        groups, links = self.closed_groups(a, np.array([len(a)] if len(a) else [], int), b, np.array([len(b)] if len(b) else [], int))
        return left._replace(
            n_a=n_a,
            n_b=n_b,
            groups=left.groups + groups + right.groups,
            links=left.links + links + right.links,
            tail_a=right.tail_a,
            tail_b=right.tail_b,
        )


def word_runs(words: Iterable[str]) -> list[str]:
    """The words in order, up to ``WORDS`` of them joined by single spaces.

    The first and the last word of a text may have white space at their ends,
    which would merge with that of a neighbour. Such a word stands alone.
    """
    runs: list[list[str]] = [[]]
    for word in words:
        if word != word.strip():
            runs += [word], []
        elif len(runs[-1]) == WORDS:
            runs.append([word])
        else:
            runs[-1].append(word)
    return [" ".join(run) for run in runs if run]


def cut(data: bytes, ends: np.ndarray) -> list[bytes]:
    """The parts of ``data`` that end at the given offsets."""
    offsets = [0, *ends.tolist()]
    return [data[start:end] for start, end in zip(offsets, offsets[1:])]


def link_type(n_a: int, n_b: int) -> np.dtype:
    """The smallest type that holds every link."""
    return np.min_scalar_type(n_a * n_b - 1)


@cache
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner for each worker process."""
    return Aligner(byte_path, piece_path)


def text_ranges(text: str, size: int) -> list[tuple[str, int, int]]:
    """Parts of a text in order, each with the byte offsets between which its own tokens end.

    Ranges end every ``size`` characters. A part goes on to the next start of a
    word on either side, so its tokens are those of the whole text. A border with
    no such start within ``size`` characters on both sides is left out.
    """
    starts = [0, *(m.start() for m in WORD_START.finditer(text)), len(text)]
    borders, parts = [(0, 0, 0)], []
    for at in range(size, len(text), size):
        k = bisect_left(starts, at)
        if at - starts[k - 1] <= size and starts[k] - at <= size:
            borders.append((starts[k - 1], at, starts[k]))
    for (begin, low, _), (_, high, end) in zip(borders, [*borders[1:], (0, len(text), len(text))]):
        before = len(text[begin:low].encode())
        parts.append((text[begin:end], before, before + len(text[low:high].encode())))
    return parts


FRAGMENT = pa.schema(
    [("exact", pa.bool_()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("closed", pa.bool_())]
    + [(name, pa.binary()) for name in Fragment._fields[4:]]
)
FRAGMENT_SQL = ", ".join(
    f"{f.name} {'boolean' if f.type == pa.bool_() else 'bigint' if f.type == pa.int64() else 'binary'}" for f in FRAGMENT
)


def with_fragments(columns: list[pa.Array], names: list[str], fragments: list[Fragment]) -> pa.RecordBatch:
    values = zip(*fragments, strict=True) if fragments else [[]] * len(FRAGMENT)
    return pa.RecordBatch.from_arrays(
        [*columns, *(pa.array(v, f.type) for v, f in zip(values, FRAGMENT))], names=[*names, *FRAGMENT.names]
    )


PARTS = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("copies", pa.int64()), ("digest", pa.string())]
    + [(name, pa.int64()) for name in ("range", "low", "high")]
)


def long_fragments(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """(doc_id, fragment) of long texts, whose ranges are dealt out to all tasks."""
    names = ["doc_id", "digest", "copies", "range"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parts = text_ranges(" " + row["text"], RANGE)
                for k, (text, low, high) in enumerate(parts):
                    yield pa.RecordBatch.from_pylist([row | dict(range=k, text=text, low=low, high=high)], schema=PARTS)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_path, piece_path)
        for batch in batches:
            ranges = list(zip(batch["low"].to_pylist(), batch["high"].to_pylist()))
            yield with_fragments([batch[n] for n in names], names, list(both.fragments(batch["text"].to_pylist(), ranges)))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_path, piece_path)
        for batch in batches:
            whole = [
                reduce(both.joined, (Fragment(*(p[n] for n in Fragment._fields)) for p in parts)) for parts in batch["parts"].to_pylist()
            ]
            yield with_fragments([batch[n] for n in names], names, whole)

    counted = documents.groupBy("doc_id", "text").agg(F.count("*").alias("copies")).withColumn("digest", F.md5("text"))
    parts = counted.mapInArrow(cut, "doc_id bigint, text string, copies bigint, digest string, range bigint, low bigint, high bigint")
    longest = documents.agg(F.max(F.length("text"))).first()[0] or 0
    keys = "doc_id bigint, digest string, copies bigint, range bigint"
    found = parts.repartition("doc_id", "digest", "range").mapInArrow(align, f"{keys}, {FRAGMENT_SQL}")
    count = longest // RANGE + 1
    while count > 1:
        count = -(-count // FAN)
        found = (
            found.withColumn("part", F.struct("range", *FRAGMENT.names))
            .groupBy("doc_id", "digest", "copies", F.expr(f"range div {FAN}").alias("range"))
            .agg(F.sort_array(F.collect_list("part")).alias("parts"))
            .mapInArrow(join, f"{keys}, {FRAGMENT_SQL}")
        )
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select("doc_id", *FRAGMENT.names)


def align_documents(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of every text, with a space before it, by two vocabularies.

    Returns doc_id, n_a and n_b, the numbers of tokens; groups, the ids of both
    tokenizers as ``a1,a2|b1;a3|b2``; and links, the last two tokens of each
    group as one number (see ``Aligner.base`` and ``link_type``). Texts that are null or empty,
    or that a tokenizer does not give back byte by byte, have no tokens. Null
    and repeated ids are carried along, and other columns are ignored.
    """
    known = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_path, piece_path)
        for doc_ids, texts in text_groups(batches, TOGETHER):
            found = list(both.whole_texts(texts))
            yield with_fragments([pa.array(doc_ids, pa.int64())], ["doc_id"], found)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_path, piece_path)
        for batch in batches:
            rows = []
            for doc_id, *fragment in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                whole = both.joined(BORDER, Fragment(*fragment))
                rows.append((doc_id, whole.n_a, whole.n_b, whole.groups.removesuffix(b";"), whole.links))
            columns = zip(*rows, strict=True) if rows else [[]] * len(ALIGNED)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ALIGNED)], schema=ALIGNED)

    size = F.length("text")
    short = known.where((size > 0) & (size < RANGE)).mapInArrow(lambda rows: finish(align(rows)), ALIGNED_SQL)
    long = long_fragments(known.where(size >= RANGE), byte_path, piece_path).mapInArrow(finish, ALIGNED_SQL)
    none = known.where(size == 0).selectExpr("doc_id", "0L", "0L", "binary('')", "binary('')")
    return short.union(long).union(none)


ALIGNED = pa.schema(
    [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("groups", pa.binary()), ("links", pa.binary())]
)
ALIGNED_SQL = "doc_id bigint, n_a bigint, n_b bigint, groups binary, links binary"


def count_links(aligned: DataFrame, kind: np.dtype) -> DataFrame:
    """(link, count): how often each two tokens are linked in all documents."""

    def counted(found: bytearray) -> pa.RecordBatch:
        links, counts = np.unique(np.frombuffer(found, kind), return_counts=True)
        return pa.RecordBatch.from_pydict({"link": links.astype(np.int64), "count": counts.astype(np.int64)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = bytearray()
        for batch in batches:
            for links in batch.column(0):
                found += links.as_py()
                if len(found) >= COUNTED:
                    yield counted(found)
                    found = bytearray()
        yield counted(found)

    return aligned.select("links").mapInArrow(count, "link bigint, count bigint").groupBy("link").agg(F.sum("count").alias("count"))


SCORED = pa.schema([(n, pa.int64()) for n in ("doc_id", "n_a", "n_b", "n_links", "n_best", "count_sum")] + [("groups_sha256", pa.string())])


def link_scores(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How usual the links of each document are in the whole corpus.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links that are the
    most frequent ones of their second token), count_sum (how often its links
    occur in all documents) and groups_sha256 ('' without tokens). See
    ``align_documents`` for odd rows.

    Of two linked tokens one ends with the other, so the vocabularies bound the
    number of different links, whatever the size of the corpus. That is why
    every task may hold all their counts.
    """
    base = len(piece_tokenizer(piece_path).pieces)
    kind = link_type(len(byte_tokenizer(byte_path).pieces), base)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    stored = fresh_folder(documents.sparkSession, "alignment")
    aligned = align_documents(documents, byte_path, piece_path).select("doc_id", "n_a", "n_b", "links", digest)
    aligned.write.option("compression", "zstd").parquet(stored)
    aligned = documents.sparkSession.read.schema(aligned.schema).parquet(stored)
    table = count_links(aligned, kind).orderBy("link").toArrow()
    known, counts = (table[name].to_numpy() for name in ("link", "count"))
    highest = np.zeros(base, np.int64)
    np.maximum.at(highest, known % base, counts)
    best = counts == highest[known % base]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [np.searchsorted(known, np.frombuffer(links, kind)) for links in batch["links"].to_pylist()]
            added = ([len(p) for p in places], [int(best[p].sum()) for p in places], [int(counts[p].sum()) for p in places])
            columns = [*(batch[n] for n in ("doc_id", "n_a", "n_b")), *(pa.array(c, pa.int64()) for c in added), batch["groups_sha256"]]
            yield pa.RecordBatch.from_arrays(columns, schema=SCORED)

    scored = aligned.mapInArrow(score, "doc_id bigint, n_a bigint, n_b bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")
    return scored.withColumn("n_groups", F.col("n_links")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
