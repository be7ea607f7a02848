"""Encode documents to token ids inside Spark tasks."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.bpe import SPLIT_PATTERN, TextCodec, read_ranks

#: Texts are encoded together until they have this many characters.
CHARACTERS_AT_ONCE = 4_000_000


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def codec(path: str) -> TextCodec:
    """One codec for each worker process, since its vocabulary takes a while to prepare."""
    return TextCodec(read_ranks(path))


@cache
def fast_encoder(path: str) -> tiktoken.Encoding:
    """The ``tiktoken`` encoder over the same vocabulary; special tokens are ordinary text."""
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def text_groups(batches: Iterator[pa.RecordBatch], characters: int = CHARACTERS_AT_ONCE) -> Iterator[tuple[list, list[str]]]:
    """(ids, texts) in groups that end once they have so many characters; a null text becomes an empty one."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= characters:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())])


def encode_documents(documents: DataFrame, path: str) -> DataFrame:
    """Token ids of every text, packed as little-endian 32-bit integers, and their decoding.

    The vocabulary file at ``path`` must be readable on every executor. A null
    text counts as empty and has no ids. Null and repeated ids are carried
    along, and other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(path)
        for doc_ids, texts in text_groups(batches):
            packed = coder.encode_all(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(packed, pa.binary()), pa.array(map(coder.decode, packed), pa.binary())],
                schema=ENCODED,
            )

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode, "doc_id bigint, ids binary, decoded binary"
    )


PIECES = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")])


def token_pieces(documents: DataFrame, path: str, capacity: int, end_id: int) -> DataFrame:
    """Cut every document's ids, with ``end_id`` after them, into pieces of ``capacity``.

    The last piece of a document is shorter, unless the ids come out even. One
    row per piece: doc_id, start, length, CRC-32 of its ids as little-endian
    32-bit integers, and the number of ids of the document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = fast_encoder(path)
        for doc_ids, texts in text_groups(batches):
            rows = []
            for doc_id, text in zip(doc_ids, texts, strict=True):
                ids = np.array([*coder.encode_ordinary(text), end_id], "<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], schema=PIECES)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, ", ".join(f"{name} bigint" for name in PIECES.names)
    )
