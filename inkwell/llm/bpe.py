"""Byte-level BPE by dynamic programming over prefixes.

The encoding of every prefix of a piece ends with one token, and the encoding
of the prefix before that token is the rest. So one last token per prefix
describes all encodings: appended bytes extend the table, and an edit keeps
the part before it.
"""

from __future__ import annotations

import base64
import json
import math
import struct
from collections.abc import Mapping
from os.path import commonprefix
from pathlib import Path

import numpy as np
import regex

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a ``.tiktoken`` rank file or the ``.json`` of a byte-level BPE."""
    text = Path(path).read_text(encoding="utf-8")
    if not path.endswith(".json"):
        return {base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines())}
    model = json.loads(text)
    special = {token["content"] for token in model["added_tokens"]}
    letters = byte_of_letter()
    return {
        bytes(letters[c] for c in token): rank
        for token, rank in model["model"]["vocab"].items()
        if token not in special
    }


def byte_of_letter() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary: printable bytes stand for themselves."""
    printable = [b for b in range(256) if chr(b).isprintable() and b != 32 and b != 0xAD]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class PrefixEncoder:
    """Encode pieces of bytes with the tokens of ``ranks``; low ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self.size = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(self.size.values(), default=0)
        #: Rank of every two neighbouring tokens that can merge.
        self.merges = {
            (ranks[token[:k]], ranks[token[k:]]): rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        #: The two tokens that each token was last merged from; None for single bytes.
        self.halves = {
            rank: self.last_merge(token) if len(token) > 1 else None for token, rank in ranks.items()
        }
        self.reachable = {t: rank for t, rank in ranks.items() if len(t) == 1 or self.halves[rank]}

    def last_merge(self, token: bytes) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None if merging never gets there."""
        parts = [self.ranks[token[k : k + 1]] for k in range(len(token))]
        while len(parts) > 2:
            rank, first = min((self.merges.get(pair, math.inf), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == math.inf:
                return None
            parts[first : first + 2] = [rank]
        return parts[0], parts[1]

    def stable(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two neighbouring tokens in place.

        Both tokens are taken apart again, the later merge first. A merge over
        the border happens if it ranks before the merges that were undone.
        """
        merges, halves, limit = self.merges, self.halves, math.inf
        while True:
            over = merges.get((left, right))
            if over is not None and over < limit:
                return False
            before, after = halves[left], halves[right]
            if before and (left > right or not after):
                limit, left = left, before[1]
            elif after:
                # Of equal ranks the leftmost merges first, so a tie goes to the border.
                limit, right = right + 1, after[0]
            else:
                return True

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``piece``.

        ``known`` is the table of a shorter prefix, from which the work goes on.
        """
        last, reachable = list(known or ()), self.reachable
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = reachable.get(piece[start:end])
                if token is not None and (start == 0 or self.stable(last[start - 1], token)):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token ends at byte {end} of a piece")
        return last

    def edited(self, old: bytes, last: list[int], new: bytes) -> list[int]:
        """The table of ``new``, keeping what ``old`` has up to their first difference."""
        same = len(commonprefix((old, new)))
        return self.last_tokens(new, last[:same])

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding of the longest prefix, read back from the end of its table."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= self.size[last[end - 1]]
        return ids[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece; a piece that is a token itself stays whole."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        return self.tokens(self.last_tokens(piece))


class TextCodec:
    """Encode whole texts to packed little-endian 32-bit ids, and decode them.

    Encoded pieces are remembered until there are ``remembered`` of them, which
    bounds the memory and changes no result.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = 800_000):
        self.encoder = PrefixEncoder(ranks)
        self.pattern = regex.compile(pattern)
        self.token_of = {rank: token for token, rank in ranks.items()}
        self.remembered = remembered
        self.packed: dict[str, bytes] = {}

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        split = [self.pattern.findall(text) for text in texts]
        if len(self.packed) > self.remembered:
            self.packed.clear()
        self.learn(set().union(*split).difference(self.packed))
        return [b"".join(map(self.packed.__getitem__, pieces)) for pieces in split]

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces in order, so that each reuses the prefix it shares with the one before."""
        before, last = b"", []
        for piece in sorted(pieces):
            raw = piece.encode()
            if raw in self.encoder.ranks:
                ids = [self.encoder.ranks[raw]]
            else:
                last = self.encoder.edited(before, last, raw)
                before, ids = raw, self.encoder.tokens(last)
            self.packed[piece] = struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.token_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))
