"""Alignment of two tokenizers against a plain version over whole texts."""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter
from functools import reduce

import pytest
import sentencepiece
from tokenizers import Tokenizer

from inkwell.llm import alignment
from inkwell.llm.bpe import byte_of_letter
from inkwell.llm.tokens import vocabulary

from .conftest import ODD_TEXTS, prose

TEXTS = [*ODD_TEXTS[:8], prose(5, 900), "x  y   z \r\n\r\n 12,345.67 été naïve ▁ <s> <|endoftext|> <0x41>", "漢字かな交じり文" * 60, "don't stop… 🎉🎉 ①²\x00", "no▁good"]


@pytest.fixture(scope="module")
def paths():
    return vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model")


def plain_groups(texts):
    """(A ids, B ids) of every group, from libraries and files as they are."""
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    first, letters = Tokenizer.from_file(path), byte_of_letter()
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    names = {k: name for name, k in json.load(open(path))["model"]["vocab"].items()}
    out = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in names[k]) for k in a]
        pieces = map(second.id_to_piece, b)
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(b, pieces)]
        groups, open_a, open_b, at_a, at_b, j = [], [], [], 0, 0, 0
        if text and b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            for k, token in zip(a, a_bytes):
                open_a.append(k)
                at_a += len(token)
                while at_b < at_a:
                    open_b.append(b[j])
                    at_b += len(b_bytes[j])
                    j += 1
                if at_a == at_b:
                    groups.append((open_a, open_b))
                    open_a, open_b = [], []
        out.append(groups)
    return out


def plain_scores(texts):
    found = plain_groups(texts)
    counts = Counter((a[-1], b[-1]) for groups in found for a, b in groups)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for groups in found:
        own = [counts[a[-1], b[-1]] for a, b in groups]
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        best = sum(n == highest[b[-1]] for n, (_, b) in zip(own, groups))
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        yield sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups), best, sum(own), digest


@pytest.mark.parametrize("size", [1 << 16, 40])
def test_links_match_a_plain_count(spark, monkeypatch, paths, size):
    """Short ranges put most texts through the tree of joins."""
    monkeypatch.setattr(alignment, "RANGE", size)
    texts = [t if t is None else t[:3_000] for t in TEXTS] + [TEXTS[8]]
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    found = alignment.link_scores(spark.createDataFrame(rows, "doc_id int, text string, links string"), *paths)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == dict(enumerate(plain_scores(texts)))


def test_joining_is_associative(paths):
    both = alignment.aligner(*paths)
    for text in filter(None, TEXTS):
        text = f" {text[:2_000]}"
        size = len(text.encode())
        whole = next(both.fragments([text]))
        cuts = [0, *range(3, size, 7), size]
        parts = [next(both.fragments([text], [span])) for span in zip(cuts, cuts[1:])]
        right = reduce(lambda a, b: both.joined(b, a), reversed(parts))
        assert reduce(both.joined, parts) == right == whole


def test_words_give_the_alignment_of_their_texts(paths):
    """Texts with a word that is not given back send all texts of their batch another way."""
    both = alignment.aligner(*paths)
    plain = [text for text in TEXTS if text and "▁" not in text]
    for texts in (plain, plain[:1], [*plain, "no▁good"]):
        whole = [both.joined(alignment.BORDER, f) for f in both.whole_texts(texts)]
        assert whole == [both.joined(alignment.BORDER, f) for f in both.fragments([" " + text for text in texts])]


def test_white_space_at_the_ends_of_texts_stays_with_them(paths):
    """Texts that are aligned together must not share the white space where one ends and the next begins."""
    texts = ["some words ", "  more words\n", "\nand more \n", "more  ", " end", "\u2003x\t", "\t", "  "]
    both = alignment.aligner(*paths)
    found = [both.joined(alignment.BORDER, f).groups.decode().removesuffix(";") for f in both.whole_texts(texts)]
    assert found == [";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups) for groups in plain_groups(texts)]


def test_odd_documents(odd_documents, no_documents, paths):
    found = alignment.link_scores(odd_documents, *paths).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in odd_documents.collect())
    assert alignment.link_scores(no_documents, *paths).count() == 0
