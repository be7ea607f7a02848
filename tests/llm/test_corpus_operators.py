"""Operators that compare documents with one another, against plain versions."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from inkwell.llm import language_models, near_duplicates, packing, passages, tokens
from inkwell.llm.hashing import mixed, word_hashes
from inkwell.operators import components

from .conftest import prose


def plain_components(nodes, links) -> dict:
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_connected_components(spark):
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(200, 260)] + [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    links += [(7, 7), (300, 301), (301, 300), *((299, k) for k in range(302, 400))]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    nodes = {n for a, b in links for n in (a, b)}
    plain = plain_components(nodes, links)
    assert found == {n: low for n, low in plain.items() if n != low}
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def plain_sets(rows, words):
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(words, len(found)) or 1
        sets[doc_id] = {tuple(found[k : k + size]) for k in range(len(found) - size + 1)}
    return sets


def edited(text: str, rng: random.Random, times: int) -> str:
    words = text.split(" ")
    for _ in range(times):
        words[rng.randrange(len(words))] = rng.choice(["new", "other", "x", str(rng.random())])
    return " ".join(words)


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 85, 256), (5, 80, 7)])
def test_near_duplicates_lose_no_link(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(2)
    rows = [(k, prose(k % 40, 60)) for k in range(60)]
    rows += [(100 + k, edited(prose(900, 120), rng, k % 12)) for k in range(120)]
    chain = prose(901, 100)
    for k in range(15):
        chain = edited(chain, rng, 2)
        rows.append((300 - k, chain))
    rows += [(400, ""), (401, None), (402, " "), (403, "one"), (404, "One"), (405, "one two")]
    rng.shuffle(rows)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), words, percent).collect()
    sets = plain_sets(rows, words)
    ids = sorted(sets)
    links = [
        (a, b)
        for a in ids
        for b in ids
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    plain = plain_components(ids, links)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (len(sets[k]), plain[k], plain[k] == k) for k in ids
    }


def test_signatures_agree_as_often_as_sets_do():
    rng = np.random.default_rng(3)
    shares = []
    for size in (10, 60, 400):
        for _ in range(60):
            grams = rng.integers(0, 2**64, size + size // 10, dtype=np.uint64)
            one, two = np.sort(grams[: -(size // 10)]), np.sort(grams[size // 10 :])
            shares.append((near_duplicates.signature(one) == near_duplicates.signature(two)).mean())
    assert abs(np.mean(shares) - 9 / 11) < 0.02


def test_repeated_passages_are_cut_wherever_they_stand(spark):
    passage = prose(50, 60).replace("\n", " ").strip() + "."
    single = prose(51, 60).replace(".", "").replace("\n", "").strip() + "."
    rows = [(k, f"{prose(k, 45)} and {passage if k % 2 else single} {prose(k + 100, 45)}") for k in range(8)]
    rows += [(20, prose(20, 80)), (21, "short text"), (22, ""), (23, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = passages.repeated_passages(documents).collect()
    assert {r.doc_id for r in found} == {2, 3, 4, 5, 6, 7}
    assert {(r.doc_id % 2, r.kept_doc_id) for r in found} == {(0, 0), (1, 1)}
    texts = dict(rows)
    squeezed = lambda text: " ".join(text.lower().split())
    for r in found:
        cut = texts[r.doc_id][r.start : r.end]
        assert squeezed(cut) in squeezed(texts[r.kept_doc_id])
        assert squeezed(texts[r.kept_doc_id][r.kept_start :]).startswith(squeezed(cut))
    left = {r.doc_id: r.text for r in passages.remove_repeated_passages(documents).collect()}
    assert all(left[k] == texts[k] for k in (0, 1, 20, 21, 22, 23))
    for k in range(2, 8):
        assert len(texts[k].split()) - len(left[k].split()) >= 44
        assert left[k].startswith(prose(k, 40)[:100]) and left[k].endswith(prose(k + 100, 45)[-100:])


def test_repeated_lines_are_cut_whatever_stands_before_them(spark):
    lines = ["Contents", "All rights reserved. Do not copy.", "One two three. Four five six seven eight nine.", "A b c. D e f g h."]
    rows = [(k, "\n".join(f"{prose(10 * k + j, 9)}\n{line}" for j, line in enumerate(lines))) for k in range(1, 4)]
    left = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    for r in left:
        expected = dict(rows)[r.doc_id] if r.doc_id == 1 else "\n".join(prose(10 * r.doc_id + j, 9) for j in range(4)) + "\n"
        assert r.text == expected


def plain_units(text):
    """(start, end, key) of every unit; keys are the words that the digest stands for."""
    words, line = [], 0
    for m in re.finditer(r"[^\x20\x09-\x0D]+|\n", text):
        line += m[0] == "\n"
        if m[0] != "\n":
            words.append((m.start(), m.end(), re.sub("[A-Z]", lambda c: c[0].lower(), m[0]), line))
    hashes = [int(h) for h in mixed(word_hashes(" ".join(w[2] for w in words).encode()))]
    line_end = [k + 1 == len(words) or words[k + 1][3] != w[3] for k, w in enumerate(words)]
    closing = [end or w[2][-1] in ".!?。！？" for end, w in zip(line_end, words)]
    begin = line_begin = 0
    after = [k + 1 for k, last in enumerate(closing) if last]
    for start, stop in zip([0, *after], after):
        for k in range(start, stop):
            if (stop - 1 - k) % 16 == 0:
                first = min(begin, k + 1 - 8)
                alone = line_end[k] and first == begin == line_begin
                if first >= 0:
                    yield words[begin][0], words[k][1], tuple(w[2] for w in words[first : k + 1])
                begin = k + 1
        if line_end[stop - 1]:
            if not alone:
                yield words[line_begin][0], words[stop - 1][1], ("line", *(w[2] for w in words[line_begin:stop]))
            line_begin = stop
        for k in range(start, stop - 15 if stop - start > 16 else start):
            run = hashes[k : k + 16]
            if run[-1] < min(run[:-1]):
                yield words[k][0], words[k + 15][1], ("run", *(w[2] for w in words[k : k + 16]))


@pytest.mark.parametrize("share", [0.001, 0.02, 2])
def test_repeated_passages_match_a_plain_search(spark, monkeypatch, share):
    """Common units are joined in another way, with the same result."""
    monkeypatch.setattr(passages, "COMMON_SHARE", share)
    rng = random.Random(6)
    sentences = [prose(k, rng.randint(1, 60)).replace("\n", "").replace(".", "") for k in range(25)]
    ends = [". ", "! ", "\n", " \n\n  ", " ", "? "]
    rows = [(k // 2, "".join(rng.choice(sentences) + rng.choice(ends) for _ in range(rng.randint(0, 12)))) for k in range(60)]
    places = defaultdict(list)
    for doc_id, text in set(rows):
        for start, end, key in plain_units(text):
            places[key].append((doc_id, start, text, end))
    found = Counter((r.doc_id, r.start, r.end, r.kept_doc_id, r.kept_start) for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    plain = Counter()
    for own in places.values():
        kept = min(own)
        if len(own) > 1:
            plain.update((doc_id, start, end, *kept[:2]) for doc_id, start, text, end in own if (doc_id, start) != kept[:2])
    assert {k: n for k, n in found.items() if k[:2] != k[3:]} == dict(plain)


def test_cut_texts_keep_their_lines(spark):
    """Code made up for the test: indentation goes with its line, and texts of one id keep their own cuts."""
    shared = "    return sorted(values, key=lambda value: (value.size, value.name))"
    first, second = f"def a(values):\n{shared}\n\nprint(1)", f"def b(values):\n{shared}\n    # so\nprint(2)"
    rows = [(1, first), (2, second), (2, "entirely different words stand here and none of them are repeated anywhere")]
    left = [r.text for r in passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()]
    assert sorted(left) == sorted([first, "def b(values):\n    # so\nprint(2)", rows[2][1]])
    assert passages.without("Keep. Cut this.\nNext", [(6, 15)]) == "Keep.\nNext"
    assert passages.without("  Cut this. Keep.\nNext", [(2, 11)]) == "  Keep.\nNext"
    assert passages.without("a b c", [(2, 3)]) == "a c"


def test_passages_that_stop_in_mid_sentence_are_found(spark):
    passage = prose(70, 60).replace(".", "").replace("\n", "")
    rows = [(k, f"{prose(k, 40)} {passage} {prose(k + 100, 40)}") for k in range(1, 9)]
    left = {r.doc_id: r.text for r in passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    cut = [len(text.split()) - len(left[k].split()) for k, text in rows]
    assert cut[0] == 0 and min(cut[1:]) >= 20


def test_packing_places_every_token_once(spark):
    path = tokens.vocabulary("byte_bpe_50k.json")
    rows = [(k, prose(k, (k * 37) % 700)) for k in range(400)] + [(900, None), (901, "word " * 5000)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), path).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    encoder = tokens.fast_encoder(path)
    for doc_id, text in rows:
        ids, at = np.array([*encoder.encode_ordinary(text or ""), 0], "<u4"), 0
        for p in sorted(by_document[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            at += p.length
            assert p.ids_crc32 == zlib.crc32(ids[p.start : at].tobytes())
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 1024
    total = sum(p.length for p in pieces)
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert total > 0.96 * 1024 * len(by_sequence)


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_every_piece(seed):
    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.choice(np.arange(1, 129), rng.integers(1, 60), replace=False))
    demand = rng.integers(1, [2, 50, 5000, 100_000][seed], len(sizes))
    plan = packing.plan_patterns(sizes, demand, 128)
    used = defaultdict(int)
    for p in plan:
        assert (p.sizes * p.copies).sum() <= 128
        for size, copies in zip(p.sizes.tolist(), p.copies.tolist(), strict=True):
            used[size] += copies * p.uses
    assert used == dict(zip(sizes.tolist(), demand.tolist(), strict=True))


def test_difference_of_losses_finds_unseen_documents_like_the_target(spark):
    """A third of the made-up documents prefers other words; half of those are the target."""
    other = lambda k: prose(k, 80).replace("a", "aa")
    rows = [(k, other(k) if k % 3 == 0 else prose(k, 80)) for k in range(600)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    scores = language_models.score_documents(documents, documents.where("doc_id % 6 = 0")).collect()
    like = [s.difference for s in scores if s.doc_id % 6 == 3]
    unlike = [s.difference for s in scores if s.doc_id % 3]
    seen = [s.difference for s in scores if s.doc_id % 6 == 0]
    assert np.mean(np.array(like)[:, None] < np.array(unlike)[None]) > 0.97
    assert abs(np.mean(seen) - np.mean(like)) < 0.2 * (np.mean(unlike) - np.mean(like))


def plain_losses(rows, target) -> dict:
    """Losses by counting words and pairs as text."""
    split = {doc_id: text.lower().split() for doc_id, text in rows}
    grams = {k: (Counter(w), Counter(zip(w, w[1:]))) for k, w in split.items()}
    models = [[sum((grams[k][n] for k in ids), Counter()) for n in (0, 1)] for ids in (target, split)]
    scale, found = models[1][0].total() / models[0][0].total(), {}
    for doc_id, words in split.items():
        found[doc_id] = []
        for (word, pair), size, learnt in zip(models, (scale, 1), (doc_id in target, True), strict=True):
            left = [Counter(c) for c in (word, pair)]
            for counts, own in zip(left, grams[doc_id], strict=True):
                counts.subtract(own if learnt else {})
            total, loss = left[0].total() * size + len(models[1][0]), 0
            for k, w in enumerate(words):
                chance = (left[0][w] * size + 1) / total
                if k:
                    before = words[k - 1]
                    chance = (left[1][before, w] * size + 20 * chance) / (left[0][before] * size + 20)
                loss -= np.log(chance) / len(words)
            found[doc_id].append(loss)
    return found


@pytest.mark.parametrize("chunk", [3_000, 4_000_000])
def test_losses_count_every_word_and_pair_by_itself(spark, monkeypatch, chunk):
    monkeypatch.setattr(language_models, "CHUNK", chunk)
    rows = [(k, f"{prose(k, 60)} " + " ".join(f"w{k * 7 % 50}x{j}" for j in range(400))) for k in range(60)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    scores = language_models.score_documents(documents, documents.where("doc_id % 4 = 0")).collect()
    plain = plain_losses(rows, set(range(0, 60, 4)))
    assert len(scores) == len(rows)
    for s in scores:
        assert [s.target_loss, s.background_loss] == pytest.approx(plain[s.doc_id])


def test_odd_documents(spark, odd_documents, no_documents):
    path = tokens.vocabulary("byte_bpe_50k.json")
    assert near_duplicates.near_duplicates(no_documents).count() == 0
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(odd_documents).collect()}
    assert groups == {k: 8 if k == 9 else k for k in range(10)}
    assert passages.repeated_passages(no_documents).count() == 0
    assert passages.remove_repeated_passages(no_documents).count() == 0
    cut = passages.remove_repeated_passages(odd_documents)
    assert cut.columns == odd_documents.columns and cut.count() == odd_documents.count()
    assert cut.where("removed = 'r'").count() == odd_documents.count()
    assert packing.pack_documents(no_documents, path).count() == 0
    assert packing.pack_documents(odd_documents, path).where("start = 0").count() == odd_documents.count()
    for target in (odd_documents, no_documents):
        assert language_models.score_documents(odd_documents, target).count() == odd_documents.count()
        assert language_models.score_documents(no_documents, target).count() == 0
