"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import random

import pytest

from inkwell.llm import conversations

#: Made-up turns, sound and faulty.
TEXTS = ["yes.", "no!", "why", "  ", "", None, "Good? ", "so ", "a.\n\n"]
ROLES = ["user", "assistant", "system", "tool", None, "User", ""]
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_faults(turns):
    seen, out = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        if not bare:
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append("" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def plain_repair(turns):
    """Cheapest, then alphabetically first edits, from whole lists of edits for every state."""
    best = {"": (0, "", ())}

    def offer(found, state, way):
        if state and (state not in found or way[:2] < found[state][:2]):
            found[state] = way

    def insert(found):
        for _ in range(3):
            for state, (cost, edits, kept) in list(found.items()):
                role = "assistant" if state == "u" else "user"
                offer(found, role[0], (cost + 5, edits + "I", (*kept, f"{role}:")))
        return found

    insert(best)
    for (role, text), fault in zip(turns, plain_faults(turns), strict=True):
        found = {}
        for state, (cost, edits, kept) in best.items():
            way = (cost + 2, edits + "D", kept)
            if state not in found or way[:2] < found[state][:2]:
                found[state] = way
            if fault in ("", "truncated"):
                cost += 5 * (fault == "truncated")
                offer(found, NEXT.get((state, role[:1])), (cost, edits + "K", (*kept, f"{role}:{text}")))
                new = "assistant" if state == "u" else "user"
                offer(found, new[0], (cost + 1, edits + "R", (*kept, f"{new}:{text}")))
        best = insert(found)
    return min(best[state] for state in ("", "a") if state in best)


def made_up(rng, count):
    return [(rng.choice(ROLES[:3] if rng.random() < 0.9 else ROLES), rng.choice(TEXTS[:2] if rng.random() < 0.3 else [*TEXTS, f"{rng.random()}."])) for _ in range(count)]


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 3])
def test_tables_have_the_cheapest_edits(monkeypatch, modulus):
    """Hashes that nearly always collide change nothing."""
    monkeypatch.setattr(conversations, "MODULUS", modulus)
    rng = random.Random(8)
    for k in range(200):
        turns = [(role or " ", text or " ") for role, text in made_up(rng, k % 40)]
        marks = [(role[:1], fault) for (role, _), fault in zip(turns, plain_faults(turns), strict=True)]
        cut = k % 7
        parts = [conversations.edit_table(marks[:cut]), conversations.edit_table(marks[cut:])]
        assert conversations.best_edits(parts) == conversations.best_edits([conversations.edit_table(marks)]) == plain_repair(turns)[:2]


@pytest.mark.parametrize("stretch", [1024, 3])
def test_repairs_are_the_cheapest(spark, monkeypatch, stretch):
    """The length of the stretches changes nothing."""
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    rng = random.Random(stretch)
    chats = {k: made_up(rng, k % 13 + 1) for k in range(150)} | {1000: made_up(rng, 700)}
    rows = [(k, 2 * n, role, text, "x") for k, turns in chats.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    repair = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, audit string"))
    found = {r.conv_id: r for r in conversations.repair_digests(repair).collect()}
    assert found.keys() == chats.keys()
    for k, turns in chats.items():
        turns = [(role if role is not None else " ", text if text is not None else " ") for role, text in turns]
        kinds = plain_faults(turns)
        cost, audit, kept = plain_repair(turns)
        pairs = zip(turns, turns[1:])
        row = found[k]
        assert (row.cost, row.audit) == (cost, audit)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        assert row.gaps == len(turns) - 1
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs)


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 3])
def test_lists_of_edits_are_in_alphabetical_order(monkeypatch, modulus):
    monkeypatch.setattr(conversations, "MODULUS", modulus)
    rng = random.Random(4)
    lists = [conversations.Edits()]
    for _ in range(200):
        lists.append(conversations.Edits(rng.choice(lists[-9:]), rng.choice("DK")))
    for a in lists:
        for b in lists:
            assert (a < b) == (str(a) < str(b))


def test_odd_conversations(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    rows = [
        (None, 1, "user", "no conversation."),
        (1, None, None, None),
        (2, None, "user", "hello."),
        (2, 5, "assistant", "x" * 500_000 + "."),
        (2, 9, "user", "hello."),
        (3, 1, "user", "again."),
        (3, 1, "user", "again."),
        (3, 2, "assistant", "fine."),
    ]
    repair = conversations.repair_conversations(spark.createDataFrame(rows, schema))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.audit, r.cost) for r in repair.audits.collect()}
    assert found == {1: (0, 1, 0, "D", 2), 2: (3, 0, 1, "KKD", 2), 3: (0, 0, 1, "KDK", 2)}
    empty = conversations.repair_conversations(spark.createDataFrame([], schema))
    assert conversations.repair_digests(empty).count() == empty.turns.count() == 0
