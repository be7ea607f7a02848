"""Repair the structure of conversations with the fewest changes.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. A dynamic program finds the
cheapest edits of a stretch of turns for every state it may begin and end in.
Lists of edits share their beginnings as linked nodes. Of equally cheap lists
the alphabetically first one wins: jumps over ancestors and rolling hashes find
the first difference of two lists, and shared nodes confirm what the hashes say.
Stretches are joined into whole conversations, so one of any length is repaired
by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.session import cut_lineage

#: Turns that one table of edits covers at most.
STRETCH = 1024
BASE, MODULUS = 257, (1 << 61) - 1
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
SOUND, BLANK, DUPLICATE, TRUNCATED = "", "blank", "duplicate", "truncated"

#: States: the turns so far are none, a system turn, or end with the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after keeping a turn, by the initial of its role and the state before.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The state after a turn whose role is free to choose.
CHOSEN = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = {"su", "ua", "au"}


class Edits:
    """A list of edits, known by its last one and the list before it."""

    __slots__ = ("edit", "hash", "length", "up")

    def __init__(self, before: Edits | None = None, edit: str = "") -> None:
        self.edit = edit
        #: The lists that are 1, 2, 4, ... edits shorter.
        self.up: list[Edits] = []
        self.length, self.hash = 0, 0
        if before:
            self.length, self.hash = before.length + 1, (before.hash * BASE + ord(edit)) % MODULUS
            while before:
                self.up.append(before)
                step = len(self.up) - 1
                before = before.up[step] if step < len(before.up) else None

    def first(self, length: int) -> Edits:
        """The list of the first ``length`` edits."""
        node, extra = self, self.length - length
        while extra:
            step = extra.bit_length() - 1
            node, extra = node.up[step], extra - (1 << step)
        return node

    def __lt__(self, other: Edits) -> bool:
        length = min(self.length, other.length)
        a, b = self.first(length), other.first(length)
        differ = None
        if a.hash != b.hash:
            for step in reversed(range(len(a.up))):
                if step < len(a.up) and a.up[step].hash != b.up[step].hash:
                    a, b = a.up[step], b.up[step]
            differ = a.edit, b.edit
            a, b = a.up[0], b.up[0]
        # Equal hashes mean equal lists only if they lead to one shared node with equal edits.
        while a is not b:
            if a.edit != b.edit:
                differ = a.edit, b.edit
            a, b = a.up[0], b.up[0]
        return differ[0] < differ[1] if differ else self.length < other.length

    def __str__(self) -> str:
        out, node = [], self
        while node.length:
            out.append(node.edit)
            node = node.up[0]
        return "".join(reversed(out))


Best = dict[int, tuple[int, Edits]]


def offer(best: Best, state: int, cost: int, before: Edits, edit: str) -> bool:
    """Keep the cheapest way to each state, and of equal ones the alphabetically first."""
    if state in best and best[state][0] < cost:
        return False
    way = cost, Edits(before, edit)
    if state in best and best[state][0] == cost and not way[1] < best[state][1]:
        return False
    best[state] = way
    return True


def with_inserts(best: Best) -> Best:
    """Also reach states by inserting turns."""
    changed = True
    while changed:
        changed = False
        for state, (cost, edits) in list(best.items()):
            changed |= offer(best, CHOSEN[state], cost + INSERT_COST, edits, INSERT)
    return best


Table = dict[tuple[int, int], tuple[int, str]]


def edit_table(turns: list[tuple[str, str]], entries: tuple[int, ...] = (START, SYSTEM, USER, ASSISTANT)) -> Table:
    """Cost and edits of the best repair, for each state before and after the turns.

    A turn is the initial of its role and its fault.
    """
    table = {}
    for entry in entries:
        best = with_inserts({entry: (0, Edits())})
        for initial, fault in turns:
            following: Best = {}
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            for state, (cost, edits) in best.items():
                offer(following, state, cost + DELETE_COST, edits, DELETE)
                if fault not in (BLANK, DUPLICATE):
                    if state in KEPT.get(initial, ()):
                        offer(following, KEPT[initial][state], cost + extra, edits, KEEP)
                    offer(following, CHOSEN[state], cost + extra + REROLE_COST, edits, REROLE)
            best = with_inserts(following)
        table |= {(entry, state): (cost, str(edits)) for state, (cost, edits) in best.items()}
    return table


def joined(left: Table, right: Table) -> Table:
    """The table of two stretches in a row.

    Lists of equal cost that repair the same turns never begin with one
    another, since an insert has a cost; so their order outlasts what follows.
    """
    table: Table = {}
    for (entry, middle), (cost, edits) in left.items():
        for (start, state), (more, rest) in right.items():
            if start == middle:
                way = cost + more, edits + rest
                table[entry, state] = min(table.get((entry, state), way), way)
    return table


def best_edits(tables: list[Table]) -> tuple[int, str]:
    """Cost and edits of the best repair of all stretches, joined pair by pair."""
    while len(tables) > 1:
        pairs = [joined(*tables[k : k + 2]) for k in range(0, len(tables) - 1, 2)]
        tables = pairs + tables[len(pairs) * 2 :]
    return min(tables[0][START, state] for state in (START, ASSISTANT) if (START, state) in tables[0])


def turn_rows(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, at, role, digest, text) of all turns of a known conversation."""
    text = F.coalesce("text", F.lit(" "))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        F.coalesce(F.col("turn").cast("string"), F.lit("")).alias("at"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.md5(text).alias("digest"),
        text.alias("text"),
    )


def faults(rows: DataFrame) -> DataFrame:
    """One row per turn with its first ``fault``; equal turns are told apart by ``copy``.

    Equal rows are counted before they are dealt out again, and a turn meets
    the first one of its role and text through a key that no other turn has.
    """
    white = " \t\n\v\f\r"
    end = F.right(F.rtrim("text", F.lit(white)), F.lit(1))
    distinct = rows.select("conv_id", "turn", "at", "role", "digest", end.alias("end")).groupBy(
        "conv_id", "turn", "at", "role", "digest", "end"
    ).agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn", "at"))["at"]
    firsts = distinct.groupBy("conv_id", "role", "digest").agg(first.alias("at")).withColumn("first", F.lit(True))
    fault = (
        F.when(F.col("end") == "", BLANK)
        .when(F.col("first").isNull() | (F.col("copy") > 0), DUPLICATE)
        .when(~F.col("end").isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    return (
        distinct.join(firsts, ["conv_id", "role", "digest", "at"], "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1)))
        .select("conv_id", "turn", "at", "role", "digest", "copy", fault.alias("fault"))
    )


TURN = pa.struct([("at", pa.string()), ("role", pa.string()), ("digest", pa.string()), ("fault", pa.string())])
WAY = pa.struct([("entry", pa.int32()), ("state", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
STRETCHES = pa.schema(
    [("conv_id", pa.int64()), ("place", pa.int64()), ("turns", pa.list_(TURN)), ("ways", pa.list_(WAY)), ("initials", pa.string())]
)
STRETCHES_SQL = """conv_id bigint, place bigint, turns array<struct<at: string, role: string, digest: string, fault: string>>,
    ways array<struct<entry: int, state: int, cost: bigint, edits: string>>, initials string"""


def stretches(turns: DataFrame) -> DataFrame:
    """Neighbouring turns of a conversation with the table of their edits; ``place`` orders the stretches."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        # The first conversation of a partition may have begun in the one before.
        last, open_turns, entries = None, [], (START, SYSTEM, USER, ASSISTANT)

        def stretch() -> dict:
            nonlocal place
            place += 1
            marks = [(t["role"][:1], t["fault"]) for t in open_turns]
            ways = [dict(entry=a, state=b, cost=c, edits=e) for (a, b), (c, e) in edit_table(marks, entries).items()]
            initials = "".join(initial or " " for initial, _ in marks)
            return dict(conv_id=last, place=place, turns=open_turns, ways=ways, initials=initials)

        for batch in batches:
            done = []
            for conv_id, rows in groupby(batch.to_pylist(), key=lambda row: row["conv_id"]):
                for row in rows:
                    if open_turns and (conv_id != last or len(open_turns) == STRETCH):
                        done.append(stretch())
                        entries = (START, SYSTEM, USER, ASSISTANT) if conv_id == last else (START,)
                        open_turns = []
                    last = conv_id
                    open_turns.append(row)
            yield pa.RecordBatch.from_pylist(done, schema=STRETCHES)
        if open_turns:
            yield pa.RecordBatch.from_pylist([stretch()], schema=STRETCHES)

    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest"), F.col("copy")]
    return turns.repartitionByRange(*order).sortWithinPartitions(*order).drop("turn", "copy").mapInArrow(cut, STRETCHES_SQL)


class Repair(NamedTuple):
    """``audits`` has one row per conversation and ``turns`` one per turn that it has after the repair."""

    audits: DataFrame
    turns: DataFrame


CUT = pa.struct([("place", pa.int64()), ("entry", pa.int32()), ("edits", pa.string())])
AUDITS = pa.schema(
    [("conv_id", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("cuts", pa.list_(CUT))]
)


def after(state: int, edit: str, initial: str) -> int:
    """The state that an edit leads to."""
    if edit == DELETE:
        return state
    return KEPT[initial][state] if edit == KEEP else CHOSEN[state]


def cut_edits(audit: str, initials: list[str]) -> list[tuple[int, str]]:
    """State before and edits of each stretch, given the initials of its turns.

    Inserts between two stretches go with the earlier one.
    """
    out, state, at = [], START, 0
    for stretch in initials:
        start, entry, turn = at, state, 0
        while at < len(audit) and (turn < len(stretch) or audit[at] == INSERT):
            inserted = audit[at] == INSERT
            state = after(state, audit[at], "" if inserted else stretch[turn])
            turn += not inserted
            at += 1
        out.append((entry, audit[start:at]))
    return out


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Join the stretches of every conversation and choose its edits."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                found = row["parts"]
                tables = [{(w["entry"], w["state"]): (w["cost"], w["edits"]) for w in p["ways"]} for p in found]
                cost, audit = best_edits(tables)
                initials = [p["initials"] for p in found]
                whole = "".join(initials)
                illegal = sum(whole[k : k + 2] not in FOLLOWS for k in range(len(whole) - 1))
                places = (p["place"] for p in found)
                cuts = [dict(place=p, entry=e, edits=x) for p, (e, x) in zip(places, cut_edits(audit, initials), strict=True)]
                out.append(dict(conv_id=row["conv_id"], illegal=illegal, cost=cost, audit=audit, cuts=cuts))
            yield pa.RecordBatch.from_pylist(out, schema=AUDITS)

    together = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "ways", "initials"))).alias("parts"))
    return together.mapInArrow(
        choose, "conv_id bigint, illegal bigint, cost bigint, audit string, cuts array<struct<place: bigint, entry: int, edits: string>>"
    )


REPAIRED = pa.schema(
    [("conv_id", pa.int64()), ("place", pa.int64()), ("step", pa.int64())]
    + [(name, pa.string()) for name in ("edit", "new_role", "at", "role", "digest")]
)


def repaired_turns(parts: DataFrame, audits: DataFrame, rows: DataFrame) -> DataFrame:
    """The turns after the repair, ordered by ``place`` and ``step`` within a conversation."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                turns, state = iter(row["turns"]), row["entry"]
                for step, edit in enumerate(row["edits"]):
                    turn = {"role": ""} if edit == INSERT else next(turns)
                    state = after(state, edit, turn["role"][:1])
                    if edit != DELETE:
                        role = turn["role"] if edit == KEEP else ROLES[state]
                        place = dict(conv_id=row["conv_id"], place=row["place"], step=step, edit=edit, new_role=role)
                        out.append(place | {name: turn.get(name) for name in ("at", "role", "digest")})
            yield pa.RecordBatch.from_pylist(out, schema=REPAIRED)

    cuts = audits.select("conv_id", F.explode("cuts").alias("cut")).select("conv_id", "cut.*")
    found = parts.select("conv_id", "place", "turns").join(cuts, ["conv_id", "place"]).mapInArrow(
        apply, ", ".join(f"{f.name} {'bigint' if f.type == pa.int64() else 'string'}" for f in REPAIRED)
    )
    keys = ["conv_id", "at", "role", "digest"]
    texts = rows.groupBy(keys).agg(F.any_value("text").alias("text"))
    return found.join(texts, keys, "left").select(
        "conv_id", "place", "step", "edit", F.col("new_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


class Repair(NamedTuple):
    """What was wrong with each conversation, and the turns that it has after the repair."""

    audits: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair conversations, given as rows of conv_id, turn, role and text.

    ``audits`` has one row per conversation: conv_id; gaps, the turn numbers
    missing between the first and the last; the turns whose first fault is
    blank, duplicate or truncated; illegal, the neighbours whose roles may not
    follow one another; cost; and audit, the initials of the edits (keep,
    rerole, delete, insert). ``turns`` has the repaired turns in order of place
    and step, with their edit, role and text.

    Turns are taken by number, those without one first, and by role and digest
    where numbers repeat. A null role or text counts as one space. Rows without a conv_id are left
    out, repeated rows are duplicates, texts of any length stay whole, and
    other columns are ignored.
    """
    rows = turn_rows(turns)
    marked = cut_lineage(faults(rows))
    parts = cut_lineage(stretches(marked))
    audits = cut_lineage(audit_conversations(parts))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)),
    )
    return Repair(counts.join(audits.drop("cuts"), "conv_id"), repaired_turns(parts, audits, rows))


def repair_digests(repair: Repair) -> DataFrame:
    """The audits with ``repaired_sha256``, the digest of the repaired ``role:text`` lines.

    The lines of a conversation pass one after the other, so none is held whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"conv_id": pa.array([last], pa.int64()), "repaired_sha256": [state.hexdigest()]})

        for batch in batches:
            for conv_id, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state and conv_id == last:
                    state.update(b"\n")
                else:
                    if state:
                        yield done()
                    last, state = conv_id, hashlib.sha256()
                state.update(line.encode())
        if state:
            yield done()

    lines = repair.turns.select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "line")
    digests = ordered.mapInArrow(digest, "conv_id bigint, repaired_sha256 string")
    empty = F.sha2(F.lit("").cast("binary"), 256)
    return repair.audits.join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", empty))
