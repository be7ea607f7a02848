"""Find personal data by expanding anchors.

An Aho-Corasick automaton finds the anchors: at-signs, plus signs, digits,
link schemes and words that announce an identifier. At each anchor a small
parser grows the match to its exact boundaries and validates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.spans import count_of, span_text


class Span(NamedTuple):
    """A match of ``kind`` over code points ``start`` to ``end``, exclusive."""

    kind: str
    start: int
    end: int

    def __str__(self) -> str:
        return f"{self.kind}:{self.start}:{self.end}"


LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBER_PARTS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGIT_RUN = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN_LINK = re.compile(r"[A-Za-z0-9._~%!$&'*+,;=-]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+")
# Blanks are taken once and never given back, so a long run of them is read once.
ACCOUNT = re.compile(r"[ \t]*+(?:(?:number|no\.?|nr\.?)[ \t]*+)?(?:[:=#][ \t]*+)?([A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5,33})")

SCHEMES = ("http://", "https://", "ftp://")
ACCOUNT_CUES = ("iban", "account", "passport", "ssn")
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")


@cache
def anchors() -> ahocorasick.Automaton:
    """The automaton; each anchor carries its length and the parsers to try."""
    automaton = ahocorasick.Automaton()
    automaton.add_word("@", (1, ("email",)))
    automaton.add_word("+", (1, ("phone",)))
    for digit in "0123456789":
        automaton.add_word(digit, (1, ("ip", "card")))
    for kind, cues in (("login", SCHEMES), ("account", ACCOUNT_CUES)):
        for cue in cues:
            for spelling in {cue, cue.upper(), cue.capitalize()}:
                automaton.add_word(spelling, (len(cue), (kind,)))
    automaton.make_automaton()
    return automaton


def email(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """Grow left over the local part, no further than ``free``, and right over the domain."""
    start = at
    while start > free and LOCAL_PART.match(text, start - 1):
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end(), True) if domain else None


def ip(text: str, at: int, free: int) -> tuple[int, int, bool]:
    """Four numbers joined by points, none over 255; a run that is no address is passed over."""
    found = NUMBER_PARTS.match(text, at)
    if not found:
        return at, DIGIT_RUN.match(text, at).end(), False
    parts = [part.lstrip("0") for part in found[0].split(".")]
    return at, found.end(), all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def card(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """16 to 19 digits, single spaces or hyphens between them, with a right check digit."""
    found = CARD.match(text, at)
    if not found:
        return None
    digits = found[0].replace(" ", "").replace("-", "")
    return at, found.end(), 16 <= len(digits) <= 19 and luhn(digits)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def phone(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """An international number of 8 to 15 digits."""
    found = PHONE.match(text, at)
    return (at, found.end(), 8 <= sum(map(str.isdigit, found[0])) <= 15) if found else None


def login(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """The user and host of a link that carries a login name."""
    start = text.index("//", at) + 2
    found = LOGIN_LINK.match(text, start)
    return (start, found.end(), True) if found else None


def account(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """The identifier that follows a cue such as ``IBAN``; at least 6 of its characters are digits."""
    cue = re.compile("[A-Za-z]+").match(text, at)
    found = ACCOUNT.match(text, cue.end())
    if not found:
        return None
    # Words after the number are no part of it: it ends with the last group that holds a digit.
    groups = re.match(r"(?:[ -]?[A-Za-z0-9]*[0-9][A-Za-z0-9]*)+", found[1])
    if not groups or sum(map(str.isdigit, groups[0])) < 6:
        return None
    return found.start(1), found.start(1) + groups.end(), True


PARSERS = {"email": email, "ip": ip, "card": card, "phone": phone, "login": login, "account": account}


def personal_spans(text: str) -> list[Span]:
    """All personal data of a text, by kind and then by start.

    Matches of one kind do not overlap and are taken from the left; a match
    that fails validation is passed over whole.
    """
    free = dict.fromkeys(KINDS, 0)
    spans = []
    for last, (length, kinds) in anchors().iter(text):
        at = last - length + 1
        for kind in kinds:
            found = PARSERS[kind](text, at, free[kind]) if at >= free[kind] else None
            if found:
                start, free[kind], valid = found
                if valid:
                    spans.append(Span(kind, start, free[kind]))
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


SCHEMA = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
OUTPUT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))),
    ]
)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document with all its spans (an empty list where it has none).

    A null text counts as empty, null and repeated ids are carried along, and
    other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in personal_spans(text or "")] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, OUTPUT.field(1).type)], schema=OUTPUT)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, SCHEMA)


def personal_data_digests(found: DataFrame) -> DataFrame:
    """Counts of the plain kinds, a digest of their spans, and all spans as text."""
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
