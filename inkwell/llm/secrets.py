"""Find and mask secrets with Spark's own functions.

Plain patterns find credentials that stand for themselves. Weaker candidates,
such as a short password, count only as part of a set: interval joins link
them with a login name and an endpoint nearby in the same text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.llm.spans import count_of, span_text


class Rule(NamedTuple):
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters."""

    pattern: str
    group: int
    least: int


GIVEN = r"""["']?\x20*[:=]\x20*["']?"""
BASE_RULES = {
    "assign": Rule(r"((?i:password|passwd|secret|token|api_?key))" + GIVEN + r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    # Of these two, a match starts where its run of characters does, so the length can stand in the pattern.
    "access": Rule(r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": Rule(r"[0-9a-f]{16,}", 0, 16),
}
LINKED_KIND = "linked"
LINKED_RULES = {
    LINKED_KIND: Rule(
        r"(?i:pass|pwd|password|passwd|passphrase|secret|pin|(?:secret|private)[\x20_-]?(?:access[\x20_-]?)?key)" + GIVEN + r"([^\s\"',;]+)", 1, 4
    ),
    # An access key id is known by its form, with or without a name before it.
    "login": Rule(
        r"(?:(?i:user|username|user_?id|login|client_?id|access_?key_?id)" + GIVEN + r"|(?=AKIA[A-Z0-9]{14}))([^\s\"',;]+)", 1, 2
    ),
    # A scheme starts where its run of characters does, so that each run is read once.
    "endpoint": Rule(
        r"(?:(?i:host|server|endpoint)" + GIVEN + r"|(?<![a-z0-9+])[0-9+]*+[a-z][a-z0-9+]*+://)([^\s\"',;]+)", 1, 4
    ),
}
#: Parts of one credential start within this many characters of each other.
SCOPE = 300
BLOCK = 256
MASK = "[SECRET]"
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)


def spans(text: Column, kind: str, rule: Rule) -> Column:
    """Spans of a rule's matches, from the left and without overlaps.

    A match starts after all texts between the matches before it and after
    these matches; block sums keep that addition short in texts with many.
    """
    pattern = F.lit(rule.pattern)
    matches = F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gaps"),
    )

    def placed(m: Column) -> Column:
        steps = F.transform(m["whole"], lambda w, i: F.length(w) + F.get(m["gaps"], i))
        return let(steps, lambda s: let(block_sums(s), lambda b: placed_spans(m, s, b)))

    def block_sums(steps: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.floor(F.size(steps) / BLOCK).cast("int")),
            lambda k: total(F.slice(steps, k * BLOCK + 1, BLOCK)),
        )

    def placed_spans(m: Column, steps: Column, blocks: Column) -> Column:
        def span(whole: Column, i: Column) -> Column:
            block = F.floor(i / BLOCK).cast("int")
            end = total(F.slice(blocks, 1, block)) + total(F.slice(steps, block * BLOCK + 1, i % BLOCK + 1))
            return F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(whole)).cast("bigint").alias("start"),
                end.cast("bigint").alias("end"),
                (F.length(F.get(m["value"], i)) >= rule.least).alias("valid"),
            )

        return F.transform(m["whole"], span)

    found = F.filter(let(matches, placed), lambda s: s["valid"])
    found = F.transform(found, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def by_start(found: Column) -> Column:
    """Spans by start; on ties in the order the rules are listed."""
    kinds = F.array(*map(F.lit, (*BASE_RULES, LINKED_KIND)))
    keyed = F.transform(found, lambda s: F.struct(s["start"].alias("at"), F.array_position(kinds, s["kind"]).alias("order"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def linked_secrets(texts: DataFrame) -> DataFrame:
    """(key, linked): weak secrets that have a login name and an endpoint in scope.

    ``texts`` has ``key`` and ``text``. Each part is listed under its own
    stretch of ``SCOPE`` characters and both neighbours, so the joins compare
    only parts that are close, and as semi-joins they make no pairs.
    """
    whole = texts
    for rule in LINKED_RULES.values():
        whole = whole.where(F.col("text").rlike(rule.pattern))

    def parts(kind: str) -> DataFrame:
        found = whole.select("key", F.explode(spans(F.col("text"), kind, LINKED_RULES[kind])).alias("span"))
        return found.withColumn("scope", F.floor(F.col("span.start") / SCOPE))

    secrets = parts(LINKED_KIND).alias("secret")
    for kind in ("login", "endpoint"):
        near = parts(kind).select("key", "span", F.explode(F.sequence(F.col("scope") - 1, F.col("scope") + 1)).alias("scope"))
        secrets = secrets.join(
            near.alias("part"),
            (F.col("secret.key") == F.col("part.key"))
            & (F.col("secret.scope") == F.col("part.scope"))
            & (F.abs(F.col("secret.span.start") - F.col("part.span.start")) <= SCOPE),
            "left_semi",
        ).alias("secret")
    return secrets.groupBy("key").agg(F.collect_set("span").alias(LINKED_KIND))


def located(documents: DataFrame) -> DataFrame:
    """(document, found): every row as a struct, and all its secrets by start."""
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select(
        F.struct("*").alias("document"), F.md5(F.concat_ws(":", "doc_id", text)).alias("key"), text.alias("text")
    )
    base = F.concat(*(spans(F.col("text"), kind, rule) for kind, rule in BASE_RULES.items()))
    return (
        keyed.withColumn("base", base)
        .join(linked_secrets(keyed.select("key", "text")), "key", "left")
        .select("document", by_start(F.concat("base", F.coalesce(LINKED_KIND, F.array().cast(SPANS)))).alias("found"))
    )


def find_secrets(documents: DataFrame) -> DataFrame:
    """The documents with ``secrets``: all their spans by start, or an empty list.

    Spans count code points, and their end is exclusive. A null text has none,
    and repeated rows are alike. All columns of the documents stay as they are,
    but one named ``secrets`` is replaced.
    """
    return located(documents).select(F.col("document").withField("secrets", F.col("found")).alias("document")).select("document.*")


def masked(text: Column, found: Column) -> Column:
    """The text with every stretch covered by spans (in order of start) replaced by a mask."""

    def before(span: Column, i: Column) -> Column:
        free = F.coalesce(F.array_max(F.transform(F.slice(found, 1, i), lambda s: s["end"])), F.lit(0))
        own = F.substring(text, (free + 1).cast("int"), F.greatest(span["start"] - free, F.lit(0)).cast("int"))
        return F.when((i > 0) & (span["start"] < free), F.lit("")).otherwise(F.concat(own, F.lit(MASK)))

    last = F.array_max(F.transform(found, lambda s: s["end"]))
    rest = F.substring(text, (last + 1).cast("int"), F.length(text))
    return F.when(F.size(found) > 0, F.concat(F.array_join(F.transform(found, before), ""), rest)).otherwise(text)


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The documents with their secrets masked; a null text stays null."""
    text = masked(F.col("document.text"), F.col("found"))
    return located(documents).select(F.col("document").withField("text", text).alias("document")).select("document.*")


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts of the plain kinds, a digest of their spans, and all spans as text."""
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_RULES))
    return found.select(
        F.col("doc_id").cast("bigint"),
        *(count_of(F.col("secrets"), kind).alias(f"n_{kind}") for kind in BASE_RULES),
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"),
    )
