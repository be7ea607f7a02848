"""Judge URLs by rules on hosts and paths.

Each URL is expanded into the expressions that a rule could have: the last
labels of its host with the first characters of its path. Expressions and
rules meet in an equi-join on a short hash prefix, the full digest confirms
the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_PREFIX = 8
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty if there is none."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), ASCII_UPPER, ASCII_UPPER.lower())


def url_path(url: Column) -> Column:
    """Path after the host, up to ``?`` or ``#``; empty if there is none."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page with its host, path, winning rule and verdict.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` and
    ``verdict``. A rule fits its host and all subdomains if the path of the URL
    starts with the rule's path. The longest fitting rule wins, then the one
    with the longest host, then the verdict that sorts last (``block`` over
    ``allow``). Without a fitting rule, ``rule`` is null and the verdict is
    ``default``. A null URL, or one without ``://``, has an empty host and path
    and fits no rule. Repeated pages each get a row; rules with nulls are
    ignored, and so are other columns.

    Spark broadcasts the rules if they are small; otherwise adaptive execution
    splits the expressions that a third of all URLs may share.
    """
    keyed = rules.select("host", "path", "verdict").dropna().select(
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.length("host").alias("host_length"),
            F.col("verdict"),
            F.concat("host", "path").alias("rule"),
        ).alias("match"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
        F.sha2(F.concat("host", "path"), 256).alias("rule_digest"),
    )
    # Rules have few distinct shapes: at most one for each label count and path length.
    shapes = [F.struct(F.lit(row[0]).alias("labels"), F.lit(row[1]).alias("path_length")) for row in keyed.select("labels", "path_length").distinct().collect()]
    counted = pages.groupBy("page_id", "url").agg(F.count("*").alias("copies"))
    parsed = counted.withColumns(
        {"host": F.coalesce(url_host(F.col("url")), F.lit("")), "path": F.coalesce(url_path(F.col("url")), F.lit(""))}
    )
    labels = F.split("host", r"\.")
    possible = F.filter(
        F.array(*shapes).cast("array<struct<labels: int, path_length: int>>"), lambda s: (s["labels"] <= F.size(labels)) & (s["path_length"] <= F.length("path")) & (F.col("host") != "")
    )
    digests = F.transform(
        possible,
        lambda s: F.sha2(
            F.concat(
                F.array_join(F.slice(labels, F.size(labels) - s["labels"] + 1, s["labels"]), "."),
                F.substring(F.col("path"), F.lit(1), s["path_length"]),
            ),
            256,
        ),
    )
    expressions = parsed.select("*", F.explode_outer(digests).alias("digest"))
    prefix = lambda digest: F.substring(digest, 1, HASH_PREFIX)
    best = (
        expressions.withColumn("prefix", prefix("digest"))
        .join(keyed.withColumn("prefix", prefix("rule_digest")), "prefix", "left")
        .groupBy("page_id", "url", "copies", "host", "path")
        .agg(F.max(F.when(F.col("digest") == F.col("rule_digest"), F.col("match"))).alias("match"))
    )
    return best.select(
        "page_id",
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.lit(default)).alias("verdict"),
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
    ).drop("copy")
