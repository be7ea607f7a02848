"""How the corpus grew: its size at the end of every month.

Nothing is worked out month by month. Each version of a book is current for
a span of months, and so is each word, author and release year while any current
book has it. What a span adds at its start and takes away after its end is summed
over the months, so the work follows the versions, however many months there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.text import words
from inkwell.operators.metadata import FIELDS
from inkwell.session import cut_lineage
from inkwell.sources.landing import is_book_path, version_order

MEASURES = ["n_books", "n_words", "n_distinct_words", "n_authors", "n_edges"]


def utc_month(at: Column) -> Column:
    """First day of the month of an instant in UTC, whatever the session time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(86400 * 1000000)).cast("int")), "month")


def current_spans(files: DataFrame) -> DataFrame:
    """Months at whose end each version is current: start, end (null: still is), n_words, words, author, year.

    ``words`` are the different ones, so the shuffle carries vocabularies instead
    of texts. A path is first reduced to one version a month.
    """
    fields = F.struct(
        (F.col("content") != "").alias("has_text"), F.size("all_words").cast("bigint").alias("n_words"),
        F.array_distinct("all_words").alias("words"), FIELDS["author"]().alias("author"), FIELDS["year"]().alias("year"),
    )
    newest = (
        files.where(is_book_path("path"))
        .withColumn("all_words", words("content"))
        .select("path", "modified_at", "landed_at", utc_month(F.col("landed_at")).alias("start"), fields.alias("book"))
        .groupBy("path", "start")
        .agg(F.max(version_order()).alias("version"), F.max_by("book", version_order()).alias("book"))
    )
    in_time = Window.partitionBy("path").orderBy("start")
    before = F.max("version").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    standing = newest.withColumn("before", before).where("before is null or version > before")
    return standing.select("start", F.lead("start").over(in_time).alias("end"), "book.*").where("has_text")


def steps(spans: DataFrame, keys: list[str], amount: Column) -> DataFrame:
    """What spans add at their start and take away at their end: keys, month, step."""
    ends = F.array(
        F.struct(F.col("start").alias("month"), amount.cast("bigint").alias("step")),
        F.struct(F.col("end").alias("month"), (-amount).cast("bigint").alias("step")),
    )
    changed = spans.select(*keys, F.inline(ends)).where("month is not null")
    return changed.groupBy(*keys, "month").agg(F.sum("step").alias("step")).where("step <> 0")


def levels(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Spans in which the sum of a key's steps stays the same and is not 0: keys, start, end, n."""
    in_time = Window.partitionBy(*keys).orderBy("month")
    level = changes.select(*keys, F.col("month").alias("start"), F.lead("month").over(in_time).alias("end"), F.sum("step").over(in_time).alias("n"))
    return level.where("n > 0")


def present(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Steps of 1 where the first current book with a key comes and the last one goes: keys, month, step."""
    return steps(levels(steps(spans, keys, F.lit(1)), keys), keys, F.lit(1))


def influences(counts: DataFrame, keys: list[str], window: int) -> DataFrame:
    """Steps in the number of pairs whose second year is up to ``window`` years after the first: month, step.

    ``counts`` has year, start, end and n. Only rows equal in ``keys`` are paired.
    """
    later = counts.select(*keys, F.col("year").alias("later"), F.col("start").alias("start2"), F.col("end").alias("end2"), F.col("n").alias("n2"))
    reached = counts.withColumn("later", F.explode(F.sequence("year", F.col("year") + window)))
    both = reached.join(later, [*keys, "later"]).select(
        F.greatest("start", "start2").alias("start"), F.least("end", "end2").alias("end"), (F.col("n") * F.col("n2")).alias("n")
    )
    return steps(both.where("end is null or start < end"), [], F.col("n"))


def growth(files: DataFrame, window: int = 5) -> DataFrame:
    """Size of the corpus at the end of each month in which files landed, or between such months.

    Returns month, n_books, n_words, n_distinct_words, n_authors and n_edges, the
    edges of the influence graph. They are counted from the authors per release
    year, less the pairs that an author forms with themselves.
    """
    spans = cut_lineage(current_spans(files))
    dated = spans.where("author <> '' and year is not null")
    author_years = cut_lineage(present(dated, ["author", "year"]))
    per_author = levels(author_years, ["author", "year"])
    per_year = levels(author_years.groupBy("year", "month").agg(F.sum("step").alias("step")).where("step <> 0"), ["year"])
    changes = {
        "n_books": [steps(spans, [], F.lit(1))],
        "n_words": [steps(spans, [], F.col("n_words"))],
        "n_distinct_words": [present(spans.select("start", "end", F.explode("words").alias("word")), ["word"])],
        "n_authors": [present(dated, ["author"])],
        "n_edges": [influences(per_year, [], window), influences(per_author, ["author"], window).withColumn("step", -F.col("step"))],
    }
    listed = [part.select("month", F.lit(name).alias("measure"), "step") for name, parts in changes.items() for part in parts]
    moved = reduce(DataFrame.unionByName, listed).groupBy("month").pivot("measure", MEASURES).agg(F.sum("step"))
    landed = files.agg(utc_month(F.min("landed_at")).alias("first"), utc_month(F.max("landed_at")).alias("last"))
    months = landed.where("first is not null").select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    so_far = Window.orderBy("month")
    return months.join(moved, "month", "left").select(
        "month", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(name) for name in MEASURES]
    )
