"""Header metadata of current books and the reports built on it.

Fields are extracted from every version of a book file before the newest
version is chosen, so the shuffle by path carries a few short strings and
never the text (see ``inkwell.sources.landing.current_book_fields``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions import headers as H
from inkwell.functions.text import drop_stop_words, has_body, terms, strip_boilerplate
from inkwell.operators.features import book_tokens, stop_word_list
from inkwell.sources.landing import current_book_fields, current_books, is_book_path, name_of


def _content() -> Column:
    return F.col("content")


# Per-version fields that the metadata jobs can ask for, by output name.
FIELDS: dict[str, Callable[[], Column]] = {
    "title": lambda: H.extract_title(_content()),
    "release_year": lambda: H.extract_release_year(_content()),
    "language": lambda: H.extract_language(_content()),
    "encoding": lambda: H.extract_encoding(_content()),
    "author": lambda: H.extract_author(_content()),
    "year": lambda: H.extract_year(_content()),
    "strict_year": lambda: H.strict_year_int(_content()),
    "has_body": lambda: has_body(_content()),
    "size_bytes": lambda: F.col("size_bytes"),
    "n_replacement": lambda: (F.length(_content()) - F.length(F.replace(_content(), F.lit("\ufffd"), F.lit("")))).cast("bigint"),
    "has_bom": lambda: _content().startswith("\ufeff"),
    "utf8_bytes": lambda: F.octet_length(_content()).cast("bigint"),
}

METADATA_COLUMNS = ["title", "release_year", "language", "encoding"]


def book_fields(files: DataFrame, names: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """Current books with the requested per-version fields: path, file_name, fields..."""
    derived = {n: FIELDS[n]() for n in names}
    derived.update(extra or {})
    fields = current_book_fields(files, derived)
    return fields.select("path", name_of("path").alias("file_name"), *derived)


def book_metadata(files: DataFrame) -> DataFrame:
    """Title, strict release year, language and encoding of every current book.

    ``file_name`` is the full path URI. Books without any field keep a row
    of empty strings.
    """
    return book_fields(files, METADATA_COLUMNS).select(F.col("path").alias("file_name"), *METADATA_COLUMNS)


def avg_title_length(metadata: DataFrame) -> DataFrame:
    """Mean length in characters of the non-empty titles; NULL without titles."""
    return metadata.where(F.col("title") != "").agg(F.avg(F.length("title")).cast("double").alias("avg_title_length"))


def releases_per_year(metadata: DataFrame) -> DataFrame:
    """Books per strict release year, books without one left out."""
    return (
        metadata.where(F.col("release_year") != "")
        .groupBy("release_year")
        .agg(F.count(F.lit(1)).alias("n_books"))
    )


def books_per(metadata: DataFrame, field: str) -> DataFrame:
    """Books per value of ``field``, the empty value as its own group."""
    return metadata.groupBy(field).agg(F.count(F.lit(1)).alias("n_books"))


def metadata_completeness(fields: DataFrame) -> DataFrame:
    """How many books carry each header field: field, n_present, n_missing."""
    order = ["title", "release_year", "language", "encoding", "author", "year"]

    def present(name: str) -> Column:
        c = F.col(name)
        if name == "year":
            return F.count(c)
        return F.count(F.when(c != "", F.lit(1)))

    counts = fields.agg(F.count(F.lit(1)).alias("_n"), *[present(n).alias(n) for n in order])
    stacked = counts.select(
        "_n",
        F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("n_present")) for n in order])).alias("s"),
    )
    return stacked.select(
        "s.field",
        F.col("s.n_present").cast("bigint").alias("n_present"),
        (F.col("_n") - F.col("s.n_present")).cast("bigint").alias("n_missing"),
    )


def header_quarantine(fields: DataFrame) -> DataFrame:
    """One row per (file_name, reason) for each failed header check."""
    checks = [
        ("no_title", F.col("title") == ""),
        ("no_author", F.col("author") == ""),
        ("no_year", F.col("year").isNull()),
        ("no_language", F.col("language") == ""),
        ("no_encoding", F.col("encoding") == ""),
        ("no_markers", ~F.col("has_body")),
    ]
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (
        fields.select("file_name", F.explode(reasons).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def author_summary(fields: DataFrame) -> DataFrame:
    """Per raw author string: books, distinct years and the year span."""
    return (
        fields.where(F.col("author") != "")
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("n_books"),
            F.count_distinct("year").alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def release_year_rule_gaps(fields: DataFrame) -> DataFrame:
    """Books where the strict and the lenient year rules disagree (NULL is a value)."""
    return fields.where(~F.col("strict_year").eqNullSafe(F.col("year"))).select(
        "file_name", F.col("strict_year"), F.col("year").alias("lenient_year")
    )


def decode_problem_files(fields: DataFrame) -> DataFrame:
    """Books with U+FFFD characters or a leading byte-order mark."""
    return fields.where((F.col("n_replacement") > 0) | F.col("has_bom")).select(
        "file_name",
        "n_replacement",
        "has_bom",
        F.col("encoding").alias("declared_encoding"),
        (F.col("size_bytes") - F.col("utf8_bytes")).alias("byte_gap"),
    )


def content_term_count(stop_words: list[str]) -> Column:
    """Number of non-empty TF-IDF terms of a version's body, stop words removed."""
    kept = drop_stop_words(terms(strip_boilerplate(_content())), stop_words)
    return F.size(F.filter(kept, lambda t: t != "")).cast("bigint")


def sized_books(files: DataFrame, stop_words: DataFrame) -> DataFrame:
    """path, language, size_bytes and n_terms of every current book.

    Terms are counted per file version before the newest is chosen. A
    stop-word list too long for an expression is removed by a join instead.
    """
    words = stop_word_list(stop_words)
    if words is not None:
        return book_fields(files, ["language", "size_bytes"], {"n_terms": content_term_count(words)})
    tokens = book_tokens(current_books(files), stop_words, key="path")
    n_terms = F.size(F.filter("tokens", lambda t: t != "")).cast("bigint")
    return book_fields(files, ["language", "size_bytes"]).join(tokens.select("path", n_terms.alias("n_terms")), "path")


def corpus_size_by_language(fields: DataFrame) -> DataFrame:
    """Per declared language: books, stored bytes, terms and the largest book."""
    return fields.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.sum("n_terms").cast("bigint").alias("n_terms"),
        F.max("size_bytes").cast("bigint").alias("max_book_bytes"),
    )


def metadata_change_log(files: DataFrame) -> DataFrame:
    """What each revision of a book file changed in its header: path, changed_at, field, old_value, new_value.

    The versions of a path are its distinct ``modified_at``, a missing one
    being the oldest; of several rows the one that landed last stands. They
    follow one another by that time, so neither repeated deliveries nor the
    order of arrival matter. The first version of a path changes nothing.
    """
    names = [*METADATA_COLUMNS, "author"]
    versions = (
        files.where(is_book_path("path") & (F.col("content") != ""))
        .select("path", "modified_at", "landed_at", F.struct(*[FIELDS[n]().alias(n) for n in names]).alias("new"))
        .groupBy("path", "modified_at")
        .agg(F.max_by("new", "landed_at").alias("new"))
    )
    in_time = Window.partitionBy("path").orderBy(F.asc_nulls_first("modified_at"))
    changes = [
        F.struct(F.lit(n).alias("field"), F.col(f"old.{n}").alias("old_value"), F.col(f"new.{n}").alias("new_value"))
        for n in names
    ]
    return (
        versions.withColumn("old", F.lag("new").over(in_time))
        .where("old is not null and old <> new")
        .select("path", F.col("modified_at").alias("changed_at"), F.inline(F.array(*changes)))
        .where("old_value <> new_value")
    )
