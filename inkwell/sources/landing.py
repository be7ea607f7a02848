"""The book folder as the batch jobs see it.

The landing table holds every delivered version of every file. The current
version of a path is the one with the greatest ``modified_at`` (a missing
time counts as oldest), then the greatest ``landed_at``; exact redeliveries
tie and any one of them stands.

Jobs that need only a few short fields derive them from every version first
and pick the newest version afterwards, so the shuffle by path carries those
fields instead of whole file texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Folder of the corpus books inside the landing namespace, and the suffix of
# a book file.
BOOK_FOLDER_SUFFIX = "/corpus/books"
BOOK_SUFFIX = ".txt"


def folder_of(path: Column | str) -> Column:
    """Everything before the last '/' of a path ('' when there is none)."""
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"^(.*)/[^/]*$", 1)


def name_of(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def in_book_folder(path: Column | str = "path") -> Column:
    return folder_of(path).endswith(BOOK_FOLDER_SUFFIX)


def is_txt(path: Column | str = "path") -> Column:
    return name_of(path).endswith(BOOK_SUFFIX)


def is_hidden(path: Column | str = "path") -> Column:
    name = name_of(path)
    return name.startswith("_") | name.startswith(".")


def is_book_path(path: Column | str = "path") -> Column:
    """Path rules of a corpus book: in the book folder, '.txt', not hidden."""
    return in_book_folder(path) & is_txt(path) & ~is_hidden(path)


def version_order() -> Column:
    """Sort key of a file version: newer modification time, then later landing.

    Structs compare field by field with nulls lowest, so a missing
    ``modified_at`` is the oldest.
    """
    return F.struct(F.col("modified_at"), F.col("landed_at"))


def newest_versions(versions: DataFrame, fields: list[str], key: str = "path") -> DataFrame:
    """One row per ``key`` holding ``fields`` of its newest version.

    ``versions`` must carry ``modified_at`` and ``landed_at``. The choice is an
    aggregate, so a path delivered very many times is reduced map-side
    before the shuffle instead of landing whole in one task.
    """
    payload = F.struct(*[F.col(c) for c in fields])
    return (
        versions.groupBy(key)
        .agg(F.max_by(payload, version_order()).alias("_newest"))
        .select(key, *[F.col(f"_newest.{c}").alias(c) for c in fields])
    )


def current_books(files: DataFrame) -> DataFrame:
    """One row per current book: path, file_name, text, size_bytes.

    A path is a book when its newest version lies directly in the book
    folder, is named ``*.txt`` (case-sensitive), is not hidden or temporary
    (``_``/``.`` prefix) and is not empty. Text is kept exactly as stored.
    """
    newest = newest_versions(
        files.where(is_book_path("path")).select("path", "modified_at", "landed_at", "size_bytes", "content"),
        ["size_bytes", "content"],
    )
    return newest.where(F.col("content") != "").select(
        "path",
        name_of("path").alias("file_name"),
        F.col("content").alias("text"),
        "size_bytes",
    )


def current_book_fields(files: DataFrame, derived: dict[str, Column]) -> DataFrame:
    """Current books with only ``derived`` columns computed from each version.

    ``derived`` maps output names to expressions over ``path`` and
    ``content``. They are evaluated per version before the newest one is
    chosen, so the text itself never crosses the shuffle.
    """
    cols = [F.col("path"), F.col("modified_at"), F.col("landed_at"), (F.col("content") != "").alias("_has_text")]
    cols += [expr.alias(name) for name, expr in derived.items()]
    newest = newest_versions(files.where(is_book_path("path")).select(*cols), ["_has_text", *derived])
    return newest.where("_has_text").drop("_has_text")


def current_book_names(files: DataFrame) -> DataFrame:
    """path and file_name of every current book, without carrying any text."""
    return current_book_fields(files, {}).select("path", name_of("path").alias("file_name"))


def file_catalog(files: DataFrame) -> DataFrame:
    """Directory listing of the book folder: path, file_name, size_bytes, modified_at.

    Only the folder and the case-sensitive '.txt' suffix filter, as in a
    plain listing: empty and hidden '.txt' files are listed. The content
    column is never read.
    """
    listed = files.where(in_book_folder("path") & is_txt("path")).select(
        "path", "modified_at", "landed_at", "size_bytes"
    )
    newest = newest_versions(listed, ["size_bytes", "modified_at"])
    return newest.select("path", name_of("path").alias("file_name"), "size_bytes", "modified_at")


def skipped_files_report(files: DataFrame) -> DataFrame:
    """Every path the corpus jobs do not read, with the first reason that applies.

    Reasons, in order: 'sub_folder', 'hidden', 'not_txt', 'empty'.
    """
    newest = newest_versions(
        files.select("path", "modified_at", "landed_at", "size_bytes", (F.col("content") == "").alias("_empty")),
        ["size_bytes", "_empty"],
    )
    reason = (
        F.when(~in_book_folder("path"), F.lit("sub_folder"))
        .when(is_hidden("path"), F.lit("hidden"))
        .when(~is_txt("path"), F.lit("not_txt"))
        .when(F.col("_empty"), F.lit("empty"))
    )
    return newest.select("path", reason.alias("reason"), "size_bytes").where(F.col("reason").isNotNull())


def file_version_history(files: DataFrame) -> DataFrame:
    """How each path was delivered.

    n_rows, n_versions (distinct modified_at and content), n_repeated (rows
    beyond the distinct whole rows), n_late (landed more than a day after
    modification), first_landed_at and last_landed_at. Content is compared
    through its SHA-256 digest and length, so the shuffle carries no text.
    """
    digest = F.concat_ws(":", F.sha2(F.col("content"), 256), F.length("content").cast("string"))
    rows = files.select(
        "path",
        "modified_at",
        "landed_at",
        "size_bytes",
        digest.alias("_digest"),
    )
    late = F.col("modified_at").isNotNull() & (
        F.col("landed_at") > F.col("modified_at") + F.expr("INTERVAL 24 HOURS")
    )
    # Distinct whole rows per path: collapse exact duplicates first.
    per_row = rows.groupBy("path", "modified_at", "landed_at", "size_bytes", "_digest").agg(
        F.count(F.lit(1)).alias("_copies"), F.max(late.cast("int")).alias("_late")
    )
    per_version = per_row.groupBy("path", "modified_at", "_digest").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.sum(F.col("_late") * F.col("_copies")).alias("_late_rows"),
        F.min("landed_at").alias("_first"),
        F.max("landed_at").alias("_last"),
    )
    return per_version.groupBy("path").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        (F.sum("_rows") - F.sum("_distinct_rows")).cast("bigint").alias("n_repeated"),
        F.sum("_late_rows").cast("bigint").alias("n_late"),
        F.min("_first").alias("first_landed_at"),
        F.max("_last").alias("last_landed_at"),
    )
