"""Header metadata jobs and the corpus reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.headers import extract_language
from inkwell.functions.text import strip_boilerplate, terms
from inkwell.operators import features as T
from inkwell.operators import metadata as M
from inkwell.operators import upsert as U
from inkwell.operators.growth import growth
from inkwell.operators.languages import fit_languages, guess_languages
from inkwell.operators.revisions import text_changes
from inkwell.sources import landing, sinks, tables
from inkwell.session import cut_lineage, fresh_folder


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.ebook_files(spark, folder)


def book_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Title, strict year, language and encoding per current book (file_name = full URI)."""
    return M.book_metadata(_files(spark, folder))


def book_metadata_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Extract metadata of every current book and overwrite ``output`` with one CSV file."""
    target = output or fresh_folder(spark, "book_metadata")
    sinks.write_single_csv(book_metadata(spark, folder), target)
    return sinks.read_csv_strings(spark, target, ["file_name", *M.METADATA_COLUMNS])


def avg_title_length(spark: SparkSession, folder: str) -> DataFrame:
    return M.avg_title_length(M.book_fields(_files(spark, folder), ["title"]))


def releases_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return M.releases_per_year(M.book_fields(_files(spark, folder), ["release_year"]))


def books_per_language(spark: SparkSession, folder: str) -> DataFrame:
    return M.books_per(M.book_fields(_files(spark, folder), ["language"]), "language")


def books_per_encoding(spark: SparkSession, folder: str) -> DataFrame:
    return M.books_per(M.book_fields(_files(spark, folder), ["encoding"]), "encoding")


def metadata_completeness(spark: SparkSession, folder: str) -> DataFrame:
    names = ["title", "release_year", "language", "encoding", "author", "year"]
    return M.metadata_completeness(M.book_fields(_files(spark, folder), names))


def header_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Current books with every field the header checks look at."""
    names = ["title", "author", "year", "language", "encoding", "has_body"]
    return M.book_fields(_files(spark, folder), names)


def header_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Books failing a header check, one row per reason, written to a quarantine table."""
    target = output or fresh_folder(spark, "header_quarantine")
    sinks.write_table(M.header_quarantine(header_checks(spark, folder)), target)
    return spark.read.parquet(target)


def author_summary(spark: SparkSession, folder: str) -> DataFrame:
    return M.author_summary(M.book_fields(_files(spark, folder), ["author", "year"]))


def release_year_rule_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return M.release_year_rule_gaps(M.book_fields(_files(spark, folder), ["strict_year", "year"]))


def metadata_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Audit trail of the header fields: one row per revision of a file and field that it changed."""
    return M.metadata_change_log(_files(spark, folder))


def decode_problem_files(spark: SparkSession, folder: str) -> DataFrame:
    names = ["n_replacement", "has_bom", "encoding", "size_bytes", "utf8_bytes"]
    return M.decode_problem_files(M.book_fields(_files(spark, folder), names))


def corpus_size_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Books, stored bytes and TF-IDF terms per declared language."""
    return M.corpus_size_by_language(M.sized_books(_files(spark, folder), tables.stop_words(spark, folder)))


def approx_book_length_quantiles(
    spark: SparkSession, folder: str, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate size_bytes quantiles of current books (rank error about 1e-4 of N)."""
    sizes = M.book_fields(_files(spark, folder), ["size_bytes"])
    est = sizes.agg(F.percentile_approx("size_bytes", list(probabilities), 10000).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("probability"), F.col("q"))
    return est.select(F.inline(pairs)).select(
        F.col("probability").cast("double"), F.col("q").cast("bigint").alias("size_bytes_est")
    )


def file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return landing.file_catalog(_files(spark, folder))


def skipped_files_report(spark: SparkSession, folder: str) -> DataFrame:
    return landing.skipped_files_report(_files(spark, folder))


def file_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return landing.file_version_history(_files(spark, folder))


def current_books(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the corpus table of current books (path, file_name, text, size_bytes) and return it."""
    target = output or fresh_folder(spark, "current_books")
    sinks.write_table(landing.current_books(_files(spark, folder)), target)
    return spark.read.parquet(target)


def landing_batches(files: DataFrame, n_batches: int) -> list[tuple]:
    """Bounds (exclusive low, inclusive high) that split files into landed_at slices."""
    probs = [i / n_batches for i in range(1, n_batches)]
    cuts = files.agg(F.percentile_approx("landed_at", probs, 10000)).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    return list(zip(bounds[:-1], bounds[1:]))


def _slice(files: DataFrame, lo, hi) -> DataFrame:
    if lo is not None:
        files = files.where(F.col("landed_at") > F.lit(lo))
    if hi is not None:
        files = files.where(F.col("landed_at") <= F.lit(hi))
    return files


def metadata_upsert(
    spark: SparkSession, folder: str, table: str | None = None, n_batches: int = 4
) -> DataFrame:
    """Merge what the metadata table lacks of ebook_files, in batches of increasing landed_at.

    Each batch writes a complete new version ``<table>/data/version=<k>`` and
    then lists it in ``<table>/commits``, so an interrupted write does not
    count. What is left to merge follows from the table itself: the file
    versions newer than the one it holds of their path. So rows that land
    between runs are merged by the next run, whatever their ``landed_at``.
    """
    target = table or fresh_folder(spark, "metadata_table")
    done = tables.read_if_written(spark, f"{target}/commits", "version int").agg(F.max("version")).first()[0]
    current = (
        spark.createDataFrame([], U.STATE_SCHEMA) if done is None else spark.read.parquet(f"{target}/data/version={done}")
    )
    held = current.select("path", F.struct("modified_at", "landed_at").alias("held"))
    pending = cut_lineage(
        U.metadata_versions(tables.ebook_files(spark, folder))
        .join(held, "path", "left")
        .where(F.col("held").isNull() | (F.struct("modified_at", "landed_at") > F.col("held")))
        .drop("held")
    )
    if pending.isEmpty():
        return U.published_metadata(current)
    start = 0 if done is None else done + 1
    for k, batch in enumerate(landing_batches(pending, n_batches), start):
        written = f"{target}/data/version={k}"
        sinks.write_table(U.merge_versions(current, _slice(pending, *batch)), written)
        spark.range(1).select(F.lit(k).alias("version")).write.mode("append").parquet(f"{target}/commits")
        current = spark.read.parquet(written)
    return U.published_metadata(current)


def corpus_growth_report(spark: SparkSession, folder: str) -> DataFrame:
    """Books, words, vocabulary, authors and influence edges as they stood at each month's end."""
    return growth(_files(spark, folder))


def revision_text_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that each revision of a book file removed and inserted."""
    return text_changes(_files(spark, folder))


def book_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Declared language ('' if none) and hashed term counts of each current book."""
    tokens = terms(strip_boilerplate(F.col("content")))
    return T.hashed_versions(tables.ebook_files(spark, folder), tokens, {"language": extract_language("content")})


def missing_language_guesses(spark: SparkSession, folder: str) -> DataFrame:
    """Guess the language of books that declare none: file_name, language, probability.

    The guess is one of the languages that other books declare, learnt from the terms of their
    bodies. Without such books there are no guesses.
    """
    books = cut_lineage(book_languages(spark, folder))
    declared = books.where("language <> ''")
    if declared.isEmpty():
        return spark.createDataFrame([], "file_name string, language string, probability double")
    guesses = guess_languages(fit_languages(declared), books.where("language = ''"))
    return guesses.select("file_name", F.col("guess").alias("language"), "probability")
