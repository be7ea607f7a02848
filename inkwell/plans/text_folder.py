"""The main corpus jobs on a folder of text files, without landing tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.text import raw_words
from inkwell.operators import features as T
from inkwell.operators import graph as G
from inkwell.operators import knn as K
from inkwell.operators import metadata as M
from inkwell.operators import similarity as S
from inkwell.operators import words as W
from inkwell.session import cut_lineage, fresh_folder
from inkwell.sources import files, sinks


def text_folder_report(
    spark: SparkSession, texts: str, stop_words: DataFrame, target: str = "10.txt", output: str | None = None
) -> DataFrame:
    """Report header fields, words, similarity to ``target`` and influence of every ``*.txt`` file.

    Writes three results below ``output``: ``word_counts`` (sorted
    ``word<TAB>count`` lines), ``metadata`` (one CSV file) and ``top_authors``
    (the five highest in- and out-degrees). Returns one row per file; the score
    of the target itself is null, and files without an author and year have
    degree 0. Fails when the folder lacks the target.
    """
    output = output or fresh_folder(spark, "text_folder")
    names = cut_lineage(files.list_text_files(spark, texts).select("file_name"))
    S.require_book(names, target)
    pattern = f"{texts.rstrip('/')}/*.txt"
    sinks.write_word_counts(W.word_count(files.scan_text_lines(spark, pattern)), f"{output}/word_counts")

    books = files.scan_whole_files(spark, pattern)
    wanted = {n: M.FIELDS[n]() for n in [*M.METADATA_COLUMNS, "author", "year"]}
    n_words = F.size(raw_words("content")).cast("bigint").alias("n_words")
    book = F.struct("file_name", *[c.alias(n) for n, c in wanted.items()], n_words).alias("book")
    # Fields and terms come from one pass over the files, and terms stay together in one row per book.
    tokens = T.book_tokens(books.withColumnRenamed("text", "content").select(book, "content"), stop_words, "book", "content")
    fields = cut_lineage(T.term_vectors(tokens, key="book").select("book.*", "bucket", "tf"))
    sinks.write_single_csv(fields.select("file_name", *M.METADATA_COLUMNS), f"{output}/metadata")

    counts = T.explode_term_vectors(fields)
    weights = T.tfidf_weights(counts, cut_lineage(T.idf_weights(counts, T.book_count(names))))
    scores = S.cosine_to_target(weights, names, target)

    degrees = cut_lineage(G.author_degrees(cut_lineage(G.author_years(fields))))
    sinks.write_table(G.top_degrees(degrees), f"{output}/top_authors")
    return (
        fields.join(scores, "file_name", "left")
        .join(degrees, "author", "left")
        .select(
            "file_name",
            *M.METADATA_COLUMNS,
            "n_words",
            "score",
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        )
    )


def requested_books_compared(spark: SparkSession, texts: str, requested: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compare the requested files of a folder with one another: book_a, book_b, score.

    ``requested`` has a ``file_name`` per row; repeated, null and unknown names
    do no harm. Files are chosen by name from the folder's listing, and no other
    file is opened. Document frequencies are those of the chosen files. Every two of
    them give one row, so their paths are few beside the result.
    """
    listed = files.list_text_files(spark, texts)
    chosen = [row.path for row in listed.join(requested, "file_name", "left_semi").select("path").collect()]
    if not chosen:
        return spark.createDataFrame([], "book_a string, book_b string, score double")
    books = files.scan_whole_files(spark, [re.sub(r"([*?{}\[\]\\])", r"\\\1", path) for path in chosen])
    counts = cut_lineage(T.hashed_term_counts(T.book_tokens(books, stop_words)))
    names = spark.createDataFrame([(path.rsplit("/", 1)[1],) for path in chosen], "file_name string")
    weights = cut_lineage(T.tfidf_weights(counts, T.idf_weights(counts, F.lit(len(chosen)))))
    return K.pairs_above(weights, names, 0.0).select(F.col("file_a").alias("book_a"), F.col("file_b").alias("book_b"), "score")
