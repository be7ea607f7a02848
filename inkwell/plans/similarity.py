"""TF-IDF feature jobs and similarity search over current books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.functions import headers as H
from inkwell.functions.text import drop_stop_words, strip_boilerplate, terms
from inkwell.operators import clusters as C
from inkwell.operators import duplicates as D
from inkwell.operators import features as T
from inkwell.operators import knn as K
from inkwell.operators import similarity as S
from inkwell.operators import text_influence as I
from inkwell.operators import vectors as V
from inkwell.operators.metadata import book_fields
from inkwell.sources import landing, sinks, tables
from inkwell.session import cut_lineage, fresh_folder

TARGET = "10.txt"


def _books(spark: SparkSession, folder: str) -> DataFrame:
    return landing.current_books(tables.ebook_files(spark, folder))


def _names(spark: SparkSession, folder: str) -> DataFrame:
    return landing.current_book_names(tables.ebook_files(spark, folder))


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed term counts of current books, hashed before the version shuffle."""
    return T.current_term_counts(tables.ebook_files(spark, folder), _stop(spark, folder))


def _vectors(spark: SparkSession, folder: str, keep_empty_tokens: bool = True) -> DataFrame:
    """Sparse term vectors, one checkpointed row per current book.

    TF-IDF jobs take both the term counts and the book count from it, so the
    book texts are scanned once.
    """
    files = tables.ebook_files(spark, folder)
    return cut_lineage(T.current_term_vectors(files, _stop(spark, folder), keep_empty_tokens=keep_empty_tokens))


def _corpus_weights(spark: SparkSession, folder: str, vectors: DataFrame | None = None) -> DataFrame:
    vectors = _vectors(spark, folder) if vectors is None else vectors
    counts = T.explode_term_vectors(vectors)
    return T.tfidf_weights(counts, T.idf_weights(counts, T.book_count(vectors)))


def _weights(spark: SparkSession, folder: str, vectors: DataFrame | None = None) -> DataFrame:
    """Whole-corpus TF-IDF weights, checkpointed for jobs that read them several times."""
    return cut_lineage(_corpus_weights(spark, folder, vectors))


def _stop(spark: SparkSession, folder: str) -> DataFrame:
    return tables.stop_words(spark, folder)


def stripped_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Each current book cut to the body between its markers: file_name, body."""
    return _books(spark, folder).select("file_name", strip_boilerplate("text").alias("body"))


def book_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered TF-IDF tokens of each current book: file_name, tokens."""
    return T.book_tokens(_books(spark, folder), _stop(spark, folder))


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts per hash bucket: file_name, bucket, tf."""
    return _counts(spark, folder)


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """IDF of every occurring bucket over the whole corpus: bucket, doc_freq, idf."""
    vectors = _vectors(spark, folder)
    return T.idf_weights(T.explode_term_vectors(vectors), T.book_count(vectors))


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weights of every current book: file_name, bucket, weight."""
    return _corpus_weights(spark, folder)


def target_vector(spark: SparkSession, folder: str, target: str = TARGET) -> DataFrame:
    """The target book's TF-IDF vector: bucket, weight. Fails when the target is missing."""
    vectors = _vectors(spark, folder)
    S.require_book(vectors, target)
    return S.target_vector(_corpus_weights(spark, folder, vectors), target)


def fit_idf_model(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fit the IDF model of all buckets, save it as a table and return it."""
    vectors = _vectors(spark, folder)
    target = output or fresh_folder(spark, "idf_model")
    sinks.write_table(T.fit_idf_model(T.explode_term_vectors(vectors), T.book_count(vectors)), target)
    return spark.read.parquet(target)


def comparison_set(spark: SparkSession, folder: str, target: str = TARGET, n: int = 25) -> DataFrame:
    """The target plus the first ``n`` other books by name."""
    names = cut_lineage(_names(spark, folder).select("file_name"))
    S.require_book(names, target)
    return S.comparison_set(names, target, n)


def chosen_files(files: DataFrame, names: DataFrame) -> DataFrame:
    """The file versions of the named books, picked where they are read.

    ``names`` holds a comparison set of a fixed size, so it is broadcast, and
    no other text takes part in the choice of versions.
    """
    return files.join(F.broadcast(names), landing.name_of("path") == names["file_name"], "left_semi")


def subset_similarity_job(
    spark: SparkSession, folder: str, target: str = TARGET, n: int = 25, k: int = 25
) -> DataFrame:
    """Rank a subset (target plus ``n`` books) by cosine to the target, IDF fitted on the subset."""
    subset = cut_lineage(comparison_set(spark, folder, target, n))
    chosen = landing.current_books(chosen_files(tables.ebook_files(spark, folder, spread_out=False), subset))
    weights = cut_lineage(T.corpus_tfidf(chosen, _stop(spark, folder), names=subset))
    return S.top_k(S.cosine_to_target(weights, subset, target), k)


def target_scores(
    spark: SparkSession, folder: str, target: str = TARGET, keep_empty_tokens: bool = True
) -> DataFrame:
    """Cosine of every current book other than the target, whole-corpus IDF."""
    vectors = _vectors(spark, folder, keep_empty_tokens)
    S.require_book(vectors, target)
    return S.cosine_to_target(_weights(spark, folder, vectors), vectors.select("file_name"), target)


def whole_corpus_similarity(spark: SparkSession, folder: str, target: str = TARGET, k: int = 25) -> DataFrame:
    """The ``k`` books most similar to the target over the whole corpus."""
    return S.top_k(target_scores(spark, folder, target), k)


def empty_token_effect(spark: SparkSession, folder: str, target: str = TARGET) -> DataFrame:
    """Every other book's score with and without empty tokens: file_name, score, score_without_empty.

    Splitting at single separators leaves empty tokens, which count as a term.
    The second score shows what a book's similarity to the target is without them.
    """
    without = target_scores(spark, folder, target, keep_empty_tokens=False)
    return target_scores(spark, folder, target).join(
        without.withColumnRenamed("score", "score_without_empty"), "file_name"
    )


def _request_status(spark: SparkSession, folder: str, books: DataFrame) -> DataFrame:
    return S.request_status(tables.similarity_requests(spark, folder), books.select("file_name"))


def invalid_similarity_requests(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Requests that cannot be answered, with the reason, written to a quarantine table."""
    target = output or fresh_folder(spark, "invalid_requests")
    sinks.write_table(S.invalid_requests(_request_status(spark, folder, _names(spark, folder))), target)
    return spark.read.parquet(target)


def batch_similarity_requests(
    spark: SparkSession, folder: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Answer every valid stored request; invalid ones go to a quarantine table."""
    vectors = _vectors(spark, folder)
    names = vectors.select("file_name")
    status = cut_lineage(_request_status(spark, folder, names))
    sinks.write_table(S.invalid_requests(status), quarantine or fresh_folder(spark, "invalid_requests"))
    answers = S.answer_requests(status, _weights(spark, folder, vectors), names)
    target = output or fresh_folder(spark, "request_answers")
    sinks.write_table(answers, target)
    return spark.read.parquet(target)


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Unhashed document frequency and total count of every term."""
    return T.document_frequency(T.term_counts(book_tokens(spark, folder)))


def vocabulary_size_per_book(spark: SparkSession, folder: str) -> DataFrame:
    """Per book: terms, distinct terms and empty tokens, counted per file version before the shuffle."""
    words = T.stop_word_list(_stop(spark, folder))
    if words is None:
        return T.vocabulary_size(book_tokens(spark, folder))
    tokens = drop_stop_words(terms(strip_boilerplate(F.col("content"))), words)
    kept = F.filter(tokens, lambda t: t != "")
    sizes = {
        "n_tokens": F.size(kept).cast("bigint"),
        "n_distinct": F.size(F.array_distinct(kept)).cast("bigint"),
        "n_empty": (F.size(tokens) - F.size(kept)).cast("bigint"),
    }
    fields = book_fields(tables.ebook_files(spark, folder), [], sizes)
    return fields.select("file_name", "n_tokens", "n_distinct", "n_empty")


def keywords_per_book(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each book's ``k`` terms of highest unhashed TF-IDF weight."""
    tf = cut_lineage(T.term_counts(book_tokens(spark, folder)))
    n_docs = T.book_count(_names(spark, folder))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    weighted = tf.join(df, "term").select(
        "file_name", "term", (F.col("tf") * F.ln((n_docs + 1) / (F.col("_df") + 1))).alias("weight")
    )
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy(F.desc("weight"), F.asc("term")))
    return (
        weighted.select("file_name", rank.alias("rank"), "term", "weight")
        .where(F.col("rank") <= k)
        .select("file_name", F.col("rank").cast("int"), "term", "weight")
    )


def top_words_per_language(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent content terms of each declared language."""
    book = F.struct("path", H.extract_language("text").alias("language")).alias("book")
    tokens = T.book_tokens(_books(spark, folder).select(book, "text"), _stop(spark, folder), key="book")
    # Terms are counted by language at once, so no task holds the vocabulary of every single book.
    terms_found = tokens.select("book.language", F.explode("tokens").alias("term")).where(F.col("term") != "")
    per_lang = terms_found.groupBy("language", "term").agg(F.count("*").alias("count"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("count"), F.asc("term")))
    return (
        per_lang.select("language", rank.alias("rank"), "term", "count")
        .where(F.col("rank") <= k)
        .select("language", F.col("rank").cast("int"), "term", "count")
    )


def exact_duplicate_books(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of current books with identical stripped bodies."""
    digests = {k: v for k, v in D.body_digest_columns("content").items()}
    # Digests are read twice (group sizes, then members): checkpoint the short rows.
    keyed = cut_lineage(book_fields(tables.ebook_files(spark, folder), [], digests))
    return D.exact_duplicate_books(keyed)


def near_duplicate_pairs(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    """Every pair of books with TF-IDF cosine at least ``threshold`` (exact)."""
    vectors = _vectors(spark, folder)
    return D.cosine_pairs(_weights(spark, folder, vectors), threshold, books=vectors.select("file_name"))


def lsh_near_duplicate_pairs(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of books with vocabulary Jaccard at least ``threshold``, found by MinHash LSH."""
    terms = F.array_remove(F.array_distinct("tokens"), "").alias("terms")
    return D.jaccard_pairs(book_tokens(spark, folder).select("file_name", terms), threshold)


def all_books_top_similar(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every current book, its ``k`` most similar other books."""
    vectors = _vectors(spark, folder)
    return K.top_similar_all(_weights(spark, folder, vectors), vectors.select("file_name"), k)


def _unit_vectors(spark: SparkSession, folder: str) -> DataFrame:
    vectors = _vectors(spark, folder)
    return V.unit_vectors(_corpus_weights(spark, folder, vectors), vectors)


def book_clusters(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """All current books in ``k`` groups of similar vocabulary: file_name, cluster, similarity."""
    return C.cluster_books(cut_lineage(_unit_vectors(spark, folder)), k)


def likely_influences(spark: SparkSession, folder: str) -> DataFrame:
    """For each book the most similar one by another author from the five years before it."""
    fields = book_fields(tables.ebook_files(spark, folder), ["author", "year"])
    known = fields.where("author <> '' and year is not null").select("file_name", "author", "year")
    return I.likely_influences(cut_lineage(known.join(_unit_vectors(spark, folder), "file_name")))
