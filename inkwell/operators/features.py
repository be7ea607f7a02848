"""TF-IDF features of current books.

Terms come from the stripped body (lower-cased, non a-z as separators, split
at every single separator, stop words removed, empty tokens kept). Term
counts are hashed into ``num_features`` buckets with MLlib's ``HashingTF``
(MurmurHash3 x86-32, seed 42, non-negative remainder), which runs inside the
JVM on each book's token array, so no per-token rows are produced for the
hashed features.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions.text import drop_stop_words, strip_boilerplate, terms
from inkwell.sources.landing import current_books, is_book_path, name_of, newest_versions

NUM_FEATURES = 10000

# Largest stop-word list that is inlined into the plan as a hashed set;
# longer lists are removed with an anti-join instead.
INLINE_STOP_WORDS = 10000


def stop_word_list(stop_words: DataFrame, limit: int = INLINE_STOP_WORDS) -> list[str] | None:
    """The stop words as a Python list, or None when there are more than ``limit``."""
    rows = stop_words.select("word").where(F.col("word").isNotNull()).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted({r.word for r in rows})


def _remove_by_join(df: DataFrame, key: str, tokens: str, stop_words: DataFrame) -> DataFrame:
    """Stop-word removal for lists too long to inline: explode, anti-join, regroup in order."""
    exploded = df.select(key, F.posexplode(tokens).alias("_pos", "_tok"))
    kept = exploded.join(stop_words.select(F.col("word").alias("_tok")), "_tok", "left_anti")
    regrouped = kept.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_tok"))).alias("_pairs")
    )
    return (
        df.drop(tokens)
        .join(regrouped, key, "left")
        .withColumn(tokens, F.coalesce(F.col("_pairs._tok"), F.array().cast("array<string>")))
        .drop("_pairs")
    )


def book_tokens(
    books: DataFrame,
    stop_words: DataFrame,
    key: str = "file_name",
    text: str = "text",
    words: list[str] | None = None,
) -> DataFrame:
    """Ordered TF-IDF tokens of each book's body: ``key``, tokens.

    ``words`` may carry the stop-word list already read from ``stop_words``.
    """
    if words is None:
        words = stop_word_list(stop_words)
    raw = terms(strip_boilerplate(F.col(text)))
    if words is not None:
        return books.select(key, drop_stop_words(raw, words).alias("tokens"))
    return _remove_by_join(books.select(key, raw.alias("tokens")), key, "tokens", stop_words)


def term_vectors(tokens: DataFrame, num_features: int = NUM_FEATURES, key: str = "file_name") -> DataFrame:
    """Sparse hashed term counts, one row per book: ``key``, bucket (indices) and tf (counts)."""
    hashed = HashingTF(inputCol="tokens", outputCol="_tf", numFeatures=num_features).transform(
        tokens.select(key, "tokens")
    )
    vec = F.unwrap_udt("_tf")
    return hashed.select(key, vec.indices.alias("bucket"), vec.values.alias("tf"))


def hashed_term_counts(tokens: DataFrame, num_features: int = NUM_FEATURES, key: str = "file_name") -> DataFrame:
    """Term counts per hash bucket: ``key``, bucket, tf. Books without tokens have no rows."""
    parts = term_vectors(tokens, num_features, key)
    return parts.select(key, F.inline(F.arrays_zip("bucket", "tf"))).select(
        key, F.col("bucket").cast("int"), F.col("tf").cast("bigint")
    )


def current_term_vectors(
    files: DataFrame,
    stop_words: DataFrame,
    num_features: int = NUM_FEATURES,
    keep_empty_tokens: bool = True,
) -> DataFrame:
    """Sparse hashed term counts of current books straight from the landing table.

    Returns one row per current book: file_name, bucket (indices) and tf
    (counts). Books without terms keep a row with empty arrays, so the row
    count is the book count. Every version of a book path is tokenized and
    hashed where it is read, and only then is the newest version chosen, so
    the shuffle by path carries sparse term vectors (at most
    ``num_features`` entries) instead of whole texts. Without
    ``keep_empty_tokens``, the empty tokens between neighbouring separators
    are not counted.
    """
    words = stop_word_list(stop_words)
    counted = lambda tokens: tokens if keep_empty_tokens else F.filter(tokens, lambda t: t != "")
    if words is None:
        tokens = book_tokens(current_books(files), stop_words).withColumn("tokens", counted(F.col("tokens")))
        hashed = HashingTF(inputCol="tokens", outputCol="_tf", numFeatures=num_features).transform(tokens)
        vec = F.unwrap_udt("_tf")
        return hashed.select("file_name", vec.indices.alias("bucket"), vec.values.alias("tf"))
    tokens = counted(drop_stop_words(terms(strip_boilerplate(F.col("content"))), words))
    return hashed_versions(files, tokens, {}, num_features).select("file_name", "bucket", "tf")


def hashed_versions(
    files: DataFrame, tokens: Column, fields: dict[str, Column], num_features: int = NUM_FEATURES
) -> DataFrame:
    """Sparse hashed counts of ``tokens`` and other ``fields`` of current books, in one scan.

    Returns file_name, bucket, tf and the fields. Both are taken from every
    version where it is read, before the newest one is chosen.
    """
    keyed = files.where(is_book_path("path")).select(
        "path", "modified_at", "landed_at", (F.col("content") != "").alias("_has_text"), tokens.alias("tokens"),
        *(column.alias(name) for name, column in fields.items()),
    )
    hashed = HashingTF(inputCol="tokens", outputCol="_tf", numFeatures=num_features).transform(keyed)
    vec = F.unwrap_udt("_tf")
    flat = hashed.select(
        "path", "modified_at", "landed_at", "_has_text", vec.indices.alias("bucket"), vec.values.alias("tf"), *fields
    )
    newest = newest_versions(flat, ["_has_text", "bucket", "tf", *fields]).where("_has_text")
    return newest.select(name_of("path").alias("file_name"), "bucket", "tf", *fields)


def explode_term_vectors(vectors: DataFrame) -> DataFrame:
    """file_name, bucket, tf rows of sparse term vectors; empty vectors give no rows."""
    return vectors.select("file_name", F.inline(F.arrays_zip("bucket", "tf"))).select(
        "file_name", F.col("bucket").cast("int"), F.col("tf").cast("bigint")
    )


def current_term_counts(
    files: DataFrame, stop_words: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Hashed term counts of current books: file_name, bucket, tf like :func:`hashed_term_counts`."""
    return explode_term_vectors(current_term_vectors(files, stop_words, num_features))


def book_count(books: DataFrame) -> Column:
    """Number of books as a scalar-subquery column."""
    return books.agg(F.count(F.lit(1))).scalar()


def idf_weights(counts: DataFrame, n_docs: Column) -> DataFrame:
    """Document frequency and idf = ln((N + 1) / (df + 1)) of every occurring bucket."""
    df = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    return df.select(
        "bucket",
        "doc_freq",
        F.ln((n_docs + 1) / (F.col("doc_freq") + 1)).alias("idf"),
    )


def fit_idf_model(counts: DataFrame, n_docs: Column, num_features: int = NUM_FEATURES) -> DataFrame:
    """IDF of every bucket 0..num_features-1, with the book count on each row."""
    spark = counts.sparkSession
    df = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    full = buckets.join(F.broadcast(df), "bucket", "left").select(
        "bucket", F.coalesce("doc_freq", F.lit(0)).cast("bigint").alias("doc_freq")
    )
    return full.select(
        "bucket",
        "doc_freq",
        F.ln((n_docs + 1) / (F.col("doc_freq") + 1)).alias("idf"),
        n_docs.cast("bigint").alias("n_docs"),
    )


def tfidf_weights(counts: DataFrame, idf: DataFrame, key: str = "file_name") -> DataFrame:
    """weight = tf * idf per (book, bucket); zero weights are kept.

    The idf table has at most ``num_features`` rows, so it is broadcast.
    """
    return counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        key, "bucket", (F.col("tf") * F.col("idf")).alias("weight")
    )


def corpus_tfidf(
    books: DataFrame,
    stop_words: DataFrame,
    num_features: int = NUM_FEATURES,
    names: DataFrame | None = None,
) -> DataFrame:
    """TF-IDF weights of ``books`` with document frequencies over those books.

    ``names`` (one row per book, no text) may stand in for ``books`` when
    counting them, so the count does not re-read the texts.
    """
    counts = hashed_term_counts(book_tokens(books, stop_words), num_features)
    return tfidf_weights(counts, idf_weights(counts, book_count(names if names is not None else books)))


def term_counts(tokens: DataFrame, key: str = "file_name") -> DataFrame:
    """Unhashed occurrences of every non-empty term per book: ``key``, term, tf."""
    return (
        tokens.select(key, F.explode("tokens").alias("term"))
        .where(F.col("term") != "")
        .groupBy(key, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def document_frequency(per_book: DataFrame) -> DataFrame:
    """Per term: books containing it and its total occurrences."""
    return per_book.groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"), F.sum("tf").cast("bigint").alias("total")
    )


def vocabulary_size(tokens: DataFrame, key: str = "file_name") -> DataFrame:
    """Per book: non-empty tokens, distinct non-empty tokens and empty tokens."""
    words = F.filter("tokens", lambda t: t != "")
    return tokens.select(
        key,
        F.size(words).cast("bigint").alias("n_tokens"),
        F.size(F.array_distinct(words)).cast("bigint").alias("n_distinct"),
        (F.size("tokens") - F.size(words)).cast("bigint").alias("n_empty"),
    )
