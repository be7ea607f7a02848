"""The operators applied to a folder of Parquet tables.

Each function takes a session and the folder that holds ``documents``,
``labels`` and ``pages``, and works on whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm import (
    alignment,
    fingerprints,
    language_models,
    near_duplicates,
    packing,
    passages,
    personal_data,
    quality,
    secrets,
    set_join,
    tokens,
    url_filter,
)

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and decide whether it is good enough to train on."""
    documents = table(spark, folder, "documents")
    model = quality.fit_quality_model(documents, table(spark, folder, "labels"))
    return quality.quality_rules(documents, model)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and test how far the fingerprint survives an edit."""
    return fingerprints.edit_robustness(table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Locate the personal data in every document."""
    return personal_data.personal_data_digests(personal_data.find_personal_data(table(spark, folder, "documents")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(table(spark, folder, "pages"), rules)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 85 % alike."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=3, percent=85)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and digest both."""
    encoded = tokens.encode_documents(table(spark, folder, "documents"), tokens.vocabulary("byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 1,024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokens.vocabulary("byte_bpe_50k.json"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Locate the secrets in every document."""
    return secrets.secret_digests(secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """List the passages to cut because an earlier document has them already."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def document_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by how much it resembles the good and harmless ones."""
    good = table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return language_models.score_documents(table(spark, folder, "documents"), good)


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizers over every document and score how usual their links are."""
    paths = tokens.vocabulary("byte_bpe_50k.tiktoken"), tokens.vocabulary("piece_bpe_32k.model")
    return alignment.link_scores(table(spark, folder, "documents"), *paths)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 90 % alike."""
    return set_join.jaccard_join(table(spark, folder, "documents"), words=3, percent=90)
