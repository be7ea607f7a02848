"""Turn raw documents into packed training sequences, stage by stage.

Documents that fail the quality rules go, one document of each group of near
duplicates stays, passages seen before are cut, secrets are masked, and what is
left is packed. Each stage writes its result as Parquet for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm import near_duplicates, packing, passages, quality, secrets, tokens
from inkwell.llm.queries import table
from inkwell.session import fresh_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    model = quality.fit_quality_model(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return docs.where(quality.judge(F.col("text"), model)["kept"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop all but one document of each group of near duplicates, and repeats of an id."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    # Different texts under one id are different documents.
    keyed = left.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), F.md5("text").alias("digest"))
    return keyed.dropDuplicates(["id", "digest"]).select("document.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has already."""
    return passages.remove_repeated_passages(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mask."""
    return secrets.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokens.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        written = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
