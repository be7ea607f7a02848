"""Readers for the corpus landing tables stored as Parquet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

EBOOK_FILES = "ebook_files"
EBOOK_LINES = "ebook_lines"
SIMILARITY_REQUESTS = "similarity_requests"
STOP_WORDS = "stop_words"


# A scan of fewer splits is dealt out over all cores; see :func:`spread`.
FEW_SPLITS = 8


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan with under ``FEW_SPLITS`` splits out over all cores.

    A table written as a single row group is read by one task, and the regular
    expression work that follows is CPU-bound. Larger tables pass through
    unchanged on a cluster of any size, so this shuffles at most about 1 GB.
    """
    if df.rdd.getNumPartitions() < FEW_SPLITS:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def read_table(spark: SparkSession, folder: str, name: str, spread_out: bool = True) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; optionally spread a small scan."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread(df) if spread_out else df


def ebook_files(spark: SparkSession, folder: str, spread_out: bool = True) -> DataFrame:
    """One row per delivered file version: path, modified_at, size_bytes, content, landed_at."""
    return read_table(spark, folder, EBOOK_FILES, spread_out)


def ebook_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of the word-count input folder: path, byte_offset, line."""
    return read_table(spark, folder, EBOOK_LINES)


def similarity_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stored requests: request_id, target_name, top_k, requested_at."""
    return read_table(spark, folder, SIMILARITY_REQUESTS, spread_out=False)


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """The English stop-word list, one ``word`` per row."""
    return read_table(spark, folder, STOP_WORDS, spread_out=False)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
