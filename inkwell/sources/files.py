"""A corpus delivered as a folder of text files rather than as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.sources.landing import name_of


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a file or folder: path, line.

    Paths are spelled as in :func:`scan_whole_files`. Split size follows the
    session's ``spark.sql.files.maxPartitionBytes``.
    """
    # The source reports an encoded URI, in which a plus sign stands for itself.
    encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    # Slashes after the scheme differ between the two sources.
    plain = F.regexp_replace(F.url_decode(encoded), "^file:/+", "file:/")
    return spark.read.text(path).select(plain.alias("path"), F.col("value").alias("line"))


def scan_whole_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per file of a folder, pattern or list of files: path, file_name, text.

    Bytes are decoded as UTF-8 with invalid sequences replaced by U+FFFD.
    Files whose names start with '_' or '.' are skipped by the file source.
    """
    df = spark.read.format("binaryFile").load(path)
    return df.select("path", name_of("path").alias("file_name"), F.make_valid_utf8(F.col("content").cast("string")).alias("text"))


def list_text_files(spark: SparkSession, folder: str, suffix: str = ".txt") -> DataFrame:
    """Files of one folder ending in ``suffix`` (case-sensitive): path, file_name, size_bytes, modified_at.

    Only file metadata is read; the content column is pruned away.
    """
    df = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(folder)
    return df.select(
        "path",
        name_of("path").alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
