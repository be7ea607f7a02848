"""Writers for job outputs, with readers that load them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV dialect of the metadata output: a header row, '"' quoting with doubled
# quotes, and no trimming, so extracted values keep their spaces.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write ``word<TAB>count`` lines ordered by word; fail if ``path`` exists.

    The global sort range-partitions the words, so the parts are written in
    parallel and their concatenation in name order is the sorted list.
    """
    lines = counts.orderBy("word").select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value"))
    lines.write.mode("errorifexists").text(path)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Load ``word<TAB>count`` lines written by :func:`write_word_counts`."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(parts[0].alias("word"), parts[1].cast("bigint").alias("count"))


def write_single_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one CSV file that has a header row.

    The rows are gathered into one partition only after the extraction has
    run in parallel, so the single writer never parses text.
    """
    df.repartition(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_strings(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Load a CSV written by :func:`write_single_csv` with all columns as strings.

    CSV cannot tell an empty string from a missing value, so both read back as ''.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Parquet table."""
    df.write.mode(mode).parquet(path)
