"""Merging new file versions into a metadata table keyed by path.

The stored table keeps, for every path ever seen, its newest version's
order key and header fields plus whether that version is a corpus book; the
published metadata is the book rows. Merging is "newest version wins", so
applying a batch twice changes nothing and a late older version never
replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.operators.metadata import FIELDS, METADATA_COLUMNS
from inkwell.sources.landing import is_book_path, newest_versions

STATE_SCHEMA = (
    "path string, modified_at timestamp, landed_at timestamp, is_book boolean, "
    "title string, release_year string, language string, encoding string"
)


def metadata_versions(files: DataFrame) -> DataFrame:
    """Header fields of every delivered version, with its order key and book flag."""
    return files.select(
        "path",
        "modified_at",
        "landed_at",
        (is_book_path("path") & (F.col("content") != "")).alias("is_book"),
        *[FIELDS[c]().alias(c) for c in METADATA_COLUMNS],
    )


def merge_versions(table: DataFrame, versions: DataFrame) -> DataFrame:
    """The table after merging ``versions``: newest version per path."""
    cols = ["modified_at", "landed_at", "is_book", *METADATA_COLUMNS]
    both = table.select("path", *cols).unionByName(versions.select("path", *cols))
    return newest_versions(both, cols)


def published_metadata(table: DataFrame) -> DataFrame:
    """The book rows of a stored table: file_name (full URI) and the four fields."""
    return table.where("is_book").select(F.col("path").alias("file_name"), *METADATA_COLUMNS)
