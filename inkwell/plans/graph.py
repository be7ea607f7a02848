"""Author influence graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import graph as G
from inkwell.operators.author_names import author_variants
from inkwell.operators.metadata import book_fields
from inkwell.session import cut_lineage
from inkwell.sources import tables

WINDOWS = list(range(0, 11))


def author_years(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (author, lenient year) pairs of current books."""
    return G.author_years(book_fields(tables.ebook_files(spark, folder), ["author", "year"]))


def _author_years(spark: SparkSession, folder: str) -> DataFrame:
    """Author-years checkpointed once for jobs that read them several times.

    Edges join author-years with themselves and degrees join them with their
    own histogram; without the checkpoint each use would scan the book texts
    and run the header expressions again.
    """
    return cut_lineage(author_years(spark, folder))


def influence_edges(spark: SparkSession, folder: str, window: int = G.INFLUENCE_WINDOW) -> DataFrame:
    """Every edge row of the influence multigraph."""
    return G.influence_edges(_author_years(spark, folder), window)


def author_degrees(spark: SparkSession, folder: str, window: int = G.INFLUENCE_WINDOW) -> DataFrame:
    return G.author_degrees(_author_years(spark, folder), window)


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    return G.in_degree(author_degrees(spark, folder))


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    return G.out_degree(author_degrees(spark, folder))


def influence_degree_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five authors of highest in-degree and of highest out-degree."""
    return G.top_degrees(author_degrees(spark, folder), k)


def degree_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """In- and out-degrees of every author for windows 0..10."""
    return G.degrees_by_window(_author_years(spark, folder), WINDOWS)


def author_influence_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """In- and out-degrees of every author per decade of their release years."""
    return G.degrees_by_decade(_author_years(spark, folder))


def distinct_influence_edges(spark: SparkSession, folder: str) -> DataFrame:
    return G.distinct_influence_edges(influence_edges(spark, folder))


def distinct_neighbour_counts(spark: SparkSession, folder: str) -> DataFrame:
    return G.distinct_neighbour_counts(_author_years(spark, folder))


def mutual_influence_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return G.mutual_influence_pairs(distinct_influence_edges(spark, folder))


def author_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return G.pagerank(_author_years(spark, folder))


def author_components(spark: SparkSession, folder: str) -> DataFrame:
    return G.connected_components(_author_years(spark, folder))


def approx_distinct_authors_per_year(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per year."""
    return (
        book_fields(tables.ebook_files(spark, folder), ["author", "year"])
        .where((F.col("author") != "") & F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.approx_count_distinct("author", rsd).cast("double").alias("n_authors_est"))
    )


def author_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of each author's name, grouped into persons: author, person, n_variants, n_books."""
    return author_variants(book_fields(tables.ebook_files(spark, folder), ["author"]))


def influence_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest chains of influence from the author of highest out-degree: author, n_steps, chain."""
    ay = _author_years(spark, folder)
    first = G.top_degrees(G.author_degrees(ay)).where("direction = 'out' and rank = 1").first()
    return G.influence_paths(ay, first.author if first else "")
