"""Spellings of author names that belong to one person.

Two names match when their plain forms are equal or one edit apart. Matches
are found without comparing pairs: a replaced character leaves equal strings
once the character at that place is taken out, and an inserted one leaves the
other name itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.operators.components import connected_components
from inkwell.session import cut_lineage


def plain_form(name: Column) -> Column:
    """Lower case, with single spaces between words and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), "[ \\t\\n\\x0B\\f\\r]+", " "))


def one_edit_links(names: DataFrame) -> DataFrame:
    """Links (a, b) between distinct names, given as ``plain``, that connect all that are one edit apart.

    All names that are equal but for one place are linked with the first of
    them, so a crowded place gives as many links as names.
    """
    places = F.sequence(F.lit(1), F.length("plain"))
    shorter = lambda i: F.concat(F.left("plain", i - 1), F.substring(F.col("plain"), i + 1, F.length("plain")))
    cut = names.where("plain <> ''").select(
        "plain", F.explode(F.transform(places, lambda i: F.struct(i.alias("place"), shorter(i).alias("rest")))).alias("cut")
    ).select("plain", "cut.*")
    firsts = cut.groupBy("place", "rest").agg(F.min("plain").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    replaced = cut.join(firsts, ["place", "rest"]).select("a", F.col("plain").alias("b"))
    inserted = cut.join(names.select(F.col("plain").alias("rest")), "rest").select(F.col("rest").alias("a"), F.col("plain").alias("b"))
    return replaced.union(inserted).where("a <> b").distinct()


def author_variants(books: DataFrame) -> DataFrame:
    """Group the spellings of each author: author, person, n_variants, n_books.

    ``books`` has one row per book with its ``author``; books without one are
    left out. ``person`` is the spelling with the most books, or the smallest
    of several.
    """
    authors = cut_lineage(
        books.where("author <> ''").groupBy("author").agg(F.count("*").alias("n_books")).withColumn("plain", plain_form(F.col("author")))
    )
    groups = connected_components(one_edit_links(authors.select("plain").distinct()))
    placed = authors.join(groups.withColumnRenamed("node", "plain"), "plain", "left").select(
        "author", "n_books", F.coalesce("component", "plain").alias("group")
    )
    people = placed.groupBy("group").agg(
        F.min_by("author", F.struct(-F.col("n_books"), "author")).alias("person"), F.count("*").alias("n_variants")
    )
    return placed.join(people, "group").select("author", "person", "n_variants", "n_books")
