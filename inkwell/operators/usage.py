"""How each language uses its words: pairs that belong together, and trends over the years.

``books`` has language, year and body, one row per book. A book's words are
those of the word counts, so line breaks and punctuation only separate them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.text import words
from inkwell.session import cut_lineage

#: Pairs that make up this share of a language are scored first; a language has at most 100,000 such pairs.
FREQUENT = 1e-5
#: Languages in which rare pairs are ruled out, the largest first; in all others every pair is scored.
MOST_LANGUAGES = 1000


def word_pairs(books: DataFrame) -> DataFrame:
    """How often a word is followed by another in a language: language, first_word, second_word, n_pairs."""
    read = books.select("language", words("body").alias("words"))
    following = F.slice("words", F.lit(2), F.size("words"))
    pairs = read.select("language", F.inline(F.arrays_zip("words", following)).alias("first_word", "second_word"))
    return (
        pairs.where("second_word is not null")
        .groupBy("language", "first_word", "second_word")
        .agg(F.count(F.lit(1)).alias("n_pairs"))
    )


def log_likelihood(k: Column, r: Column, c: Column, n: Column) -> Column:
    """Dunning's log-likelihood ratio of a pair seen ``k`` times among ``n``.

    ``r`` pairs share its first word and ``c`` its second. The greater the
    ratio, the less chance explains how often the two stand together.
    """
    cells = [(k, r, c), (r - k, r, n - c), (c - k, n - r, c), (n - r - c + k, n - r, n - c)]
    terms = [F.when(o > 0, o * F.ln(o.cast("double") * n / (row.cast("double") * column))).otherwise(0.0) for o, row, column in cells]
    return 2 * (terms[0] + terms[1] + terms[2] + terms[3])


def within_reach(pairs: DataFrame, least: DataFrame) -> DataFrame:
    """Drop the pairs that are too rare for the score ``least`` of their language.

    ``least`` has language, n (its number of pairs) and least. A pair scores most when its
    words never stand apart, so its own count bounds its score. Pairs of other languages stay.
    """
    bound = log_likelihood(*[F.col(name) for name in ("n_pairs", "n_pairs", "n_pairs", "n")])
    # Scores are rounded, so the bound of a pair may lie a little below its score.
    fits = F.col("least").isNull() | (bound + 0.001 >= F.col("least"))
    return pairs.join(F.broadcast(least), "language", "left").where(fits).select(pairs.columns)


def collocations(pairs: DataFrame, stop_words: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pairs of each language that stand together most beyond chance.

    Returns language, rank, first_word, second_word, n_pairs and score.
    Pairs with a stop word are not listed, but count in all totals. They go before
    the totals are joined, and with them the words that most pairs share.
    Frequent pairs are scored first. The ``k``-th best of them then rules out nearly all
    rare pairs, so those are not joined either.
    """
    pairs = cut_lineage(pairs)
    stop = stop_words.select(F.upper("word").alias("stop")).distinct()
    listed = pairs.join(stop, F.col("first_word") == F.col("stop"), "left_anti")
    listed = listed.join(stop, F.col("second_word") == F.col("stop"), "left_anti")
    totals = pairs.groupBy("language").agg(F.sum("n_pairs").alias("n"))
    firsts = pairs.groupBy("language", "first_word").agg(F.sum("n_pairs").alias("r")).join(totals, "language")
    seconds = pairs.groupBy("language", "second_word").agg(F.sum("n_pairs").alias("c"))
    counts = [F.col(name) for name in ("n_pairs", "r", "c", "n")]
    order = Window.partitionBy("language").orderBy(F.desc("score"), "first_word", "second_word")

    def best(some: DataFrame) -> DataFrame:
        scored = (
            some.join(firsts, ["language", "first_word"])
            .join(seconds, ["language", "second_word"])
            .where(F.col("n_pairs") > F.col("r").cast("double") * F.col("c") / F.col("n"))
            .withColumn("score", F.round(log_likelihood(*counts), 3))
        )
        return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    largest = totals.orderBy(F.desc("n"), "language").limit(MOST_LANGUAGES)
    frequent = listed.join(F.broadcast(largest), "language").where(F.col("n_pairs") >= F.col("n") * FREQUENT)
    last = best(frequent.select(pairs.columns)).where(F.col("rank") == k)
    least = largest.join(last.select("language", F.col("score").alias("least")), "language")
    return best(within_reach(listed, least)).select("language", "rank", "first_word", "second_word", "n_pairs", "score")


def word_trends(books: DataFrame) -> DataFrame:
    """How the use of each word of a language rose or fell: language, word, count, first_year, last_year, trend.

    ``trend`` is the slope per year of the least-squares line through the
    word's occurrences per million words, over all years in which the language
    has words; it is null when there is one such year. Years without the word
    count as 0. They add nothing to the slope's sum, so no rows are made for them.
    """
    used = books.select("language", "year", F.explode(words("body")).alias("word"))
    counts = cut_lineage(used.groupBy("language", "year", "word").agg(F.count(F.lit(1)).alias("n")))
    same = Window.partitionBy("language")
    years = F.count(F.lit(1)).over(same)
    total = F.sum("year").over(same)
    # Both are the usual terms of the slope times the number of years, which keeps them whole.
    offset = years * F.col("year") - total
    spread = years * F.sum(F.col("year").cast("bigint") * F.col("year")).over(same) - total * total
    per_year = counts.groupBy("language", "year").agg(F.sum("n").alias("n_words"))
    weight = F.when(spread > 0, 1e6 * offset / F.nullif(spread, F.lit(0)) / F.col("n_words"))
    weights = per_year.select("language", "year", weight.alias("weight"))
    return (
        counts.join(weights, ["language", "year"])
        .groupBy("language", "word")
        .agg(
            F.sum("n").alias("count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.round(F.sum(F.col("n") * F.col("weight")), 6).alias("trend"),
        )
    )
