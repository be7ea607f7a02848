"""Word counts over lines and whole files, line profiles and heavy hitters.

A word is a maximal run of ASCII letters and vertical tabs, upper-cased after
extraction; every other character separates words. Counting explodes words
inside the JVM and aggregates with a map-side partial count, so each task
ships one row per distinct word it saw.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from inkwell.functions.text import WORD_PATTERN, raw_words
from inkwell.session import cut_lineage

# Bits for each repeated line in the map that tells lines read once from those that may
# repeat, and the most it may have (32 MB).
BITS_EACH, MOST_BITS = 16, 1 << 28


def may_repeat(lines: DataFrame, slots: int | None = None) -> Column:
    """Whether another row may have the same (path, byte_offset); false only if none has.

    Few lines are read twice. A pass over the two key columns marks the hashes
    of repeated keys in a bitmap, so that no text is shuffled to tell the others apart.
    The bitmap has ``slots`` bits, or as many as suit the number of repeated keys.
    """
    key = F.xxhash64("path", "byte_offset")
    repeated = cut_lineage(lines.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"))
    slots = slots or min(max(64, 1 << (BITS_EACH * repeated.count()).bit_length()), MOST_BITS)
    slot = lambda hashed: F.pmod(hashed, F.lit(slots))
    marks = (
        repeated.select(F.floor(slot(F.col("key")) / 64).alias("id"), (slot(F.col("key")) % 64).cast("int").alias("bit"))
        .groupBy("id")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    )
    blocks = lines.sparkSession.range(0, slots // 64, 1, 1).join(F.broadcast(marks), "id", "left")
    pairs = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits"))))
    bitmap = blocks.agg(pairs["bits"]).scalar()
    return F.getbit(bitmap[F.floor(slot(key) / 64).cast("int")], (slot(key) % 64).cast("int")) == 1


def count_line_words(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences of every word in lines that may have been read twice: ``by`` columns, word, count.

    ``by`` may name the ``path``. Rows equal in (path, byte_offset) are one line. The text is read once: words
    of lines that may repeat keep their place until copies have been counted as
    one, and all others are added up where they are read.
    """
    by = by or []
    marked = lines.withColumn("_marked", may_repeat(lines))
    words = marked.select("path", "byte_offset", "_marked", F.posexplode(raw_words("line")).alias("_place", "_word"))
    place = F.when(F.col("_marked"), F.struct("path", "byte_offset", "_place"))
    counted = words.groupBy(*by, F.upper("_word").alias("word"), place.alias("_copy")).agg(F.count(F.lit(1)).alias("_n"))
    once = F.when(F.col("_copy").isNull(), F.col("_n")).otherwise(1)
    return counted.groupBy(*by, "word").agg(F.sum(once).alias("count"))


def distinct_lines(lines: DataFrame, slots: int | None = None) -> DataFrame:
    """Drop re-read lines: each (path, byte_offset) counts once, and only rows that may repeat are shuffled."""
    marked = may_repeat(lines, slots)
    return lines.where(~marked).unionByName(lines.where(marked).dropDuplicates(["path", "byte_offset"]))


def explode_words(df: DataFrame, text_col: str, keep: list[str] | None = None) -> DataFrame:
    """One row per word of ``text_col``: ``keep`` columns plus ``word``."""
    keep = keep or []
    return df.select(*keep, F.explode(raw_words(text_col)).alias("_w")).select(
        *keep, F.upper("_w").alias("word")
    )


def word_count(df: DataFrame, text_col: str = "line", by: list[str] | None = None) -> DataFrame:
    """Occurrences of every word: ``by`` columns, word, count."""
    by = by or []
    return explode_words(df, text_col, by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word: rank, word, count."""
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.alias("rank"), "word", "count")


def line_stats_per_file(lines: DataFrame) -> DataFrame:
    """Per path: lines, blank lines, UTF-8 bytes, longest line and re-read rows.

    Lines are measured where they are read, so re-reads are found by shuffling
    three short values a line instead of its text.
    """
    measures = F.struct(
        F.col("line").rlike("^[ \\t\\x0B\\f\\r]*$").alias("blank"),
        F.octet_length("line").alias("bytes"),
        F.length("line").alias("chars"),
    )
    per_line = lines.select("path", "byte_offset", measures.alias("_line")).groupBy("path", "byte_offset").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("_line").alias("_line")
    )
    return per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("_line.blank").cast("bigint")).alias("n_blank"),
        F.sum("_line.bytes").cast("bigint").alias("n_bytes"),
        F.max("_line.chars").cast("bigint").alias("max_line_chars"),
        F.sum(F.col("_rows") - 1).cast("bigint").alias("n_repeated_rows"),
    )


def approx_top_words(words: DataFrame, support: float = 0.001, tracked: int = 50_000) -> DataFrame:
    """Words whose share of all words may reach ``support``: word, count_est.

    Every task keeps a sketch of about ``tracked`` words, so memory is bounded
    and the sketches are all that is merged. An estimate is never below the
    exact count and exceeds it by at most 3.5 / ``tracked`` of all words. So
    every word at or above ``support`` is reported, and none is that lies
    further below it than this.
    """
    most = min(int(2 / support), tracked)
    sketch = F.call_function("approx_top_k", F.col("word"), F.lit(most), F.lit(tracked))
    found = words.agg(sketch.alias("top"), F.count(F.lit(1)).alias("total"))
    return (
        found.select("total", F.inline("top"))
        .where(F.col("count") >= F.col("total") * support)
        .select(F.col("item").alias("word"), F.col("count").alias("count_est"))
    )


def places_in_bodies(bodies: DataFrame) -> DataFrame:
    """Where each word stands in each row of ``bodies``: word, file_name, positions.

    Words are grouped body by body as texts are read, so a task holds those of one book. An
    aggregate over exploded words would have to sort the words of all its books.
    """
    pattern = re.compile(WORD_PATTERN)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, body in zip(batch["file_name"], batch["body"]):
                places = defaultdict(list)
                for place, word in enumerate(pattern.findall(body.as_py() or ""), 1):
                    places[word.upper()].append(place)
                words = pa.array(places.keys(), pa.string())
                positions = pa.array(places.values(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([words, pa.repeat(file_name, len(words)), positions], schema.names)

    schema = StructType([StructField("word", StringType()), bodies.schema["file_name"], StructField("positions", ArrayType(IntegerType()))])
    return bodies.select("file_name", "body").mapInArrow(read, schema)


def word_index(bodies: DataFrame, n_parts: int | None = None) -> DataFrame:
    """Where each word stands in each book, sorted by word and file_name: word, file_name, positions.

    ``bodies`` has file_name and body. Words count from 1 in reading order,
    and the positions ascend. Bodies of the same file_name share a row for each word:
    their rows are neighbours once sorted, so joining them takes no further shuffle.
    Each of ``n_parts`` tasks sorts its share; by default Spark chooses their number.
    """
    key = ["word", "file_name"]
    same = Window.partitionBy(*key).orderBy("positions")
    parts = F.collect_list("positions").over(same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    places = places_in_bodies(bodies).repartitionByRange(*([n_parts] if n_parts else []), *key)
    joined = places.select(*key, parts.alias("parts"), F.row_number().over(same).alias("part")).where("part = 1")
    positions = F.when(F.size("parts") == 1, F.col("parts")[0]).otherwise(F.array_sort(F.flatten("parts")))
    return joined.select(*key, positions.alias("positions"))
