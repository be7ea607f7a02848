"""inkwell: Spark-native analytics over a corpus of plain-text e-books.

The library reads the landing tables of an e-book cluster (whole files and
line-split files), picks the current version of every file, and runs word
counts, header metadata extraction, TF-IDF similarity search, an author
influence graph and corpus-quality reports as Spark DataFrame jobs.

Layout:
    functions/  Column -> Column helpers (header fields, tokens, words).
    sources/    Table readers, version selection, file sources and sinks.
    operators/  DataFrame -> DataFrame building blocks.
    plans/      End-to-end jobs that read a table folder and return results.
    streaming/  Structured Streaming jobs over landing files.
"""

__version__ = "0.1.0"
