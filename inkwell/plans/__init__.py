"""End-to-end jobs. Each takes a SparkSession and the folder holding the
landing tables (``ebook_files``, ``ebook_lines``, ``similarity_requests``,
``stop_words`` as Parquet) and returns its result as a DataFrame. Jobs that
publish output write it to the folder they are given, or to a fresh folder
under the session's ``spark.checkpoint.dir``, and return what they wrote.
"""
