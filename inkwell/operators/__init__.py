"""DataFrame -> DataFrame building blocks of the corpus jobs."""
