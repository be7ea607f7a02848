"""Guess the language of books from the terms that books of known languages use."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.operators.features import NUM_FEATURES


def with_vector(books: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """The books with ``features``, their term counts (bucket, tf) as a sparse vector."""
    sparse = F.udf(lambda bucket, tf: SparseVector(num_features, bucket, tf), VectorUDT())
    return books.withColumn("features", sparse("bucket", "tf"))


def fit_languages(books: DataFrame) -> PipelineModel:
    """Learn the languages of ``books``, which declare them in ``language``.

    A multinomial Bayes model needs one pass over the term counts, whatever the
    number of languages.
    """
    labels = StringIndexer(inputCol="language", outputCol="label").fit(books)
    bayes = NaiveBayes(featuresCol="features", labelCol="label")
    names = IndexToString(inputCol="prediction", outputCol="guess", labels=labels.labels)
    return PipelineModel([Pipeline(stages=[labels, bayes]).fit(with_vector(books)), names])


def guess_languages(model: PipelineModel, books: DataFrame) -> DataFrame:
    """The books with ``guess``, the likeliest language, and ``probability``, how sure the model is of it."""
    most: Column = F.array_max(vector_to_array("probability"))
    return model.transform(with_vector(books).drop("language")).withColumn("probability", most)
