"""Shelf classification for books, using naive Bayes over their terms."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsearch.functions import text

HASHED_TERMS = 2**18


def predict_shelves(labelled: DataFrame, books: DataFrame) -> DataFrame:
    """Add ``predicted_shelf`` to ``books``, using a classifier trained on the ``shelf`` and ``text`` of ``labelled``.

    Complement naive Bayes (Rennie et al., 2003) handles class imbalance between shelves, and feature hashing
    bounds the model size. Predictions are null only if no book is labelled.
    """
    labelled = labelled.filter(F.col("shelf").isNotNull())
    shelves = labelled.select("shelf").distinct().take(2)
    if len(shelves) < 2:
        return books.withColumn(
            "predicted_shelf",
            F.lit(shelves[0].shelf if shelves else None).cast("string"),
        )

    label_indexer = StringIndexer(inputCol="shelf", outputCol="label").fit(labelled)
    model = Pipeline(
        stages=[
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=HASHED_TERMS,
                binary=True,
            ),
            NaiveBayes(modelType="complement"),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_shelf",
                labels=label_indexer.labels,
            ),
        ]
    ).fit(label_indexer.transform(labelled).withColumn("terms", text.terms("text")))
    return model.transform(books.withColumn("terms", text.terms("text"))).select(
        *books.columns, "predicted_shelf"
    )
