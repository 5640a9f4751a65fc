"""Shared helpers for supervised models: feature vectors, and training and inference on a time-based split."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.time import as_column


def is_valid_heart_rate() -> Column:
    """Return whether the heart rate is between 1 and 254. Sensors report 0 or 255 when they lose contact."""
    return F.col("beats_per_minute").between(1, 254)


def feature_vector(*columns: Column | str, missing: float = -1.0) -> Column:
    """Build a ``features`` vector. Nulls become the sentinel ``missing``, which a tree can split from real values."""
    filled = [
        F.coalesce(as_column(column).cast("double"), F.lit(missing))
        for column in columns
    ]
    return array_to_vector(F.array(*filled)).alias("features")


def order_deterministically(df: DataFrame) -> DataFrame:
    """Repartition and sort by id columns. Trees sample rows by position, so a seed alone is not reproducible."""
    id_cols = [name for name, dtype in df.dtypes if dtype in ("string", "bigint")]
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *id_cols
    ).sortWithinPartitions(*id_cols)


def classify(
    examples: DataFrame, label_col: str, output_col: str, classifier: Estimator
) -> DataFrame:
    """Fit on the labelled ``is_past`` examples, and return the later examples with a prediction in ``output_col``.

    The prediction is null if there is no training data. ``examples`` is scanned several times.
    """
    train_df = examples.filter(F.col("is_past") & F.col(label_col).isNotNull())
    inference_df = examples.filter(~F.col("is_past"))
    # Safe to collect: one value per class, which is smaller than the model itself.
    classes = sorted(row[0] for row in train_df.select(label_col).distinct().collect())
    label_type = examples.schema[label_col].dataType
    if len(classes) < 2:
        return inference_df.withColumn(
            output_col, F.lit(classes[0] if classes else None).cast(label_type)
        )
    indexer = StringIndexerModel.from_labels(
        [str(name) for name in classes], inputCol=label_col, outputCol="label"
    )
    model = classifier.fit(indexer.transform(order_deterministically(train_df)))
    predicted = F.get(F.lit(classes), F.col("prediction").cast("int")).cast(label_type)
    return model.transform(inference_df).select(
        *inference_df.columns, predicted.alias(output_col)
    )
