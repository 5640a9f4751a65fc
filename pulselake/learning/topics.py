"""Classify natural-language questions by topic."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.text import normalise_text
from pulselake.functions.time import to_millis
from pulselake.learning.supervised import classify

GRAM_CHARACTERS = 4
HASHED_FEATURES = 1 << 15


def classify_question_topic(questions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a ``predicted_topic`` for each question asked at or after ``cutoff``.

    Naive Bayes trains in one pass on each question's character n-grams. These are more robust to typos than word
    tokens.
    """
    text = F.col("text")
    overlapping_ngrams = F.regexp_extract_all(
        F.concat(F.lit(" "), text, F.lit(" ")), F.lit(f"(?=(.{{{GRAM_CHARACTERS}}}))")
    )
    examples = (
        questions.withColumn("text", normalise_text(F.col("question")))
        .filter(text != "")
        .select(
            "question_id",
            "topic",
            (F.unix_millis("asked_at") < to_millis(cutoff)).alias("is_past"),
            overlapping_ngrams.alias("grams"),
        )
    )
    hasher = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=HASHED_FEATURES, binary=True
    )
    predictions = classify(
        hasher.transform(examples),
        "topic",
        "predicted_topic",
        NaiveBayes(smoothing=0.01),
    )
    return predictions.select("question_id", "topic", "predicted_topic")
