"""Scoring a classifier's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(predictions: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(n, n_correct, accuracy)`` where a prediction counts when it equals the
    label exactly; accuracy is NULL when there are no rows."""
    correct = F.count_if(F.col("prediction") == F.col("label")).cast("long")
    aggs = [F.count(F.lit(1)).alias("n"), correct.alias("n_correct")]
    grouped = predictions.groupBy(*by).agg(*aggs) if by else predictions.agg(*aggs)
    return grouped.withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n")))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
