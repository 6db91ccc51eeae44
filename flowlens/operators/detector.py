"""The attack detector as a thing to keep: fitted once, stored, and scored from anywhere.

A detector is its scaler statistics and its scaled training rows. ``save``
writes both as tables below one folder: ``rows``, with a partition for each
fit, and ``scaler``, to which a fit's statistics are added last. The latest fit
in ``scaler`` is the current detector, so a run that fails on the way leaves the
one before in use, and rows without statistics are never read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.knn import knn_join, knn_vote
from flowlens.operators.scaling import apply_params, require_finite, standard_params
from flowlens.runtime import cut_lineage, is_written
from flowlens.schema import MODEL_FEATURES


def require_rows(train: DataFrame, k: int) -> int:
    n = train.count()
    if n < k:
        raise ValueError(f"{n} training rows are fewer than k = {k}")
    return n


@dataclass(frozen=True)
class Detector:
    """Features with their means and deviations, and the training rows
    ``(row_id, label, features)`` scaled by them."""
    names: list[str]
    params: list[tuple[float, float]]
    training: DataFrame

    def neighbours(self, rows: DataFrame, query_id: str, k: int = 10) -> DataFrame:
        """Labels and distances of the ``k`` nearest training rows of rows whose features are finite."""
        return knn_join(apply_params(rows, self.names, self.params), self.training, k, query_id=query_id, train_id="row_id",
                        labels_only=True)

    def score(self, rows: DataFrame, query_id: str, k: int = 10) -> DataFrame:
        """``(query_id, prediction)`` for rows whose features are finite."""
        return knn_vote(self.neighbours(rows, query_id, k), query_id)


def fit_detector(train: DataFrame, k: int = 10, features: list[str] = MODEL_FEATURES, train_id: str = "row_id") -> Detector:
    """Fit a detector on all of ``train``.

    Raises ``ValueError`` if a feature is NULL, NaN or infinite, or if there are
    fewer than ``k`` rows.
    """
    train = cut_lineage(train)
    require_finite(train, features)
    require_rows(train, k)
    params = standard_params(train, features)
    scaled = apply_params(train, features, params).select(F.col(train_id).alias("row_id"), "label", "features")
    return Detector(features, params, cut_lineage(scaled))


def _latest(spark: SparkSession, folder: str) -> int | None:
    if not is_written(spark, f"{folder}/scaler"):
        return None
    return spark.read.parquet(f"{folder}/scaler").agg(F.max("fit")).first()[0]


def save(detector: Detector, folder: str) -> None:
    """Make ``detector`` the current one of ``folder``."""
    spark = detector.training.sparkSession
    fit = (_latest(spark, folder) or 0) + 1
    detector.training.write.mode("overwrite").parquet(f"{folder}/rows/fit={fit}")
    statistics = [(fit, i, name, *pair) for i, (name, pair) in enumerate(zip(detector.names, detector.params))]
    (spark.createDataFrame(statistics, "fit long, position int, feature string, mean double, deviation double")
     .coalesce(1).write.mode("append").parquet(f"{folder}/scaler"))


def load(spark: SparkSession, folder: str) -> Detector | None:
    """The current detector of ``folder``; None if there is none yet."""
    fit = _latest(spark, folder)
    if fit is None:
        return None
    scaler = spark.read.parquet(f"{folder}/scaler").where(F.col("fit") == fit).orderBy("position").collect()
    return Detector([r.feature for r in scaler], [(r["mean"], r.deviation) for r in scaler], spark.read.parquet(f"{folder}/rows/fit={fit}"))
