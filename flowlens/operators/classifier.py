"""The k-nearest-neighbour attack classifier, end to end on DataFrames.

Split by seeded hash, validate, fit the scaler on training rows, find exact
neighbours with ``knn_join`` and vote.  Only scaler statistics and a few
counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.detector import fit_detector, require_rows
from flowlens.operators.knn import knn_join, knn_vote
from flowlens.operators.sampling import split_train_test
from flowlens.operators.scaling import apply_params, minmax_params, require_finite, standard_params
from flowlens.runtime import broadcast_within, cut_lineage
from flowlens.schema import MODEL_FEATURES


def fit_params(train: DataFrame, features: list[str], scaler: str) -> list[tuple[float, float]]:
    if scaler == "standard":
        return standard_params(train, features)
    if scaler == "minmax":
        return minmax_params(train, features)
    raise ValueError(f"scaler must be 'standard' or 'minmax', not {scaler!r}")


def split_rows(balanced: DataFrame, features: list[str], seed: int = 42) -> DataFrame:
    """Balanced rows with ``is_train``, checked finite, kept for reuse."""
    split = cut_lineage(split_train_test(balanced, seed=seed))
    require_finite(split, features)
    return split


def neighbours(split: DataFrame, k: int, features: list[str] = MODEL_FEATURES, scaler: str = "standard",
               score_train: bool = False, strategy: str = "auto", labels_only: bool = False) -> DataFrame:
    """Scaled neighbours of test rows (or of every row with ``score_train``)."""
    train = split.where("is_train")
    require_rows(train, k)
    scaled = apply_params(split, features, fit_params(train, features, scaler))
    queries = scaled if score_train else scaled.where(~F.col("is_train"))
    return knn_join(queries, scaled.where("is_train"), k, query_id="row_id", train_id="row_id",
                    strategy=strategy, labels_only=labels_only)


def predictions(split: DataFrame, k: int = 10, features: list[str] = MODEL_FEATURES,
                scaler: str = "standard", score_train: bool = False, strategy: str = "auto") -> DataFrame:
    """``(row_id, label, is_train, prediction)`` for scored rows."""
    nb = neighbours(split, k, features, scaler, score_train, strategy, labels_only=True)
    rows = split if score_train else split.where(~F.col("is_train"))
    return rows.select("row_id", "label", "is_train").join(knn_vote(nb, "row_id"), "row_id")


def holdout_predictions(balanced: DataFrame, k: int = 10, seed: int = 42,
                        features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Test-row predictions of the standardised k-neighbour classifier."""
    return predictions(split_rows(balanced, features, seed), k, features)


def grouped_predictions(train: DataFrame, test: DataFrame, group: str, k: int = 10,
                        features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Predict each test row from the training rows of its own ``group``.

    Both sides hold ``row_id``, ``label``, the features and the whole number
    ``group``; a training row is repeated for each group that it serves, a test
    row belongs to one.  Every group is standardised by its own training rows,
    and one neighbour search serves them all.  Returns ``(group, row_id, label,
    prediction)``; the prediction is NULL where a group has fewer than ``k``
    training rows.
    """
    fitted = train.groupBy(F.col(group).alias("_group")).agg(
        F.count(F.lit(1)).alias("_rows"), F.array(*[F.avg(c) for c in features]).alias("_means"),
        F.array(*[F.stddev_pop(c) for c in features]).alias("_spreads")).where(F.col("_rows") >= k)
    fitted = broadcast_within(cut_lineage(fitted))

    def scaled(rows: DataFrame) -> DataFrame:
        parts = [(F.col(c).cast("double") - F.col("_means")[i])
                 / F.when(F.col("_spreads")[i] == 0, 1.0).otherwise(F.col("_spreads")[i]) for i, c in enumerate(features)]
        return rows.join(fitted, rows[group] == F.col("_group")).withColumn("features", F.array(*parts))

    near = knn_join(scaled(test), scaled(train), k, query_id="row_id", train_id="row_id", within=group, labels_only=True)
    return test.select(group, "row_id", "label").join(knn_vote(near, "row_id"), "row_id", "left")


def fit_scorer(train: DataFrame, k: int = 10, features: list[str] = MODEL_FEATURES,
               train_id: str = "row_id") -> Callable[[DataFrame, str], DataFrame]:
    """Fit a standardised classifier on all of ``train``, once.

    The result takes rows with finite features and the name of their identifier
    and returns ``(identifier, prediction)``; it may be called for many batches.
    """
    detector = fit_detector(train, k, features, train_id)
    return lambda rows, query_id: detector.score(rows, query_id, k)


def fit_and_score(train: DataFrame, scored: DataFrame, k: int = 10, features: list[str] = MODEL_FEATURES,
                  train_id: str = "row_id", query_id: str = "row_id") -> DataFrame:
    """Fit on all of ``train`` and vote for every row of ``scored`` (whose
    features must be finite).  Returns (query_id, prediction)."""
    return fit_scorer(train, k, features, train_id)(scored, query_id)
