"""Neighbour search, classification and evaluation jobs on stored summaries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.numbers import is_finite
from flowlens.operators import classifier
from flowlens.operators.detector import Detector, fit_detector
from flowlens.operators.evaluation import accuracy, confusion_matrix
from flowlens.operators.knn import knn_join, knn_vote, vote_ties, weighted_vote
from flowlens.operators.sampling import fold_of
from flowlens.operators.scaling import apply_params, minmax_params, require_finite
from flowlens.plans.common import balanced_summaries, flows
from flowlens.plans.detection import DEFAULT_COUNT, balanced_flow_rollup
from flowlens.plans.flows import rollup_unlabelled
from flowlens.runtime import cut_lineage
from flowlens.schema import ATTACK_LABEL, MEASURES, MODEL_FEATURES


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier.split_rows(balanced_summaries(spark, data_dir), MODEL_FEATURES)


def knn_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test summary's exact ten nearest training summaries."""
    return classifier.neighbours(_split(spark, data_dir), 10)


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-neighbour majority vote for every test summary."""
    return classifier.predictions(_split(spark, data_dir), 10).select("row_id", "label", "prediction")


def knn_distance_weighted_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-neighbour vote weighted by inverse distance, beside the plain vote."""
    split = _split(spark, data_dir)
    near = cut_lineage(classifier.neighbours(split, 10))
    return (split.where(~F.col("is_train")).select("row_id", "label")
            .join(knn_vote(near, "row_id"), "row_id").join(weighted_vote(near, "row_id"), "row_id"))


def knn_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per (true label, predicted label)."""
    return confusion_matrix(knn_classify(spark, data_dir))


def knn_vote_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test summaries whose ten-neighbour vote is tied."""
    return vote_ties(classifier.neighbours(_split(spark, data_dir), 10), "row_id")


def knn_k_sweep(spark: SparkSession, data_dir: str, max_k: int = 20) -> DataFrame:
    """Test accuracy for every k from 1 to ``max_k`` on one split.

    The ``max_k`` nearest neighbours are found once; the vote for k uses ranks
    1 to k, so one neighbour search serves every k.
    """
    split = _split(spark, data_dir)
    n_train = split.where("is_train").count()
    top = min(max_k, n_train)
    if top == 0:
        return spark.createDataFrame([], "k int, n bigint, n_correct bigint, accuracy double")
    nb = classifier.neighbours(split, top)
    per_k = nb.withColumn("k", F.explode(F.sequence(F.col("rank"), F.lit(top))))
    votes = per_k.groupBy("row_id", "k").agg(F.mode("neighbor_label", True).alias("prediction"))
    test = split.where(~F.col("is_train")).select("row_id", "label")
    return accuracy(test.join(votes, "row_id"), by=["k"]).withColumn("k", F.col("k").cast("int"))


def knn_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5, k: int = 10) -> DataFrame:
    """Accuracy of the standardised ten-neighbour classifier on each of five
    hash-assigned folds, trained on the other four."""
    rows = cut_lineage(balanced_summaries(spark, data_dir).withColumn("fold", fold_of(F.col("row_id"), folds)))
    require_finite(rows, MODEL_FEATURES)
    others = F.array_except(F.sequence(F.lit(0), F.lit(folds - 1)), F.array("fold"))
    train = rows.withColumn("fold", F.explode(others))
    tested = rows.select("fold").distinct().join(train.groupBy("fold").agg(F.count(F.lit(1)).alias("n")), "fold", "left")
    for fold, n in tested.collect():  # one row per fold
        if (n or 0) < k:
            raise ValueError(f"{n or 0} training rows for fold {fold} are fewer than k = {k}")
    return accuracy(classifier.grouped_predictions(train, rows, "fold", k), by=["fold"])


def day_forward_accuracy(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How well each day's traffic is labelled by a classifier that knows the earlier days only.

    One row per day of the balanced flow rollup except the first; the scores are
    NULL for a day with fewer than ``k`` earlier rows.
    """
    rows = balanced_flow_rollup(flows(spark, data_dir), count=None)
    # a row's identity is its source, destination, minute and label
    day = F.to_date(F.substring(F.split_part("row_id", F.lit("|"), F.lit(3)), 1, 10))
    rows = cut_lineage(rows.withColumn("day", F.unix_date(day)))
    require_finite(rows, MODEL_FEATURES)
    days = sorted(r.day for r in rows.select("day").distinct().collect())  # one row per day of the capture
    # each later day scales the earlier rows anew, so every row is there once for each of them
    later = F.filter(F.array(*[F.lit(d) for d in days]).cast("array<int>"), lambda d: d > F.col("day"))
    train = rows.withColumn("day", F.explode(later))
    test = rows.where(F.col("day").isin(days[1:]))
    known = train.groupBy("day").agg(F.count(F.lit(1)).alias("n_train"))
    attack, right = F.col("label") == ATTACK_LABEL, F.col("prediction") == F.col("label")
    scored = classifier.grouped_predictions(train, test, "day", k).groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(attack).cast("long").alias("n_attack"),
        F.count_if(right).cast("long").alias("n_correct"), F.count_if(attack & right).cast("long").alias("n_attack_found"))
    enough = F.col("n_train") >= k
    return (scored.join(known, "day")
            .select(F.date_from_unix_date("day").alias("day"), "n_train", "n", "n_attack",
                    *[F.when(enough, F.col(c)).alias(c) for c in ("n_correct", "n_attack_found")],
                    F.when(enough, F.col("n_correct") / F.col("n")).alias("accuracy")))


def feature_scores(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """What each of the nine measures adds to the min-max scaled classifier's
    accuracy on test rows: all nine against all but one.

    Every row is there once per evaluation, with the measure left out set to 0,
    so that one neighbour search serves the ten.
    """
    split = classifier.split_rows(balanced_summaries(spark, data_dir), MEASURES)
    train = split.where("is_train")
    classifier.require_rows(train, k)
    params = minmax_params(train, MEASURES)
    scaled = apply_params(split, MEASURES, params).select("row_id", "label", "is_train", "features")
    # numbers in the order of the identifiers are a fraction of their size, ten times over
    scaled = cut_lineage(scaled.orderBy("row_id").select("label", "is_train", "features", F.monotonically_increasing_id().alias("number")))
    every = F.explode(F.sequence(F.lit(0), F.lit(len(MEASURES))))
    without = F.transform("features", lambda x, i: F.when(i + 1 == F.col("view"), 0.0).otherwise(x))
    views = (scaled.withColumn("view", every).withColumn("features", without)
             .withColumn("view_row", F.col("number") * (len(MEASURES) + 1) + F.col("view")))
    near = knn_join(views.where(~F.col("is_train")), views.where("is_train"), k, query_id="view_row", train_id="number",
                    within="view", labels_only=True)
    votes = (views.where(~F.col("is_train")).select("view", "view_row", "label").join(knn_vote(near, "view_row"), "view_row"))
    names = spark.createDataFrame(list(enumerate(["none", *MEASURES])), "view int, left_out string")
    scores = names.join(accuracy(votes, by=["view"]), "view", "left").select(
        "left_out", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "n_correct")], "accuracy")
    whole = F.max(F.when(F.col("left_out") == "none", F.col("accuracy"))).over(Window.partitionBy(F.lit(0)))  # ten rows
    return scores.withColumn("gain", whole - F.col("accuracy"))


def approx_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-neighbour vote from a faster search that visits only the nearest
    Voronoi cells holding ten training rows (no exactness pass)."""
    return (classifier.predictions(_split(spark, data_dir), 10, strategy="approx")
            .select("row_id", "label", "prediction"))


def evaluate_minmax_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-neighbour classifier on all nine measures, min-max scaled, scored on
    training and on validation rows."""
    split = classifier.split_rows(balanced_summaries(spark, data_dir), MEASURES)
    pred = classifier.predictions(split, 5, MEASURES, scaler="minmax", score_train=True)
    return accuracy(pred, by=["is_train"])


def _stored_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_summaries(spark, data_dir)


def cross_sensor_accuracy(spark: SparkSession, data_dir: str, count: int | None = DEFAULT_COUNT) -> DataFrame:
    """Fit on all balanced stored summaries, score the balanced flow rollup.

    ``count`` caps the scored rows of each class; None balances by the smaller class alone.
    """
    test = balanced_flow_rollup(flows(spark, data_dir), count)
    pred = classifier.fit_and_score(_stored_training(spark, data_dir), test, 10)
    return accuracy(test.select("row_id", "label").join(pred, "row_id"))


def label_minutes(groups: DataFrame, detector: Detector,
                  vote: Callable[[DataFrame, str], DataFrame] = knn_vote) -> DataFrame:
    """Add ``prediction``, or what else ``vote`` makes of the neighbours, to
    host-pair minutes; NULL where a feature is missing or not finite.  ``groups``
    must hold each (source, destination, minute) once."""
    groups = cut_lineage(groups.withColumn("group_id", F.monotonically_increasing_id()))
    ok = F.lit(True)
    for c in detector.names:
        ok = ok & is_finite(F.col(c).cast("double"))
    return groups.join(vote(detector.neighbours(groups.where(ok), "group_id"), "group_id"), "group_id", "left").drop("group_id")


def score_unlabelled_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every host-pair minute of the flow capture with the classifier
    fitted on the stored summaries; NULL where a feature is missing."""
    detector = fit_detector(_stored_training(spark, data_dir))
    groups = rollup_unlabelled(spark, data_dir).select("src_ip", "dst_ip", "minute", *detector.names)
    return label_minutes(groups, detector).select("src_ip", "dst_ip", "minute", "flow_count", "prediction")
