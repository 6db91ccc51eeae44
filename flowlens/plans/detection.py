"""The detection job: labelled flows to the held-out accuracy of a
ten-neighbour attack classifier on balanced per-minute host-pair rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.classifier import holdout_predictions, require_rows
from flowlens.operators.cleaning import drop_identifiers
from flowlens.operators.evaluation import accuracy
from flowlens.operators.knn import knn_join, knn_vote
from flowlens.operators.projection import project_flows, split_by_label
from flowlens.operators.rollup import rollup_flows
from flowlens.operators.sampling import balance_classes
from flowlens.operators.scaling import apply_params, standard_params
from flowlens.plans.common import flow_rollup, flows
from flowlens.runtime import cut_lineage
from flowlens.schema import ATTACK_LABEL, MEASURES, MODEL_FEATURES

DEFAULT_COUNT = 3496


def balanced_flow_rollup(flow_rows: DataFrame, count: int | None = DEFAULT_COUNT, clock: str = "auto",
                         seed: int = 42) -> DataFrame:
    """Clean, class-balanced rollup rows of labelled flows."""
    return balance_classes(flow_rollup(flow_rows, clock), count=count, seed=seed)


def detect(flow_rows: DataFrame, count: int | None = DEFAULT_COUNT, clock: str = "auto", seed: int = 42,
           k: int = 10) -> DataFrame:
    """One row ``(n, n_correct, accuracy)`` of the detector on held-out rows."""
    balanced = balanced_flow_rollup(flow_rows, count, clock, seed)
    return accuracy(holdout_predictions(balanced, k, seed))


def detect_ddos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job: capped at 3,496 rows per class, true clock."""
    return detect(flows(spark, data_dir))


def detect_ddos_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job with no cap on the class size."""
    return detect(flows(spark, data_dir), count=None)


def detect_ddos_fold12(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job with minutes read on the marker-dropping clock."""
    return detect(flows(spark, data_dir), clock="fold12")


def balanced_labels(spark: SparkSession, data_dir: str, count: int | None = DEFAULT_COUNT) -> DataFrame:
    """Label texts present among the balanced rows: at most ``count`` per class, or with
    None as many as the smaller class has."""
    return balanced_flow_rollup(flows(spark, data_dir), count).select("label").distinct()


def balanced_scatter(spark: SparkSession, data_dir: str, count: int | None = DEFAULT_COUNT) -> DataFrame:
    """Forward against backward packet sums of balanced rows, per class, counted.

    ``count`` caps the rows of each class; None balances by the smaller class alone.
    """
    b = balanced_flow_rollup(flows(spark, data_dir), count)
    cls = F.when(F.col("label") == ATTACK_LABEL, "ddos").otherwise("other")
    return (b.groupBy(cls.alias("class"), F.col("fwd_pkts_sum").alias("x"), F.col("bwd_pkts_sum").alias("y"))
            .agg(F.count(F.lit(1)).alias("n")))


def unseeded_accuracy(flow_rows: DataFrame, count: int = DEFAULT_COUNT, k: int = 10) -> DataFrame:
    """The historical scoring as it ran: marker-dropping clock, each side
    rolled up, infinities turned to NaN and incomplete rows dropped, unordered
    limits of ``min(3496, count)`` rows per side, identifiers dropped,
    then a random 3:1 split.  Rows and score vary between runs by design."""
    projected = project_flows(flow_rows, "fold12")
    attack, other = split_by_label(projected)
    cap = min(DEFAULT_COUNT, count)
    sides = []
    for side in (other, attack):
        r = rollup_flows(side)
        clean = r.where(F.lit(True))
        for c in MEASURES:
            clean = clean.where(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
                                & (F.abs(F.col(c).cast("double")) != F.lit(float("inf"))))
        for c in ("src_ip", "dst_ip", "minute", "label"):
            clean = clean.where(F.col(c).isNotNull())
        sides.append(clean.limit(cap))
    rows = drop_identifiers(sides[0].unionByName(sides[1]))
    rows = cut_lineage(rows.withColumn("row_id", F.monotonically_increasing_id().cast("string"))
                       .withColumn("is_train", F.rand() >= 0.25))
    train = rows.where("is_train")
    require_rows(train, k)
    params = standard_params(train, MODEL_FEATURES)
    scaled = apply_params(rows, MODEL_FEATURES, params)
    nb = knn_join(scaled.where(~F.col("is_train")), scaled.where("is_train"), k,
                  query_id="row_id", train_id="row_id")
    pred = scaled.where(~F.col("is_train")).select("row_id", "label").join(knn_vote(nb, "row_id"), "row_id")
    return accuracy(pred)


def reference_unseeded_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical job's own unseeded run over the flow table."""
    return unseeded_accuracy(flows(spark, data_dir))
