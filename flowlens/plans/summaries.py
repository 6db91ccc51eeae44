"""Jobs over the stored per-minute summaries of the second sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.time import utc_day
from flowlens.operators import cleaning, deliveries, sampling, scaling
from flowlens.operators.cleaning import finite_rows
from flowlens.plans.common import balanced_summaries, current_labelled, summaries
from flowlens.runtime import warehouse_path
from flowlens.schema import ATTACK_LABEL, IDENTIFIERS, MEASURES, MODEL_FEATURES, ROLLUP_KEYS
from flowlens.streaming.incremental import upsert_summaries


def replace_infinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored summaries with +/-Infinity turned into NaN in the float measures."""
    return cleaning.replace_infinite(summaries(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored summaries without any NULL or NaN value; infinities stay."""
    return cleaning.drop_incomplete(summaries(spark, data_dir))


def clean_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers dropped, then rows with a missing, NaN or infinite label or
    measure removed."""
    return cleaning.clean_features(summaries(spark, data_dir), keep_infinite=False).drop("delivered_at")


def clean_rollup_keep_infinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """As clean_rollup, but infinite measures survive."""
    return cleaning.clean_features(summaries(spark, data_dir), keep_infinite=True).drop("delivered_at")


def merge_pair_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current summary per key: the latest delivery wins.

    A first run stores all deliveries but the last day's as the table
    ``current_pair_minutes`` of the warehouse, and a second puts that day's in.
    """
    delivered, table = summaries(spark, data_dir), warehouse_path(spark, "current_pair_minutes")
    day = F.unix_date(utc_day(F.col("delivered_at")))
    last = delivered.agg(F.max(day)).first()[0]
    upsert_summaries(delivered.where(day < last), table, anew=True)
    return upsert_summaries(delivered.where(day == last), table)


def pair_minute_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once, with delivery times and flow counts."""
    return deliveries.delivery_audit(summaries(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean attack and other current summaries."""
    cur = current_labelled(spark, data_dir)
    return sampling.class_counts(cur.where(finite_rows(cur, ROLLUP_KEYS + MEASURES)))


def cap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """1000 stored summaries chosen by a seeded hash of their identifier."""
    return sampling.cap_rows(summaries(spark, data_dir), 1000, "rollup_id", seed=42)


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean current summaries, undersampled to equal attack and other sizes."""
    return balanced_summaries(spark, data_dir)


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: how many current summaries cleaning removes, and why."""
    cur = current_labelled(spark, data_dir)
    floats = set(cleaning.float_columns(cur))
    null_key = F.lit(False)
    for c in IDENTIFIERS:
        null_key = null_key | F.col(c).isNull()
    null_measure, nan, inf = F.lit(False), F.lit(False), F.lit(False)
    for c in MEASURES:
        null_measure = null_measure | F.col(c).isNull()
        if c in floats:
            nan = nan | F.coalesce(F.isnan(c), F.lit(False))
            inf = inf | F.coalesce(F.abs(F.col(c)) == F.lit(float("inf")), F.lit(False))
    clean = finite_rows(cur, ROLLUP_KEYS + MEASURES)
    return cur.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(null_key).cast("long").alias("n_null_key"),
        F.count_if(null_measure).cast("long").alias("n_null_measure"),
        F.count_if(nan).cast("long").alias("n_nan"),
        F.count_if(inf).cast("long").alias("n_infinite"),
        F.count_if(clean).cast("long").alias("n_clean"))


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, NaN and infinite counts of the nine measures before any cleaning."""
    return scaling.validate_features(current_labelled(spark, data_dir), MEASURES)


def _classed(spark: SparkSession, data_dir: str) -> DataFrame:
    b = balanced_summaries(spark, data_dir)
    return b.withColumn("class", F.when(F.col("label") == ATTACK_LABEL, "ddos").otherwise("other"))


def class_scatter_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced summaries counted in 10-by-10 cells of forward and backward packets."""
    b = _classed(spark, data_dir)
    return (b.groupBy("class", F.floor(F.col("fwd_pkts_sum") / 10).cast("long").alias("x_bin"),
                      F.floor(F.col("bwd_pkts_sum") / 10).cast("long").alias("y_bin"))
            .agg(F.count(F.lit(1)).alias("n")))


QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def _long_features(b: DataFrame) -> DataFrame:
    rows = ", ".join(f"'{c}', cast({c} as double)" for c in MODEL_FEATURES)
    return b.selectExpr("class", f"stack({len(MODEL_FEATURES)}, {rows}) as (feature, value)")


def feature_quantiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of the model
    features per class (rank error at most 1/1000 of the rows)."""
    long = _long_features(_classed(spark, data_dir))
    q = (long.groupBy("class", "feature")
         .agg(F.percentile_approx("value", QUANTILES, 10000).alias("values")))
    return (q.select("class", "feature",
                     F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"),
                                               F.col("values").alias("value"))))
            .select("class", "feature", F.col("col.p").alias("p"), F.col("col.value").alias("value")))


def class_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, mean, population deviation, min and max per class and feature."""
    long = _long_features(_classed(spark, data_dir))
    return long.groupBy("class", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stddev"), F.min("value").alias("min"), F.max("value").alias("max"))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced summaries split about three to one by a seeded hash."""
    return sampling.split_train_test(balanced_summaries(spark, data_dir)).select("row_id", "label", "is_train")


def split_train_test_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced summaries with exactly ceil(n / 4) test rows."""
    return (sampling.split_train_test(balanced_summaries(spark, data_dir), exact=True)
            .select("row_id", "label", "is_train"))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.split_train_test(balanced_summaries(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four model features standardised with training statistics."""
    s = _split(spark, data_dir)
    return (scaling.standard_scale(s.where("is_train"), s, MODEL_FEATURES)
            .select("row_id", "is_train", "features"))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine measures scaled to the training range, unclipped."""
    s = _split(spark, data_dir)
    return (scaling.minmax_scale(s.where("is_train"), s, MEASURES)
            .select("row_id", "is_train", "features"))


