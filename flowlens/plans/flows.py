"""Jobs over raw labelled flows: projection, time reading, rollups, checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flowlens.functions.numbers import read_number
from flowlens.functions.time import minute_bucket, parse_flow_time, utc_day
from flowlens.operators.cleaning import finite_rows
from flowlens.operators.projection import labelled, project_flows as project
from flowlens.operators.ranking import running_total
from flowlens.operators.rollup import rollup_flows as rollup
from flowlens.operators.sampling import class_counts
from flowlens.plans.common import flow_rollup, flows
from flowlens.runtime import cut_lineage
from flowlens.schema import ATTACK_LABEL, FLOW_COLUMNS, FLOW_SCHEMA, MEASURES, NOT_NUMERIC, ROLLUP_KEYS


def project_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flows projected to the 15 columns the rollup works from."""
    return project(flows(spark, data_dir))


def parse_flow_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct time text with its true and its marker-dropping reading."""
    ts = F.col("timestamp")
    return (flows(spark, data_dir).groupBy("timestamp").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("timestamp", parse_flow_time(ts, "auto").alias("auto"),
                    parse_flow_time(ts, "fold12").alias("fold12"),
                    minute_bucket(parse_flow_time(ts, "auto")).alias("auto_minute"), "n_rows"))


def rollup_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (source, destination, minute, label): the nine traffic measures."""
    return flow_rollup(flows(spark, data_dir), "auto")


def rollup_flows_fold12(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup with minutes read on the marker-dropping 12-hour clock."""
    return flow_rollup(flows(spark, data_dir), "fold12")


def rollup_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (destination, minute, label): load on each target, all sources merged."""
    return rollup(labelled(project(flows(spark, data_dir))), ["dst_ip", "minute", "label"])


def rollup_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (source, destination, minute) over every flow, whatever its label."""
    return rollup(project(flows(spark, data_dir)), ["src_ip", "dst_ip", "minute"])


def rollup_flows_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup with exactly repeated flow records counted once."""
    return flow_rollup(flows(spark, data_dir).dropDuplicates(), "auto")


def flow_label_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and distinct label texts on the attack, other and unlabelled side."""
    label = F.col("label")
    side = (F.when(label.isNull(), "none").when(label == ATTACK_LABEL, "attack").otherwise("other"))
    counted = (flows(spark, data_dir).groupBy(side.alias("side"))
               .agg(F.count(F.lit(1)).alias("n_flows"), F.count_distinct(label).alias("n_labels")))
    sides = spark.createDataFrame([("attack",), ("other",), ("none",)], "side string")
    return (sides.join(F.broadcast(counted), "side", "left")
            .select("side", F.coalesce("n_flows", F.lit(0)).cast("long").alias("n_flows"),
                    F.coalesce("n_labels", F.lit(0)).cast("long").alias("n_labels")))


def mixed_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host-pair minutes whose flows carry two or more distinct labels."""
    p = labelled(project(flows(spark, data_dir)))
    per_label = p.groupBy("src_ip", "dst_ip", "minute", "label").agg(F.count(F.lit(1)).alias("n"))
    return (per_label.groupBy("src_ip", "dst_ip", "minute")
            .agg(F.count(F.lit(1)).alias("n_labels"), F.sum("n").alias("n_flows"),
                 F.array_sort(F.collect_list("label")).alias("labels"))
            .where(F.col("n_labels") >= 2))


def flow_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unreadable, non-finite and negative values of the eleven fields
    the rollup depends on.  Reports; never drops."""
    df = flows(spark, data_dir)
    inf = F.lit(float("inf"))
    text = ["src_ip", "dst_ip", "timestamp", "label"]
    numeric = ["flow_duration", "tot_fwd_pkts", "tot_bwd_pkts", "idle_mean", "flow_byts_s"]
    lengths = ["fwd_pkt_len_mean", "bwd_pkt_len_mean"]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    specs = []
    for c in text:
        x = F.col(c)
        unreadable = F.count_if(x.isNotNull() & parse_flow_time(x, "auto").isNull()) if c == "timestamp" else F.lit(0)
        specs.append((c, F.count_if(x.isNull()), unreadable, F.lit(0), F.lit(0), F.lit(0)))
    for c in numeric + lengths:
        raw = F.col(c)
        x = read_number(raw) if c in lengths else raw
        unreadable = F.count_if(raw.isNotNull() & x.isNull()) if c in lengths else F.lit(0)
        is_float = c in lengths or c in ("idle_mean", "flow_byts_s")
        nan = F.count_if(F.isnan(x)) if is_float else F.lit(0)
        infinite = F.count_if(F.abs(x) == inf) if is_float else F.lit(0)
        specs.append((c, F.count_if(raw.isNull()), unreadable, nan, infinite, F.count_if(x < 0)))
    for i, (c, *vals) in enumerate(specs):
        for j, v in enumerate(vals):
            aggs.append(v.cast("long").alias(f"f{i}_{j}"))
    wide = df.agg(*aggs)
    rows = ", ".join(f"'{c}', n_rows, f{i}_0, f{i}_1, f{i}_2, f{i}_3, f{i}_4" for i, (c, *_) in enumerate(specs))
    out = wide.selectExpr(
        f"stack({len(specs)}, {rows}) as (field, n_rows, n_null, n_unreadable, n_nan, n_infinite, n_negative)")
    return out.select("field", *[F.col(c).cast("long").alias(c) for c in
                                 ("n_rows", "n_null", "n_unreadable", "n_nan", "n_infinite", "n_negative")])


def flow_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated flow records and flow identifiers reused across distinct rows.

    Distinct rows are counted per flow identifier first (a NULL identifier is
    its own group), so the totals and the identifier counts come out of one
    chain of aggregates.
    """
    df = flows(spark, data_dir)
    distinct_rows = df.groupBy(*FLOW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_id = distinct_rows.groupBy("flow_id").agg(F.count(F.lit(1)).alias("rows"),
                                                  F.sum("copies").alias("copies"))
    has_id = F.col("flow_id").isNotNull()
    totals = per_id.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("n_rows"),
                        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("n_distinct_rows"),
                        F.count_if(has_id).cast("long").alias("n_flow_ids"),
                        F.count_if(has_id & (F.col("rows") >= 2)).cast("long").alias("n_reused_flow_ids"))
    return totals.select("n_rows", "n_distinct_rows",
                         (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeated"),
                         "n_flow_ids", "n_reused_flow_ids")


def flow_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean attack and other groups of the flow rollup."""
    r = rollup_flows(spark, data_dir)
    return class_counts(r.where(finite_rows(r, ROLLUP_KEYS + MEASURES)))


def rank_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each numeric flow column alone tells attacks from other traffic.

    ``auc`` is the chance that an attack flow has the larger value than another
    flow, equal values counting half. Flows are counted per column, value and
    side first; running totals over the values then count the pairs, so a column
    of many values is spread over many tasks.
    """
    df = flows(spark, data_dir).where(F.col("label").isNotNull())
    values = [F.struct(F.lit(f.name).alias("feature"), (read_number(F.col(f.name)) if f.dataType == StringType() else F.col(f.name).cast("double")).alias("value"))
              for f in FLOW_SCHEMA if f.name not in NOT_NUMERIC]
    attack = F.count_if(F.col("label") == ATTACK_LABEL).cast("long")
    sides = (df.select("label", F.explode(F.array(*values)).alias("v")).select("label", "v.*")
             .where(F.col("value").isNotNull() & ~F.isnan("value"))
             .groupBy("feature", "value").agg(attack.alias("attack"), (F.count(F.lit(1)) - attack).alias("other")))
    ranked = running_total(cut_lineage(sides), ["feature", "value"], "other", "smaller")
    larger = F.sum(F.col("attack").cast("double") * (F.col("smaller") + F.col("other") / 2)) - F.sum("attack").cast("double") * F.min("smaller")
    scores = ranked.groupBy("feature").agg(F.sum("attack").alias("n_attack"), F.sum("other").alias("n_other"), larger.alias("larger"))
    names = spark.createDataFrame([(f.name,) for f in FLOW_SCHEMA if f.name not in NOT_NUMERIC], "feature string")
    auc = F.try_divide("larger", F.col("n_attack").cast("double") * F.col("n_other"))
    return (names.join(scores, "feature", "left").na.fill(0, ["n_attack", "n_other"])
            .select("feature", "n_attack", "n_other", auc.alias("auc"), F.abs(2 * auc - 1).alias("separation")))


def write_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rollup as a day-partitioned table and return what was written.

    The table is ``minute_rollup`` in the folder that the cluster names in
    ``spark.sql.warehouse.dir``, where later sessions find it.
    """
    path = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "minute_rollup")
    return save_minute_rollup(rollup_flows(spark, data_dir), path)


def save_minute_rollup(rollup_rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``rollup_rows``, partitioned by the
    UTC day of the minute (NULL minutes in a partition of their own); a rerun
    overwrites, never appends.  Returns the table as read back.

    Rows are range-partitioned on (day, minute, source, destination) before
    the write: each task covers a contiguous stretch of time, so it writes
    files for one or two days only, while a busy day or minute is still spread
    over many tasks instead of landing in one.
    """
    spark = rollup_rows.sparkSession
    (rollup_rows.withColumn("day", utc_day(F.col("minute")))
     .repartitionByRange("day", "minute", "src_ip", "dst_ip")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(path))
    return spark.read.parquet(path).select(*ROLLUP_KEYS, *MEASURES)
