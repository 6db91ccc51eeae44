"""The per-minute host-pair rollup: nine traffic measures per group.

One aggregate with map-side partial combining: a hot destination or host pair
is reduced inside each map task before the shuffle, so skew costs one row per
task and group, not one per flow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.schema import ROLLUP_KEYS


def rollup_measures() -> list[Column]:
    """The nine measures over projected flows, in output order.

    Two "averages" divide a sum by the number of flows, so NULL inputs pull
    them down; ``idle_sum`` is a plain sum; ``size_ratio_avg`` is a true mean
    that skips NULL ratios.
    """
    n = F.count(F.lit(1))
    return [
        F.sum("flow_duration").alias("duration_sum"),
        (F.sum("flow_duration") / n).alias("duration_avg"),
        F.sum("tot_fwd_pkts").alias("fwd_pkts_sum"),
        F.sum("tot_bwd_pkts").alias("bwd_pkts_sum"),
        F.sum("idle_mean").alias("idle_sum"),
        F.sum("flow_byts_s").alias("byte_rate_sum"),
        (F.sum("flow_byts_s") / n).alias("byte_rate_avg"),
        F.avg("size_ratio").alias("size_ratio_avg"),
        n.alias("flow_count"),
    ]


def rollup_flows(projected: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Group projected flows by ``keys`` (default source, destination, minute
    and label) and compute the nine measures.  NULL is a valid key value."""
    keys = list(ROLLUP_KEYS if keys is None else keys)
    return projected.groupBy(*keys).agg(*rollup_measures())


def partial_columns() -> list[Column]:
    """Sums and counts behind the nine measures; those of separate flows add up."""
    return [
        F.sum("flow_duration").alias("duration_sum"),
        F.sum("tot_fwd_pkts").alias("fwd_pkts_sum"),
        F.sum("tot_bwd_pkts").alias("bwd_pkts_sum"),
        F.sum("idle_mean").alias("idle_sum"),
        F.sum("flow_byts_s").alias("byte_rate_sum"),
        F.sum("size_ratio").alias("size_ratio_total"),
        F.count("size_ratio").alias("size_ratio_n"),
        F.count(F.lit(1)).alias("flow_count"),
    ]


def merge_partial_columns() -> list[Column]:
    """Combine partial states (output of ``partial_columns``) of one key."""
    return [
        F.sum("duration_sum").alias("duration_sum"),
        F.sum("fwd_pkts_sum").alias("fwd_pkts_sum"),
        F.sum("bwd_pkts_sum").alias("bwd_pkts_sum"),
        F.sum("idle_sum").alias("idle_sum"),
        F.sum("byte_rate_sum").alias("byte_rate_sum"),
        F.sum("size_ratio_total").alias("size_ratio_total"),
        F.sum("size_ratio_n").alias("size_ratio_n"),
        F.sum("flow_count").alias("flow_count"),
    ]


def finish_partial(state: DataFrame, keys: list[str]) -> DataFrame:
    """Turn partial states into the nine measures."""
    return state.select(
        *keys,
        "duration_sum",
        (F.col("duration_sum") / F.col("flow_count")).alias("duration_avg"),
        "fwd_pkts_sum", "bwd_pkts_sum", "idle_sum", "byte_rate_sum",
        (F.col("byte_rate_sum") / F.col("flow_count")).alias("byte_rate_avg"),
        F.when(F.col("size_ratio_n") > 0, F.col("size_ratio_total") / F.col("size_ratio_n"))
        .alias("size_ratio_avg"),
        "flow_count",
    )
