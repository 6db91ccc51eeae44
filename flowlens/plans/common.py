"""Building blocks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.deliveries import current_summaries
from flowlens.operators.projection import labelled, project_flows
from flowlens.operators.rollup import rollup_flows
from flowlens.operators.sampling import balance_classes
from flowlens.schema import FLOW_SCHEMA
from flowlens.sources.tables import read_table


def flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_records", FLOW_SCHEMA)


def summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_minutes")


def flow_rollup(flow_rows: DataFrame, clock: str = "auto") -> DataFrame:
    """The labelled per-minute host-pair rollup of raw flows."""
    return rollup_flows(labelled(project_flows(flow_rows, clock)))


def current_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stored summaries (latest delivery per key) with a label."""
    return current_summaries(summaries(spark, data_dir)).where(F.col("label").isNotNull())


def balanced_summaries(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Clean, class-balanced current summaries, with no cap on the class size."""
    return balance_classes(current_labelled(spark, data_dir), count=None, seed=seed)
