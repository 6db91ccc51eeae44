"""Stored tables that grow batch by batch.

A table is partitioned by UTC day, and a batch rewrites only the days that its
rows fall on: their stored rows and the new ones are merged, kept aside, and put
in place of the old partition.

The minute rollup is stored as sums and counts that add up. Adding a batch twice
would count it twice, so every row also keeps the latest batch that it holds.
A day is replaced as a whole, so the latest batch among its rows tells which
flows it still lacks, and a run that stopped between two days is simply redone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.numbers import size_ratio
from flowlens.functions.time import minute_bucket, parse_flow_time, utc_day
from flowlens.operators.deliveries import current_summaries
from flowlens.operators.rollup import finish_partial, merge_partial_columns, partial_columns
from flowlens.runtime import cut_lineage, is_written
from flowlens.schema import ROLLUP_KEYS
from flowlens.sources.csv_lines import accepted_flows

#: The partition of rows whose minute could not be read.
NO_DAY = -1


def _day(minute: str = "minute") -> Column:
    return F.coalesce(F.unix_date(utc_day(F.col(minute))), F.lit(NO_DAY))


def merge_days(rows: DataFrame, table: str, merge: Callable[[DataFrame], DataFrame], anew: bool = False) -> DataFrame:
    """Merge ``rows``, which hold ``day``, into the table, rewriting their days only, and return the table.

    With ``anew`` they replace all that the table held.
    """
    spark = rows.sparkSession
    anew = anew or not is_written(spark, table)
    if not anew:
        days = [r.day for r in rows.select("day").distinct().collect()]  # one row per day of the batch
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(table).where(F.col("day").isin(days)))
    merged = cut_lineage(merge(rows))
    replaced = "static" if anew else "dynamic"
    merged.write.mode("overwrite").option("partitionOverwriteMode", replaced).partitionBy("day").parquet(table)
    return spark.read.schema(merged.schema).parquet(table)


def upsert_summaries(deliveries: DataFrame, table: str, anew: bool = False) -> DataFrame:
    """Put delivered summaries into the stored current ones: per key, the latest delivery stays.

    Deliveries may come in any number of runs, and again.
    """
    return merge_days(deliveries.withColumn("day", _day()), table, current_summaries, anew).drop("day")


def merge_flows(flows: DataFrame, table: str, anew: bool = False) -> DataFrame:
    """Merge labelled flows into the stored rollup and return its nine measures.

    ``batch`` numbers their batches in order; flows of batches that a day
    already holds are passed over.
    """
    minute = minute_bucket(parse_flow_time(F.col("timestamp"), "auto"))
    ratio = size_ratio(F.col("fwd_pkt_len_mean"), F.col("bwd_pkt_len_mean"))
    rows = flows.where(F.col("label").isNotNull()).withColumn("minute", minute).withColumn("size_ratio", ratio).withColumn("day", _day())
    if not anew and is_written(flows.sparkSession, table):
        held = flows.sparkSession.read.schema("batch long, day int").parquet(table).groupBy("day").agg(F.max("batch").alias("held"))
        rows = rows.join(F.broadcast(held), "day", "left").where(F.col("held").isNull() | (F.col("batch") > F.col("held")))
    keys, latest = [*ROLLUP_KEYS, "day"], F.max("batch").alias("batch")
    stored = merge_days(rows.groupBy(*keys).agg(*partial_columns(), latest), table,
                        lambda both: both.groupBy(*keys).agg(*merge_partial_columns(), latest), anew)
    return finish_partial(stored, ROLLUP_KEYS)


def merge_arrivals(lines: DataFrame, table: str, anew: bool = False) -> DataFrame:
    """Merge all delivered lines that the stored rollup lacks; their arrival times are the batches.

    ``lines`` hold every delivery so far, so that a file name counts once.
    """
    return merge_flows(accepted_flows(lines, ["arrived_at"]).withColumn("batch", F.unix_micros("arrived_at")), table, anew)
