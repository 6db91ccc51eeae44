"""Stable shards by jump consistent hashing, in Spark expressions.

A key jumps from shard to shard: from shard b it goes to (b + 1) / u, rounded
down, for a number u between 0 and 1 that its hash gives for b, and stays at
the last shard below the count. No table of shards is kept, and one more shard
only takes keys into itself, about an equal part of every other one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import stored
from flowlens.operators.ranking import running_total

#: A key makes about ln(shards) jumps; more than this many do not occur.
JUMPS = 128
UNITS = 1 << 52


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of a key, from 0 to ``shards - 1``; a null key has one too."""
    def step(state: Column, _: Column) -> Column:
        chance = (F.pmod(F.xxhash64(key, state["next"]), F.lit(UNITS)) + 1) / UNITS
        target = F.least(F.floor((state["next"] + 1) / chance), F.lit(1 << 40)).cast("long")
        moved = F.struct(state["next"].alias("shard"), target.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    zero = F.lit(0).cast("long")
    jumps = F.sequence(F.lit(1), F.lit(min(shards, JUMPS)))
    return F.aggregate(jumps, F.struct(zero.alias("shard"), zero.alias("next")), step, lambda state: state["shard"].cast("int"))


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``slot``, a gapless number from 0 within each group, in the given order.

    All rows are numbered by ranges and each group then starts anew, so no task
    sorts a whole group. The rows are read twice and should be stored.
    """
    placed = running_total(rows.withColumn("_one", F.lit(1)), [group, *order], "_one", "_place")
    starts = placed.groupBy(group).agg(F.min("_place").alias("_start"))
    return placed.join(starts, group).withColumn("slot", (F.col("_place") - F.col("_start")).cast("long")).drop("_one", "_place", "_start")


def assign_shards(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, size, text_crc32, shard, slot, grown_shard)`` of every document.

    The key and the number of shards alone decide the shard; ``grown_shard`` is
    the one with one more shard. ``size`` is the text's length in UTF-8 plus 8;
    a null text counts as empty. Rows that repeat a key share its shard and get
    slots of their own.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = documents.select(
        F.col(key).alias("key"), (F.octet_length(content) + 8).cast("long").alias("size"), F.crc32(content).alias("text_crc32"),
        jump_shard(F.col(key), shards).alias("shard"), jump_shard(F.col(key), shards + 1).alias("grown_shard"), F.monotonically_increasing_id().alias("row"))
    numbered = number_rows(stored(rows), "shard", ["key", "size", "text_crc32", "row"])
    return numbered.select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot", "grown_shard")
