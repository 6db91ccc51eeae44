"""Re-delivered per-minute summaries: keeping the current row per key.

A second sensor delivers per-minute summaries and re-delivers corrected rows
for keys it has sent before.  The current table keeps, per key, the row with
the latest ``delivered_at`` (equal times: the larger ``rollup_id``).  The
winner is picked with ``max_by`` inside a grouped aggregate, which combines
map-side, so a key delivered many times never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.schema import ROLLUP_KEYS


def _order():
    return F.struct(F.col("delivered_at"), F.col("rollup_id"))


def current_summaries(deliveries: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per key (NULL equal to NULL): the latest delivery, unchanged."""
    keys = list(ROLLUP_KEYS if keys is None else keys)
    cols = deliveries.columns
    row = F.struct(*[F.col(c) for c in cols])
    return (deliveries.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys])
            .agg(F.max_by(row, _order()).alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in cols]))


def delivery_audit(deliveries: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key delivered two or more times: count, first and last delivery
    times, and the flow count of the first and of the current row."""
    keys = list(ROLLUP_KEYS if keys is None else keys)
    return (deliveries.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_deliveries"),
                 F.min("delivered_at").alias("first_delivered_at"),
                 F.max("delivered_at").alias("last_delivered_at"),
                 F.min_by("flow_count", _order()).alias("flow_count_first"),
                 F.max_by("flow_count", _order()).alias("flow_count_last"))
            .where(F.col("n_deliveries") >= 2))
