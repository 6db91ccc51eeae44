"""Stored Parquet tables, one folder of tables per data set."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``, with the files' own columns or a fixed schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(os.path.join(data_dir, f"{name}.parquet"))
