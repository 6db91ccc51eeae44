"""Reuse and lineage helpers that respect the cluster's own settings."""

from __future__ import annotations

from types import ModuleType

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any.

    Taken from ``spark.checkpoint.dir`` (or a folder already set on the
    context); never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame that several later steps read.

    With a shared checkpoint folder the rows are written there, so a lost
    executor costs a re-read instead of a recomputation from the source;
    otherwise the rows are kept in memory and spilled to disk as needed.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def reuse(df: DataFrame) -> DataFrame:
    """Keep a DataFrame that is read more than once (memory, then disk)."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def broadcast_within(df: DataFrame, max_bytes: int = 32_000_000) -> DataFrame:
    """Mark a small table for broadcast after measuring its rows and texts.

    A larger one comes back unmarked: the join then shuffles, with the same result.
    """
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    width = F.lit(32 + 16 * len(df.columns))
    size = df.agg(F.sum(sum(texts, width).cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def warehouse_path(spark: SparkSession, name: str) -> str:
    """Where a job keeps its table ``name``: below ``spark.sql.warehouse.dir``, which later sessions share."""
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}"


def ship_by_value(module: ModuleType) -> None:
    """Pickle a module's functions by value when they run in Python workers,
    so executors need not have this package installed."""
    cloudpickle.register_pickle_by_value(module)
