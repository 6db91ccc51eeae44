"""Exact ten-neighbour search and classification on 64-dimension embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.knn import knn_join, knn_vote
from flowlens.operators.sampling import split_train_test
from flowlens.sources.tables import read_table

DIMENSIONS = 64


def usable_embeddings(spark: SparkSession, data_dir: str, dims: int = DIMENSIONS) -> DataFrame:
    """Rows with a label and a ``dims``-long vector of finite elements, split
    by the seeded hash of ``vec_id``."""
    e = read_table(spark, data_dir, "embeddings")
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    ok = e.where(v.isNotNull() & (F.size(v) == dims) & finite & F.col("label").isNotNull())
    return split_train_test(ok.select("vec_id", "label", v.cast("array<double>").alias("features")),
                            ident_col="vec_id")


def _neighbours(spark: SparkSession, data_dir: str, labels_only: bool = False) -> tuple[DataFrame, DataFrame]:
    rows = usable_embeddings(spark, data_dir)
    test = rows.where(~F.col("is_train"))
    nb = knn_join(test, rows.where("is_train"), 10, query_id="vec_id", train_id="vec_id", labels_only=labels_only)
    return rows, nb


def knn_neighbors_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test vector's ten nearest training vectors."""
    return _neighbours(spark, data_dir)[1]


def knn_classify_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-neighbour vote per test vector, with whether it was right."""
    rows, nb = _neighbours(spark, data_dir, labels_only=True)
    pred = knn_vote(nb, "vec_id")
    return (rows.where(~F.col("is_train")).select("vec_id", "label").join(pred, "vec_id")
            .withColumn("correct", F.col("prediction") == F.col("label")))
