"""From raw documents to packed training sequences.

Five stages run in order. Each reads what the one before it wrote and works on
all of it; all but the last return documents with the columns they came with.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import contamination, near_duplicates, quality, queries, repeated_lines
from flowlens.runtime import checkpoint_dir
from flowlens.sources.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    model = quality.fit_quality(queries.labelled(spark, sf_dir, "quality", 3, 1))
    return quality.drop_poor_texts(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each shared passage in the first document that holds it."""
    kept = repeated_lines.drop_repeated_passages(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the remaining documents into token sequences."""
    return queries.packed(docs)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents``.

    Each stage's result is written below the cluster's checkpoint folder, so a
    lost executor costs a stage at most.
    """
    folder = f"{checkpoint_dir(spark) or spark.conf.get('spark.sql.warehouse.dir')}/corpus-{uuid4().hex}"

    def step(docs: DataFrame, stage: tuple) -> DataFrame:
        path = f"{folder}/{STAGES.index(stage)}"
        stage[1](spark, docs, sf_dir).write.parquet(path)
        return spark.read.parquet(path)

    return reduce(step, STAGES, read_table(spark, sf_dir, "documents"))
