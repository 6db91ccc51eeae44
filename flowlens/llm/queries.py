"""The registered jobs over ``documents`` and its companion tables.

Each function takes a session and a folder of Parquet tables, applies one
operator to the whole table and returns its result as a flat digest.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import (
    contamination, credentials, language_model, line_quality, near_duplicates, packing, private_data, quality, repeated_lines, resampling, sharding, toxicity,
    vector_codes,
)
from flowlens.llm.tables import broadcast_if_small, stored
from flowlens.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its number as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled(spark: SparkSession, data_dir: str, label: str, folds: int, held_out: int) -> DataFrame:
    """Texts with their label, without those of the held-out fold."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", label)
    labels = labels.where((_fold(folds) != held_out) & F.col(label).isNotNull())
    return read_table(spark, data_dir, "documents").select("doc_id", "text").join(broadcast_if_small(labels), "doc_id")


def _scored(documents: DataFrame, score: Column, folds: int, held_out: int) -> DataFrame:
    scored = documents.select("doc_id", (_fold(folds) == held_out).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic; one fold in five is held out of the fit."""
    model = toxicity.fit_toxicity(labelled(spark, data_dir, "toxic", 5, 0))
    documents = read_table(spark, data_dir, "documents")
    return _scored(documents, toxicity.toxicity(F.col("text"), model), 5, 0)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is worth training on; one fold in three is held out of the fit."""
    model = quality.fit_quality(labelled(spark, data_dir, "quality", 3, 1))
    documents = read_table(spark, data_dir, "documents").select("doc_id", quality.statistics(F.col("text")).alias("stats"))
    return _scored(documents, quality.quality(F.col("stats"), model), 3, 1)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document of its near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("print")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document was taken from the benchmark, and from which items."""
    found = contamination.benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    counted = found.select("doc_id", "n_words", contamination.hit_words(F.col("ranges")).alias("n_hit"),
                           F.size("items").cast("long").alias("n_items"), contamination.items_digest(F.col("items")).alias("items_sha256"))
    return counted.withColumn("contaminated", contamination.is_contaminated(F.col("n_hit"), F.col("n_words")))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in each document: counts of the pattern kinds, and all spans with the decoded keys and tokens."""
    found = read_table(spark, data_dir, "documents").select("doc_id", credentials.secrets(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: s["kind"].isin(credentials.BASE_KINDS))
    counts = [_count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in credentials.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_text(plain), 256).alias("base_sha256"), span_text(F.col("found")).alias("spans"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """The shard and place of every document, decided by its number alone."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def judge_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures and whether it passes the quality rules."""
    judged = line_quality.judge_documents(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words")


def find_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of personal data in each document: counts of the pattern kinds, and all spans with the learnt ones."""
    found = private_data.private_spans(read_table(spark, data_dir, "documents"))
    counts = [_count_kind(F.col("seeds"), kind).alias(f"n_{kind}") for kind in private_data.KINDS]
    every = private_data.in_order(F.concat("seeds", "learnt"))
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("seeds")), 256).alias("base_sha256"),
                        span_text(every).alias("spans"), F.size("learnt").cast("long").alias("n_learnt"))


def find_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that each document loses because an earlier one holds their passage, and which documents keep them."""
    documents = read_table(spark, data_dir, "documents")
    removed = repeated_lines.removed_ranges(repeated_lines.repeated_passages(documents))
    numbers = F.flatten(F.transform("removed", lambda r: F.sequence(r["start"], r["end"] - 1)))
    counted = removed.select("doc_id", F.size(numbers).cast("long").alias("removed_lines"), numbers.alias("line_numbers"), "origins")
    return documents.select("doc_id").join(counted, "doc_id", "left").withColumn("removed_lines", F.coalesce("removed_lines", F.lit(0)))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its tokens."""
    return packed(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packed(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of documents packed by the byte-pair ranks in a folder, by default the one in ``TOKENIZER_DIR``."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    special = {t["content"]: t["id"] for t in json.loads((folder / "byte_bpe_50k.json").read_text())["added_tokens"]}
    pieces = packing.pack_documents(documents, (folder / "byte_bpe_50k.tiktoken").read_bytes(), special)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark; the others have no rank."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's code, how far it lies from the embedding, and a checksum of the codebooks."""
    coded, books = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))
    rows = vector_codes.error_by_label(stored(coded))
    return rows.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
                       F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is by the word runs of the others; one fold in ten is held out of the model."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", (_fold(10) != 0).alias("learn"))
    scored = language_model.score_texts(documents, "learn")
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
