"""Drawing documents that resemble a target collection, by importance.

Texts are described by their words and pairs of neighbouring words, hashed into
a fixed number of buckets. A bucket's gain says how much more frequent it is in
the target than in the documents, and one array holds all gains; a document's
weight is the mean gain of its features. Adding Gumbel noise to the weights and
taking the highest sums draws documents without replacement, likelier the more
they resemble the target.

The sums are ranked by a distributed radix sort. Its key is the sum, then the
document's number, cut into digits from the least significant on. Each pass is
a counting sort that keeps the order of equal digits: rows are counted by digit
and block, running sums over these counts say where each digit of each block
begins, and every row moves to its place there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.tables import stored

BUCKETS = 10_000
#: Texts with fewer words are never drawn.
MIN_WORDS = 20
#: Bits of the key that a pass sorts by.
DIGIT_BITS = 12
#: Up to 2 ** BLOCK_BITS rows have their places worked out together.
BLOCK_BITS = 12
#: Bytes of a long text whose words are split at once.
PIECE_BYTES = 1_000_000

#: Words are runs of digits, letters and all characters beyond ASCII, with A-Z in lower case; all else parts them.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _features(text: str | None) -> Iterator[np.ndarray]:
    """The bucket of each word and each pair of neighbours, a piece of the text at a time; words come first."""
    data, at, before = (text or "").encode().translate(WORD_BYTES), 0, None
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        end = len(data) if end < 0 else end
        words = data[at:end].split()
        at = end
        if not words:
            continue
        # A pair's checksum goes on from that of its first word and the space.
        single = list(map(crc32, words))
        first = single[:-1] if before is None else [before, *single[:-1]]
        pairs = map(crc32, words[len(words) - len(first):], map(crc32, repeat(b" "), first))
        before = single[-1]
        yield np.array(single, np.int64) % BUCKETS
        yield np.fromiter(pairs, np.int64) % BUCKETS


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            for buckets in _features(text):
                counts += np.bincount(buckets, minlength=BUCKETS)
    held = np.flatnonzero(counts)
    yield pd.DataFrame({"bucket": held, "n": counts[held]})


def feature_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    # One row per bucket reaches the driver, however many texts there are.
    for row in texts.select(F.col(text).alias("text")).mapInPandas(_count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share in the target over its share in the documents, rounded down.

    Each bucket counts one more feature than it holds, so no share is zero.
    """
    held, wanted = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([int(np.floor(1000 * np.log((t + 1) * held / ((s + 1) * wanted)))) for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weigh(text: Column, gains: np.ndarray) -> Column:
    """``(n_words, n_features, weight)``: the mean gain of a text's features, rounded down; 0 without any."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for one in batch:
                sizes, total = [0, 0], 0
                for i, buckets in enumerate(_features(one)):
                    sizes[i % 2] += len(buckets)
                    total += int(gains[buckets].sum())
                rows.append((sizes[0], sum(sizes), total // max(sum(sizes), 1)))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return of(text)


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Rows moved to their places by one digit; ``at`` is a row's place before and after."""
    dealt = rows.withColumn("_digit", digit).withColumn("_block", F.shiftright("at", BLOCK_BITS))
    counts = dealt.groupBy("_digit", "_block").agg(F.count("*").alias("n"))
    # The table of digits has at most 2 ** DIGIT_BITS rows.
    digits = counts.groupBy("_digit").agg(F.sum("n").alias("n"))
    before = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)
    digits = digits.select("_digit", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_smaller"))
    earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    begins = (counts.withColumn("_earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(F.broadcast(digits), "_digit")
              .select("_digit", "_block", (F.col("_smaller") + F.col("_earlier")).alias("_begin")))
    inside = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("at"))
    moved = dealt.withColumn("_inside", inside).join(begins, ["_digit", "_block"])
    return stored(moved.withColumn("at", F.col("_begin") + F.col("_inside") - 1).select(*rows.columns))


def radix_ranks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``at``, each row's place from 0 by the columns ``keys``, the first one most significant.

    Keys are whole numbers without nulls. Rows with equal keys follow one
    another in no set order. No task sees more than a block's rows of one digit
    at a time, however frequent a key is.
    """
    ranges = rows.agg(*[F.min(k).alias(f"low_{k}") for k in keys], *[F.max(k).alias(f"high_{k}") for k in keys]).first()
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()))
    for k in reversed(keys):
        low, high = ranges[f"low_{k}"] or 0, ranges[f"high_{k}"] or 0
        width = (high - low).bit_length()
        # A range of all 64 bits can't be moved to start at 0; with the sign bit turned, its numbers sort as unsigned ones.
        number = F.col(k) - F.lit(low) if width < 64 else F.col(k).bitwiseXOR(F.lit(-(1 << 63)))
        for shift in range(0, max(width, 1), DIGIT_BITS):
            digit = F.shiftrightunsigned(number, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int")
            rows = _counting_pass(rows, digit)
    return rows


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_features, weight, score, rank)`` of every document; ``rank`` is null for those not drawn.

    Of the documents with at least ``MIN_WORDS`` words, ``percent`` in a hundred
    are drawn, rounded down: those of the highest scores, ties to the smaller
    key. Keys are whole numbers. Null and empty texts have no features and the
    weight 0. Rows that repeat a key are ranked one by one, null keys last among
    equal scores. An empty target gives every feature a share by its bucket's
    size alone.
    """
    gains = bucket_gains(feature_counts(documents, text), feature_counts(target, text))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / F.lit(4294967296.0))))
    weighed = stored(documents.select(F.col(key).cast("long").alias("key"), weigh(F.col(text), gains).alias("w")).select("key", "w.*")
                     .withColumn("score", F.col("weight") + gumbel))
    long_enough = F.col("n_words") >= MIN_WORDS
    racing = weighed.where(long_enough).select("*", (-F.col("score")).alias("from_top"), F.coalesce("key", F.lit((1 << 63) - 1)).alias("number"))
    ranked = radix_ranks(racing, ["from_top", "number"])
    drawn = ranked.count() * percent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("at") < drawn, F.col("at") + 1))
    rest = weighed.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    out = ["key", "n_features", "weight", "score", "rank"]
    return ranked.select(*out).union(rest.select(*out)).withColumnRenamed("key", key)
