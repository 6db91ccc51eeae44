"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

Two fingerprints of 64 bits that differ in at most three bits differ in at most
one bit of one of their halves. Anchors are the words of the perfect Hamming
code over 31 bits of a half: every half lies within one bit of exactly one
anchor, its home. A fingerprint is therefore compared only with those whose
replicas, laid at every anchor within two bits, include its home.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.components import components
from flowlens.llm.tables import stored

SEED = 42
MAX_DISTANCE = 3
CODE_BITS = 31
HASHES_AT_ONCE = 65_536


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a text as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    width = min(shingle_words, len(words))
    spans = zip(ends, ends[width:])
    total = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for _ in range(0, total, HASHES_AT_ONCE):
        some = [xxhash.xxh64_intdigest(line[a:b - 1], SEED) for a, b in islice(spans, HASHES_AT_ONCE)]
        bits = np.unpackbits(np.array(some, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text's word shingles: a bit is set if most shingle hashes set it.

    A-Z is lower-cased and words are runs without ASCII white space. A text of
    fewer words than a shingle is one shingle; an empty or null text gives 0.
    """
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    return of(text)


def _flip(position: Column) -> Column:
    """A word with the bit of a code position from 1 set; none for position 0."""
    return F.when(position > 0, F.call_function("shiftleft", F.lit(1).cast("long"), position - 1)).otherwise(F.lit(0).cast("long"))


def _syndrome(word: Column) -> Column:
    """The position whose flip turns a word into its home anchor; 0 if it is one."""
    found = F.lit(0)
    for k in range(CODE_BITS.bit_length()):
        positions = sum(1 << (i - 1) for i in range(1, CODE_BITS + 1) if i >> k & 1)
        odd = F.bit_count(word.bitwiseAND(F.lit(positions).cast("long"))) % 2
        found = found + odd * (1 << k)
    return found.cast("int")


def _halves(prints: DataFrame) -> DataFrame:
    """One row per fingerprint and half, with the half's code word and syndrome."""
    kept = F.lit((1 << CODE_BITS) - 1).cast("long")
    words = F.array(*[F.shiftright("print", 32 * k).bitwiseAND(kept) for k in (0, 1)])
    return prints.select("print", F.posexplode(words).alias("half", "word")).withColumn("syndrome", _syndrome(F.col("word")))


def close_pairs(prints: DataFrame) -> DataFrame:
    """All pairs ``(a, b)``, a < b, of distinct fingerprints at most three bits apart.

    ``prints`` holds distinct fingerprints in column ``print``, so copies of a
    text never meet here and a fingerprint's partners are bounded by the
    number of fingerprints within three bits of it.
    """
    halves = _halves(prints)
    home = halves.select("half", F.col("word").bitwiseXOR(_flip(F.col("syndrome"))).alias("anchor"), F.col("print").alias("a"))
    s = F.col("syndrome")
    first = F.filter(F.sequence(F.lit(0), F.lit(CODE_BITS)), lambda i: i <= i.bitwiseXOR(s))
    first = F.when(s == 0, F.array(F.lit(0))).otherwise(first)
    anchors = F.transform(first, lambda i: F.col("word").bitwiseXOR(_flip(i)).bitwiseXOR(_flip(i.bitwiseXOR(s))))
    near = halves.select("half", F.explode(anchors).alias("anchor"), F.col("print").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE
    return home.join(near, ["half", "anchor"]).where((F.col("a") < F.col("b")) & close).select("a", "b")


def _rooted(prints: DataFrame) -> DataFrame:
    """Distinct fingerprints with column ``root``, one fingerprint of their group."""
    member = components(close_pairs(prints)).toDF("print", "root")
    return prints.join(member, "print", "left").withColumn("root", F.coalesce("root", "print"))


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(key, print, component_id)`` of every document.

    ``component_id`` is the smallest key reachable over links between
    fingerprints at most three bits apart; a document without a link has its
    own key. Null and empty texts share fingerprint 0. Rows that repeat a key
    are returned as often as they occur; other columns are not read.
    """
    docs = stored(documents.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("print")))
    root = _rooted(stored(docs.groupBy("print").agg(F.min("key").alias("first"))))
    least = root.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = root.join(least, "root").select("print", "component_id")
    return docs.join(groups, "print").select(F.col("key").alias(key), "print", "component_id")


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """The documents with one row of each group left: the one with the smallest key.

    Rows are told apart by a number of their own, so rows that repeat a key or
    have none are judged by their texts like all others. A row without a key
    stays only if no row of its group has one.
    """
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")))
    content = F.col("document")
    prints = stored(rows.select("row", content[key].alias("key"), fingerprint(content[text], shingle_words).alias("print")))
    order = F.struct(F.col("key").isNull().alias("unnamed"), "key", "row")
    first = stored(prints.groupBy("print").agg(F.min(order).alias("first")))
    kept = _rooted(first).groupBy("root").agg(F.min("first").alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("document.*")
