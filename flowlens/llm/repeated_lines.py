"""Removing passages that documents share, by a suffix array over their lines.

Every line with a word is a number and starts a suffix of its document, and prefix
doubling sorts the suffixes: those sorted by their first h lines are sorted by
2h lines once the place of the suffix h lines further on is known. Only
suffixes that still share their first lines with another one stay in the race.

Suffixes that share a passage of enough words form one interval of the array.
The first of them in document order keeps the passage, the others lose it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.tables import broadcast_if_small, stored
from flowlens.operators.ranking import running_total

#: A shared passage of fewer words stays in every document.
MIN_WORDS = 50
LINE = "array<struct<line:long,first:int,end:int,ahead:int,back:int>>"


def _shortest(words: np.ndarray, least: int) -> np.ndarray:
    """For each line, how many lines from it on hold ``least`` words; 0 if the text ends before."""
    total = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(total, total[:-1] + least)
    return np.where(ends < len(total), ends - np.arange(len(words)), 0)


def _lines(text: Column, least: int) -> Column:
    """Each line that holds a word, and the shortest passages of ``least`` words that start and end with it.

    ``first`` and ``end`` are the line's place in the text; blank lines go with the line before them.
    """
    @F.pandas_udf(LINE)
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            rows = []
            for text in batch:
                lines = [] if text is None else text.split("\n")
                words = np.array([len(line.split()) for line in lines], np.int64)
                held = np.flatnonzero(words)
                names = [xxhash.xxh3_64_intdigest(lines[i].strip().encode()) - (1 << 63) for i in held]
                ahead, back = _shortest(words[held], least), _shortest(words[held][::-1], least)[::-1]
                ends = np.append(held[1:], len(lines))[:len(held)]
                rows.append([{"line": n, "first": f, "end": e, "ahead": a, "back": b}
                             for n, f, e, a, b in zip(names, held.tolist(), ends.tolist(), ahead.tolist(), back.tolist())])
            yield pd.Series(rows)

    return of(text)


def _double(ranks: DataFrame, lines: int) -> DataFrame:
    """Suffixes ranked by twice as many lines, without those that no longer share them.

    ``(first, place)`` is a suffix's place in the array: its first line, and how
    many of the suffixes still in the race sort before its like.
    """
    further = Window.partitionBy("key").orderBy("at").rangeBetween(lines, lines)
    pairs = stored(ranks.withColumn("next", F.first(F.struct("first", "place")).over(further)).where("next is not null"))
    prefix = ["first", "place", "next"]
    like = stored(pairs.groupBy(*prefix).agg(F.count("*").alias("alike")).where("alike > 1"))
    joined = pairs.join(running_total(like, prefix, "alike", "before"), prefix)
    return joined.select("key", "at", "first", F.col("before").alias("place"))


def _still_shared(passages: DataFrame, ranks: DataFrame) -> DataFrame:
    """The passages whose first lines another suffix shares, with their rank as ``head``."""
    head = ranks.select("key", F.col("at").alias("start"), F.struct("first", "place").alias("head"))
    return stored(passages.join(head, ["key", "start"]))


def _with_tail(passages: DataFrame, ranks: DataFrame, lines: int) -> DataFrame:
    """Passages of ``lines`` to twice as many lines, with the rank of their last ``lines`` lines as ``tail``."""
    tail = ranks.select("key", F.col("at").alias("tail_at"), F.struct("first", "place").alias("tail"))
    return (passages.where(F.col("length") < 2 * lines).withColumn("tail_at", F.col("start") + F.col("length") - lines)
            .join(tail, ["key", "tail_at"]).select("key", "start", "length", "head", "tail"))


def _later_copies(passages: DataFrame) -> DataFrame:
    """The passages that an earlier one equals.

    Two passages of one length are equal if their heads and their tails have the
    same rank: then their suffixes lie in one interval of the array.
    """
    interval = ["length", "head", "tail"]
    first = passages.groupBy(*interval).agg(F.min(F.struct("key", "start")).alias("origin"), F.count("*").alias("copies")).where("copies > 1")
    return (passages.join(first, interval).where(F.struct("key", "start") != F.col("origin"))
            .select("key", "start", "length", F.col("origin.key").alias("origin")))


def repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``(key, start, end, origin)``: every later copy of a shared passage.

    ``start`` and ``end`` count lines from 0, ``end`` is exclusive, and
    ``origin`` is the key of the first document that holds the passage. Passages
    are whole lines, compared without the white space at their ends and without
    blank lines, which go with the line before them. Only the shortest passages
    of ``min_words`` words that start or end with a line are listed; together
    they cover every longer one. As every line counted has a word, none is
    longer than ``min_words`` lines, which also bounds the doubling. Keys must be
    unique; null texts have no lines.
    """
    lines = stored(documents.select(F.col(key).alias("key"), F.posexplode(_lines(F.col(text), min_words)).alias("at", "l")).select("key", "at", "l.*"))
    shared = lines.groupBy("line").agg(F.count("*").alias("copies")).where("copies > 1").select("line")
    lines = stored(lines.join(shared, "line"))
    passages = (lines.where("ahead > 0").select("key", F.col("at").alias("start"), F.col("ahead").alias("length"))
                .union(lines.where("back > 0").select("key", F.col("at") - F.col("back") + 1, "back")).distinct())
    ranks = lines.select("key", "at", F.col("line").alias("first"), F.lit(0).cast("long").alias("place"))
    passages, reach = _still_shared(passages, ranks), 1
    ranked = [_with_tail(passages, ranks, reach)]
    while (passages.agg(F.max("length")).first()[0] or 0) >= 2 * reach:
        ranks = stored(_double(ranks, reach))
        reach *= 2
        passages = _still_shared(passages.where(F.col("length") >= reach).drop("head"), ranks)
        ranked.append(_with_tail(passages, ranks, reach))
    copies = _later_copies(stored(reduce(DataFrame.union, ranked))).withColumn("last", F.col("start") + F.col("length") - 1)
    begins = lines.select("key", F.col("at").alias("start"), F.col("first").alias("begin"))
    ends = lines.select("key", F.col("at").alias("last"), "end")
    return copies.join(begins, ["key", "start"]).join(ends, ["key", "last"]).select(F.col("key").alias(key), F.col("begin").alias("start"), "end", "origin")


def removed_ranges(passages: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(key, removed, origins)``: the ranges of lines that each document loses, in order, and where they stay."""
    before = Window.partitionBy(key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = passages.withColumn("apart", F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int"))
    up_to = Window.partitionBy(key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    merged = (apart.withColumn("range", F.sum("apart").over(up_to)).groupBy(key, "range")
              .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("origin").alias("origins")))
    return merged.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"),
                                   F.sort_array(F.array_distinct(F.flatten(F.collect_list("origins")))).alias("origins"))


def _without(text: Column, removed: Column) -> Column:
    """A text without some ranges of its lines: the slices between them."""
    lines = F.split(text, "\n")
    begins = F.concat(F.array(F.lit(0)), removed["end"])
    ends = F.concat(removed["start"], F.array(F.size(lines)))
    return F.array_join(F.flatten(F.zip_with(begins, ends, lambda a, b: F.slice(lines, a + 1, b - a))), "\n")


def drop_repeated_passages(documents: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without later copies of shared passages, their columns otherwise unchanged.

    A document that loses all its words is left out; one that had none stays.
    Rows are told apart by a number of their own, so their keys may repeat or be null.
    """
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")))
    passages = repeated_passages(rows.select("row", F.col("document")[text].alias("text")), "row", "text", min_words)
    removed = removed_ranges(passages, "row").select("row", "removed")
    rows = rows.join(broadcast_if_small(stored(removed), "1 + 2 * size(removed)"), "row", "left")
    content = F.col("document")[text]
    rows = rows.withColumn("_kept", F.when(F.col("removed").isNull(), content).otherwise(_without(content, F.col("removed"))))
    rows = rows.where(F.col("removed").isNull() | F.col("_kept").rlike("[^\\x20\\x09-\\x0D]"))
    return rows.select(*[(F.col("_kept") if c == text else F.col("document")[c]).alias(c) for c in documents.columns])
