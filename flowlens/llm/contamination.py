"""Finding benchmark passages in training documents.

Every run of 13 normalised words of a benchmark is hashed into a set that is
small enough to broadcast. Documents are scanned once, in place: word and
window hashes come from running sums over their bytes, windows in the set are
compared word for word, and only confirmed ones count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import stored
from flowlens.llm.words import CHUNK_BYTES, Words, chunks, powers

WINDOW = 13
#: Benchmark bytes that one scan holds, whose windows take some 200 MB; a larger benchmark is scanned in blocks.
BLOCK_BYTES = 2_000_000


def benchmark_windows(items: list[tuple[str, str]]) -> dict[int, dict[int, dict[bytes, set[str]]]]:
    """By window width and hash: the window's words and the items that hold it.

    An item of fewer than ``WINDOW`` words is one window; one of none has no window.
    """
    found: dict = {}
    for name, text in items:
        data = text.encode()
        words = Words([data], powers(len(data) + 1))
        width = min(WINDOW, len(words.hashes))
        for first, key in enumerate(words.windows(width).tolist() if width else []):
            found.setdefault(width, {}).setdefault(key, {}).setdefault(words.text(first, width), set()).add(name)
    return found


class Scanner:
    """Finds windows of a benchmark in batches of documents."""

    def __init__(self, windows: dict):
        self.table = powers(CHUNK_BYTES + 2)
        self.windows = windows
        self.keys = {w: np.sort(np.fromiter(found, np.uint64, len(found))) for w, found in windows.items()}
        self.filters = {}
        for width, keys in self.keys.items():
            self.filters[width] = np.zeros(1 << 22, bool)
            self.filters[width][keys >> np.uint64(42)] = True

    def scan(self, texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int]], set[str], list[tuple[int, int]]]]:
        """For each text: its words, the hit ranges of word numbers, the items, and the ranges in bytes."""
        if (size := sum(len(t) + 1 for t in texts) + 1) >= len(self.table[0]):
            self.table = powers(size)
        words = Words(texts, self.table)
        hits: list[tuple[int, int, set[str]]] = []
        for width, keys in self.keys.items():
            hashes = words.windows(width)
            likely = np.flatnonzero(self.filters[width][hashes >> np.uint64(42)])
            places = np.minimum(np.searchsorted(keys, hashes[likely]), len(keys) - 1)
            for first in likely[keys[places] == hashes[likely]].tolist():
                if names := self.windows[width][int(hashes[first])].get(words.text(first, width)):
                    hits.append((first, first + width, names))
        hits.sort(key=lambda h: h[:2])
        at, offset = 0, 0
        for k, text in enumerate(texts):
            low, high = int(words.first[k]), int(words.first[k + 1])
            ranges: list[list[int]] = []
            names: set[str] = set()
            while at < len(hits) and hits[at][0] < high:
                first, last, held = hits[at]
                at += 1
                if last > high:  # it runs on into the next text
                    continue
                names |= held
                if ranges and first <= ranges[-1][1]:
                    ranges[-1][1] = max(last, ranges[-1][1])
                else:
                    ranges.append([first, last])
            spans = [(int(words.starts[a]) - offset, int(words.ends[b - 1]) - offset) for a, b in ranges]
            yield high - low, [(a - low, b - low) for a, b in ranges], names, spans
            offset += len(text) + 1


FOUND = "n_words long, ranges array<struct<first:long,last:long>>, items array<string>, rest string"


def _without(data: bytes, spans: list[tuple[int, int]]) -> str:
    edges = [0, *[x for span in spans for x in span], len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()


def _scan(text: Column, windows: dict) -> Column:
    """A struct as in ``FOUND``; ``rest`` is the text without its hit passages."""
    @F.pandas_udf(FOUND)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(windows)
        for batch in batches:
            rows = []
            for chunk in chunks([(t or "").encode() for t in batch]):
                for data, (words, ranges, names, spans) in zip(chunk, scanner.scan(chunk)):
                    rest = _without(data, spans) if spans else None
                    rows.append((words, [{"first": a, "last": b} for a, b in ranges], sorted(names), rest))
            yield pd.DataFrame(rows, columns=["n_words", "ranges", "items", "rest"])

    return of(text)


def _join_ranges(texts: pd.Series, batch: pd.Series) -> pd.DataFrame:
    """The united ranges of each text, and the text without their passages; null if there are none."""
    rows = []
    for text, ranges in zip(texts, batch):
        merged: list[dict] = []
        for first, last in sorted((r["first"], r["last"]) for r in ranges):
            if merged and first <= merged[-1]["last"]:
                merged[-1]["last"] = max(last, merged[-1]["last"])
            else:
                merged.append({"first": first, "last": last})
        rest = None
        if merged:
            data = text.encode()
            words = Words([data], powers(len(data) + 1))
            rest = _without(data, [(int(words.starts[r["first"]]), int(words.ends[r["last"] - 1])) for r in merged])
        rows.append((merged, rest))
    return pd.DataFrame(rows, columns=["ranges", "rest"])


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(key, n_words, ranges, items, rest)`` of every document.

    ``ranges`` are the word numbers, end exclusive, inside any occurrence of a
    benchmark window; ``items`` are the items, as text, whose windows occur;
    ``rest`` is the text without those passages, or null if there are none.
    Null texts have no words, null items no windows. Rows that repeat a key or
    have none are judged one by one. A benchmark of more than ``block_bytes``
    is scanned in blocks, whose hits are joined by a stored row number.
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / block_bytes))
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    if blocks == 1:
        windows = benchmark_windows([tuple(r) for r in items.collect()])
        return rows.select(F.col("key").alias(key), _scan(F.col("text"), windows).alias("found")).select(key, "found.*")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    scans = []
    for k in range(blocks):
        windows = benchmark_windows([tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()])
        scans.append(rows.select("row", _scan(F.col("text"), windows).alias("found")).select("row", "found.n_words", "found.ranges", "found.items"))
    found = reduce(DataFrame.union, scans).groupBy("row").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("ranges")).alias("ranges"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    joined = F.pandas_udf(_join_ranges, "ranges array<struct<first:long,last:long>>, rest string")
    found = rows.join(found, "row").withColumn("joined", joined("text", "ranges"))
    return found.select(F.col("key").alias(key), "n_words", "joined.ranges", "items", "joined.rest")


def hit_words(ranges: Column) -> Column:
    """How many words lie in the ranges."""
    return F.aggregate(ranges, F.lit(0).cast("long"), lambda total, r: total + r["last"] - r["first"])


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether a twentieth or more of a document's words come from a benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def items_digest(items: Column) -> Column:
    """SHA-256 of the sorted item names, joined by commas."""
    return F.sha2(F.array_join(F.array_sort(items), ","), 256)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that are not contaminated, with their columns and texts unchanged.

    Each row is judged by its own text, whatever its ``key``.
    """
    whole = documents.select(F.struct("*").alias("document"), F.col(text).alias("text"))
    found = benchmark_hits(whole, benchmark, "document", "text", block_bytes=block_bytes)
    return found.where(~is_contaminated(hit_words(F.col("ranges")), F.col("n_words"))).select("document.*")
