"""Packing documents into token sequences beside lexically similar ones.

Documents are ordered by a telling word that they share with others and read in
shards of a bounded size, so related ones of the whole table meet. Each shard gets an inverted
index of its words with BM25 weights, whose document frequencies and mean
length come from all documents. A window is begun by a seed document and filled
with the unused documents that the index finds nearest to it. The one that
crosses the window's end is cut there and is the next window's seed, so only a
shard's last window is padded.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import stored
from flowlens.llm.words import CHUNK_BYTES, Words, chunks, powers

WINDOW = 2048
END_ID = 1
#: Text bytes indexed together.
SHARD_BYTES = 8_000_000
#: Documents are brought together by the word whose number of holders is nearest to this.
GROUP_TEXTS = 100
#: Words are told apart by this many slots of their hash, which bounds the table of document frequencies.
SLOTS = 1 << 20
#: A word is frequent in a shard if more than one in this many of its texts hold it.
DENSE_SHARE = 16
#: Neighbours sorted at once.
FIRST = 32
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

#: How text is split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(ranks: bytes, special: dict[str, int]) -> tiktoken.Encoding:
    """A byte-pair encoding from the lines of its rank file; ``special`` texts have ids of their own."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens=special, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def _word_table(texts: list[bytes], table: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and the text of each."""
    hashes, owners, seen = [], [], 0
    for chunk in chunks(texts):
        size = sum(len(t) + 1 for t in chunk) + 1
        words = Words(chunk, table if size < len(table[0]) else powers(size))
        hashes.append(words.hashes)
        owners.append(np.repeat(np.arange(seen, seen + len(chunk)), np.diff(words.first)))
        seen += len(chunk)
    return np.concatenate(hashes), np.concatenate(owners)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts, documents, words, table = np.zeros(SLOTS, np.int64), 0, 0, powers(CHUNK_BYTES + 2)
    for batch in batches:
        for chunk in chunks([(t or "").encode() for t in batch["text"]]):
            hashes, owners = _word_table(chunk, table)
            held = np.sort(owners * SLOTS + _slots(hashes))
            counts += np.bincount(held[np.diff(held, prepend=-1) != 0] % SLOTS, minlength=SLOTS)
            documents, words = documents + len(chunk), words + len(hashes)
    seen = np.flatnonzero(counts)
    yield pd.DataFrame({"slot": np.concatenate([[-2, -1], seen]), "documents": np.concatenate([[words, documents], counts[seen]])})


def word_statistics(documents: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray, float]:
    """How many documents hold each slot, its inverse document frequency, and the mean words of a document."""
    counted = (documents.select(F.col(text).alias("text")).mapInPandas(_count_words, "slot long, documents long")
               .groupBy("slot").agg(F.sum("documents").alias("documents")).toArrow().to_pandas())
    totals = dict(zip(counted["slot"], counted["documents"]))
    held = np.zeros(SLOTS)
    counted = counted[counted["slot"] >= 0]
    held[counted["slot"].to_numpy(np.int64)] = counted["documents"]
    total = totals.get(-1, 0)
    return held, np.log1p((total - held + 0.5) / (held + 0.5)).astype(np.float32), totals.get(-2, 0) / max(total, 1)


def shared_word(text: Column, held: np.ndarray) -> Column:
    """A number for the word that groups a text with others: equal for equal words, ``SLOTS`` if it shares none."""
    ranks = np.empty(SLOTS, np.int32)
    ranks[np.argsort(np.abs(np.log(np.maximum(held, 1) / GROUP_TEXTS)), kind="stable")] = np.arange(SLOTS)
    ranks[held < 2] = SLOTS

    @F.pandas_udf("int")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = powers(CHUNK_BYTES + 2)
        for batch in batches:
            best = np.full(len(batch), SLOTS, np.int32)
            hashes, owners = _word_table([(t or "").encode() for t in batch], table)
            if len(owners):
                first = np.flatnonzero(np.diff(owners, prepend=-1))
                best[owners[first]] = np.minimum.reduceat(ranks[_slots(hashes)], first)
            yield pd.Series(best)

    return of(text)


def _held_words(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Every pair of a word and a text that holds it, by word, with its count; and the words of each text."""
    table, pairs, times, lengths, seen = powers(CHUNK_BYTES + 2), [], [], [], 0
    for chunk in chunks(texts):
        hashes, owners = _word_table(chunk, table)
        pair, count = np.unique(_slots(hashes) * len(texts) + owners + seen, return_counts=True)
        pairs.append(pair)
        times.append(count.astype(np.float32))
        lengths.append(np.bincount(owners, minlength=len(chunk)))
        seen += len(chunk)
    pairs, times = np.concatenate(pairs), np.concatenate(times)
    order = np.argsort(pairs)
    term, text = np.divmod(pairs[order], len(texts))
    return term.astype(np.int32), text.astype(np.int32), times[order], np.concatenate(lengths)


class Index:
    """BM25 over the texts of one shard."""

    def __init__(self, texts: list[bytes], rarity: np.ndarray, mean_words: float):
        self.size = len(texts)
        term, self.text, times, length = _held_words(texts)
        norm = (SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length / max(mean_words, 1))).astype(np.float32)
        self.weight = rarity[term] * times * np.float32(SATURATION + 1) / (times + norm[self.text])
        holders = np.bincount(term, minlength=SLOTS)
        self.begin = np.concatenate([[0], np.cumsum(holders)]).astype(np.int32)
        # Words that many texts hold are weighed in one product of a small matrix, the others by their holders.
        frequent = holders * DENSE_SHARE > self.size
        often = frequent[term]
        self.dense = np.zeros((int(frequent.sum()), self.size), np.float32)
        self.dense[(np.cumsum(frequent) - 1)[term[often]], self.text[often]] = self.weight[often]
        shared = np.flatnonzero((holders[term] > 1) & ~often)
        order = shared[np.argsort(self.text[shared], kind="stable")]
        self.term, self.first = term[order], np.searchsorted(self.text[order], np.arange(self.size + 1))

    def nearest(self, seed: int, free: np.ndarray) -> Iterator[int]:
        """Free texts that share a word with the seed, nearest first."""
        query = self.term[self.first[seed]:self.first[seed + 1]]
        score = (self.dense[:, seed] > 0).astype(np.float32) @ self.dense
        if len(query):
            held = [slice(a, b) for a, b in zip(self.begin[query].tolist(), self.begin[query + 1].tolist())]
            score = score + np.bincount(np.concatenate([self.text[h] for h in held]), np.concatenate([self.weight[h] for h in held]), self.size)
        score[~free] = 0
        found = np.flatnonzero(score)
        if len(found) > FIRST:  # most windows are full after a few
            best = np.argpartition(-score[found], FIRST)
            yield from (first := found[best[:FIRST]])[np.argsort(-score[first], kind="stable")].tolist()
            found = found[best[FIRST:]]
        yield from found[np.argsort(-score[found], kind="stable")].tolist()


def order_texts(lengths: list[int], index: Index, window: int) -> list[int]:
    """The order in which texts of these token counts fill the windows."""
    free, order, at, end = np.ones(len(lengths), bool), [], 0, 0
    near: Iterator[int] = iter(())
    rest = iter(range(len(lengths)))
    while len(order) < len(lengths):
        text = next((t for t in near if free[t]), None)
        if text is None:
            text = next(t for t in rest if free[t])
        free[text] = False
        order.append(text)
        at += lengths[text]
        if at >= end or len(order) == 1:
            end = (at // window + 1) * window
            near = index.nearest(text, free)
    return order


def _pack(keys: list, texts: list[str], encoding: tiktoken.Encoding, statistics: tuple, window: int, sequence: int) -> pd.DataFrame:
    tokens = [np.append(encoding.encode_to_numpy(t, allowed_special="all"), END_ID).astype("<u4") for t in texts]
    index = Index([t.encode() for t in texts], *statistics)
    rows, at = [], 0
    for k in order_texts([len(t) for t in tokens], index, window):
        start = 0
        while start < len(tokens[k]):
            length = min(window - at % window, len(tokens[k]) - start)
            ids = tokens[k][start:start + length].tobytes()
            rows.append((keys[k], start, length, ids, len(tokens[k]), sequence + at // window, at % window))
            start, at = start + length, at + length
    return pd.DataFrame(rows, columns=["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(documents: DataFrame, ranks: bytes, special: dict[str, int], key: str = "doc_id", text: str = "text", window: int = WINDOW,
                   shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``(key, start, length, ids, doc_tokens, sequence_id, offset)``, one row per piece of a document.

    ``ids`` are the piece's tokens as little-endian unsigned 32-bit numbers,
    ``start`` how many tokens of the document come before them and ``offset``
    their place in the sequence. Each document ends with id 1; a null or empty
    text is that id alone. Every token is in exactly one piece, and rows that
    repeat a key are packed as often as they occur. A text that holds one of the
    ``special`` texts gets its id there.
    """
    held, *statistics = word_statistics(documents, text)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, keys, texts, size = load_encoding(ranks, special), [], [], 0
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for one, content in zip(batch["key"], batch["text"]):
                keys.append(one)
                texts.append(content or "")
                size += len(texts[-1])
                if size >= shard_bytes:
                    packed = _pack(keys, texts, encoding, statistics, window, sequence)
                    yield packed
                    sequence = int(packed["sequence_id"].max()) + 1
                    keys, texts, size = [], [], 0
        if keys:
            yield _pack(keys, texts, encoding, statistics, window, sequence)

    kind = documents.select(F.col(key)).schema[0].dataType.simpleString()
    shape = f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    rows = stored(documents.select(F.col(key).alias("key"), F.col(text).alias("text"), shared_word(F.col(text), held).alias("word"),
                                   F.monotonically_increasing_id().alias("row")))
    # The row number parts the texts of a frequent word among tasks.
    near = rows.repartitionByRange("word", "row").sortWithinPartitions("word", "row")
    return near.select("key", "text").mapInPandas(pack, shape).withColumnRenamed("key", key)
