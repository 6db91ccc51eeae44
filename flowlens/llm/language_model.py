"""Scoring texts by an n-gram language model, kept as a weighted backoff automaton.

Every run of words that the training texts hold is a state. An arc leads from a
state to the next one and carries the smoothed probability of the word read on
it. A state without an arc for a word fails: it hands over to the state of its
run without the first word, at the cost of the weight that smoothing leaves for
words not seen there. One pass over a text from left to right keeps a state and
adds up log-probabilities.

The automaton grows with the corpus and is never in one place. Documents are
gathered in blocks of bounded size. Each block asks for the counts of the runs
that it holds, the runs are counted over all blocks, part by part, and each
block then builds the states and arcs that its own texts can reach.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import stored

#: Longest run of words that the model counts.
ORDER = 2
#: Share of a word's probability that its longest seen run decides; shorter runs decide the rest.
SHARE = 0.5
#: Added to each word's count, one word never seen included.
EXTRA = 0.1
#: Bytes of text in a block.
BLOCK_BYTES = 3_000_000
#: Blocks whose runs are counted together, as a share of all runs.
PART_BLOCKS = 4
#: Bits that tell runs of one part apart: words by 56, longer runs by 40.
WORD_NAME, RUN_NAME, LENGTH_BITS = (1 << 56) - 1, (1 << 40) - 1, 56

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Stands for the end of a text; no word holds a space.
END = b" "


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte by byte: their high bytes are mostly alike."""
    return zstandard.ZstdCompressor(1).compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


class Runs:
    """All runs of up to ``order`` words in some texts, each text closed by an end word."""

    def __init__(self, texts: list[bytes], order: int):
        vocabulary: defaultdict[bytes, int] = defaultdict()
        vocabulary.default_factory = vocabulary.__len__
        end = vocabulary[END]
        words: list[int] = []
        self.first = [0]
        for text in texts:
            words.extend(map(vocabulary.__getitem__, text.translate(LOWER).split()))
            words.append(end)
            self.first.append(len(words))
        self.words = np.array(words, np.int64)
        self.size = len(vocabulary)
        names = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, self.size)
        self.hashes = [names]
        #: For each length, each run's last position (some one), and the run that ends at each position or -1.
        self.last, self.run = [np.zeros(self.size, np.int64)], [self.words]
        self.last[0][self.words] = np.arange(len(words))
        place = np.arange(len(words)) - np.repeat(self.first[:-1], np.diff(self.first))
        hashes = names[self.words]
        for length in range(1, order):
            longer = np.roll(hashes, 1) * np.uint64(0x9E3779B97F4A7C15) + names[self.words]
            hashes = (longer ^ (longer >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            whole = np.flatnonzero(place >= length)
            found, last, run = np.unique(hashes[whole], return_index=True, return_inverse=True)
            self.hashes.append(found)
            self.last.append(whole[last])
            self.run.append(np.full(len(words), -1))
            self.run[-1][whole] = run

    def counts(self, learnt: np.ndarray) -> np.ndarray:
        """How often the learnt texts hold each run, shorter runs first."""
        counted = np.repeat(learnt, np.diff(self.first))
        return np.concatenate([np.bincount(run[counted & (run >= 0)], minlength=len(found)) for run, found in zip(self.run, self.hashes)])

    def names(self, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """The part that counts each run, and the run's name there."""
        hashes = np.concatenate(self.hashes)
        length = np.repeat(np.arange(len(self.hashes), dtype=np.uint64), [len(h) for h in self.hashes])
        name = hashes // np.uint64(parts) & np.where(length == 0, np.uint64(WORD_NAME), np.uint64(RUN_NAME))
        return (hashes % np.uint64(parts)).astype(np.int64), name | length << np.uint64(LENGTH_BITS)


class Automaton:
    """The states and arcs that the texts of ``runs`` can reach.

    ``counts`` are those of all learnt texts, for the runs in their order;
    ``tokens`` and ``words`` say how many words these texts hold, in all and different ones.
    """

    def __init__(self, runs: Runs, counts: np.ndarray, tokens: int, words: int):
        split = np.cumsum([len(h) for h in runs.hashes])[:-1]
        by_length = np.split(counts, split)
        chance = (by_length[0] + EXTRA) / (tokens + EXTRA * (words + 1))
        self.known, self.word = by_length[0] > 0, np.log10(chance)
        size, longest = runs.size, len(by_length)
        # A state's number is a multiple of the vocabulary's size, so that adding a word names an arc.
        own, state, last_own = np.zeros(size, np.int64), np.zeros(size, np.int64), 0
        self.fails: dict[int, int] = {}
        keys, logs, leads = [], [], []
        for length in range(1, longest + 1):
            last, seen = runs.last[length - 1], by_length[length - 1] > 0
            if length == 1:
                arc, seen_arc, rest = np.arange(size), np.ones(size, bool), state
            else:
                shorter, before = runs.run[length - 2][last], runs.run[length - 2][last - 1]
                times = by_length[length - 2][before]
                share = np.where(times > 0, SHARE, 0.0)
                chance = share * by_length[length - 1] / np.maximum(times, 1) + (1 - share) * chance[shorter]
                arc, seen_arc, rest = own[before] + runs.words[last], seen, state[shorter]
            state = rest
            if length < longest:  # the longest runs end in the state of their run without the first word
                own = last_own + size * (1 + np.arange(len(last)))
                last_own += size * len(last)
                self.fails.update(zip(own[seen].tolist(), rest[seen].tolist()))
                state = np.where(seen, own, rest)
            keys.append(arc[seen_arc])
            logs.append(np.log10(chance[seen_arc]))
            leads.append(state[seen_arc])
        self.arcs = dict(zip(np.concatenate(keys).tolist(), zip(np.concatenate(logs).tolist(), np.concatenate(leads).tolist())))

    def score(self, words: list[int]) -> float:
        """The log10 probability of a text, its end included."""
        arcs, fails, failed, state, total = self.arcs.get, self.fails, float(np.log10(1 - SHARE)), 0, 0.0
        for word in words:
            while (arc := arcs(state + word)) is None:
                total += failed
                state = fails[state]
            total += arc[0]
            state = arc[1]
        return total


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of whole texts, gathered until they fill a block."""
    block, compress = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(1).compress
    keys, learnt, texts, size = [], [], [], 0

    def row() -> pd.DataFrame:
        lengths = np.array([len(t) for t in texts], np.uint64)
        return pd.DataFrame([(block, keys, learnt, _packed(lengths), compress(b"".join(texts)))], columns=["block", "keys", "learnt", "lengths", "texts"])

    for batch in batches:
        for key, learn, text in zip(batch["key"], batch["learn"], batch["text"]):
            keys.append(key)
            learnt.append(bool(learn))
            texts.append((text or "").encode())
            size += len(texts[-1]) + 1
            if size >= BLOCK_BYTES:
                yield row()
                block, keys, learnt, texts, size = block + 1, [], [], [], 0
    if keys:
        yield row()


def _runs(lengths: bytes, texts: bytes, order: int) -> Runs:
    ends = np.cumsum(_unpacked(lengths)).tolist()
    joined = zstandard.ZstdDecompressor().decompress(texts)
    return Runs([joined[a:b] for a, b in zip([0, *ends], ends)], order)


def _count_part(asked: pd.DataFrame) -> pd.DataFrame:
    """For each block, the counts over all blocks of the runs it asks for, in the order it names them."""
    names = [_unpacked(n) for n in asked["names"]]
    found, run = np.unique(np.concatenate(names), return_inverse=True)
    counts = np.bincount(run, np.concatenate([_unpacked(c) for c in asked["counts"]]).astype(float), len(found)).astype(np.int64)
    words = counts[found >> np.uint64(LENGTH_BITS) == 0]
    told = np.split(counts[run], np.cumsum([len(n) for n in names])[:-1])
    out = pd.DataFrame({"block": asked["block"], "part": asked["part"], "counts": [_packed(t) for t in told], "tokens": 0, "words": 0})
    out.loc[out.index[0], ["tokens", "words"]] = [int(words.sum()), int((words > 0).sum())]
    return out


def score_texts(documents: DataFrame, learn: str, key: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """``(key, learnt, n_tokens, n_known, train_tokens, base_score, score)`` of every text.

    The model learns from the rows whose column ``learn`` is true. Words are
    runs without white space, with A-Z in lower case, and every text ends with
    one more word. ``n_known`` counts the words that learnt texts hold,
    ``train_tokens`` all words of those. ``base_score`` is the log10 probability
    by the counts of single words, ``score`` that by runs of up to ``order``
    words. Null and empty texts are their end alone. Rows that repeat a key are
    scored one by one, and null keys are kept. If no row is learnt from, all
    words are equally likely.
    """
    kind = documents.select(F.col(key)).schema[0].dataType.simpleString()
    rows = documents.select(F.col(key).cast("string").alias("key"), F.coalesce(F.col(learn), F.lit(False)).alias("learn"), F.col(text).alias("text"))
    blocks = stored(rows.mapInPandas(_blocks, "block long, keys array<string>, learnt array<boolean>, lengths binary, texts binary"))
    parts = -(-blocks.count() // PART_BLOCKS) or 1

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                runs = _runs(row.lengths, row.texts, order)
                counts = runs.counts(np.array(row.learnt, bool))
                part, name = runs.names(parts)
                at = np.argsort(part, kind="stable")
                edges = np.flatnonzero(np.diff(part[at], prepend=-1))
                sets = np.split(at, edges[1:])
                yield pd.DataFrame({"part": part[at[edges]], "block": row.block, "names": [_packed(name[s]) for s in sets],
                                    "counts": [_packed(counts[s]) for s in sets]})

    def score(key: tuple, block: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        runs = _runs(row["lengths"], row["texts"], order)
        at = np.argsort(runs.names(parts)[0], kind="stable")
        counts = np.zeros(len(at), np.int64)
        counts[at] = np.concatenate([_unpacked(c) for c in told.sort_values("part")["counts"]])
        model = Automaton(runs, counts, tokens, words)
        first = runs.first[:-1]
        return pd.DataFrame({
            "key": row["keys"], "learnt": row["learnt"], "n_tokens": np.diff(runs.first),
            "n_known": np.add.reduceat(model.known[runs.words].astype(np.int64), first), "train_tokens": tokens,
            "base_score": np.add.reduceat(model.word[runs.words], first),
            "score": [model.score(runs.words[a:b].tolist()) for a, b in zip(first, runs.first[1:])]})

    asked = blocks.select("block", "learnt", "lengths", "texts").mapInPandas(ask, "part long, block long, names binary, counts binary")
    told = stored(asked.groupBy("part").applyInPandas(_count_part, "block long, part long, counts binary, tokens long, words long"))
    totals = told.agg(F.sum("tokens"), F.sum("words")).first()
    tokens, words = totals[0] or 0, totals[1] or 0
    shape = "key string, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = blocks.groupBy("block").cogroup(told.select("block", "part", "counts").groupBy("block")).applyInPandas(score, shape)
    return scored.select(F.col("key").cast(kind).alias(key), *scored.columns[1:])
