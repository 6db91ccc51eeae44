"""Compressing vectors to short codes, with codebooks fitted to all of them.

A vector is cut into equal parts. Each part position has a codebook of a few
entries, and a part is stored as the number of its nearest entry.

The nearest entry is found by slicing and intersecting. For each dimension the
entries' coordinates are sorted, and a bit mask for every place in that order
holds the entries before it. A first guess gives a radius that the nearest
entry cannot lie beyond. The radius cuts a slice from each dimension, whose
entries are the difference of two masks. The slices' masks, joined by AND, leave
the few entries whose distance has to be worked out.

Coordinates are whole numbers, so sums and distances are exact and the
codebooks do not depend on how the vectors are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import broadcast_if_small, stored

PARTS = 8
#: Entries of a codebook; a mask of 64 bits holds one for each.
ENTRIES = 16
ROUNDS = 6
#: What a coordinate of 1 becomes.
SCALE = 4096
#: Coordinates beyond this count as this, so that squared distances fit into 64 bits.
LIMIT = 1 << 26
#: Vectors whose distances are worked out at once.
CHUNK = 20_000


def whole_coordinates(vector: Column) -> Column:
    """Coordinates times ``SCALE``, rounded down; null for a vector that is null or holds a null, NaN or infinite one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    bounded = F.transform(vector, lambda x: F.floor(F.least(F.greatest(x.cast("double") * SCALE, F.lit(-float(LIMIT))), F.lit(float(LIMIT)))).cast("int"))
    return F.when(usable, bounded)


class Codebook:
    """The entries of one part position, one row each."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(entries.T, order, axis=1)
        bits = np.uint64(1) << order.astype(np.uint64)
        # The n-th mask of a dimension holds the n entries with the smallest coordinates.
        self.masks = np.concatenate([np.zeros((len(bits), 1), np.uint64), np.bitwise_or.accumulate(bits, axis=1)], axis=1)
        self.first = order[0]

    def candidates(self, parts: np.ndarray) -> np.ndarray:
        """A mask for each part: the entries no further off in any dimension than a first guess."""
        place = np.minimum(np.searchsorted(self.sorted[0], parts[:, 0]), len(self.entries) - 1)
        guess = self.entries[self.first[place]]
        radius = np.ceil(np.sqrt(((parts - guess) ** 2).sum(axis=1).astype(float))).astype(np.int64) + 1
        held = np.full(len(parts), ~np.uint64(0))
        for along, coordinates, masks in zip(parts.T, self.sorted, self.masks):
            low, high = np.searchsorted(coordinates, along - radius), np.searchsorted(coordinates, along + radius, "right")
            held &= masks[high] ^ masks[low]
        return held

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, the lower one of equals, and its squared distance."""
        held = self.candidates(parts)
        code, best = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        for k, entry in enumerate(self.entries):
            near = np.flatnonzero(held >> np.uint64(k) & np.uint64(1))
            distance = ((parts[near] - entry) ** 2).sum(axis=1)
            closer = distance < best[near]
            code[near[closer]], best[near[closer]] = k, distance[closer]
        return code, best


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), CHUNK):
            rows = batch.iloc[at:at + CHUNK]
            yield rows, np.stack(rows["vector"].to_numpy()).astype(np.int64)


def _refit(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last column counts the parts of an entry.
        sums, codebooks = np.zeros((parts, entries, width + 1), np.int64), [Codebook(b) for b in books]
        for _, vector in _chunks(batches):
            for p, book in enumerate(codebooks):
                part = vector[:, p * width:(p + 1) * width]
                np.add.at(sums[p], book.nearest(part)[0], np.column_stack([part, np.ones(len(part), np.int64)]))
        yield pd.DataFrame({"place": np.arange(sums.size), "amount": sums.ravel()})

    # One row per number of the codebooks reaches the driver, however many vectors there are.
    rows = vectors.select("vector").mapInPandas(add_up, "place int, amount long").groupBy("place").agg(F.sum("amount").alias("amount")).collect()
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for row in rows:
        sums[row.place] = row.amount
    sums = sums.reshape(parts, entries, width + 1)
    used = sums[..., -1:]
    return np.where(used > 0, sums[..., :-1] // np.maximum(used, 1), books)


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``(key, label, codes, error)`` of every usable vector, and the codebooks as ``[part, entry, coordinate]``.

    ``codes`` are the numbers of the nearest entries in part order and ``error``
    is the squared distance to them. Vectors are left out if they are null or
    hold a null, NaN or infinite coordinate, or if their length differs from
    that of the first usable vector by key. That length must be a multiple of
    ``parts``. The codebooks start from the vectors with the smallest keys, null
    keys last; fewer vectors than ``entries`` give smaller codebooks, and none
    give an empty result. Rows that repeat a key are coded one by one.
    """
    if not 1 <= entries <= 64:
        raise ValueError("a codebook has 1 to 64 entries")
    usable = stored(vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), whole_coordinates(F.col(vector)).alias("vector"))
                    .where("vector is not null and size(vector) > 0"))
    by_key = [F.col("key").asc_nulls_last(), F.col("vector")]
    length = next((len(r.vector) for r in usable.orderBy(*by_key).limit(1).collect()), parts)
    if length % parts:
        raise ValueError(f"vectors of length {length} can't be cut into {parts} equal parts")
    usable = usable.where(F.size("vector") == length)
    start = np.array([r.vector for r in usable.orderBy(*by_key).limit(entries).collect()], np.int64).reshape(-1, parts, length // parts)
    books = start.transpose(1, 0, 2)
    for _ in range(rounds if books.size else 0):
        books = _refit(usable, books)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codebooks, width = [Codebook(b) for b in books], books.shape[2]
        for rows, vector in _chunks(batches):
            found = [book.nearest(vector[:, p * width:(p + 1) * width]) for p, book in enumerate(codebooks)]
            yield rows[["key", "label"]].assign(codes=[bytes(c) for c in np.column_stack([c for c, _ in found]).astype(np.uint8)],
                                                error=sum(distance for _, distance in found))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in usable.select("key", "label").schema)
    coded = usable.mapInPandas(encode, f"{kinds}, codes binary, error long")
    return coded.withColumnsRenamed({"key": key, "label": label}), books


def error_by_label(coded: DataFrame, label: str = "label") -> DataFrame:
    """Add ``label_error``: the error summed over the rows of the same label, those without one together.

    ``coded`` is read twice and should be stored.
    """
    sums = coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(sums), F.col(label).eqNullSafe(F.col("_label"))).drop("_label")


def codebook_digest(books: np.ndarray) -> str:
    """The SHA-256 of all coordinates in part, entry and coordinate order, written as decimal numbers with commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
