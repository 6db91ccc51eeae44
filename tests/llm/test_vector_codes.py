import hashlib
import math

import numpy as np
import pytest

from flowlens.llm.vector_codes import Codebook, codebook_digest, compress_vectors, error_by_label

SHAPE = "vec_id long, embedding array<float>, label int, key string, vector int"


def nearest(part, book):
    distances = [sum((x - y) ** 2 for x, y in zip(part, entry)) for entry in book]
    return distances.index(min(distances)), min(distances)


def plain(rows, parts, entries, rounds):
    """The definition, one part at a time."""
    kept = {k: [math.floor(4096 * float(np.float32(x))) for x in v] for k, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {k: [v[p * width:(p + 1) * width] for p in range(parts)] for k, v in kept.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            code = {k: nearest(v[p], book)[0] for k, v in cut.items()}
            books[p] = [[sum(c) // len(c) for c in zip(*own)] if (own := [cut[k][p] for k in cut if code[k] == e]) else entry
                        for e, entry in enumerate(book)]
    found = {k: [nearest(v[p], books[p]) for p in range(parts)] for k, v in cut.items()}
    return {k: (bytes(c for c, _ in f), sum(d for _, d in f)) for k, f in found.items()}, books


def test_equals_the_definition(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(i % 4, 0.3, 8).round(2).tolist()) for i in range(200)]
    vectors += [(200 + i, vectors[i % 3][1]) for i in range(50)]
    vectors += [(300, None), (301, [1.0] * 7 + [None]), (302, [float("nan")] * 8), (303, [float("-inf")] * 8), (304, [])]
    rows = [(k, v, k % 3 or None, "x", 1) for k, v in vectors]
    coded, books = compress_vectors(spark.createDataFrame(rows, SHAPE).repartition(5), parts=2, entries=6, rounds=4)
    found = error_by_label(coded).collect()
    expected, plain_books = plain(vectors, 2, 6, 4)
    assert books.tolist() == plain_books
    assert {r.vec_id: (bytes(r.codes), r.error) for r in found} == expected
    for label in (None, 1, 2):
        own = [r for r in found if r.label == label]
        assert {r.label_error for r in own} == {sum(r.error for r in own)}
    text = ",".join(str(x) for book in plain_books for entry in book for x in entry)
    assert codebook_digest(books) == hashlib.sha256(text.encode()).hexdigest()


def test_candidates_always_hold_the_nearest_and_leave_out_most():
    rng = np.random.default_rng(2)
    entries, parts = rng.integers(-5000, 5000, (64, 3)), rng.integers(-6000, 6000, (2000, 3))
    book = Codebook(entries)
    code, distance = book.nearest(parts)
    every = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (code == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert np.bitwise_count(book.candidates(parts)).mean() < 32


def test_few_or_no_vectors(spark):
    coded, books = compress_vectors(spark.createDataFrame([], SHAPE))
    assert error_by_label(coded).count() == 0 and books.size == 0
    coded, books = compress_vectors(spark.createDataFrame([(None, [0.5] * 8, 1, "x", 1), (4, [1e30] * 8, 1, "x", 1)], SHAPE))
    assert books.shape == (8, 2, 1) and {r.error for r in coded.collect()} == {0}
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 7, 1, "x", 1)], SHAPE))
