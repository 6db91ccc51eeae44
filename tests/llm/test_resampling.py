import hashlib
import math
import re
import zlib

import pytest

from flowlens.llm.resampling import radix_ranks, resample
from tests.llm.conftest import ODD


def features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def plain(texts, target, percent=25, seed=7):
    """The definition, one document at a time."""
    held, wanted = [[b for t in side for b in features(t)[1]] for side in (texts, target)]
    gain = [math.floor(1000 * math.log((wanted.count(b) + 1) * (len(held) + 10_000) / ((held.count(b) + 1) * (len(wanted) + 10_000))))
            if b in held else 0 for b in range(10_000)]
    rows = {}
    for k, text in enumerate(texts):
        words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{k}".encode()).hexdigest()[:8], 16)
        rows[k] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words)]
    racing = sorted((k for k in rows if rows[k][3] >= 20), key=lambda k: (-rows[k][2], k))
    ranks = {k: i + 1 for i, k in enumerate(racing[:len(racing) * percent // 100])}
    return {k: (*r[:3], ranks.get(k)) for k, r in rows.items()}


def test_equals_the_definition(documents):
    texts = [*ODD[:4], "lorem Ipsum-Ärger\x00x " * 300, *[f"w{i % 7} w{i % 5} apples Pears{i % 3} " * (i % 9) for i in range(120)]]
    target = [None, "apples pears1 apples", "w1 w1 apples"]
    rows = resample(documents(texts).repartition(5), documents(target)).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in rows} == plain(texts, target) and len(rows) == len(texts)
    assert any(r.rank for r in rows)


def test_long_texts_are_split_without_losing_pairs(documents, monkeypatch):
    monkeypatch.setattr("flowlens.llm.resampling.PIECE_BYTES", 7)
    texts = [" , ".join(f"w{i % 11}" for i in range(100)), "one"]
    found = {r.doc_id: r.n_features for r in resample(documents(texts), documents(["w1 w2"])).collect()}
    assert found == {0: 199, 1: 1}


def test_empty_tables_and_missing_keys(spark, documents):
    assert resample(documents([]), documents([])).count() == 0
    rows = spark.createDataFrame([(None, "a b " * 20), (None, "a b " * 20), (3, "a b " * 20)], "doc_id long, text string")
    drawn = resample(rows, documents([]), percent=100).collect()
    assert sorted(r.rank for r in drawn) == [1, 2, 3]


@pytest.mark.parametrize("low, high", [(-3, 3), (-(1 << 63), (1 << 63) - 1), (5, 5)])
def test_places_follow_the_keys(spark, low, high):
    keys = [(i % 3 - 1, [low, high, (low + high) // 2][i * 7 % 5 % 3]) for i in range(500)]
    rows = radix_ranks(spark.createDataFrame(keys, "a long, b long").repartition(7), ["a", "b"]).orderBy("at").collect()
    assert [(r.a, r.b) for r in rows] == sorted(keys) and [r.at for r in rows] == list(range(500))
