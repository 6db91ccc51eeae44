import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm.language_model import Automaton, Runs, score_texts
from tests.llm.conftest import ODD


def tokens(text):
    return [*(text or "").encode().lower().split(), b" "]


def plain(texts, learnt, order):
    """Each word's probability by its definition: half by the longest run, half by the shorter ones."""
    counts = [Counter(tuple(w[i:i + n]) for t in learnt if (w := tokens(t)) for i in range(len(w) - n + 1)) for n in range(1, order + 1)]
    total, words = sum(counts[0].values()), len(counts[0])

    def chance(run):
        if len(run) == 1:
            return (counts[0][run] + 0.1) / (total + 0.1 * (words + 1))
        seen = counts[len(run) - 2][run[:-1]]
        return 0.5 * counts[len(run) - 1][run] / seen + 0.5 * chance(run[1:]) if seen else chance(run[1:])

    for text in texts:
        w = tokens(text)
        yield (len(w), sum(counts[0][x,] > 0 for x in w), total, sum(math.log10(chance((x,))) for x in w),
               sum(math.log10(chance(tuple(w[max(0, i - order + 1):i + 1]))) for i in range(len(w))))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_the_definition(documents, monkeypatch, order):
    monkeypatch.setattr("flowlens.llm.language_model.BLOCK_BYTES", 300)
    rng = np.random.default_rng(order)
    texts = [*ODD, *[" ".join(f"W{x}" for x in rng.geometric(0.2, rng.integers(0, 40))) for _ in range(80)], "Ünseen word\x0bw1 \x00"]
    rows = score_texts(documents(texts).repartition(3).withColumn("learn", F.col("doc_id") % 4 != 0), "learn", order=order).collect()
    expected = list(plain(texts, [t for i, t in enumerate(texts) if i % 4], order))
    assert len(rows) == len(texts)
    for r in rows:
        assert r.learnt == (r.doc_id % 4 != 0)
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) == pytest.approx(expected[r.doc_id], rel=1e-9)


def test_probabilities_after_any_word_sum_to_one():
    learnt = [b"a b a c", b"b b a", b"c a b"]
    every = Runs([*learnt, *[x + b" " + y for x in (b"a", b"b", b"c", b"a b") for y in (b"a", b"b", b"c", b"new")]], 3)
    counts = every.counts(np.arange(19) < 3)
    model = Automaton(every, counts, 13, 4)
    ids = {w: int(every.words[every.first[i] + n]) for i, n, w in ((0, 0, "a"), (0, 1, "b"), (0, 3, "c"), (0, 4, "end"), (6, 1, "new"))}
    for before in (["a"], ["b"], ["a", "b"], ["new"], []):
        begun = [ids[w] for w in before]
        assert sum(10 ** (model.score([*begun, w]) - model.score(begun)) for w in ids.values()) == pytest.approx(1)


def test_no_rows_to_learn_from_and_missing_keys(spark, documents):
    assert score_texts(documents([]).withColumn("learn", F.lit(True)), "learn").count() == 0
    rows = spark.createDataFrame([(None, "a b"), (None, "a"), (2, None)], "doc_id long, text string").withColumn("learn", F.lit(None).cast("boolean"))
    found = score_texts(rows, "learn").collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.score, 9)) for r in found) == [(1, 0, 0, 0), (2, 0, 0, 0), (3, 0, 0, 0)]
    assert [r.doc_id for r in found].count(None) == 2
