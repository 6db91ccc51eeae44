import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm import quality, toxicity
from tests.llm.conftest import ODD

WORDS = ["river", "stone", "winter", "garden", "paper", "silver", "morning", "window", "letter", "music", "forest", "bridge"]


def _texts(marked, seed):
    """Made-up sentences; marked ones hold an insult every few words."""
    pick = random.Random(seed)
    words = [pick.choice(WORDS) + pick.choice(["", "s", "ly", "er"]) for _ in range(60)]
    return " ".join(w if not marked or i % 8 else "zorkhead" for i, w in enumerate(words))


def test_toxicity_on_unseen_texts(spark, documents):
    rows = [(_texts(i % 4 == 0, i), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    unseen = documents([_texts(i % 2 == 0, 1000 + i) for i in range(60)] + ODD)
    scores = [r[0] for r in unseen.orderBy("doc_id").select(toxicity.toxicity(F.col("text"), model)).collect()]
    assert [s >= 0.5 for s in scores[:60]] == [i % 2 == 0 for i in range(60)]
    assert all(0 <= s <= 1 for s in scores) and scores[60] == scores[61]


def test_one_insult_in_a_long_text_of_any_script(spark, documents):
    insults = {"en": "zorkhead", "de": "blödföhn", "ru": "дурень"}
    fill = lambda i: " ".join(f"{w}{i * k % 97}x{w}" for k, w in enumerate(WORDS * 20))
    rows = [(fill(i) + (f" {insult}! " if i % 4 == 0 else " ") + fill(i + 1), int(i % 4 == 0)) for i in range(240) for insult in insults.values()]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    unseen = documents([f"{fill(500)} {x} {fill(501)}" for x in [*insults.values(), "quiet"]])
    assert [r[0] >= 0.5 for r in unseen.orderBy("doc_id").select(toxicity.toxicity(F.col("text"), model)).collect()] == [True] * 3 + [False]


def test_probabilities_of_a_class_sum_to_one():
    counts = np.random.default_rng(1).integers(0, 9, (1000, 2)).astype(float)
    texts = counts.sum(axis=1)
    for own in counts.T:
        chance = toxicity.smooth(own, texts, own.sum(), np.minimum(own, 3).sum(), texts.sum() + len(texts) / 2)
        assert chance.sum() == pytest.approx(1) and (chance > 0).all()


def test_models_without_labels_score_all_alike(spark, documents):
    none = spark.createDataFrame([("a", None), (None, None)], "text string, toxic int")
    scored = documents(ODD + ["some text"]).select(toxicity.toxicity(F.col("text"), toxicity.fit_toxicity(none)))
    assert scored.distinct().count() == 1
    assert quality.fit_quality(none.withColumnRenamed("toxic", "quality")) == quality.QualityModel((), 0.0)


def test_quality_rules_tell_junk(spark, documents):
    good = [_texts(False, i) for i in range(150)]
    junk = [" ".join(w + "***" for w in _texts(False, i).split()) for i in range(150)]
    model = quality.fit_quality(spark.createDataFrame([(t, 1) for t in good[:100]] + [(t, 0) for t in junk[:100]], "text string, quality int"))
    assert model.rules
    table = documents(good[100:] + junk[100:] + ODD)
    kept = quality.drop_poor_texts(table, model)
    assert kept.columns == table.columns
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(50)) <= ids and not ids & set(range(50, 100))
