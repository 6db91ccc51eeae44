"""Evaluation jobs against a NumPy fit of the same rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.operators import classifier
from flowlens.operators.sampling import fold_of, split_train_test
from flowlens.plans import embeddings, models, traffic
from flowlens.plans.common import balanced_summaries, flows
from flowlens.plans.detection import balanced_flow_rollup
from flowlens.plans.flows import rollup_unlabelled
from flowlens.plans.summaries import feature_quantiles_by_class
from flowlens.schema import MEASURES, MODEL_FEATURES


def predict(train, test, features, k, scaler):
    """Each test row's label by majority of its nearest training rows, the lowest label on a tie."""
    train = sorted(train, key=lambda r: r.row_id)
    t, q = (np.array([[float(r[c]) for c in features] for r in rows]).reshape(len(rows), -1) for rows in (train, test))
    low, spread = (t.mean(axis=0), t.std(axis=0)) if scaler == "standard" else (t.min(axis=0), np.ptp(t, axis=0))
    spread = np.where(spread == 0, 1, spread)
    t, q = (t - low) / spread, (q - low) / spread
    out = []
    for row in q:
        near = np.argsort(np.rint(((t - row) ** 2).sum(axis=1) * 1e9), kind="stable")[:k]
        votes = Counter(train[i].label for i in near)
        out.append(min(votes, key=lambda lab: (-votes[lab], lab)))
    return out


def right(rows, predicted):
    return sum(r.label == p for r, p in zip(rows, predicted))


@pytest.fixture(scope="module")
def summaries(spark, sf001):
    return split_train_test(balanced_summaries(spark, sf001)).withColumn("fold", fold_of(F.col("row_id"))).collect()


def test_minmax_evaluation(spark, sf001, summaries):
    train = [r for r in summaries if r.is_train]
    expected = {side: (len(rows), right(rows, predict(train, rows, MEASURES, 5, "minmax")))
                for side in (True, False) if (rows := [r for r in summaries if r.is_train == side])}
    assert {r.is_train: (r.n, r.n_correct) for r in models.evaluate_minmax_knn(spark, sf001).collect()} == expected


def test_scores_without_each_measure(spark, sf001, summaries):
    train, test = [r for r in summaries if r.is_train], [r for r in summaries if not r.is_train]
    found = {r.left_out: r for r in models.feature_scores(spark, sf001).collect()}
    assert set(found) == {"none", *MEASURES}
    whole = right(test, predict(train, test, MEASURES, 5, "minmax")) / len(test)
    for left_out, r in found.items():
        n_correct = right(test, predict(train, test, [m for m in MEASURES if m != left_out], 5, "minmax"))
        assert (r.n, r.n_correct, r.accuracy, r.gain) == (len(test), n_correct, n_correct / len(test), whole - n_correct / len(test))


def test_cross_validation(spark, sf001, summaries):
    expected = {}
    for fold in range(5):
        test = [r for r in summaries if r.fold == fold]
        expected[fold] = (len(test), right(test, predict([r for r in summaries if r.fold != fold], test, MODEL_FEATURES, 10, "standard")))
    assert {r.fold: (r.n, r.n_correct) for r in models.knn_cross_validation(spark, sf001).collect()} == expected


def test_later_days_are_judged_by_earlier_ones(spark, sf001):
    rows = balanced_flow_rollup(flows(spark, sf001), count=None).collect()
    day_of = {r.row_id: r.row_id.split("|")[2][:10] for r in rows}
    days = sorted(set(day_of.values()))
    found = {str(r.day): r for r in models.day_forward_accuracy(spark, sf001).collect()}
    assert sorted(found) == days[1:] and len(days) > 2
    for day in days[1:]:
        train, test = [r for r in rows if day_of[r.row_id] < day], [r for r in rows if day_of[r.row_id] == day]
        r = found[day]
        assert (r.n_train, r.n, r.n_attack) == (len(train), len(test), sum(x.label == "ddos" for x in test))
        if len(train) < 10:
            assert r.n_correct is r.n_attack_found is r.accuracy is None
            continue
        predicted = predict(train, test, MODEL_FEATURES, 10, "standard")
        caught = sum(x.label == p == "ddos" for x, p in zip(test, predicted))
        assert (r.n_correct, r.n_attack_found, r.accuracy) == (right(test, predicted), caught, right(test, predicted) / len(test))


def test_scores_on_another_capture(spark, sf001):
    train = balanced_summaries(spark, sf001).collect()
    test = balanced_flow_rollup(flows(spark, sf001)).collect()
    n_correct = right(test, predict(train, test, MODEL_FEATURES, 10, "standard"))
    assert tuple(models.cross_sensor_accuracy(spark, sf001).first()) == (len(test), n_correct, n_correct / len(test))


def test_minutes_are_labelled_without_their_own_labels(spark, sf001):
    groups = rollup_unlabelled(spark, sf001).collect()
    whole = [r for r in groups if all(r[c] is not None for c in MODEL_FEATURES)]
    expected = {tuple(r[:3]): p for r, p in zip(whole, predict(balanced_summaries(spark, sf001).collect(), whole, MODEL_FEATURES, 10, "standard"))}
    found = {(r.src_ip, r.dst_ip, r.minute): r.prediction for r in models.score_unlabelled_minutes(spark, sf001).collect()}
    assert found == {tuple(r[:3]): expected.get(tuple(r[:3])) for r in groups} and len(set(found.values())) > 1


def test_embeddings_vote_by_their_nearest(spark, sf001):
    rows = embeddings.usable_embeddings(spark, sf001).collect()
    train, test = (sorted((r for r in rows if r.is_train == side), key=lambda r: r.vec_id) for side in (True, False))
    distance = ((np.array([r.features for r in test])[:, None] - np.array([r.features for r in train])[None]) ** 2).sum(axis=2)
    order = np.argsort(np.rint(distance * 1e9), axis=1, kind="stable")[:, :10]
    found = {(r.vec_id, r["rank"]): r.neighbor_id for r in embeddings.knn_neighbors_embeddings(spark, sf001).collect()}
    assert found == {(q.vec_id, k + 1): train[i].vec_id for q, near in zip(test, order) for k, i in enumerate(near)}
    for r in embeddings.knn_classify_embeddings(spark, sf001).collect():
        votes = Counter(train[i].label for i in order[[q.vec_id for q in test].index(r.vec_id)])
        assert r.prediction == min(votes, key=lambda lab: (-votes[lab], lab)) and r.correct == (r.prediction == r.label)


def test_quantiles_and_source_estimates_keep_their_bounds(spark, sf001):
    rows = balanced_summaries(spark, sf001).collect()
    for r in feature_quantiles_by_class(spark, sf001).collect():
        values = np.sort([float(x[r.feature]) for x in rows if (x.label == "ddos") == (r["class"] == "ddos")])
        low, high = np.searchsorted(values, r.value) + 1, np.searchsorted(values, r.value, "right")
        place = int(np.ceil(r.p * len(values)))
        assert low <= high and low - 0.01 * len(values) <= place <= high + 0.01 * len(values)
    exact = {(r.dst_ip, r.minute): (r.n_sources, r.n_flows) for r in traffic.victim_minute_sources(spark, sf001).collect()}
    estimates = traffic.approx_victim_sources(spark, sf001).collect()
    assert len(estimates) == len(exact)
    for r in estimates:
        n_sources, n_flows = exact[r.dst_ip, r.minute]
        assert r.n_flows == n_flows and abs(r.n_sources_est - n_sources) <= max(1, 0.08 * n_sources)


def searches(monkeypatch, module):
    """The identifiers' types and the columns found, of each neighbour search that ``module`` makes."""
    made, search = [], module.knn_join

    def noted(rows, train, k, **names):
        near = search(rows, train, k, **names)
        made.append((dict(rows.dtypes)[names["query_id"]], dict(train.dtypes)[names["train_id"]], "neighbor_id" in near.columns))
        return near

    monkeypatch.setattr(module, "knn_join", noted)
    return made


def test_a_vote_on_embeddings_moves_no_identifiers_of_neighbours(spark, sf001, monkeypatch):
    made = searches(monkeypatch, embeddings)
    assert embeddings.knn_classify_embeddings(spark, sf001).count() > 0
    assert made == [("bigint", "bigint", False)]


def test_scores_without_each_measure_are_searched_by_number(spark, sf001, monkeypatch):
    made = searches(monkeypatch, models)
    assert models.feature_scores(spark, sf001).count() == 10
    assert made == [("bigint", "bigint", False)]


def test_cross_validation_hands_no_identifiers_of_neighbours_on(spark, sf001, monkeypatch):
    made = searches(monkeypatch, classifier)
    assert models.knn_cross_validation(spark, sf001).count() == 5
    assert made == [("string", "string", False)]
