"""Exact neighbour search against a NumPy brute force, and the vote."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.operators import knn as knn_mod
from flowlens.operators.classifier import predictions
from flowlens.operators.knn import knn_join, knn_vote, vote_ties


def brute(q, t, k):
    """Reference ranking: rounded squared distance, then training id."""
    out = {}
    for qid, qv in q:
        scored = []
        for tid, lab, tv in t:
            d2 = 0.0
            for a, b in zip(qv, tv):
                d2 += (a - b) * (a - b)
            scored.append((np.rint(d2 * 1e9), tid, lab))
        scored.sort(key=lambda s: (s[0], s[1]))
        out[qid] = [(tid, lab) for _, tid, lab in scored[:k]]
    return out


def frames(spark, q, t):
    qdf = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in q], "qid bigint, features array<double>")
    tdf = spark.createDataFrame([(i, lab, [float(x) for x in v]) for i, lab, v in t],
                                "tid bigint, label string, features array<double>")
    return qdf, tdf


def run(qdf, tdf, k, strategy):
    got = {}
    for r in knn_join(qdf, tdf, k, query_id="qid", train_id="tid", strategy=strategy).orderBy("qid", "rank").collect():
        got.setdefault(r.qid, []).append((r.neighbor_id, r.neighbor_label))
    return got


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 5, (6, 4))
    t = []
    for i in range(900):
        v = centres[i % 6] + rng.normal(0, 0.5, 4)
        t.append((i, "ddos" if i % 3 == 0 else "Benign", np.round(v, 2).tolist()))
    # a hot repeated vector, as floods produce
    t += [(1000 + i, "ddos", [1.0, 1.0, 1.0, 1.0]) for i in range(150)]
    q = [(i, np.round(centres[i % 6] + rng.normal(0, 0.8, 4), 2).tolist()) for i in range(120)]
    q += [(500, [1.0, 1.0, 1.0, 1.0]), (501, [50.0, -50.0, 0.0, 3.0])]
    return q, t


@pytest.mark.parametrize("strategy", ["broadcast", "voronoi"])
def test_exact_strategies_match_brute_force(spark, clustered, strategy, monkeypatch):
    monkeypatch.setattr(knn_mod, "CELL_ROWS", 64)
    monkeypatch.setattr(knn_mod, "BLOCK_ROWS", 40)
    # cut every batch into frames of a few rows
    monkeypatch.setattr(knn_mod, "PIVOT_CELLS_PER_CHUNK", 100)
    q, t = clustered
    qdf, tdf = frames(spark, q, t)
    assert run(qdf, tdf, 10, strategy) == brute(q, t, 10)


def test_many_dimensions(spark, monkeypatch):
    monkeypatch.setattr(knn_mod, "CELL_ROWS", 50)
    rng = np.random.default_rng(3)
    t = [(i, str(i % 10), rng.normal(0, 1, 64).round(3).tolist()) for i in range(300)]
    q = [(i, rng.normal(0, 1, 64).round(3).tolist()) for i in range(40)]
    qdf, tdf = frames(spark, q, t)
    assert run(qdf, tdf, 10, "voronoi") == brute(q, t, 10)


def test_tied_distance_goes_to_lower_id(spark):
    qdf, tdf = frames(spark, [(0, [0.0])], [(2, "b", [-1.0]), (1, "a", [1.0])])
    assert run(qdf, tdf, 1, "broadcast") == {0: [(1, "a")]}


def test_tied_vote_goes_to_lowest_label(spark):
    rows = [(0, i, "Benign" if i < 5 else "ddos", 1.0, i + 1) for i in range(10)]
    nb = spark.createDataFrame(rows, "qid bigint, neighbor_id bigint, neighbor_label string, distance double, rank int")
    assert knn_vote(nb, "qid").first().prediction == "Benign"
    tie = vote_ties(nb, "qid").first()
    assert (tie.top_votes, tie.tied_labels, tie.prediction) == (5, ["Benign", "ddos"], "Benign")


def test_self_match_and_too_few_rows(spark):
    rows = [(f"r{i}", "ddos" if i % 2 else "Benign", i, i * 2, i * 3, 1, True) for i in range(9)]
    df = spark.createDataFrame(rows, "row_id string, label string, fwd_pkts_sum bigint, bwd_pkts_sum bigint, "
                                     "duration_sum bigint, flow_count bigint, is_train boolean")
    scored = predictions(df, k=1, score_train=True)
    assert scored.where(F.col("prediction") == F.col("label")).count() == 9
    with pytest.raises(ValueError):
        predictions(df, k=10, score_train=True)


def test_approximate_vote_rarely_disagrees_with_exact(spark, monkeypatch):
    import os

    from flowlens.plans.models import _split
    from tests.conftest import data_root
    # small cells, so the nearest-cells search really leaves cells out
    monkeypatch.setattr(knn_mod, "CELL_ROWS", 32)
    split = _split(spark, os.path.join(data_root(), "sf0.1"))
    exact = {r.row_id: (r.label, r.prediction) for r in predictions(split, 10, strategy="voronoi").collect()}
    approx = {r.row_id: (r.label, r.prediction) for r in predictions(split, 10, strategy="approx").collect()}
    assert exact.keys() == approx.keys() and len(exact) > 300
    agree = sum(exact[i][1] == approx[i][1] for i in exact) / len(exact)
    acc_exact = sum(lab == p for lab, p in exact.values()) / len(exact)
    acc_approx = sum(lab == p for lab, p in approx.values()) / len(approx)
    assert agree >= 0.95
    assert abs(acc_exact - acc_approx) <= 0.02


def test_cells_smaller_than_k_match_brute_force(spark, clustered, monkeypatch):
    # about four training rows per cell, so every query needs several cells
    monkeypatch.setattr(knn_mod, "CELL_ROWS", 4)
    monkeypatch.setattr(knn_mod, "BLOCK_ROWS", 40)
    q, t = clustered
    qdf, tdf = frames(spark, q, t)
    assert run(qdf, tdf, 10, "voronoi") == brute(q, t, 10)


def test_sweep_and_folds_agree_with_the_classifier(spark, sf001):
    from flowlens.operators.evaluation import accuracy
    from flowlens.plans import models
    from flowlens.plans.common import balanced_summaries
    sweep = {r.k: (r.n, r.n_correct) for r in models.knn_k_sweep(spark, sf001).collect()}
    single = accuracy(models.knn_classify(spark, sf001)).collect()[0]
    assert sorted(sweep) == list(range(1, 21))
    assert sweep[10] == (single.n, single.n_correct)
    folds = models.knn_cross_validation(spark, sf001).collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    assert sum(r.n for r in folds) == balanced_summaries(spark, sf001).count()


@pytest.mark.parametrize("strategy", ["broadcast", "voronoi"])
def test_sets_are_searched_apart(spark, clustered, strategy, monkeypatch):
    monkeypatch.setattr(knn_mod, "CELL_ROWS", 64)
    q, t = clustered
    qdf, tdf = frames(spark, q, t)
    # set 2 has no training rows, set 3 fewer than k, and its rows are repeated from set 0
    qdf = qdf.withColumn("part", (F.col("qid") % 4).cast("int"))
    tdf = tdf.withColumn("part", (F.col("tid") % 2).cast("int")).unionByName(tdf.where("tid < 3").withColumn("part", F.lit(3)))
    got = {}
    rows = knn_join(qdf, tdf, 10, query_id="qid", train_id="tid", strategy=strategy, within="part")
    for r in rows.orderBy("qid", "rank").collect():
        got.setdefault(r.qid, []).append((r.neighbor_id, r.neighbor_label))
    expected = {}
    for part, own in ((0, [x for x in t if x[0] % 2 == 0]), (1, [x for x in t if x[0] % 2]), (3, [x for x in t if x[0] < 3])):
        expected |= brute([x for x in q if x[0] % 4 == part], own, 10)
    assert got == expected


def test_planes_between_pivots_spare_comparisons_on_skewed_data():
    rng = np.random.default_rng(5)
    # a dense flood beside thin traffic that stretches far along one feature
    vectors = np.concatenate([rng.normal(0, 0.02, (6000, 4)), rng.normal(0, 1, (3000, 4)) * [60, 1, 1, 1]])
    queries = vectors[::30] + rng.normal(0, 0.01, (300, 4))
    pivots = vectors[rng.choice(len(vectors), 90, replace=False)]
    cell_distance = knn_mod._pivot_distances(vectors, pivots)
    cell = cell_distance.argmin(axis=1)
    counts = np.bincount(cell, minlength=len(pivots))
    radius = np.array([cell_distance[cell == c, c].max(initial=0) for c in range(len(pivots))])
    distance = knn_mod._sq_dist(queries, vectors)
    tau2 = np.sort(distance, axis=1)[:, 9]
    d = knn_mod._pivot_distances(queries, pivots)
    near = knn_mod._cells_in_reach(d, pivots, radius, tau2)
    for q in range(len(queries)):
        assert near[q, cell[distance[q] <= tau2[q]]].all()
    by_radius = np.maximum(d - radius, 0) ** 2 <= tau2[:, None]
    compared, compared_by_radius = (near * counts).sum(), (by_radius * counts).sum()
    assert compared < 0.7 * compared_by_radius


def test_queries_beside_a_dense_line_visit_few_of_its_cells():
    rng = np.random.default_rng(9)
    # floods that differ in duration only, and queries a little off them
    vectors = np.column_stack([rng.uniform(0, 10, 8000), np.zeros(8000), np.ones(8000)])
    queries = np.column_stack([rng.uniform(0, 10, 200), np.full(200, 1.5), np.ones(200)])
    pivots = vectors[:200]
    cell_distance = knn_mod._pivot_distances(vectors, pivots)
    cell = cell_distance.argmin(axis=1)
    radius = np.array([cell_distance[cell == c, c].max() for c in range(len(pivots))])
    low, high = (np.array([corner(vectors[cell == c], axis=0) for c in range(len(pivots))]) for corner in (np.min, np.max))
    distance = knn_mod._sq_dist(queries, vectors)
    tau2 = np.sort(distance, axis=1)[:, 9]
    near = knn_mod._boxes_in_reach(queries, low, high, tau2)
    for q in range(len(queries)):
        assert near[q, cell[distance[q] <= tau2[q]]].all()
    by_pivots = knn_mod._cells_in_reach(knn_mod._pivot_distances(queries, pivots), pivots, radius, tau2)
    assert (near & by_pivots).sum() < 0.2 * by_pivots.sum()


def test_weighted_vote(spark):
    shape = "qid bigint, neighbor_id bigint, neighbor_label string, distance double, rank int"
    votes = {0: [("b", 1.0), ("b", 1.0), ("a", 0.4)],       # one near neighbour outweighs two
             1: [("b", 0.0), ("a", 1e-9), ("a", 1e-9)],     # an equal vector silences the others
             2: [("b", 0.5), ("a", 0.5 * (1 + 1e-8))],      # as good as tied
             3: [("b", 0.0), ("a", 0.0), ("a", 0.0)]}
    nb = spark.createDataFrame([(q, i, lab, d, i + 1) for q, v in votes.items() for i, (lab, d) in enumerate(v)], shape)
    assert {r.qid: r.weighted_prediction for r in knn_mod.weighted_vote(nb, "qid").collect()} == {0: "a", 1: "b", 2: "a", 3: "a"}


def test_wide_vectors_are_compared_in_blocks(spark, monkeypatch):
    # blocks of a few rows; cells would be copied to every query here
    monkeypatch.setattr(knn_mod, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(knn_mod, "BLOCK_NUMBERS", 64 * 70)
    monkeypatch.setattr(knn_mod, "_voronoi_join", None)
    rng = np.random.default_rng(3)
    t = [(i, str(i % 10), rng.normal(0, 1, 64).round(3).tolist()) for i in range(300)]
    q = [(i, rng.normal(0, 1, 64).round(3).tolist()) for i in range(40)]
    qdf, tdf = frames(spark, q, t)
    assert run(qdf, tdf, 10, "auto") == brute(q, t, 10)


@pytest.mark.parametrize("dimensions", [4, 64])
def test_close_and_distant_vectors_rank_by_their_exact_distance(dimensions):
    rng = np.random.default_rng(11)
    # far from the origin, in tight groups, with more ties by rounding than neighbours asked for
    t = 1000 + rng.integers(0, 3, (700, dimensions)) * 1e-4 + rng.integers(0, 2, (700, 1)) * 50
    t[:60] = t[0] + rng.normal(0, 1e-7, (60, dimensions))
    q = np.concatenate([t[:20], t[300:320] + 1e-5])
    rows, cols, d2 = knn_mod._local_topk(q, t, 10)
    exact = knn_mod._sq_dist(q, t)
    want = np.argsort(np.rint(exact * 1e9), axis=1, kind="stable")[:, :10]
    assert (cols.reshape(-1, 10) == want).all() and (rows == np.repeat(np.arange(len(q)), 10)).all()
    assert (d2.reshape(-1, 10) == np.take_along_axis(exact, want, 1)).all()
