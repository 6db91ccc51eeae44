"""The stored detector, and incidents and delays from its predictions."""

from datetime import datetime, timedelta

import pytest

from flowlens.operators import detector
from flowlens.plans import models
from flowlens.plans.traffic import attack_episodes
from flowlens.plans.flows import rollup_unlabelled
from tests.test_evaluations import searches

ROWS = "row_id string, label string, fwd_pkts_sum bigint, bwd_pkts_sum bigint, duration_sum double, flow_count bigint"


def training(spark, n, broken=None):
    rows = [(f"r{i}", "ddos" if i % 2 else "Benign", 100 * (i % 2) + i, i, float(i), 1) for i in range(n)]
    return spark.createDataFrame(rows + ([("bad", "ddos", 1, 1, broken, 1)] if broken else []), ROWS)


def test_a_failed_run_keeps_the_stored_detector(spark, scratch_dir):
    assert detector.load(spark, scratch_dir) is None
    detector.save(detector.fit_detector(training(spark, 12)), scratch_dir)
    for bad in (training(spark, 9), training(spark, 20, float("nan")), training(spark, 20, float("inf"))):
        with pytest.raises(ValueError):
            detector.save(detector.fit_detector(bad), scratch_dir)
    # rows of a run that stopped before its statistics were written
    training(spark, 3).write.parquet(f"{scratch_dir}/rows/fit=2")
    assert detector.load(spark, scratch_dir).training.count() == 12
    detector.save(detector.fit_detector(training(spark, 30)), scratch_dir)
    stored = detector.load(spark, scratch_dir)
    assert stored.training.count() == 30 and stored.names == ["fwd_pkts_sum", "bwd_pkts_sum", "duration_sum", "flow_count"]


def at(minute):
    return datetime(2024, 3, 4, 12) + timedelta(minutes=minute)


GROUPS = "src_ip string, dst_ip string, minute timestamp, flow_count bigint, n_labelled bigint, prediction string"


@pytest.mark.parametrize("job", [
    models.score_unlabelled_minutes,
])
def test_minutes_are_searched_by_number(spark, sf0001, monkeypatch, job):
    # texts that name a minute's hosts would be most of what is moved
    made = searches(monkeypatch, detector)
    job(spark, sf0001).collect()
    assert made == [("bigint", "string", False)]
