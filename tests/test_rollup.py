"""The minute rollup on hand-made flows covering both clocks and cleaning."""

import datetime as dt

import pytest

from flowlens.operators.cleaning import clean_features
from flowlens.operators.projection import labelled, project_flows
from flowlens.operators.rollup import rollup_flows
from flowlens.operators.sampling import clean_rollup_rows
from flowlens.schema import FLOW_COLUMNS, FLOW_SCHEMA

INF = float("inf")

# src, time, label, duration, fwd, bwd, idle, byte rate, fwd mean, bwd mean
FLOWS = [
    ("A", "01:05:09 AM", "ddos", 100, 2, 1, 1.0, 10.0, "8", "4"),
    ("A", "01:05:50 AM", "ddos", None, 4, 0, 3.0, None, "8", "0"),
    ("A", "01:05:20 PM", "ddos", 200, 6, 2, 5.0, 20.0, "8", "2"),
    ("B", "02:00:00 AM", "Benign", 10, 1, 1, 0.0, INF, "4", "4"),
    ("B", "02:00:30 AM", "Benign", 30, 1, 1, 0.0, 5.0, "4", "4"),
    ("C", "02:00:00 AM", "ddos", 10, 9, 0, 0.0, 5.0, "4", "0"),
    ("D", "02:00:00 AM", None, 10, 1, 1, 0.0, 5.0, "4", "4"),
    ("E", "12:30:00 PM", "scan", 10, 1, 1, 0.0, 5.0, "4", "4"),
]


def flow_rows(spark):
    rows = []
    for src, t, label, dur, fwd, bwd, idle, rate, fm, bm in FLOWS:
        values = dict.fromkeys(FLOW_COLUMNS)
        values.update(src_ip=src, dst_ip="X", timestamp=f"13/01/2024 {t}", label=label, flow_duration=dur,
                      tot_fwd_pkts=fwd, tot_bwd_pkts=bwd, idle_mean=idle, flow_byts_s=rate,
                      fwd_pkt_len_mean=fm, bwd_pkt_len_mean=bm)
        rows.append(tuple(values[c] for c in FLOW_COLUMNS))
    return spark.createDataFrame(rows, FLOW_SCHEMA)


def M(h, m):
    return dt.datetime(2024, 1, 13, h, m)


# clock, src, minute, duration sum/avg, fwd, bwd, idle, rate sum/avg, ratio avg, count, survives cleaning
EXPECTED = {
    "auto": {("A", M(1, 5)): (100, 50.0, 6, 1, 4.0, 10.0, 5.0, 2.0, 2, True),
             ("A", M(13, 5)): (200, 200.0, 6, 2, 5.0, 20.0, 20.0, 4.0, 1, True),
             ("B", M(2, 0)): (40, 20.0, 2, 2, 0.0, INF, INF, 1.0, 2, False),
             ("C", M(2, 0)): (10, 10.0, 9, 0, 0.0, 5.0, 5.0, None, 1, False),
             ("E", M(12, 30)): (10, 10.0, 1, 1, 0.0, 5.0, 5.0, 1.0, 1, True)},
    "fold12": {("A", M(1, 5)): (300, 100.0, 12, 3, 9.0, 30.0, 10.0, 3.0, 3, True),
               ("B", M(2, 0)): (40, 20.0, 2, 2, 0.0, INF, INF, 1.0, 2, False),
               ("C", M(2, 0)): (10, 10.0, 9, 0, 0.0, 5.0, 5.0, None, 1, False),
               ("E", M(0, 30)): (10, 10.0, 1, 1, 0.0, 5.0, 5.0, 1.0, 1, True)},
}


@pytest.mark.parametrize("clock", ["auto", "fold12"])
def test_rollup_by_clock(spark, clock):
    r = rollup_flows(labelled(project_flows(flow_rows(spark), clock)))
    clean = {(x.src_ip, x.minute) for x in clean_rollup_rows(r).collect()}
    got = {}
    for x in r.collect():
        got[(x.src_ip, x.minute)] = (x.duration_sum, x.duration_avg, x.fwd_pkts_sum, x.bwd_pkts_sum, x.idle_sum,
                                     x.byte_rate_sum, x.byte_rate_avg, x.size_ratio_avg, x.flow_count,
                                     (x.src_ip, x.minute) in clean)
    assert got == EXPECTED[clock]


def test_clean_features_keep_infinite(spark):
    r = rollup_flows(labelled(project_flows(flow_rows(spark))))
    strict = {x.flow_count for x in clean_features(r).collect()}
    assert clean_features(r).count() == 3 and strict == {1, 2}
    loose = clean_features(r, keep_infinite=True)
    assert loose.count() == 4
    assert loose.where("byte_rate_sum = double('inf')").count() == 1


def test_rollup_plan_is_one_shuffle_without_python(spark):
    r = rollup_flows(labelled(project_flows(flow_rows(spark))))
    plan = r._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") <= 1


def test_saved_rollup_round_trips_and_reruns_overwrite(spark, scratch_dir):
    import os

    from flowlens.plans.flows import save_minute_rollup
    r = rollup_flows(labelled(project_flows(flow_rows(spark))))
    want = sorted(tuple(x) for x in r.collect())
    path = os.path.join(scratch_dir, "minute_rollup")
    assert sorted(tuple(x) for x in save_minute_rollup(r, path).collect()) == want
    assert sorted(tuple(x) for x in save_minute_rollup(r, path).collect()) == want
    assert sorted(f for f in os.listdir(path) if not f.startswith(".")) == ["_SUCCESS", "day=2024-01-13"]


def test_written_rollup_is_replaced_in_dynamic_mode(spark, sf0001, sf001):
    from flowlens.plans.flows import rollup_flows, write_minute_rollup
    write_minute_rollup(spark, sf001)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        written = write_minute_rollup(spark, sf0001).count()
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert written == rollup_flows(spark, sf0001).count()
    folder = spark.conf.get("spark.sql.warehouse.dir")
    assert spark.newSession().read.parquet(f"{folder}/minute_rollup").count() == written
