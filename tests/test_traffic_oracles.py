"""Traffic, ingest and detection jobs against their reference SQL."""

import pytest

from flowlens.plans import detection, traffic
from tests.oracle import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_fanout_and_gaps_on_hand_made_flows(spark, scratch_dir):
    import datetime as dt
    import os

    from flowlens.schema import FLOW_COLUMNS, FLOW_SCHEMA

    def flow(src, dst, port, t, label):
        values = dict.fromkeys(FLOW_COLUMNS)
        values.update(src_ip=src, dst_ip=dst, dst_port=port, timestamp=f"13/01/2024 {t}", label=label,
                      tot_fwd_pkts=1, tot_bwd_pkts=1)
        return tuple(values[c] for c in FLOW_COLUMNS)

    rows = ([flow("S", f"D{i % 3}", 80 + i % 2, "01:00:10 AM", "ddos") for i in range(30)]
            + [flow("S", None, None, "01:00:20 AM", "Benign"), flow("S", "D0", 80, "01:01:00 AM", None),
               flow("S", "D0", 80, "01:05:59 AM", "ddos"), flow("S", "D0", 80, "bad time", "ddos"),
               flow(None, "D0", 80, "01:00:00 AM", "ddos")])
    spark.createDataFrame(rows, FLOW_SCHEMA).write.parquet(os.path.join(scratch_dir, "flow_records.parquet"))
    m = lambda minute: dt.datetime(2024, 1, 13, 1, minute)
    fanout = {tuple(r) for r in traffic.source_fanout_minutes(spark, scratch_dir).collect()}
    assert fanout == {("S", m(0), 31, 3, 2, 30), ("S", m(1), 1, 1, 1, 0), ("S", m(5), 1, 1, 1, 1)}
    gaps = {tuple(r) for r in traffic.pair_minute_gaps(spark, scratch_dir).collect()}
    assert gaps == {("S", "D0", m(0), None, None, 10), ("S", "D0", m(1), m(0), 1, 1),
                    ("S", "D0", m(5), m(1), 4, 1), ("S", "D1", m(0), None, None, 10),
                    ("S", "D2", m(0), None, None, 10)}


def test_attack_share_by_hour_on_hand_made_flows(spark, scratch_dir):
    import os

    from flowlens.schema import FLOW_COLUMNS, FLOW_SCHEMA

    def flow(dst, t, label, fwd):
        values = dict.fromkeys(FLOW_COLUMNS)
        values.update(src_ip="S", dst_ip=dst, timestamp=f"13/01/2024 {t}", label=label, tot_fwd_pkts=fwd)
        return tuple(values[c] for c in FLOW_COLUMNS)

    rows = [flow("D", "01:15:00 PM", "ddos", 6), flow("D", "01:59:59 PM", "Benign", 2),
            flow("D", "01:30:00 PM", None, 100), flow("D", "12:10:00 AM", "ddos", 0),
            flow("E", "01:00:00 AM", "Benign", 0), flow(None, "01:00:00 PM", "ddos", 1)]
    spark.createDataFrame(rows, FLOW_SCHEMA).write.parquet(os.path.join(scratch_dir, "flow_records.parquet"))
    got = {tuple(r) for r in traffic.attack_share_by_hour(spark, scratch_dir).collect()}
    assert got == {("D", 13, 2, 1, 0.5, 0.75), ("D", 0, 1, 1, 1.0, None), ("E", 1, 1, 0, 0.0, None)}
