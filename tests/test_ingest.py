"""Loading arriving flow files once each, and the command-line job."""

import os

import pytest
from pyspark.sql import functions as F
from flowlens.operators.deliveries import current_summaries
from flowlens.sources.tables import read_table
from flowlens.streaming.incremental import upsert_summaries
from tests.oracle import normalise

HEADER = ",Flow ID,Src IP," + ",".join(["x"] * 81) + ",Label"


def line_rows(spark):
    good = "0,f,10.0.0.1,1,10.0.0.2,80,6,13/01/2024 01:05:09 PM,100,2,1," + ",".join(["1"] * 73) + ",ddos"
    odd = "1,f,10.0.0.1,1,10.0.0.2,1.0,6,13/01/2024 01:05:09 PM,3000000000,Inf,x," + ",".join(["nan"] * 73) + ",ddos"
    assert good.count(",") == 84 and odd.count(",") == 84
    # made up for the test: a header, a blank line, a short line, a junk line
    rows = [(1, "a.csv", "2024-03-04 00:00:00", 1, HEADER), (2, "a.csv", "2024-03-04 00:00:00", 2, good),
            (3, "a.csv", "2024-03-04 00:00:00", 3, "   "), (4, "a.csv", "2024-03-04 00:00:00", 4, "1,2,3"),
            (5, "a.csv", "2024-03-04 00:00:00", 5, odd), (6, "a.csv", "2024-03-05 00:00:00", 1, good),
            (7, "b.csv", "2024-03-04 01:00:00", 1, "#### collector restarted ####"),
            (8, "b.csv", "2024-03-04 01:00:00", 2, good)]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, arrived_at string, line_no bigint, line string")
    return df.withColumn("arrived_at", F.to_timestamp("arrived_at"))


def test_upserts_in_several_runs_equal_one_merge(spark, sf001, scratch_dir):
    rows = read_table(spark, sf001, "pair_minutes")
    seconds = F.unix_seconds("delivered_at")
    middle = rows.agg(F.percentile_approx(seconds, 0.5)).first()[0]
    table, want = os.path.join(scratch_dir, "current"), normalise([tuple(r) for r in current_summaries(rows).collect()])
    upsert_summaries(rows.where(seconds <= middle), table)
    for _ in range(2):  # the second run changes nothing
        current = upsert_summaries(rows.where(seconds > middle), table)
        assert current.columns == rows.columns and normalise([tuple(r) for r in current.collect()]) == want
