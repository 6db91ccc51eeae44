"""Seeded choice of rows: caps, balancing and splits, under any partitioning."""

import hashlib

import pytest
from pyspark.sql import functions as F

from flowlens.operators.sampling import balance_classes, cap_rows, first_by_hash, split_train_test
from flowlens.plans import detection
from flowlens.schema import MEASURES

SCHEMA = ("src_ip string, dst_ip string, minute timestamp, label string, duration_sum bigint, duration_avg double, "
          "fwd_pkts_sum bigint, bwd_pkts_sum bigint, idle_sum double, byte_rate_sum double, byte_rate_avg double, "
          "size_ratio_avg double, flow_count bigint")


def rollup_rows(spark, n_attack, n_other, extra=()):
    import datetime as dt
    rows = []
    for i in range(n_attack + n_other):
        label = "ddos" if i < n_attack else "Benign"
        rows.append((f"10.0.0.{i}", "10.9.9.9", dt.datetime(2024, 3, 4, 0, i % 60), label,
                     i, float(i), i, i, 0.0, 1.0, 1.0, 1.0, 1))
    rows.extend(extra)
    return spark.createDataFrame(rows, SCHEMA)


def md5(s):
    return hashlib.md5(s.encode()).hexdigest()


def test_cap_binds_and_ignores_partitioning(spark):
    df = rollup_rows(spark, 5, 9)
    a = {r.row_id for r in balance_classes(df, count=3).collect()}
    b = {r.row_id for r in balance_classes(df.repartition(7), count=3).collect()}
    assert a == b and len(a) == 6


def test_small_side_binds(spark):
    b = balance_classes(rollup_rows(spark, 2, 9), count=5)
    assert sorted(r.label for r in b.collect()) == ["Benign", "Benign", "ddos", "ddos"]


def test_balance_drops_unclean_rows_and_picks_lowest_hashes(spark):
    # made up for the test: one row with a NULL key, one with a NaN measure, one infinite
    extra = [(None, "x", None, "ddos", 1, 1.0, 1, 1, 0.0, 1.0, 1.0, 1.0, 1),
             ("n", "x", None, "Benign", 1, float("nan"), 1, 1, 0.0, 1.0, 1.0, 1.0, 1),
             ("i", "x", None, "Benign", 1, 1.0, 1, 1, 0.0, float("inf"), 1.0, 1.0, 1)]
    df = rollup_rows(spark, 4, 6, extra)
    got = balance_classes(df, count=None).collect()
    assert len(got) == 8
    other = sorted((r.row_id for r in df.where("label = 'Benign' and src_ip like '10.%'").select(
        F.concat_ws("|", "src_ip", "dst_ip", F.date_format("minute", "yyyy-MM-dd HH:mm:ss"), "label")
        .alias("row_id")).collect()), key=lambda s: (md5("balance|42|" + s), s))[:4]
    assert {r.row_id for r in got if r.label == "Benign"} == set(other)
    assert list(got[0].asDict()) == ["row_id", "label"] + MEASURES


def test_empty_side_gives_no_rows(spark):
    assert balance_classes(rollup_rows(spark, 0, 5), count=None).count() == 0


def test_negative_count_raises(spark):
    with pytest.raises(ValueError):
        balance_classes(rollup_rows(spark, 2, 2), count=-1)


def test_cap_rows_matches_ordered_limit(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "rollup_id")
    got = {r.rollup_id for r in cap_rows(df.repartition(5), 37, "rollup_id").collect()}
    want = set(sorted(range(500), key=lambda i: (md5(f"balance|42|{i}"), i))[:37])
    assert got == want
    assert cap_rows(df, 900, "rollup_id").count() == 500


def test_first_by_hash_descending(spark):
    df = spark.range(0, 300).select(F.col("id").cast("string").alias("k"), F.md5(F.col("id").cast("string")).alias("h"))
    got = {r.k for r in first_by_hash(df, 11, "h", "k", descending=True).collect()}
    want = set(sorted((str(i) for i in range(300)), key=lambda s: (md5(s), s), reverse=True)[:11])
    assert got == want


def test_split_by_hash_is_row_local(spark):
    df = spark.createDataFrame([(f"r{i}",) for i in range(200)], "row_id string")
    full = {r.row_id: r.is_train for r in split_train_test(df).collect()}
    part = {r.row_id: r.is_train for r in split_train_test(df.where("row_id < 'r5'")).collect()}
    assert all(full[k] == v for k, v in part.items())
    assert all(v == (md5("split|42|" + k) < "c") for k, v in full.items())


def test_exact_split_sizes(spark):
    df = spark.createDataFrame([(f"r{i}",) for i in range(10)], "row_id string")
    got = split_train_test(df.repartition(3), exact=True).collect()
    test_ids = {r.row_id for r in got if not r.is_train}
    assert len(test_ids) == 3
    want = set(sorted((f"r{i}" for i in range(10)), key=lambda s: (md5("split|42|" + s), s), reverse=True)[:3])
    assert test_ids == want


@pytest.mark.parametrize("descending", [False, True])
def test_narrowing_prefixes_gives_the_same_rows(spark, monkeypatch, descending):
    from flowlens.operators import sampling
    # a small slice bound forces the boundary search through several prefix levels
    monkeypatch.setattr(sampling, "SLICE_ROWS", 3)
    monkeypatch.setattr(sampling, "PREFIX_DIGITS", 1)
    df = spark.range(0, 500).select(F.col("id").cast("string").alias("i"),
                                    F.md5(F.col("id").cast("string")).alias("h"))
    want = sorted(((r.h, r.i) for r in df.collect()), reverse=descending)
    for n in (1, 7, 250, 499, 500, 600):
        got = sorted((r.h, r.i) for r in first_by_hash(df.repartition(5), n, "h", "i", descending).collect())
        assert got == sorted(want[:n]), n


def test_scatter_holds_as_many_rows_of_each_class_as_asked(spark, sf0001):
    def rows(count):
        counted = detection.balanced_scatter(spark, sf0001, count).groupBy("class").agg(F.sum("n").alias("n"))
        return {r["class"]: r["n"] for r in counted.collect()}

    assert rows(5) == {"ddos": 5, "other": 5}
    whole = rows(None)
    assert whole["ddos"] == whole["other"] > 5
