"""Reading flow times and number text."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from flowlens.functions import parse_flow_time, read_number, size_ratio, utc_text
from flowlens.functions.time import minute_bucket

T = dt.datetime

TIME_CASES = [
    ("13/01/2024 01:05:09 PM", T(2024, 1, 13, 13, 5, 9), T(2024, 1, 13, 1, 5, 9)),
    ("13/01/2024 12:05:09 AM", T(2024, 1, 13, 0, 5, 9), T(2024, 1, 13, 0, 5, 9)),
    ("13/01/2024 12:05:09 PM", T(2024, 1, 13, 12, 5, 9), T(2024, 1, 13, 0, 5, 9)),
    ("13/01/2024 12:05:09", T(2024, 1, 13, 12, 5, 9), T(2024, 1, 13, 0, 5, 9)),
    ("13/01/2024 13:05:09", T(2024, 1, 13, 13, 5, 9), None),
    ("13/01/2024 00:05:09", T(2024, 1, 13, 0, 5, 9), None),
    ("3/1/2024 1:5:9", T(2024, 1, 3, 1, 5, 9), T(2024, 1, 3, 1, 5, 9)),
    ("13/01/2024 01:05:09 pm", T(2024, 1, 13, 13, 5, 9), None),
    ("31/02/2024 01:05:09 AM", None, None),
    ("29/02/2024 11:59:59 PM", T(2024, 2, 29, 23, 59, 59), T(2024, 2, 29, 11, 59, 59)),
    ("Timestamp", None, None),
    (" 13/01/2024 01:05:09 PM", None, None),
    ("13/01/2024 01:05:09 PM ", None, None),
    ("13/01/2024 01:60:09 PM", None, None),
    ("13/01/2024 00:05:09 AM", None, None),
    ("2024-01-13 01:05:09", None, None),
    ("", None, None),
    (None, None, None),
]


def test_time_readings(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TIME_CASES], "t string")
    got = df.select("t", parse_flow_time(F.col("t"), "auto").alias("a"),
                    parse_flow_time(F.col("t"), "fold12").alias("f")).collect()
    assert [(r.t, r.a, r.f) for r in got] == TIME_CASES


def test_times_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("13/01/2024 01:05:09 PM",)], "t string")
    expr = F.unix_seconds(parse_flow_time(F.col("t")))
    before = df.select(expr).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = df.select(expr, utc_text(parse_flow_time(F.col("t")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after[0] == 1705151109
    assert after[1] == "2024-01-13 13:05:09"


def test_minute_bucket(spark):
    df = spark.createDataFrame([("13/01/2024 01:05:59 PM",)], "t string")
    assert df.select(minute_bucket(parse_flow_time(F.col("t")))).first()[0] == T(2024, 1, 13, 13, 5)


NUMBERS = [(" 12.5", 12.5), ("7", 7.0), ("-3e2", -300.0), (".5", 0.5), ("Infinity", math.inf),
           ("inf", math.inf), ("-Inf", -math.inf), ("+infinity", math.inf), ("NaN", "nan"), ("nan", "nan"),
           ("", None), ("-", None), ("0.0.1", None), ("1.5d", None), ("0x1p3", None), (None, None)]


def test_read_number(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    got = [r[0] for r in df.select(read_number(F.col("t"))).collect()]
    norm = ["nan" if isinstance(v, float) and math.isnan(v) else v for v in got]
    assert norm == [v for _, v in NUMBERS]


def test_size_ratio(spark):
    rows = [("8", "4", 2.0), ("8", "0", None), ("8", "0.0", None), ("8", "-0", None), ("8", "x", None),
            (None, "4", None), ("Infinity", "4", math.inf), ("8", "NaN", "nan"), ("inf", "inf", "nan")]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "a string, b string")
    got = [r[0] for r in df.select(size_ratio(F.col("a"), F.col("b"))).collect()]
    norm = ["nan" if isinstance(v, float) and math.isnan(v) else v for v in got]
    assert norm == [v for _, _, v in rows]


@pytest.mark.parametrize("clock", ["noon"])
def test_unknown_clock(clock):
    with pytest.raises(ValueError):
        parse_flow_time(F.col("t"), clock)


def _brute_force(text, clock):
    """Python's own calendar, field by field, as the reading is specified."""
    import re
    if text is None:
        return None
    if clock == "fold12":
        text = re.sub(" (AM|PM)", "", text)
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})", text, re.ASCII)
        if not m:
            return None
        d, mo, y, h, mi, s = map(int, m.groups())
        if not 1 <= h <= 12:
            return None
        h %= 12
    else:
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})( [AaPp][Mm])?", text, re.ASCII)
        if not m:
            return None
        d, mo, y, h, mi, s = map(int, m.groups()[:6])
        if m.group(7):
            if not 1 <= h <= 12:
                return None
            h = h % 12 + (12 if m.group(7).strip().upper() == "PM" else 0)
        elif h > 23:
            return None
    if mi > 59 or s > 59:
        return None
    try:
        moment = dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None
    return int((moment - dt.datetime(1970, 1, 1)).total_seconds())


def test_time_readings_match_brute_force(spark):
    texts = []
    for y in ("0000", "0001", "1900", "2000", "2023", "2024", "9999"):
        for mo in ("0", "1", "02", "2", "4", "12", "13"):
            for d in ("0", "1", "28", "29", "30", "31", "32"):
                texts.append(f"{d}/{mo}/{y} 1:02:03")
    for h in ("0", "00", "1", "11", "12", "13", "23", "24", "99"):
        for marker in ("", " AM", " PM", " am", " pM", " XM"):
            for ms in ("00:00", "59:59", "60:00", "00:60", "5:7"):
                texts.append(f"29/02/2024 {h}:{ms}{marker}")
    # made up for the test: texts with stray spaces, wrong separators and markers inside
    texts += ["1/1/2024  1:02:03", "1/1/2024 1:02:03 AM PM", "1/1/2024 1 AM:02:03", "1-1-2024 1:02:03",
              "1/1/24 1:02:03", "111/1/2024 1:02:03", "1/1/2024 1:02:03\n", "1/1/2024 1:02", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", F.unix_seconds(parse_flow_time(F.col("t"), "auto")).alias("a"),
                    F.unix_seconds(parse_flow_time(F.col("t"), "fold12")).alias("f")).collect()
    for r in got:
        assert (r.a, r.f) == (_brute_force(r.t, "auto"), _brute_force(r.t, "fold12")), r.t
