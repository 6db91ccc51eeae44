"""Reference SQL (DuckDB dialect) for the flow jobs, over views named as the
tables.  Each constant states what the matching job in ``flows`` returns; the
tests run both and compare.  Fragments are shared so every statement reads
times and numbers the same way the library does."""

from __future__ import annotations

from pyspark.sql.types import StringType

from flowlens.schema import FLOW_SCHEMA, NOT_NUMERIC

# Day-first flow time text: with an AM/PM marker (12-hour clock) or without
# (24-hour clock).
RE_MARKER = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2}) ([AaPp][Mm])\z"
RE_PLAIN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"


def _stamp(src: str, hour: str) -> str:
    return (f"try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', TRY_CAST({src}.y AS INT), TRY_CAST({src}.mo AS INT), TRY_CAST({src}.d AS INT), "
            f"{hour}, TRY_CAST({src}.mi AS INT), TRY_CAST({src}.s AS INT)), '%Y-%m-%d %H:%M:%S')")


def time_expr(col: str, clock: str) -> str:
    """DuckDB expression reading flow time text ``col`` on ``clock``."""
    parts12 = f"regexp_extract({col}, '{RE_MARKER}', ['d','mo','y','h','mi','s','ap'])"
    if clock == "auto":
        parts24 = f"regexp_extract({col}, '{RE_PLAIN}', ['d','mo','y','h','mi','s'])"
        ok12 = "(TRY_CAST(m12.h AS INT) BETWEEN 1 AND 12 AND TRY_CAST(m12.mi AS INT) <= 59 AND TRY_CAST(m12.s AS INT) <= 59)"
        ok24 = "(TRY_CAST(m24.h AS INT) <= 23 AND TRY_CAST(m24.mi AS INT) <= 59 AND TRY_CAST(m24.s AS INT) <= 59)"
        h12 = "(TRY_CAST(m12.h AS INT) % 12 + CASE WHEN upper(m12.ap) = 'PM' THEN 12 ELSE 0 END)"
        return (f"(SELECT CASE WHEN m12.d <> '' THEN CASE WHEN {ok12} THEN {_stamp('m12', h12)} END "
                f"WHEN m24.d <> '' THEN CASE WHEN {ok24} THEN {_stamp('m24', 'TRY_CAST(m24.h AS INT)')} END END "
                f"FROM (SELECT {parts12} AS m12, {parts24} AS m24))")
    folded = f"regexp_replace({col}, ' (AM|PM)', '', 'g')"
    parts = f"regexp_extract({folded}, '{RE_PLAIN}', ['d','mo','y','h','mi','s'])"
    ok = "(TRY_CAST(m.h AS INT) BETWEEN 1 AND 12 AND TRY_CAST(m.mi AS INT) <= 59 AND TRY_CAST(m.s AS INT) <= 59)"
    return (f"(SELECT CASE WHEN m.d <> '' AND {ok} THEN {_stamp('m', 'TRY_CAST(m.h AS INT) % 12')} END "
            f"FROM (SELECT {parts} AS m))")


def number_expr(col: str) -> str:
    """DuckDB expression reading number text as the library's read_number does."""
    t = f"trim({col})"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) "
            f"WHEN regexp_full_match({t}, '(?i)[+-]?(inf|infinity)') THEN "
            f"CASE WHEN starts_with({t}, '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END "
            f"WHEN regexp_full_match({t}, '(?i)[+-]?nan') THEN 'nan'::DOUBLE END)")


def projected(clock: str = "auto", source: str = "flow_records") -> str:
    """A CTE body: the 15 projected columns of every flow row."""
    ratio = (f"CASE WHEN {number_expr('bwd_pkt_len_mean')} <> 0 "
             f"THEN {number_expr('fwd_pkt_len_mean')} / {number_expr('bwd_pkt_len_mean')} END")
    return (f"SELECT flow_id, src_ip, dst_ip, dst_port, date_trunc('minute', {time_expr('timestamp', clock)}) AS minute, "
            f"flow_duration, pkt_size_avg, label, tot_fwd_pkts, tot_bwd_pkts, idle_mean, flow_byts_s, "
            f"{ratio} AS size_ratio, fwd_header_len, bwd_header_len FROM {source}")


def measures() -> str:
    return ("CAST(sum(flow_duration) AS BIGINT) AS duration_sum, "
            "sum(flow_duration) / count(*) AS duration_avg, "
            "CAST(sum(tot_fwd_pkts) AS BIGINT) AS fwd_pkts_sum, CAST(sum(tot_bwd_pkts) AS BIGINT) AS bwd_pkts_sum, "
            "sum(idle_mean) AS idle_sum, sum(flow_byts_s) AS byte_rate_sum, "
            "sum(flow_byts_s) / count(*) AS byte_rate_avg, avg(size_ratio) AS size_ratio_avg, "
            "count(*) AS flow_count")


def rollup(keys: str, clock: str = "auto", where: str = "label IS NOT NULL", source: str = "flow_records") -> str:
    return (f"WITH p AS ({projected(clock, source)}) SELECT {keys}, {measures()} FROM p "
            f"WHERE {where} GROUP BY ALL")


PROJECT_FLOWS_SQL = projected("auto")

PARSE_FLOW_TIMES_SQL = (
    f"SELECT timestamp, {time_expr('timestamp', 'auto')} AS auto, {time_expr('timestamp', 'fold12')} AS fold12, "
    f"date_trunc('minute', {time_expr('timestamp', 'auto')}) AS auto_minute, count(*) AS n_rows "
    f"FROM flow_records GROUP BY timestamp")

ROLLUP_FLOWS_SQL = rollup("src_ip, dst_ip, minute, label")
ROLLUP_FLOWS_FOLD12_SQL = rollup("src_ip, dst_ip, minute, label", clock="fold12")
ROLLUP_BY_DESTINATION_SQL = rollup("dst_ip, minute, label")
ROLLUP_UNLABELLED_SQL = rollup("src_ip, dst_ip, minute", where="TRUE")
ROLLUP_FLOWS_DEDUPED_SQL = rollup("src_ip, dst_ip, minute, label",
                                  source="(SELECT DISTINCT * FROM flow_records)")

FLOW_LABEL_SIDES_SQL = """
WITH s AS (
  SELECT CASE WHEN label IS NULL THEN 'none' WHEN label = 'ddos' THEN 'attack' ELSE 'other' END AS side, label
  FROM flow_records)
SELECT sides.side, CAST(count(s.side) AS BIGINT) AS n_flows, CAST(count(DISTINCT s.label) AS BIGINT) AS n_labels
FROM (VALUES ('attack'), ('other'), ('none')) sides(side) LEFT JOIN s ON s.side = sides.side
GROUP BY sides.side
"""

MIXED_LABEL_PAIRS_SQL = (
    f"WITH p AS ({projected('auto')}) "
    "SELECT src_ip, dst_ip, minute, count(DISTINCT label) AS n_labels, count(*) AS n_flows, "
    "list_sort(list_distinct(list(label))) AS labels FROM p WHERE label IS NOT NULL "
    "GROUP BY src_ip, dst_ip, minute HAVING count(DISTINCT label) >= 2")

FLOW_DUPLICATES_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM flow_records GROUP BY ALL),
ids AS (SELECT flow_id, count(*) AS rows FROM d WHERE flow_id IS NOT NULL GROUP BY flow_id)
SELECT CAST((SELECT count(*) FROM flow_records) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM d) AS BIGINT) AS n_distinct_rows,
       CAST((SELECT count(*) FROM flow_records) - (SELECT count(*) FROM d) AS BIGINT) AS n_repeated,
       CAST((SELECT count(*) FROM ids) AS BIGINT) AS n_flow_ids,
       CAST((SELECT count(*) FROM ids WHERE rows >= 2) AS BIGINT) AS n_reused_flow_ids
"""


def _quality_row(field: str, null: str, unreadable: str, nan: str, inf: str, neg: str) -> str:
    return (f"SELECT '{field}' AS field, CAST(count(*) AS BIGINT) AS n_rows, CAST({null} AS BIGINT) AS n_null, "
            f"CAST({unreadable} AS BIGINT) AS n_unreadable, CAST({nan} AS BIGINT) AS n_nan, "
            f"CAST({inf} AS BIGINT) AS n_infinite, CAST({neg} AS BIGINT) AS n_negative FROM flow_records")


def _quality() -> str:
    rows = []
    for c in ("src_ip", "dst_ip", "label"):
        rows.append(_quality_row(c, f"count_if({c} IS NULL)", "0", "0", "0", "0"))
    rows.append(_quality_row("timestamp", "count_if(timestamp IS NULL)",
                             f"count_if(timestamp IS NOT NULL AND {time_expr('timestamp', 'auto')} IS NULL)",
                             "0", "0", "0"))
    for c in ("flow_duration", "tot_fwd_pkts", "tot_bwd_pkts"):
        rows.append(_quality_row(c, f"count_if({c} IS NULL)", "0", "0", "0", f"count_if({c} < 0)"))
    for c in ("idle_mean", "flow_byts_s"):
        rows.append(_quality_row(c, f"count_if({c} IS NULL)", "0", f"count_if(isnan({c}))",
                                 f"count_if(isinf({c}))", f"count_if({c} < 0)"))
    for c in ("fwd_pkt_len_mean", "bwd_pkt_len_mean"):
        x = number_expr(c)
        rows.append(_quality_row(c, f"count_if({c} IS NULL)", f"count_if({c} IS NOT NULL AND {x} IS NULL)",
                                 f"count_if(isnan({x}))", f"count_if(isinf({x}))", f"count_if({x} < 0)"))
    return " UNION ALL ".join(rows)


FLOW_FIELD_QUALITY_SQL = _quality()

FINITE_ROLLUP = ("src_ip IS NOT NULL AND dst_ip IS NOT NULL AND minute IS NOT NULL AND label IS NOT NULL "
                 "AND duration_sum IS NOT NULL AND isfinite(duration_avg) AND fwd_pkts_sum IS NOT NULL "
                 "AND bwd_pkts_sum IS NOT NULL AND isfinite(idle_sum) AND isfinite(byte_rate_sum) "
                 "AND isfinite(byte_rate_avg) AND isfinite(size_ratio_avg) AND flow_count IS NOT NULL")

FLOW_CLASS_COUNTS_SQL = (
    f"WITH r AS ({ROLLUP_FLOWS_SQL}) SELECT CAST(count_if(label = 'ddos') AS BIGINT) AS n_attack, "
    f"CAST(count_if(label <> 'ddos') AS BIGINT) AS n_other FROM r WHERE {FINITE_ROLLUP}")

WRITE_MINUTE_ROLLUP_SQL = ROLLUP_FLOWS_SQL

_NUMERIC = [f for f in FLOW_SCHEMA if f.name not in NOT_NUMERIC]
_VALUES = " UNION ALL ".join(
    f"SELECT '{f.name}' AS feature, label = 'ddos' AS attack, {number_expr(f.name) if f.dataType == StringType() else f'CAST({f.name} AS DOUBLE)'} AS v "
    f"FROM flow_records WHERE label IS NOT NULL" for f in _NUMERIC)
RANK_FLOW_FEATURES_SQL = f"""
WITH v AS (SELECT * FROM ({_VALUES}) WHERE v IS NOT NULL AND NOT isnan(v)),
r AS (SELECT feature, attack, rank() OVER w + (count(*) OVER (PARTITION BY feature, v) - 1) / 2 AS place
      FROM v WINDOW w AS (PARTITION BY feature ORDER BY v)),
s AS (SELECT feature, count(*) FILTER (WHERE attack) AS a, count(*) FILTER (WHERE NOT attack) AS o, sum(place) FILTER (WHERE attack) AS places
      FROM r GROUP BY feature),
u AS (SELECT feature, coalesce(a, 0) AS n_attack, coalesce(o, 0) AS n_other,
             CASE WHEN a > 0 AND o > 0 THEN (places - a * (a + 1) / 2) / (CAST(a AS DOUBLE) * o) END AS auc
      FROM (SELECT unnest({[f.name for f in _NUMERIC]}) AS feature) LEFT JOIN s USING (feature))
SELECT *, abs(2 * auc - 1) AS separation FROM u
"""
