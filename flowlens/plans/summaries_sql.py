"""Reference SQL (DuckDB dialect) for the stored-summary jobs in ``summaries``."""

from __future__ import annotations

FLOATS = ["duration_avg", "idle_sum", "byte_rate_sum", "byte_rate_avg", "size_ratio_avg"]
MEASURES = ["duration_sum", "duration_avg", "fwd_pkts_sum", "bwd_pkts_sum", "idle_sum", "byte_rate_sum",
            "byte_rate_avg", "size_ratio_avg", "flow_count"]
COLUMNS = ["rollup_id", "src_ip", "dst_ip", "minute", "label"] + MEASURES + ["delivered_at"]
MODEL_FEATURES = ["fwd_pkts_sum", "bwd_pkts_sum", "duration_sum", "flow_count"]


def finite(c: str) -> str:
    return f"coalesce(isfinite({c}), false)" if c in FLOATS else f"{c} IS NOT NULL"


CURRENT = ("SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY src_ip, dst_ip, minute, label "
           "ORDER BY delivered_at DESC, rollup_id DESC) AS _rn FROM pair_minutes) WHERE _rn = 1")

ROW_ID = ("concat_ws('|', coalesce(src_ip, '\\N'), coalesce(dst_ip, '\\N'), "
          "coalesce(strftime(make_timestamp(epoch_us(minute)), '%Y-%m-%d %H:%M:%S'), '\\N'), coalesce(label, '\\N'))")

CLEAN = " AND ".join(["src_ip IS NOT NULL", "dst_ip IS NOT NULL", "minute IS NOT NULL", "label IS NOT NULL"]
                     + [finite(c) for c in MEASURES])


def balanced(source: str, cap: str = "") -> str:
    """Body of a CTE of balanced rows (row_id, label, measures) from rollup rows."""
    limit = f", {cap}" if cap else ""
    return (f"WITH c AS (SELECT {ROW_ID} AS row_id, * FROM ({source}) WHERE {CLEAN}), "
            f"s AS (SELECT *, CASE WHEN label = 'ddos' THEN 'attack' ELSE 'other' END AS side, "
            f"md5('balance|42|' || row_id) AS h FROM c), "
            f"n AS (SELECT least(count_if(side = 'attack'), count_if(side = 'other'){limit}) AS n FROM s), "
            f"r AS (SELECT *, row_number() OVER (PARTITION BY side ORDER BY h, row_id) AS rn FROM s) "
            f"SELECT row_id, label, {', '.join(MEASURES)} FROM r, n WHERE rn <= n.n")


BALANCED = balanced(f"SELECT * FROM ({CURRENT}) WHERE label IS NOT NULL")

REPLACE_INFINITE_SQL = "SELECT " + ", ".join(
    f"CASE WHEN isinf({c}) THEN 'nan'::DOUBLE ELSE {c} END AS {c}" if c in FLOATS else c for c in COLUMNS
) + " FROM pair_minutes"

DROP_INCOMPLETE_SQL = "SELECT * FROM pair_minutes WHERE " + " AND ".join(
    (f"{c} IS NOT NULL AND NOT isnan({c})" if c in FLOATS else f"{c} IS NOT NULL") for c in COLUMNS)

CLEAN_ROLLUP_SQL = ("SELECT rollup_id, label, " + ", ".join(MEASURES) + " FROM pair_minutes WHERE label IS NOT NULL AND "
                    + " AND ".join(finite(c) for c in MEASURES))

CLEAN_ROLLUP_KEEP_INFINITE_SQL = (
    "SELECT rollup_id, label, " + ", ".join(MEASURES) + " FROM pair_minutes WHERE label IS NOT NULL AND "
    + " AND ".join((f"{c} IS NOT NULL AND NOT isnan({c})" if c in FLOATS else f"{c} IS NOT NULL") for c in MEASURES))

MERGE_PAIR_MINUTES_SQL = CURRENT

PAIR_MINUTE_DELIVERIES_SQL = """
SELECT src_ip, dst_ip, minute, label, count(*) AS n_deliveries, min(delivered_at) AS first_delivered_at,
       max(delivered_at) AS last_delivered_at,
       arg_min(flow_count, (delivered_at, rollup_id)) AS flow_count_first,
       arg_max(flow_count, (delivered_at, rollup_id)) AS flow_count_last
FROM pair_minutes GROUP BY src_ip, dst_ip, minute, label HAVING count(*) >= 2
"""

CLASS_COUNTS_SQL = (f"SELECT CAST(count_if(label = 'ddos') AS BIGINT) AS n_attack, "
                    f"CAST(count_if(label <> 'ddos') AS BIGINT) AS n_other FROM ({CURRENT}) "
                    f"WHERE {CLEAN}")

CAP_ROWS_SQL = ("SELECT * FROM pair_minutes ORDER BY md5('balance|42|' || CAST(rollup_id AS VARCHAR)), rollup_id "
                "LIMIT 1000")

BALANCE_CLASSES_SQL = BALANCED

_null_key = "(src_ip IS NULL OR dst_ip IS NULL OR minute IS NULL)"
_null_measure = "(" + " OR ".join(f"{c} IS NULL" for c in MEASURES) + ")"
_nan = "(" + " OR ".join(f"coalesce(isnan({c}), false)" for c in FLOATS) + ")"
_inf = "(" + " OR ".join(f"coalesce(isinf({c}), false)" for c in FLOATS) + ")"

CLEANING_LOSS_REPORT_SQL = (
    f"SELECT label, count(*) AS n_rows, CAST(count_if({_null_key}) AS BIGINT) AS n_null_key, "
    f"CAST(count_if({_null_measure}) AS BIGINT) AS n_null_measure, CAST(count_if({_nan}) AS BIGINT) AS n_nan, "
    f"CAST(count_if({_inf}) AS BIGINT) AS n_infinite, CAST(count_if({CLEAN}) AS BIGINT) AS n_clean "
    f"FROM ({CURRENT}) WHERE label IS NOT NULL GROUP BY label")

VALIDATE_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST(count_if({c} IS NULL) AS BIGINT) AS n_null, "
    + (f"CAST(count_if(isnan({c})) AS BIGINT) AS n_nan, CAST(count_if(isinf({c})) AS BIGINT) AS n_infinite "
       if c in FLOATS else "CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_infinite ")
    + f"FROM ({CURRENT}) WHERE label IS NOT NULL" for c in MEASURES)

CLASS_SCATTER_BINNED_SQL = (
    f"WITH b AS ({BALANCED}) SELECT CASE WHEN label = 'ddos' THEN 'ddos' ELSE 'other' END AS class, "
    f"CAST(floor(fwd_pkts_sum / 10) AS BIGINT) AS x_bin, CAST(floor(bwd_pkts_sum / 10) AS BIGINT) AS y_bin, "
    f"count(*) AS n FROM b GROUP BY ALL")

CLASS_FEATURE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT CASE WHEN label = 'ddos' THEN 'ddos' ELSE 'other' END AS class, '{c}' AS feature, count(*) AS n, "
    f"avg({c}::DOUBLE) AS mean, stddev_pop({c}::DOUBLE) AS stddev, min({c}::DOUBLE) AS min, "
    f"max({c}::DOUBLE) AS max FROM ({BALANCED}) GROUP BY 1" for c in MODEL_FEATURES)

SPLIT_TRAIN_TEST_SQL = (f"SELECT row_id, label, md5('split|42|' || row_id) < 'c' AS is_train FROM ({BALANCED})")

SPLIT_TRAIN_TEST_EXACT_SQL = (
    f"WITH b AS ({BALANCED}), r AS (SELECT row_id, label, row_number() OVER "
    f"(ORDER BY md5('split|42|' || row_id) DESC, row_id DESC) AS rn, count(*) OVER () AS n FROM b) "
    f"SELECT row_id, label, rn > ceil(n * 0.25) AS is_train FROM r")


def scaled(kind: str, cols: list[str]) -> str:
    """Rows of the balanced table with is_train and the scaled feature list."""
    if kind == "standard":
        stats = ", ".join(f"avg({c}) AS c{i}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s{i}"
                          for i, c in enumerate(cols))
    else:
        stats = ", ".join(f"min({c}) AS c{i}, coalesce(nullif(max({c}) - min({c}), 0), 1) AS s{i}"
                          for i, c in enumerate(cols))
    vec = ", ".join(f"({c} - st.c{i}) / st.s{i}" for i, c in enumerate(cols))
    return (f"WITH b AS (SELECT *, md5('split|42|' || row_id) < 'c' AS is_train FROM ({BALANCED})), "
            f"st AS (SELECT {stats} FROM b WHERE is_train) "
            f"SELECT row_id, is_train, [{vec}] AS features FROM b, st")


STANDARD_SCALE_SQL = scaled("standard", MODEL_FEATURES)
MINMAX_SCALE_SQL = scaled("minmax", MEASURES)


def knn(k: int = 10, source: str = BALANCED) -> str:
    """Ranked neighbours ``nb(row_id, neighbor_id, neighbor_label, distance, rank)``
    of test rows among training rows, standardised model features."""
    cols = MODEL_FEATURES
    stats = ", ".join(f"avg({c}) AS c{i}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s{i}" for i, c in enumerate(cols))
    z = ", ".join(f"({c} - st.c{i}) / st.s{i} AS z{i}" for i, c in enumerate(cols))
    d2 = " + ".join(f"(q.z{i} - t.z{i}) * (q.z{i} - t.z{i})" for i in range(len(cols)))
    return (f"WITH b AS (SELECT *, md5('split|42|' || row_id) < 'c' AS is_train FROM ({source})), "
            f"st AS (SELECT {stats} FROM b WHERE is_train), "
            f"z AS (SELECT row_id, label, is_train, {z} FROM b, st), "
            f"pairs AS (SELECT q.row_id, t.row_id AS neighbor_id, t.label AS neighbor_label, {d2} AS d2 "
            f"FROM z q JOIN z t ON NOT q.is_train AND t.is_train), "
            f"nb AS (SELECT row_id, neighbor_id, neighbor_label, sqrt(d2) AS distance, CAST(row_number() OVER "
            f"(PARTITION BY row_id ORDER BY round(d2 * 1e9), neighbor_id) AS INT) AS rank FROM pairs "
            f"QUALIFY rank <= {k}), "
            f"votes AS (SELECT row_id, neighbor_label, count(*) AS v FROM nb GROUP BY ALL), "
            f"pred AS (SELECT row_id, neighbor_label AS prediction FROM votes "
            f"QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY v DESC, neighbor_label) = 1) ")


KNN_NEIGHBORS_SQL = knn() + "SELECT row_id, neighbor_id, neighbor_label, distance, rank FROM nb"
KNN_CLASSIFY_SQL = knn() + "SELECT z.row_id, z.label, pred.prediction FROM pred JOIN z USING (row_id)"
KNN_CONFUSION_MATRIX_SQL = (knn() + "SELECT z.label, pred.prediction, count(*) AS n FROM pred JOIN z USING (row_id) "
                            "GROUP BY ALL")


def flow_balanced(clock: str = "auto", cap: int = 3496) -> str:
    """Balanced rows built from the labelled flow rollup, capped per class."""
    from flowlens.plans.flows_sql import rollup
    return balanced(rollup("src_ip, dst_ip, minute, label", clock=clock), str(cap))


def detect(clock: str = "auto") -> str:
    """One row (n, n_correct, accuracy) of the detector on held-out rows."""
    return (knn(10, flow_balanced(clock)) + "SELECT count(*) AS n, CAST(count_if(z.label = pred.prediction) AS BIGINT) "
            "AS n_correct, count_if(z.label = pred.prediction) / count(*) AS accuracy FROM pred JOIN z USING (row_id)")


DETECT_DDOS_SQL = detect("auto")
DETECT_DDOS_FOLD12_SQL = detect("fold12")
BALANCED_LABELS_SQL = f"SELECT DISTINCT label FROM ({flow_balanced()})"
BALANCED_SCATTER_SQL = (f"SELECT CASE WHEN label = 'ddos' THEN 'ddos' ELSE 'other' END AS class, fwd_pkts_sum AS x, "
                        f"bwd_pkts_sum AS y, count(*) AS n FROM ({flow_balanced()}) GROUP BY ALL")
