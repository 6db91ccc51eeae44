"""Stored-summary and classifier jobs against their reference SQL."""

import os

import pytest

from flowlens.plans import models, summaries, summaries_sql
from tests.oracle import assert_same, duck

CASES = [
    ("replace_infinite", summaries.replace_infinite, summaries_sql.REPLACE_INFINITE_SQL),
    ("drop_incomplete", summaries.drop_incomplete, summaries_sql.DROP_INCOMPLETE_SQL),
    ("clean_rollup", summaries.clean_rollup, summaries_sql.CLEAN_ROLLUP_SQL),
    ("clean_rollup_keep_infinite", summaries.clean_rollup_keep_infinite,
     summaries_sql.CLEAN_ROLLUP_KEEP_INFINITE_SQL),
    ("merge_pair_minutes", summaries.merge_pair_minutes, summaries_sql.MERGE_PAIR_MINUTES_SQL),
    ("pair_minute_deliveries", summaries.pair_minute_deliveries, summaries_sql.PAIR_MINUTE_DELIVERIES_SQL),
    ("class_counts", summaries.class_counts, summaries_sql.CLASS_COUNTS_SQL),
    ("cap_rows", summaries.cap_rows, summaries_sql.CAP_ROWS_SQL),
    ("balance_classes", summaries.balance_classes, summaries_sql.BALANCE_CLASSES_SQL),
    ("cleaning_loss_report", summaries.cleaning_loss_report, summaries_sql.CLEANING_LOSS_REPORT_SQL),
    ("validate_features", summaries.validate_features, summaries_sql.VALIDATE_FEATURES_SQL),
    ("class_scatter_binned", summaries.class_scatter_binned, summaries_sql.CLASS_SCATTER_BINNED_SQL),
    ("class_feature_summary", summaries.class_feature_summary, summaries_sql.CLASS_FEATURE_SUMMARY_SQL),
    ("split_train_test", summaries.split_train_test, summaries_sql.SPLIT_TRAIN_TEST_SQL),
    ("split_train_test_exact", summaries.split_train_test_exact, summaries_sql.SPLIT_TRAIN_TEST_EXACT_SQL),
    ("standard_scale", summaries.standard_scale, summaries_sql.STANDARD_SCALE_SQL),
    ("minmax_scale", summaries.minmax_scale, summaries_sql.MINMAX_SCALE_SQL),
    ("knn_neighbors", models.knn_neighbors, summaries_sql.KNN_NEIGHBORS_SQL),
    ("knn_classify", models.knn_classify, summaries_sql.KNN_CLASSIFY_SQL),
    ("knn_confusion_matrix", models.knn_confusion_matrix, summaries_sql.KNN_CONFUSION_MATRIX_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, con, name, job, sql):
    assert_same(job(spark, sf001), con, sql)


ODD = ["merge_pair_minutes", "balance_classes", "cleaning_loss_report", "knn_classify"]


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in ODD], ids=ODD)
def test_matches_reference_sql_on_odd_tables(spark, name, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), duck(odd), sql)
