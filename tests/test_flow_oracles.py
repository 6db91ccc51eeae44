"""Flow jobs against their reference SQL at the 0.01 scale."""

import pytest

from flowlens.plans import flows, flows_sql
from tests.oracle import assert_same, duck

CASES = [
    ("project_flows", flows.project_flows, flows_sql.PROJECT_FLOWS_SQL),
    ("parse_flow_times", flows.parse_flow_times, flows_sql.PARSE_FLOW_TIMES_SQL),
    ("rollup_flows", flows.rollup_flows, flows_sql.ROLLUP_FLOWS_SQL),
    ("rollup_flows_fold12", flows.rollup_flows_fold12, flows_sql.ROLLUP_FLOWS_FOLD12_SQL),
    ("rollup_by_destination", flows.rollup_by_destination, flows_sql.ROLLUP_BY_DESTINATION_SQL),
    ("rollup_unlabelled", flows.rollup_unlabelled, flows_sql.ROLLUP_UNLABELLED_SQL),
    ("rollup_flows_deduped", flows.rollup_flows_deduped, flows_sql.ROLLUP_FLOWS_DEDUPED_SQL),
    ("flow_label_sides", flows.flow_label_sides, flows_sql.FLOW_LABEL_SIDES_SQL),
    ("mixed_label_pairs", flows.mixed_label_pairs, flows_sql.MIXED_LABEL_PAIRS_SQL),
    ("flow_duplicates_report", flows.flow_duplicates_report, flows_sql.FLOW_DUPLICATES_REPORT_SQL),
    ("flow_field_quality", flows.flow_field_quality, flows_sql.FLOW_FIELD_QUALITY_SQL),
    ("flow_class_counts", flows.flow_class_counts, flows_sql.FLOW_CLASS_COUNTS_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, con, name, job, sql):
    assert_same(job(spark, sf001), con, sql)


