"""Queries over the shared test tables against their plain-SQL statements (DuckDB)."""

from __future__ import annotations

import os

import pytest

import oracle
from fixcast import queries
from fixcast.plans import evaluation_sql, features_sql, profile_sql, warehouse_sql

CHECKED = {
    "project_reports": warehouse_sql.PROJECT_REPORTS_SQL,
    "filter_finished": warehouse_sql.FILTER_FINISHED_SQL,
    "filter_duplicates": warehouse_sql.FILTER_DUPLICATES_SQL,
    "last_resolution": warehouse_sql.LAST_RESOLUTION_SQL,
    "cohort": warehouse_sql.COHORT_SQL,
    "assignment_count": warehouse_sql.ASSIGNMENT_COUNT_SQL,
    "cc_count": warehouse_sql.CC_COUNT_SQL,
    "activity_counts": warehouse_sql.ACTIVITY_COUNTS_SQL,
    "cohort_events": warehouse_sql.COHORT_EVENTS_SQL,
    "product_at_opening": warehouse_sql.PRODUCT_AT_OPENING_SQL,
    "os_at_opening": warehouse_sql.OS_AT_OPENING_SQL,
    "latest_component": warehouse_sql.LATEST_COMPONENT_SQL,
    "cohort_component": warehouse_sql.COHORT_COMPONENT_SQL,
    "pair_collaboration": warehouse_sql.PAIR_COLLABORATION_SQL,
    "pair_representative": warehouse_sql.PAIR_REPRESENTATIVE_SQL,
    "bugs": warehouse_sql.BUGS_SQL,
    "bugs_all_bugs": warehouse_sql.BUGS_ALL_BUGS_SQL,
    "assignee_success": warehouse_sql.ASSIGNEE_SUCCESS_SQL,
    "reporter_success": warehouse_sql.REPORTER_SUCCESS_SQL,
    "success_rates_all_bugs": warehouse_sql.SUCCESS_RATES_ALL_BUGS_SQL,
    "bugs_with_rates": warehouse_sql.BUGS_WITH_RATES_SQL,
    "resolution_ties": warehouse_sql.RESOLUTION_TIES_SQL,
    "cohort_attrition": warehouse_sql.COHORT_ATTRITION_SQL,
    "log_quality_report": warehouse_sql.LOG_QUALITY_REPORT_SQL,
    "csv_scan": warehouse_sql.CSV_SCAN_SQL,
    "constraint_check": warehouse_sql.CONSTRAINT_CHECK_SQL,
    "table_sink": warehouse_sql.TABLE_SINK_SQL,
    "category_dictionary": features_sql.CATEGORY_DICTIONARY_SQL,
    "encode_fuzzy": features_sql.ENCODE_FUZZY_SQL,
    "encode_exhaustive": features_sql.ENCODE_EXHAUSTIVE_SQL,
    "feature_matrix": features_sql.FEATURE_MATRIX_SQL,
    "split": features_sql.SPLIT_SQL,
    "training_frame": features_sql.TRAINING_FRAME_SQL,
    "leak_free_features": features_sql.LEAK_FREE_FEATURES_SQL,
    "majority_baseline": features_sql.MAJORITY_BASELINE_SQL,
    "box_stats": profile_sql.BOX_STATS_SQL,
    "box_outliers": profile_sql.BOX_OUTLIERS_SQL,
    "correlation_matrix": profile_sql.CORRELATION_MATRIX_SQL,
    "naive_bayes": evaluation_sql.NAIVE_BAYES_SQL,
    "roc_curve": evaluation_sql.ROC_CURVE_SQL,
    "auc": evaluation_sql.AUC_SQL,
    "stream_activity_counts": warehouse_sql.STREAM_ACTIVITY_COUNTS_SQL,
    "person_activity": warehouse_sql.PERSON_ACTIVITY_SQL,
    "feature_drift": profile_sql.FEATURE_DRIFT_SQL,
}


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_query_matches_its_statement(spark, small_dir, name):
    oracle.assert_same(getattr(queries, name)(spark, small_dir), small_dir, CHECKED[name])


ODD = [
    "cohort",
    "bugs",
    "bugs_all_bugs",
    "cohort_attrition",
    "log_quality_report",
    "feature_matrix",
    "box_stats",
    "constraint_check",
    "person_activity",
]


@pytest.mark.parametrize("name", ODD)
def test_query_matches_its_statement_on_dirty_rows(spark, odd_dir, name):
    oracle.assert_same(getattr(queries, name)(spark, odd_dir), odd_dir, CHECKED[name])


def test_box_stats_survive_repartitioning(spark, small_dir):
    from fixcast.plans import profile
    from fixcast.plans.features import FeaturePlan
    from fixcast.plans.warehouse import Warehouse
    from fixcast.sources.tracker import Tracker

    matrix = FeaturePlan(Warehouse(Tracker(spark, small_dir))).matrix.cache()
    a = profile.box_summary(matrix)
    b = profile.box_summary(matrix.repartition(13))
    assert a == b
    assert os.path.isdir(small_dir)
