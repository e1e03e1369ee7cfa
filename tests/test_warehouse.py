"""The warehouse on the hand-worked tracker, and its rules."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

import fixture
from fixcast.plans import jobs
from fixcast.plans.diagnostics import cohort_attrition, resolution_ties
from fixcast.plans.features import FeaturePlan
from fixcast.plans.warehouse import Warehouse
from fixcast.schemas import FEATURES


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cohort_keeps_finished_non_duplicates_with_a_resolver(spark):
    wh = Warehouse(fixture.tracker(spark))
    assert [r.bug_id for r in wh.cohort.orderBy("bug_id").collect()] == [1, 2, 3, 6, 7, 8, 9]


def test_resolution_tie_goes_to_the_larger_actor(spark):
    wh = Warehouse(fixture.tracker(spark))
    row = wh.last_resolution.where("bug_id = 6").first()
    assert (row.closing, row.assignee_id) == (6400, 20)
    ties = resolution_ties(fixture.tracker(spark).log("resolution").distinct()).collect()
    assert [(r.bug_id, r.actors, r.chosen_assignee, r.outcomes) for r in ties] == [(6, 2, 20, 2)]


def test_bugs_at_bug_grain(spark):
    wh = Warehouse(fixture.tracker(spark))
    assert _rows(wh.bugs("bug")) == fixture.BUGS_BY_BUG


def test_bugs_at_pair_grain_keep_the_largest_bug_of_each_pair(spark):
    wh = Warehouse(fixture.tracker(spark))
    assert _rows(wh.bugs("pair")) == fixture.BUGS_BY_PAIR


@pytest.mark.parametrize(
    "grain, assignees, reporters",
    [
        ("pair", {11: 1.0, 20: 0.0}, {10: 0.0, 11: 0.5, 12: 0.0}),
        ("bug", {11: 1.0, 20: 0.25}, {10: 0.5, 11: 0.5, 12: 0.0}),
    ],
)
def test_success_rates(spark, grain, assignees, reporters):
    wh = Warehouse(fixture.tracker(spark))
    bugs = wh.bugs(grain)
    got_a = {r[0]: r[1] for r in wh.assignee_success(bugs).collect()}
    got_r = {r[0]: r[1] for r in wh.reporter_success(bugs).collect()}
    assert got_a == assignees
    assert got_r == reporters


def test_feature_matrix_at_pair_grain(spark):
    plan = FeaturePlan(Warehouse(fixture.tracker(spark)))
    got = plan.matrix.select("bug_id", "label", *FEATURES)
    assert _rows(got) == fixture.FEATURES_BY_PAIR


def test_a_repeated_opening_edit_is_reported_and_blocks_the_build(spark, tmp_path):
    wh = Warehouse(fixture.tracker(spark, extra={"product": [(3, "JDT", 3000, 11)]}))
    report = {(r.table, r.rule, r.column): r.violations for r in jobs.constraint_check(wh).collect()}
    assert len(report) == 22
    assert report[("opening_attributes", "primary_key", "bug_id")] == 2
    assert sum(report.values()) == report[("opening_attributes", "primary_key", "bug_id")] + report[
        ("bugs", "primary_key", "bug_id")
    ]
    with pytest.raises(jobs.ConstraintViolation):
        jobs.build_warehouse(wh, str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists() or not any((tmp_path / "warehouse").rglob("_COMMITTED"))


def test_build_publishes_three_typed_tables_and_sql_reads_them(spark, tmp_path):
    wh = Warehouse(fixture.tracker(spark))
    root = str(tmp_path / "warehouse")
    jobs.build_warehouse(wh, root)
    stored = jobs.read_warehouse(spark, root)
    import glob

    import pyarrow.parquet as pq

    files = glob.glob(f"{root}/v-*/bugs/*.parquet")
    assert files and not any(f.nullable for f in pq.read_schema(files[0]))
    assert _rows(stored["bugs"]) == fixture.BUGS_BY_PAIR
    counts = {r.table: r.rows for r in jobs.table_sink(spark, root).collect()}
    assert counts == {"bugs": 4, "reporters": 3, "assignees": 2}
    star = jobs.sql_source(spark, root)
    assert _rows(star) == _rows(wh.bugs_with_rates())
    quoted = jobs.sql_source(spark, root, 'SELECT "bug_id" FROM bugs WHERE "outcome" = \'FIXED\'')
    assert [r[0] for r in quoted.collect()] == [3]


def test_sql_over_stored_tables_leaves_the_session_as_it_was(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    jobs.build_warehouse(Warehouse(fixture.tracker(spark)), root)
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.range(7).createOrReplaceTempView("bugs")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        outcomes = jobs.sql_source(spark, root, 'SELECT DISTINCT "outcome" FROM bugs')
        assert "outcome" not in {r[0] for r in outcomes.collect()}
        assert spark.conf.get("spark.sql.ansi.enabled") == "false"
        assert spark.table("bugs").count() == 7
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
        spark.catalog.dropTempView("bugs")


def test_attrition_counts_every_report_once(spark):
    wh = Warehouse(fixture.tracker(spark))
    got = {r.reason: r.bugs for r in cohort_attrition(wh).collect()}
    assert got["not_finished"] == 1 and got["duplicate"] == 1
    assert got["no_cc"] == 1 and got["no_opening_edit"] == 1
    assert got["pair_collapsed"] == 1 and got["kept"] == 4
    assert sum(got.values()) == 9


def test_plans_stay_in_the_jvm_without_cartesian_products(spark):
    plan = FeaturePlan(Warehouse(fixture.tracker(spark)))
    text = plan.matrix._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_log_scan_reads_only_the_columns_it_needs(spark, small_dir):
    from fixcast.sources.tracker import Tracker

    wh = Warehouse(Tracker(spark, small_dir))
    text = wh.assignment_count._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in text
    full = wh.latest_component._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,what:string,when:bigint>" in full
    keys = wh.latest_component.select("bug_id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,when:bigint>" in keys


def test_null_text_reads_as_empty(spark):
    t = fixture.tracker(spark)
    assert t.reports.where(F.col("id") == 9).first().current_resolution == ""
    assert t.log("cc").where(F.col("what") == "").count() == 6


def test_the_os_log_is_dealt_out_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = Warehouse(fixture.tracker(spark)).os_at_opening._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # reports, their last resolutions, and the product and OS logs with the reports between them
    assert not re.search(r"hashpartitioning\(id#\d+L, what#", plan), plan
