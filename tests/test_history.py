"""Histories, backlogs and survival curves: laws, worked examples and their plain-SQL statements."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

import fixture
import oracle
from fixcast import queries
from fixcast.operators import history as ops
from fixcast.plans import diagnostics, history, history_sql
from fixcast.plans.warehouse import Warehouse
from fixcast.sources.tracker import tracker_from_frames

STATEMENTS = {name[:-4].lower(): getattr(history_sql, name) for name in dir(history_sql) if name.endswith("_SQL")}
LOG = "id long, what string, when long, who long"
REPORTS = "id long, opening long, reporter long, current_status string, current_resolution string"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_its_statement(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    oracle.assert_same(getattr(queries, name)(spark, data_dir), data_dir, STATEMENTS[name])


def _warehouse(spark, reports, **logs):
    frames = {name: spark.createDataFrame(logs.get(name, []), LOG) for name in ("cc", *history.VALUE_LOGS)}
    return Warehouse(tracker_from_frames(spark, frames | {"reports": spark.createDataFrame(reports, REPORTS)}))


def test_a_value_holds_until_the_next_other_value(spark):
    log = [(1, "b", 5, 1), (1, "a", 5, 2), (1, "b", 7, 1), (1, "", 9, 1), (1, "b", 9, 1), (1, None, 12, 1), (2, None, 1, 1)]
    rows = ops.value_history(spark.createDataFrame(log, LOG).fillna(""))
    assert sorted(rows.collect()) == [(1, "", 12, None), (1, "b", 5, 12), (2, "", 1, None)]


def test_open_component_rows_are_the_latest_components(spark, odd_dir):
    rows = queries.attribute_history(spark, odd_dir).where("attribute = 'component' and valid_to is null").select("bug_id", "value")
    assert sorted(rows.collect()) == sorted(tuple(r) for r in queries.latest_component(spark, odd_dir).collect())


def test_running_totals_of_a_hot_key_equal_a_plain_sum(spark):
    times = [(7 * i) % 50 for i in range(200)]
    rows = spark.createDataFrame([("hot" if i % 3 else "b", t, 1, i) for i, t in enumerate(times)], "k string, t long, one long, v long")
    got = ops.totals_before(rows.withColumn("i", F.col("v")), "k", "t", ("one", "v"), width=8)
    data = [("hot" if i % 3 else "b", t, i) for i, t in enumerate(times)]
    for r in got.collect():
        earlier = [i for k, t, i in data if k == r["k"] and t < r["t"]]
        assert (r["one"], r["v"]) == (len(earlier), sum(earlier))


def test_later_log_rows_change_only_the_label(spark):
    wh = Warehouse(fixture.tracker(spark))
    before = {r["bug_id"]: r for r in history.opening_features(wh).collect()}
    openings = wh.reports.select("id", F.col("opening").alias("o"))
    logs = {}
    for name in ("resolution", "product", "op_sys", "component"):
        log = wh.tracker.log(name)
        logs[name] = log.join(openings, "id").where("when <= o").select(log.columns)
    cut = Warehouse(tracker_from_frames(spark, {n: wh.tracker.raw(n) for n in ("cc", "assigned_to", "reports")} | logs))
    own = ("opening", "reporter_id", "product", "os", "component", "reporter_filed")
    for r in history.opening_features(cut).collect():
        assert [r[c] for c in own] == [before[r["bug_id"]][c] for c in own]


def test_a_reporters_record_is_as_it_stood_one_second_before(spark):
    day = ("NEW", "")
    reports = [(1, 10, 5, *day), (2, 20, 5, *day), (3, 21, 5, *day), (4, 40, 5, *day), (5, 40, None, *day), (6, 40, 5, *day)]
    resolution = [(1, "FIXED", 20, 1), (2, "DUPLICATE", 25, 1), (3, "WONTFIX", 5, 1), (1, "", 39, 1), (2, "FIXED", 40, 1)]
    rows = history.opening_features(_warehouse(spark, reports, resolution=resolution))
    got = {r["bug_id"]: (r["reporter_filed"], r["reporter_closed"], r["reporter_fixed"]) for r in rows.collect()}
    assert got == {1: (0, 0, 0), 2: (1, 0, 0), 3: (2, 1, 1), 4: (3, 1, 0), 5: (0, 0, 0), 6: (3, 1, 0)}


def test_backlog_totals_never_fall_and_end_at_all_reports(spark, small_dir):
    totals = [r[1] for r in queries.monthly_backlog(spark, small_dir).groupBy("month").agg(F.sum("reports")).orderBy("month").collect()]
    ids = spark.read.parquet(f"{small_dir}/bug_status.parquet").select("id").distinct().count()
    assert totals == sorted(totals) and totals[-1] == ids


def test_months_without_changes_and_before_1970_are_counted(spark):
    second = lambda y, m, d: int(dt.datetime(y, m, d, tzinfo=dt.UTC).timestamp())
    status = [(1, "NEW", second(1969, 12, 31), 1), (1, "CLOSED", second(1970, 3, 1) - 1, 1), (2, "NEW", second(1970, 4, 1), 1)]
    rows = history.monthly_backlog(_warehouse(spark, [], bug_status=status, product=[(1, "X", second(1970, 1, 9), 1)]))
    month = lambda y, m: dt.date(y, m, 1)
    assert sorted(rows.collect()) == [
        (month(1969, 12), "", "NEW", 1), (month(1970, 1), "X", "NEW", 1), (month(1970, 2), "X", "CLOSED", 1),
        (month(1970, 3), "X", "CLOSED", 1), (month(1970, 4), "", "NEW", 1), (month(1970, 4), "X", "CLOSED", 1),
    ]


def test_open_reports_leave_the_curve_without_counting_as_resolved(spark):
    day = history.DAY
    reports = [(1, 0, 5, "RESOLVED", "FIXED"), (2, 0, 5, "CLOSED", ""), (3, day, 5, "NEW", "")]
    rows = history.time_to_resolution(_warehouse(spark, reports, resolution=[(1, "FIXED", day + 5, 1), (2, "", 3 * day, 1)]))
    assert [(*r[:4], round(r[4], 6)) for r in sorted(rows.collect())] == [("", 1, 3, 1, 0.666667), ("", 3, 1, 1, 0.0)]


def test_an_attribute_that_tells_all_has_one_bit(spark):
    reports = [(i, 10, 5, "CLOSED", "FIXED" if i % 2 else "LATER") for i in range(8)]
    logs = {"resolution": [(i, "x", 20, 1) for i in range(8)], "priority": [(i, f"P{i % 2}", 10, 1) for i in range(8)]}
    rows = {r["attribute"]: r for r in history.attribute_information(_warehouse(spark, reports, **logs)).collect()}
    assert (rows["priority"]["bits"], rows["priority"]["value_count"], rows["severity"]["bits"]) == (1.0, 2, 0.0)


def test_empty_tables_give_empty_reports(spark):
    wh = _warehouse(spark, [])
    for plan in (history.attribute_history, history.opening_features, history.monthly_backlog, history.time_to_resolution,
                 history.workflow_report, history.release_report, history.snapshot_mismatches):
        assert plan(wh).collect() == []
    assert {r["bits"] for r in history.attribute_information(wh).collect()} == {None}


def test_a_median_looks_at_the_middle_values_only(spark):
    values = [*range(0, 40 * history.MEDIAN_SLICE, 999), -5, 7, 7]
    rows = spark.createDataFrame([(key, v, 1) for key in ("a", None) for v in values] + [("b", 3, 2), ("b", 10**9, 2)], "key string, v long, n int")
    found = {r.key: r.median for r in history.weighted_median(rows, ["key"], "v", "n").collect()}
    assert found == {"a": statistics.median(values), None: statistics.median(values), "b": (3 + 10**9) / 2}
    sums = rows.groupBy("key", F.floor(F.col("v") / history.MEDIAN_SLICE).alias("_slice")).agg(F.sum("n").alias("_n"))
    assert {r.key: r["count"] for r in history.middle_slices(sums, ["key"]).groupBy("key").count().collect()} == {"a": 1, None: 1, "b": 2}


def test_only_ties_at_the_latest_time_are_counted(spark):
    log = [(1, "FIXED", 5, 8), (1, "FIXED", 5, 9), (1, "", 5, None), (2, "", 1, 8), (2, "", 1, 9), (2, "FIXED", 2, 8), (3, "", 4, None), (3, "", 4, 6)]
    log = spark.createDataFrame(log, "id long, what string, when long, who long")
    assert [tuple(r) for r in diagnostics.tied_times(log).collect()] == [(1, 5)]
    assert [tuple(r) for r in diagnostics.resolution_ties(log).collect()] == [(1, 5, 2, 9, 2)]
