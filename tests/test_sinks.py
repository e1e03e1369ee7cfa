"""Versioned outputs: whole replacement, no mixing, unfinished writes invisible."""

from __future__ import annotations

from fixcast.sources import sinks


def test_newest_committed_version_wins(spark, tmp_path):
    root = str(tmp_path / "out")
    one = spark.createDataFrame([(1,)], "x long")
    two = spark.createDataFrame([(2,), (3,)], "x long")
    sinks.write_tables(spark, root, {"t": one})
    sinks.write_tables(spark, root, {"t": two})
    assert sorted(r.x for r in sinks.read_table(spark, root, "t").collect()) == [2, 3]
    # An unfinished write (no commit marker) stays invisible.
    unfinished = sinks.new_version(root)
    spark.createDataFrame([(9,)], "x long").write.parquet(f"{unfinished}/t")
    assert sorted(r.x for r in sinks.read_table(spark, root, "t").collect()) == [2, 3]


def test_prediction_output_carries_its_own_accuracy(spark, tmp_path):
    root = str(tmp_path / "predictions")
    rows = spark.createDataFrame([(5, 1), (7, 0)], "bug_id long, prediction int")
    sinks.write_predictions(spark, root, "naive_bayes", rows, 82.80981)
    sinks.write_predictions(spark, root, "random_forest", rows.where("bug_id = 5"), 86.15)
    got, header = sinks.read_predictions(spark, root, "naive_bayes")
    assert sorted(tuple(r) for r in got.collect()) == [(5, 1), (7, 0)]
    assert header.first().header == "ACCURACY: 82.8098%"
    _, other = sinks.read_predictions(spark, root, "random_forest")
    assert other.first().header == "ACCURACY: 86.1500%"
    sinks.write_predictions(spark, root, "naive_bayes", rows.where("bug_id = 7"), 50.0)
    again, _ = sinks.read_predictions(spark, root, "naive_bayes")
    assert [tuple(r) for r in again.collect()] == [(7, 0)]


def test_csv_input_reads_by_column_name(spark, tmp_path):
    from fixcast.sources.tracker import Tracker

    folder = tmp_path / "raw"
    folder.mkdir()
    # A made-up export with the columns in another order and an empty field.
    (folder / "reports.csv").write_text(
        "current_resolution,id,opening,current_status,reporter\nFIXED,1,100,RESOLVED,7\n,2,200,NEW,\n"
    )
    reports = Tracker(spark, str(folder), fmt="csv").reports.orderBy("id").collect()
    assert [tuple(r) for r in reports] == [(1, 100, 7, "RESOLVED", "FIXED"), (2, 200, None, "NEW", "")]


def test_staging_quarantines_rows_without_id_or_time(spark, tmp_path):
    import fixture
    from fixcast.sources.staging import scanned_logs, stage_tracker

    # Made-up broken log rows: one without an id, one without a time.
    extra = {"cc": [(None, "x@y", 5, 1), (3, "z", None, 2)]}
    staged_dir = str(tmp_path / "staged")
    stage_tracker(fixture.tracker(spark, extra), staged_dir)
    logs = scanned_logs(spark, staged_dir)
    assert logs.where("id IS NULL OR `when` IS NULL").count() == 0
    assert logs.where("log = 'cc'").count() == len(fixture.LOGS["cc"])
    quarantine = spark.read.parquet(f"{staged_dir}/quarantine.parquet").collect()
    got = sorted(((r.log, r.id, r.when) for r in quarantine), key=str)
    assert got == sorted([("cc", None, 5), ("cc", 3, None)], key=str)
    assert logs.where("log = 'resolution' AND what = ''").count() == 3
