"""Triage scores, recommended resolvers and feature importance."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

import fixture
from fixcast import queries, session
from fixcast.plans import forecast, triage
from fixcast.plans.warehouse import Warehouse
from fixcast.sources import sinks


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def rows(spark, mid_dir):
    return queries._triage_rows(spark, mid_dir).cache()


def test_the_newest_quarter_is_held_out_and_nothing_later_is_learned(rows):
    labelled = sorted((r["opening"], r["bug_id"]) for r in rows.where("label is not null").collect())
    test = sorted((r["opening"], r["bug_id"]) for r in rows.where("part = 'test'").collect())
    assert test == labelled[-(-(-len(labelled) // 4)):]
    assert rows.where("part = 'fit'").agg(F.max("closing")).first()[0] < test[0][0]


def test_scores_beat_chance_and_replace_the_last_run(spark, mid_dir):
    scores = queries.triage_run(spark, mid_dir)
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scores.where("part = 'test'")) > 0.55
    assert scores.where("score is null or score < 0 or score > 1").count() == 0
    saved = sinks.read_table(spark, session.job_dir(spark, "triage", mid_dir), "open_scores")
    assert saved.exceptAll(scores.where("part = 'open'")).count() == 0 and saved.count() == scores.where("part = 'open'").count()


def test_five_names_hit_more_often_than_the_five_busiest_people(rows):
    named = triage.recommend_resolvers(rows)
    test = rows.where("part = 'test'").select("bug_id", F.col("assignee_id").alias("person_id"))
    busiest = rows.where("part = 'fit'").groupBy("assignee_id").count().orderBy(F.desc("count"), "assignee_id").limit(5)
    always = test.join(busiest.select(F.col("assignee_id").alias("person_id")), "person_id").count()
    assert named.join(test, ["bug_id", "person_id"]).count() > 1.5 * always
    per_report = named.groupBy("bug_id", "part").agg(F.count_distinct("person_id").alias("n"), F.max("rank").alias("r"))
    assert per_report.where("n <> 5 or r <> 5").count() == 0
    assert per_report.count() == rows.where("part in ('test', 'open')").count()


def test_every_report_gets_one_person_and_nobody_more_than_their_share(spark, rows):
    plan = [tuple(r) for r in triage.triage_plan(rows, session.run_dir(spark, "plan_test")).select("bug_id", "part", "person_id").collect()]
    asked = {(r["bug_id"], r["part"]): r["assignee_id"] for r in rows.where("part in ('test', 'open')").collect()}
    resolved = Counter(r["assignee_id"] for r in rows.where("part = 'fit'").collect())
    assert len(plan) == len(asked) and {(bug, part) for bug, part, _ in plan} == set(asked)
    for part in ("test", "open"):
        given = Counter(person for _, p, person in plan if p == part)
        assert all(n <= -(-given.total() * resolved[person] // resolved.total()) for person, n in given.items())
    given, wanted = (Counter(people) for people in zip(*[(person, asked[bug, p]) for bug, p, person in plan if p == "test"], strict=True))
    by_chance = sum(n * wanted[person] for person, n in given.items()) / given.total() ** 2
    hits = sum(asked[bug, p] == person for bug, p, person in plan if p == "test") / given.total()
    assert hits > 1.3 * by_chance


def test_a_plan_without_fitted_reports_names_nobody(spark, rows):
    few = rows.where("part = 'open'").limit(5)
    assert [r["person_id"] for r in triage.triage_plan(few, session.run_dir(spark, "plan_test")).collect()] == [None] * 5
    assert triage.triage_plan(few.where("false"), session.run_dir(spark, "plan_test")).count() == 0


def test_forecast_shows_the_open_reports_of_each_moment_and_beats_the_mean(spark, mid_dir):
    found = {(r["bug_id"], r["part"]): r for r in queries.resolution_forecast(spark, mid_dir).collect()}
    wh = queries._warehouse(spark, mid_dir)
    opened = {r["id"]: r["opening"] for r in wh.reports.collect()}
    changes = defaultdict(list)
    for r in wh.tracker.log("bug_status").collect():
        changes[r["id"]].append((r["when"], r["what"]))
    done, month = ("RESOLVED", "VERIFIED", "CLOSED"), 30 * 86_400
    wanted = {}
    for part, moment in (("test", max(opened.values()) - month), ("open", max(when for c in changes.values() for when, _ in c))):
        for bug, opening in opened.items():
            if opening <= moment and max([c for c in changes[bug] if c[0] <= moment], default=(0, ""))[1] not in done:
                later = any(moment < when <= moment + month and what in done for when, what in changes[bug])
                wanted[bug, part] = int(later) if part == "test" else None
    assert {key: r["label"] for key, r in found.items()} == wanted
    test = [(r["label"], r["score"]) for (_, part), r in found.items() if part == "test"]
    mean = sum(label for label, _ in test) / len(test)
    assert sum((label - score) ** 2 for label, score in test) / len(test) < mean * (1 - mean)


def test_forecast_without_any_report_or_history(spark):
    wh = Warehouse(fixture.tracker(spark))
    few = forecast.resolution_forecast(wh, session.run_dir(spark, "forecast_test"))
    assert few.where("score is null or score < 0 or score > 1").count() == 0


def test_few_reports_give_few_names_and_a_plain_score(spark):
    rows = triage.triage_rows(Warehouse(fixture.tracker(spark)), session.run_dir(spark, "triage_test"))
    asked = rows.where("part in ('test', 'open')").count()
    assert triage.triage_run(rows).where("score between 0 and 1").count() == asked > 0
    people = {r[0] for r in rows.where("part = 'fit'").select("assignee_id").collect()} | {r[0] for r in rows.select("reporter_id").collect()}
    assert {r["person_id"] for r in triage.recommend_resolvers(rows).collect()} <= people
    empty = rows.where("false")
    assert triage.triage_run(empty).count() == triage.recommend_resolvers(empty).count() == 0


def test_a_log_row_counts_in_one_span_however_many_snapshots_there_are(spark):
    last = 100 * forecast.AHEAD
    whens = [last + 5, last, last - forecast.AHEAD, last - forecast.AHEAD + 1, 0, last + forecast.AHEAD + 1]
    rows = spark.createDataFrame([("bug_status", 7, "CLOSED", when) for when in whens], "attribute string, id long, what string, when long")
    found = {r.span: r.touched for r in forecast.spans(rows, {"open": last}).collect()}
    assert found == {-1: last + 5, 0: last, 1: last - forecast.AHEAD, forecast.PAST: 0}


def test_names_are_summed_up_in_tasks_of_bounded_size(rows, monkeypatch):
    monkeypatch.setattr(triage, "TASK_REPORTS", 50)
    asked = rows.where("part in ('test', 'open')").count()
    assert triage.recommend_resolvers(rows).rdd.getNumPartitions() == asked // 50 + 1
