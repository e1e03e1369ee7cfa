"""Diagnostic reports over the raw tracker data and the warehouse stages.

- ``resolution_ties``: bugs whose latest resolution time has several actors, with
  the actor the warehouse keeps.
- ``cohort_attrition``: why reports are missing from the bugs table, counted by the
  first rule that drops each of them.
- ``log_quality_report``: the dirt in each raw change log.
- ``person_activity``: reports filed, bugs resolved, CC rows and assignment events
  per person.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixcast import schemas
from fixcast.plans.warehouse import DUPLICATE, FINISHED_STATUSES, PAIR, Warehouse


def resolution_ties(resolution: DataFrame) -> DataFrame:
    """Bugs whose latest resolution time carries two or more distinct non-null actors.

    The smallest and the largest actor differ at these times, which two plain aggregates
    find: one per (bug, time), which spreads a hot bug over its distinct times, and one per
    bug. Distinct values are only counted in the few rows of these ties.
    """
    return tied_times(resolution).join(resolution, ["id", "when"]).groupBy(F.col("id").alias("bug_id"), F.col("when").alias("closing")).agg(
        F.count_distinct("who").alias("actors"),
        F.max("who").alias("chosen_assignee"),
        F.count_distinct("what").alias("outcomes"),
    )


def tied_times(resolution: DataFrame) -> DataFrame:
    """``(id, when)``: the latest time of each bug that has several actors then."""
    per_time = resolution.groupBy("id", "when").agg(F.min("who").alias("least"), F.max("who").alias("most"))
    latest = per_time.groupBy("id").agg(F.max("when").alias("when"), F.max_by(F.col("least") < F.col("most"), "when").alias("tied"))
    return latest.where("tied").select("id", "when")


# Reasons a report is not in the bugs table, in the order they are checked.
ATTRITION_REASONS = (
    "not_finished",
    "duplicate",
    "no_reporter",
    "no_resolution",
    "no_component",
    "no_assignment",
    "no_cc",
    "no_opening_edit",
    "pair_collapsed",
    "pair_lost",
    "kept",
)


def cohort_attrition(wh: Warehouse) -> DataFrame:
    """Count distinct report ids by the first rule that keeps them out of ``bugs``.

    Every membership test is a left join of per-bug key sets (one row per bug each),
    so the plan is a chain of key-unique joins followed by one small aggregate.
    A report that is not its pair's representative is ``pair_collapsed`` if the representative
    is in ``bugs``, and ``pair_lost`` if an earlier rule dropped that one too.
    """
    reports = wh.reports.select(
        F.col("id").alias("bug_id"), "reporter", "current_status", "current_resolution"
    ).dropDuplicates(["bug_id"])

    def flag(keys: DataFrame, name: str, unique: bool = True) -> DataFrame:
        ids = keys.select("bug_id")
        return (ids if unique else ids.distinct()).withColumn(name, F.lit(True))

    closed = wh.last_resolution.where(F.col("assignee_id").isNotNull())
    members = wh.cohort_component.join(
        wh.pair_representative.select(F.col("bug_id").alias("rep_id"), *PAIR), PAIR
    ).select("bug_id", "rep_id")
    flags = [
        flag(closed, "has_resolution"),
        flag(wh.latest_component, "has_component"),
        flag(wh.assignment_count, "has_assignment"),
        flag(wh.cc_count, "has_cc"),
        # A bug may match several opening edits and so appear in bugs more than once.
        flag(wh.os_at_opening, "has_opening_edit", unique=False),
        members,
    ]
    kept = wh.bugs("pair").select(F.col("bug_id").alias("rep_id")).distinct().withColumn("rep_kept", F.lit(True))
    joined = reduce(lambda acc, f: acc.join(f, "bug_id", "left"), flags, reports).join(kept, "rep_id", "left")

    def missing(c: str) -> Column:
        return F.col(c).isNull()

    reason = (
        F.when(~F.col("current_status").isin(*FINISHED_STATUSES), "not_finished")
        .when(F.col("current_resolution") == DUPLICATE, "duplicate")
        .when(F.col("reporter").isNull(), "no_reporter")
        .when(missing("has_resolution"), "no_resolution")
        .when(missing("has_component"), "no_component")
        .when(missing("has_assignment"), "no_assignment")
        .when(missing("has_cc"), "no_cc")
        .when(missing("has_opening_edit"), "no_opening_edit")
        .when(F.col("rep_id") == F.col("bug_id"), "kept")
        .when(F.col("rep_kept"), "pair_collapsed")
        .otherwise("pair_lost")
    )
    counts = joined.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("bugs"))
    spark = wh.tracker.spark
    order = spark.createDataFrame(
        [(r, i) for i, r in enumerate(ATTRITION_REASONS)], "reason string, position int"
    )
    return (
        order.join(counts, "reason", "left")
        .select("reason", F.coalesce("bugs", F.lit(0)).cast("bigint").alias("bugs"), "position")
        .orderBy("position")
        .drop("position")
    )


def log_quality_report(tracker, logs: tuple[str, ...] = schemas.LOG_TABLES) -> DataFrame:
    """Per raw change log: rows, repeats, null values and actors, orphans, early rows.

    Repeats and nulls are measured on the raw rows. Orphan and early rows are counted
    among rows that have an id and a time; a report's opening comes from its distinct
    (id, opening) rows. All ten logs are processed in one union, so the whole report is
    one deduplicating aggregate plus one join against the report openings.
    """
    raw = reduce(
        DataFrame.unionByName,
        [tracker.raw(n).select(F.lit(n).alias("table"), "id", "what", "when", "who") for n in logs],
    )
    valid = F.col("id").isNotNull() & F.col("when").isNotNull()
    distinct_rows = raw.distinct().groupBy("table").agg(F.count(F.lit(1)).alias("distinct_rows"))
    openings = (
        tracker.raw("reports")
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("opening").alias("opening"))
    )
    located = raw.join(openings, "id", "left")
    counts = located.groupBy("table").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid & F.col("what").isNull()).alias("null_what"),
        F.count_if(valid & F.col("who").isNull()).alias("null_who"),
        F.count_if(valid & F.col("opening").isNull()).alias("orphan_rows"),
        F.count_if(valid & (F.col("when") < F.col("opening"))).alias("early_rows"),
    )
    return counts.join(distinct_rows, "table").select(
        "table",
        F.col("rows").cast("bigint"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.col("null_what").cast("bigint"),
        F.col("null_who").cast("bigint"),
        F.col("orphan_rows").cast("bigint"),
        F.col("early_rows").cast("bigint"),
    )


def person_activity(wh: Warehouse) -> DataFrame:
    """Per person: reports filed, cohort bugs resolved, CC rows and assignment events.

    The raw activity behind the success rates, and a view of the skew: triage
    accounts and heavy reporters stand out. Each source is counted per person with
    map-side partial aggregation and the four counts meet in one union and one
    aggregate, so no join ever uses a (possibly very hot) person as its key.
    """
    t = wh.tracker
    sources = [
        wh.reports.select(F.col("reporter").alias("person_id"), F.lit(1).alias("reports_filed")),
        wh.cohort.select(F.col("assignee_id").alias("person_id"), F.lit(1).alias("bugs_resolved")),
        t.log("cc").distinct().select(F.col("who").alias("person_id"), F.lit(1).alias("cc_rows")),
        t.log("assigned_to").distinct().select(F.col("who").alias("person_id"), F.lit(1).alias("assignment_events")),
    ]
    columns = ["reports_filed", "bugs_resolved", "cc_rows", "assignment_events"]
    tagged = [
        s.where(F.col("person_id").isNotNull()).select(
            "person_id", *[(F.col(c) if c in s.columns else F.lit(0)).alias(c) for c in columns]
        )
        for s in sources
    ]
    return reduce(DataFrame.unionByName, tagged).groupBy("person_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in columns]
    )
