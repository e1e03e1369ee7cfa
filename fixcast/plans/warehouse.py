"""The curated bug warehouse: raw reports and change logs to bugs, reporters, assignees.

Stages, each a lazy DataFrame:

1. cohort: finished (RESOLVED, CLOSED, VERIFIED), non-duplicate reports with a
   reporter, plus closing time and resolver from the latest resolution event. The
   "assignee" of a bug is whoever made that last resolution change.
2. activity: assignment events and CC additions per cohort bug.
3. opening attributes: the product the reporter set in the filing edit itself (exact
   time and person) and the operating system set in that same edit.
4. component and pairs: each cohort bug's latest component and its ordered
   (assignee, reporter) pair; ``social`` counts the pair's cohort bugs.
5. bugs: the twelve-column fact table. At ``grain='pair'`` (the default) it keeps one
   representative bug per pair, the pair's largest bug id, and the pair has no row
   when that bug lacks activity or opening attributes. ``grain='bug'`` keeps every
   qualifying bug.
6. rates: per assignee and per reporter, the share of their bugs ending FIXED.

All text compares exactly (case, spaces and Unicode matter) and an exact repeated
raw row counts once. Every per-bug aggregate is computed before it is joined, so the
joins see one row per bug; skewed people and pairs are only ever grouped, never
used as a join key against raw rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixcast.operators import changelog
from fixcast.sources.tracker import Tracker

# Report states that mean the work on a bug is over.
FINISHED_STATUSES = ("RESOLVED", "CLOSED", "VERIFIED")
DUPLICATE = "DUPLICATE"
FIXED = "FIXED"

COHORT_COLUMNS = ("bug_id", "outcome", "opening", "closing", "reporter_id", "assignee_id")
BUGS_COLUMNS = COHORT_COLUMNS + (
    "assignments",
    "cc",
    "product",
    "os",
    "component",
    "social",
)
PAIR = ["assignee_id", "reporter_id"]


def filter_finished(reports: DataFrame) -> DataFrame:
    """Reports whose current status is exactly one of the finished states."""
    return reports.where(F.col("current_status").isin(*FINISHED_STATUSES))


def filter_duplicates(reports: DataFrame) -> DataFrame:
    """Reports not closed as exactly DUPLICATE; an empty resolution stays."""
    return reports.where(F.col("current_resolution") != F.lit(DUPLICATE))


def project_reports(reports: DataFrame) -> DataFrame:
    """The report fields the warehouse uses, under warehouse names."""
    return reports.select(
        F.col("id").alias("bug_id"),
        F.col("current_resolution").alias("outcome"),
        F.col("opening"),
        F.col("reporter").alias("reporter_id"),
    )


def last_resolution(resolution: DataFrame) -> DataFrame:
    """Per bug: time of the latest resolution event and the largest actor at that time."""
    return changelog.latest_event(
        resolution, key="id", time="when", value="who", time_alias="closing", value_alias="assignee_id"
    ).withColumnRenamed("id", "bug_id")


def latest_component(component: DataFrame) -> DataFrame:
    """Per bug: the component at its latest change; the largest text wins a tie."""
    return changelog.latest_event(
        component, key="id", time="when", value="what", time_alias="changed", value_alias="component"
    ).select(F.col("id").alias("bug_id"), "component")


def assignment_count(assigned_to: DataFrame) -> DataFrame:
    """Per bug: assignment events (distinct rows, not distinct people)."""
    return changelog.event_count(assigned_to, alias="assignments").withColumnRenamed("id", "bug_id")


def cc_count(cc: DataFrame) -> DataFrame:
    """Per bug: CC rows minus the row written when the bug was filed."""
    return changelog.event_count(cc, alias="cc", offset=-1).withColumnRenamed("id", "bug_id")


def success_rates(bugs: DataFrame, person: str, alias: str) -> DataFrame:
    """Per person: share of their bugs whose outcome is exactly FIXED."""
    return changelog.success_rate(bugs, person, F.col("outcome") == F.lit(FIXED), alias)


class Warehouse:
    """Lazily built warehouse stages over one tracker export.

    With ``stage_dir`` the fact table of each grain is written there the first time
    it is needed and read back afterwards: the rates, the category codes and every
    feature then read stored rows instead of re-running the change-log aggregates
    once per use.
    """

    def __init__(self, tracker: Tracker, stage_dir: str | None = None):
        self.tracker = tracker
        self.stage_dir = stage_dir
        self._staged: dict[str, DataFrame] = {}

    # -- reports ---------------------------------------------------------------
    @cached_property
    def reports(self) -> DataFrame:
        """Each distinct reports row once."""
        return self.tracker.reports.distinct()

    @cached_property
    def finished(self) -> DataFrame:
        return filter_finished(self.reports)

    @cached_property
    def non_duplicate(self) -> DataFrame:
        return filter_duplicates(self.reports)

    @cached_property
    def projected(self) -> DataFrame:
        return project_reports(self.reports)

    # -- stage 1: cohort ---------------------------------------------------------
    @cached_property
    def last_resolution(self) -> DataFrame:
        return last_resolution(self.tracker.log("resolution"))

    @cached_property
    def cohort(self) -> DataFrame:
        candidates = project_reports(filter_duplicates(filter_finished(self.reports))).where(
            F.col("reporter_id").isNotNull()
        )
        closed = self.last_resolution.where(F.col("assignee_id").isNotNull())
        return candidates.join(closed, "bug_id").select(*COHORT_COLUMNS)

    # -- stage 2: activity -------------------------------------------------------
    @cached_property
    def assignment_count(self) -> DataFrame:
        return assignment_count(self.tracker.log("assigned_to"))

    @cached_property
    def cc_count(self) -> DataFrame:
        return cc_count(self.tracker.log("cc"))

    @cached_property
    def activity_counts(self) -> DataFrame:
        return (
            self.cohort.select("bug_id")
            .join(self.assignment_count, "bug_id")
            .join(self.cc_count, "bug_id")
            .select("bug_id", "assignments", "cc")
        )

    def cohort_events(self, log: str) -> DataFrame:
        """Distinct rows of one change log whose bug is in the cohort."""
        members = self.cohort.select(F.col("bug_id").alias("id"))
        return changelog.distinct_events(self.tracker.log(log).join(members, "id", "left_semi"))

    # -- stage 3: opening attributes -------------------------------------------
    @cached_property
    def opening_product_rows(self) -> DataFrame:
        """Distinct product rows written by the reporter at the exact opening time."""
        anchors = self.cohort.select("bug_id", "reporter_id", "opening")
        return changelog.value_at(
            self.tracker.log("product"),
            anchors,
            on=[("id", "bug_id"), ("who", "reporter_id"), ("when", "opening")],
        ).select("id", "what", "when", "who")

    @cached_property
    def product_at_opening(self) -> DataFrame:
        return self.opening_product_rows.select(
            F.col("id").alias("bug_id"), F.col("what").alias("product")
        ).distinct()

    @cached_property
    def os_at_opening(self) -> DataFrame:
        """Product and OS set in the same edit: same bug, actor and time."""
        product = self.opening_product_rows.select(
            "id", "when", "who", F.col("what").alias("product")
        )
        op_sys = self.tracker.log("op_sys").select("id", "when", "who", F.col("what").alias("os"))
        # repeats are dropped among the few matches, where the join has already dealt them out
        return product.join(op_sys, ["id", "who", "when"]).distinct().select(
            F.col("id").alias("bug_id"), "product", "os"
        )

    # -- stage 4: component and pairs -------------------------------------------
    @cached_property
    def latest_component(self) -> DataFrame:
        return latest_component(self.tracker.log("component"))

    @cached_property
    def cohort_component(self) -> DataFrame:
        return self.cohort.join(self.latest_component, "bug_id").select(
            "bug_id", "component", "assignee_id", "reporter_id"
        )

    @cached_property
    def pair_collaboration(self) -> DataFrame:
        return changelog.pair_count(self.cohort_component, PAIR, alias="social")

    @cached_property
    def pair_representative(self) -> DataFrame:
        """Per pair: its largest bug id, that bug's component, and the pair's size."""
        return (
            self.cohort_component.groupBy(*PAIR)
            .agg(
                F.max(F.struct("bug_id", "component")).alias("rep"),
                F.count(F.lit(1)).alias("social"),
            )
            .select(
                F.col("rep.bug_id").alias("bug_id"),
                "assignee_id",
                "reporter_id",
                F.col("rep.component").alias("component"),
                "social",
            )
        )

    # -- stage 5: the fact table -------------------------------------------------
    def bugs(self, grain: str = "pair") -> DataFrame:
        """The twelve-column fact table at ``'pair'`` or ``'bug'`` grain."""
        if self.stage_dir is None:
            return self.bugs_plan(grain)
        if grain not in self._staged:
            path = f"{self.stage_dir}/bugs_{grain}"
            self.bugs_plan(grain).write.mode("errorifexists").parquet(path)
            self._staged[grain] = self.tracker.spark.read.parquet(path)
        return self._staged[grain]

    def bugs_plan(self, grain: str = "pair") -> DataFrame:
        """The fact table as one lazy plan over the raw tables."""
        if grain == "pair":
            attached = self.pair_representative.select("bug_id", "component", "social")
        elif grain == "bug":
            attached = self.cohort_component.join(self.pair_collaboration, PAIR).select(
                "bug_id", "component", "social"
            )
        else:
            raise ValueError(f"grain must be 'pair' or 'bug', not {grain!r}")
        return (
            self.cohort.join(attached, "bug_id")
            .join(self.activity_counts, "bug_id")
            .join(self.os_at_opening, "bug_id")
            .select(*BUGS_COLUMNS)
        )

    # -- stage 6: rates -----------------------------------------------------------
    def assignee_success(self, bugs: DataFrame | None = None) -> DataFrame:
        return success_rates(self.bugs() if bugs is None else bugs, "assignee_id", "success_assignee")

    def reporter_success(self, bugs: DataFrame | None = None) -> DataFrame:
        return success_rates(self.bugs() if bugs is None else bugs, "reporter_id", "success_reporter")

    def bugs_with_rates(self, grain: str = "pair") -> DataFrame:
        return with_rates(self.bugs(grain))

    def success_rates_by_role(self, grain: str = "bug") -> DataFrame:
        """Per person and role (assignee, reporter): bugs, fixed bugs and their share."""
        bugs = self.bugs(grain)
        fixed = F.col("outcome") == F.lit(FIXED)
        parts = []
        for role, column in (("assignee", "assignee_id"), ("reporter", "reporter_id")):
            parts.append(
                bugs.groupBy(F.col(column).alias("person_id")).agg(
                    F.lit(role).alias("role"),
                    F.count(F.lit(1)).alias("bugs"),
                    F.count_if(fixed).cast("bigint").alias("fixed"),
                )
            )
        return (
            parts[0]
            .unionByName(parts[1])
            .withColumn("rate", F.col("fixed").cast("double") / F.col("bugs").cast("double"))
        )


def with_rates(bugs: DataFrame) -> DataFrame:
    """Star join of bugs rows with the rates computed over those same rows.

    The rate tables have one row per person, so each join is key-unique on one side;
    adaptive execution broadcasts them when their measured size is small and keeps a
    shuffle join otherwise.
    """
    assignees = success_rates(bugs, "assignee_id", "success_assignee")
    reporters = success_rates(bugs, "reporter_id", "success_reporter")
    return bugs.join(assignees, "assignee_id").join(reporters, "reporter_id").select(
        *BUGS_COLUMNS, "success_assignee", "success_reporter"
    )
