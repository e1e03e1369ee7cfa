"""Which open reports will be resolved within the next 30 days?

The job takes snapshots of the tracker, one every 30 days. A snapshot shows each report that was open
at its moment as the logs described it then, and whether it was resolved within the
following 30 days. A classifier learns from the past snapshots and scores the newest one.

This is done for two moments. ``open`` is the last moment of the status log, whose outcome nobody
knows yet. ``test`` lies 30 days before the last filing, so its scores can be checked. Its
snapshots end at that moment, and nothing dated later can change its scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixcast.operators import history
from fixcast.plans.features import materialize
from fixcast.plans.warehouse import FINISHED_STATUSES, Warehouse

DAY = 86_400
AHEAD = 30 * DAY
#: Past snapshots to learn from, for each moment that is scored.
PAST = 6
VALUES, EVENTS = ("bug_status", "product", "component"), ("assigned_to", "cc")
#: Marks the filing of a report among the rows of the logs.
REPORT = "report"


def spans(rows: DataFrame, last: dict[str, int]) -> DataFrame:
    """Rows ``(attribute, id, what, when)`` summed up per report, part and span between two snapshots.

    Span ``n`` ends with the snapshot that is ``n`` back, and -1 is the time that the scored snapshot looks
    ahead. A row falls into one span only, however many snapshots there are.
    """
    parts = F.explode(F.array(*[F.struct(F.lit(part).alias("part"), F.lit(moment).cast("bigint").alias("last")) for part, moment in last.items()]))
    span = F.least(F.floor((F.col("last") - F.col("when")) / AHEAD), F.lit(PAST))
    is_log = {name: F.col("attribute") == name for name in (REPORT, *VALUES, *EVENTS)}
    finished = is_log["bug_status"] & F.col("what").isin(*FINISHED_STATUSES)
    return (
        rows.withColumn("_p", parts).select("*", "_p.*").withColumn("span", span).where("span >= -1")
        .groupBy(F.col("id").alias("bug_id"), "part", "last", "span").agg(
            *[F.max(F.when(is_log[name], F.struct("when", "what"))).alias(name) for name in (REPORT, *VALUES)],
            *[F.count_if(is_log[name]).alias(name) for name in EVENTS],
            F.max(F.when(~is_log[REPORT], F.col("when"))).alias("touched"),
            F.max(finished.cast("int")).alias("finished"),
        )
    )


def snapshots(wh: Warehouse) -> DataFrame:
    """One row per snapshot and report open then: what the logs said, and ``label``.

    ``back`` counts the snapshots from the scored one, which is 0. Running totals over a report's few spans
    give its state at the end of each, which holds for all snapshots until its next span.
    """
    reports = wh.reports.select(F.col("id").alias("bug_id"), "opening", "reporter").dropDuplicates(["bug_id"])
    filed, logged = reports.agg(F.max("opening")).first()[0], wh.tracker.log("bug_status").agg(F.max("when")).first()[0]
    last = {part: moment for part, moment in (("test", filed and filed - AHEAD), ("open", logged)) if moment is not None}
    if not last:
        last = {"open": 0}

    rows = history.tagged({name: wh.tracker.log(name) for name in (*VALUES, *EVENTS)}).unionByName(
        reports.select(F.lit(REPORT).alias("attribute"), F.col("bug_id").alias("id"), F.col("reporter").cast("string").alias("what"), F.col("opening").alias("when"))
    )
    order = Window.partitionBy("bug_id", "part").orderBy(F.desc("span"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = spans(rows, last).select(
        "bug_id", "part", "last", "span",
        *[F.max(name).over(so_far).alias(name) for name in (REPORT, *VALUES, "touched")],
        *[F.sum(name).over(so_far).alias(name) for name in EVENTS],
        (F.coalesce(F.lead("span").over(order), F.lit(-1)) + 1).alias("until"),
        F.coalesce(F.lead("finished").over(order), F.lit(0)).alias("finished_next"),
    )

    def damped_days(since: Column) -> Column:
        return F.log1p(F.greatest(F.col("moment") - since, F.lit(0)) / DAY)

    status, opening = F.coalesce("bug_status.what", F.lit("")), F.col(REPORT)["when"]
    return (
        states.where((F.col("span") >= 0) & F.col(REPORT).isNotNull() & ~status.isin(*FINISHED_STATUSES))
        .withColumn("back", F.explode(F.sequence("until", "span")))
        .withColumn("moment", F.col("last") - F.col("back") * AHEAD)
        .select(
            "bug_id", "part", F.col("back").cast("int").alias("back"), status.alias("status"),
            *[F.coalesce(f"{name}.what", F.lit("")).alias(name) for name in ("product", "component")],
            F.coalesce(F.col(REPORT)["what"], F.lit("")).alias("reporter"),
            damped_days(opening).alias("age"),
            F.floor(damped_days(opening) * 2).cast("string").alias("age_group"),
            damped_days(F.coalesce("touched", opening)).alias("quiet"),
            F.floor(damped_days(F.coalesce("touched", opening)) * 2).cast("string").alias("quiet_group"),
            *[F.log1p(name).alias(name) for name in EVENTS],
            # only the span right after a snapshot is within its days ahead
            F.when(F.col("back") == F.col("until"), F.col("finished_next")).otherwise(0).alias("label"),
        )
    )


def resolution_forecast(wh: Warehouse, folder: str) -> DataFrame:
    """``(bug_id, part, label, score)``: the chance of each open report to be resolved within 30 days.

    ``label`` is null in part ``open``. If the past snapshots hold one outcome only, or none,
    every score is their mean outcome, or 0.5. Snapshots are stored in ``folder``.
    """
    rows, scored = materialize(snapshots(wh), folder), []
    for part in ("test", "open"):
        past, asked = (rows.where((F.col("part") == part) & now) for now in (F.col("back") > 0, F.col("back") == 0))
        mean, kinds = past.agg(F.avg("label"), F.count_distinct("label")).first()
        if kinds == 2:
            inputs = [c for c in rows.columns if c not in ("bug_id", "part", "back", "label")]
            model = Pipeline(stages=[
                FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=1 << 16),
                LogisticRegression(labelCol="label", regParam=0.003, standardization=False, maxIter=50),
            ]).fit(past)
            asked = model.transform(asked).withColumn("score", vector_to_array("probability")[1])
        else:
            asked = asked.withColumn("score", F.lit(0.5 if mean is None else float(mean)))
        label = F.col("label") if part == "test" else F.lit(None).cast("int")
        scored.append(asked.select("bug_id", "part", label.alias("label"), "score"))
    return scored[0].unionByName(scored[1])
