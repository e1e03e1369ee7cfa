"""What the tracker looked like at any moment in the past.

- ``attribute_history``: the change logs as one table of validity intervals.
- ``opening_features``: what was known about a report and its reporter when it was filed.
- ``monthly_backlog``: reports per product and status at the end of every month.
- ``time_to_resolution``: a survival curve per product that counts open reports too.
- ``workflow_report``: moves from status to status, how often and after how long.
- ``release_report``: reports, fixes and time to a fix per product and version.
- ``snapshot_mismatches``: reports whose current state contradicts their own log.
- ``attribute_information``: how much each attribute known at filing says about a fix.

All of them compare text exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixcast.functions import encoders
from fixcast.operators import history
from fixcast.plans.warehouse import DUPLICATE, FINISHED_STATUSES, FIXED, Warehouse
from fixcast.schemas import LOG_TABLES

#: Logs whose rows replace a value; rows of ``cc`` add to a list.
VALUE_LOGS = tuple(name for name in LOG_TABLES if name != "cc")
#: Attributes set when a report is filed.
FILED = ("product", "op_sys", "component", "priority", "severity", "versions")
DAY = 86_400
#: Neighbouring values that are counted together while a median is looked for.
MEDIAN_SLICE = 1 << 15


def _logs(wh: Warehouse, names) -> dict[str, DataFrame]:
    return {name: wh.tracker.log(name) for name in names}


def _reports(wh: Warehouse) -> DataFrame:
    """Each report id once."""
    return wh.reports.withColumnRenamed("id", "bug_id").dropDuplicates(["bug_id"])


def is_open() -> Column:
    return ~F.col("current_status").isin(*FINISHED_STATUSES)


def _days(seconds: Column) -> Column:
    return seconds / F.lit(float(DAY))


def attribute_history(wh: Warehouse) -> DataFrame:
    """``(bug_id, attribute, value, valid_from, valid_to)`` over all logs but ``cc``."""
    rows = history.value_history(history.tagged(_logs(wh, VALUE_LOGS)), ("attribute", "id"))
    return rows.select(F.col("id").alias("bug_id"), "attribute", "value", "valid_from", "valid_to")


# -- what was known at filing --------------------------------------------------------------
def _closed_periods(wh: Warehouse) -> DataFrame:
    """``(bug_id, fixed, valid_from, valid_to)``: the times a report stood as resolved, but not as a duplicate."""
    periods = history.value_history(wh.tracker.log("resolution"))
    return periods.where(~F.col("value").isin("", DUPLICATE)).select(
        F.col("id").alias("bug_id"), (F.col("value") == FIXED).cast("int").alias("fixed"), "valid_from", "valid_to"
    )


def reporter_record(wh: Warehouse) -> DataFrame:
    """``(bug_id, reporter_filed, reporter_closed, reporter_fixed)`` per report with a reporter.

    The reporter's earlier reports, and how many of them stood as closed and as fixed one
    second before this one was opened. Filing, closing and reopening become +1 and -1 on the
    reporter's timeline, and every new report reads the running sums there. A report
    counts as closed only from its own opening on.
    """
    reports = _reports(wh).where("reporter is not null").select("bug_id", "reporter", "opening")
    closed = _closed_periods(wh).join(reports, "bug_id").withColumn("start", F.greatest("valid_from", "opening"))
    closed = closed.where("valid_to is null or valid_to > start")
    none = F.lit(None).cast("bigint")
    filed = reports.select("reporter", F.col("opening").alias("time"), "bug_id", F.lit(1).alias("filed"), F.lit(0).alias("closed"), F.lit(0).alias("fixed"))
    begin = closed.select("reporter", F.col("start").alias("time"), none.alias("bug_id"), F.lit(0).alias("filed"), F.lit(1).alias("closed"), "fixed")
    end = closed.where("valid_to is not null").select(
        "reporter", F.col("valid_to").alias("time"), none.alias("bug_id"), F.lit(0).alias("filed"), F.lit(-1).alias("closed"), (-F.col("fixed")).alias("fixed")
    )
    timeline = history.totals_before(filed.unionByName(begin).unionByName(end), "reporter", "time", ("filed", "closed", "fixed"))
    return timeline.where("bug_id is not null").select("bug_id", *[F.col(c).alias(f"reporter_{c}") for c in ("filed", "closed", "fixed")])


def opening_features(wh: Warehouse) -> DataFrame:
    """One row per report, open or finished: what was known when it was filed, and its label.

    No log row dated after the opening can change a column other than ``label``, so a
    classifier fitted on finished reports sees open ones just as they were.
    """
    counts = ("reporter_filed", "reporter_closed", "reporter_fixed")
    filed = history.standing_at(
        _reports(wh).select("bug_id", "opening", F.col("reporter").alias("reporter_id")),
        _logs(wh, ("product", "op_sys", "component")), F.col("opening"), "bug_id",
    )
    labels = wh.cohort.select("bug_id", encoders.label("outcome").cast("int").alias("label"))
    return (
        filed.join(reporter_record(wh), "bug_id", "left")
        .join(labels, "bug_id", "left")
        .fillna(0, list(counts))
        .select("bug_id", "opening", "reporter_id", "product", F.col("op_sys").alias("os"), "component", *counts, "label")
    )


# -- the tracker over time ------------------------------------------------------------------
def _month(when: Column) -> Column:
    """Months since January of the year 0, in UTC whatever the session's time zone is."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(when / F.lit(DAY)).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def monthly_backlog(wh: Warehouse) -> DataFrame:
    """``(month, product, status, reports)``: reports in each state at the end of each month.

    A report's last state of a month is +1 in that month, and -1 in the month of its next
    change. Running sums over these few changes per product and status give the counts, and
    only a state's own total is repeated for the months in which nothing changed.
    """
    logs = history.tagged(_logs(wh, ("bug_status", "product"))).withColumn("month", _month(F.col("when")))
    latest = [F.max(F.when(F.col("attribute") == name, F.struct("when", "what"))).alias(name) for name in ("bug_status", "product")]
    by_month = logs.groupBy("id", "month").agg(*latest)
    past = Window.partitionBy("id").orderBy("month")
    states = by_month.select(
        "id", "month",
        F.last(F.col("bug_status.what"), ignorenulls=True).over(past).alias("status"),
        F.coalesce(F.last(F.col("product.what"), ignorenulls=True).over(past), F.lit("")).alias("product"),
        F.lead("month").over(past).alias("until"),
    ).where("status is not null")
    begin = states.select("month", "product", "status", F.lit(1).alias("change"))
    end = states.where("until is not null").select(F.col("until").alias("month"), "product", "status", F.lit(-1).alias("change"))
    changes = begin.unionByName(end).groupBy("month", "product", "status").agg(F.sum("change").alias("change"))

    last = wh.tracker.log("bug_status").agg(F.max(_month(F.col("when")))).scalar()
    series = Window.partitionBy("product", "status").orderBy("month")
    counts = changes.where(F.col("month") <= last).select(
        "month", "product", "status", F.sum("change").over(series).alias("reports"), (F.lead("month").over(series) - 1).alias("stays")
    )
    months = F.explode(F.sequence("month", F.coalesce("stays", last)))
    return counts.where("reports > 0").select(months.alias("m"), "product", "status", "reports").select(
        F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("month"), "product", "status", "reports"
    )


def time_to_resolution(wh: Warehouse) -> DataFrame:
    """``(product, days, at_risk, resolved, open_share)``: the Kaplan-Meier curve per product.

    Finished reports end when they were resolved. Open ones are followed up to the log's last
    resolution and then leave the curve without counting as resolved. The windows run over
    distinct numbers of days, not over reports.
    """
    end = wh.tracker.log("resolution").agg(F.max("when")).scalar()
    resolved = wh.cohort.select("bug_id", (F.col("closing") - F.col("opening")).alias("lasted"), F.lit(1).alias("resolved"))
    still_open = _reports(wh).where(is_open()).select("bug_id", (end - F.col("opening")).alias("lasted"), F.lit(0).alias("resolved"))
    products = history.last_values(_logs(wh, ("product",)), "bug_id")
    days = F.greatest(F.floor(F.coalesce("lasted", F.lit(0)) / DAY), F.lit(0)).cast("bigint")
    per_day = (
        resolved.unionByName(still_open)
        .join(products, "bug_id", "left")
        .groupBy(F.coalesce("product", F.lit("")).alias("product"), days.alias("days"))
        .agg(F.count("*").alias("reports"), F.sum("resolved").alias("resolved"))
    )
    from_here = Window.partitionBy("product").orderBy(F.desc("days"))
    stays = F.product(1 - F.col("resolved") / F.col("at_risk")).over(Window.partitionBy("product").orderBy("days"))
    return (
        per_day.withColumn("at_risk", F.sum("reports").over(from_here))
        .where("resolved > 0")
        .select("product", "days", "at_risk", "resolved", F.round(stays, 12).alias("open_share"))
    )


# -- reports for the people who run the tracker -----------------------------------------------
def workflow_report(wh: Warehouse) -> DataFrame:
    """Per product and pair of statuses: moves, reports, share of all moves, and median days before the move.

    ``to_status`` is null for reports that are still in ``from_status``.
    """
    timeline = Window.partitionBy("id").orderBy("valid_from")
    stays = history.value_history(wh.tracker.log("bug_status")).withColumn("to_status", F.lead("value").over(timeline))
    products = history.last_values(_logs(wh, ("product",)))
    keys = ["product", "from_status", "to_status"]
    moves = (
        stays.join(products, "id", "left")
        .select(F.coalesce("product", F.lit("")).alias("product"), F.col("value").alias("from_status"), "to_status", "id", (F.col("valid_to") - F.col("valid_from")).alias("seconds"))
        # one row per length of stay, so that a median never needs all stays in one task
        .groupBy(*keys, "id", "seconds").agg(F.count("*").alias("n"))
    )
    counts = moves.groupBy(*keys).agg(F.sum("n").alias("moves"), F.count_distinct("id").alias("reports"))
    medians = weighted_median(moves.where("to_status is not null"), keys, "seconds", "n")
    per_status = Window.partitionBy("product", "from_status")
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys]
    joined = counts.withColumn("share", F.col("moves") / F.sum("moves").over(per_status)).alias("c").join(medians.alias("m"), same, "left")
    return joined.select(*[f"c.{k}" for k in keys], "moves", "reports", "share", _days(F.col("median")).alias("median_days"))


def weighted_median(rows: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """``(*keys, median)``: the mean of the middle two values, each counted ``weight`` times.

    Weights are summed up per slice of ``MEDIAN_SLICE`` values first. Only the one or two slices in the
    middle are looked at value by value, so no task orders all values of a key.
    """
    sums = rows.groupBy(*keys, F.floor(F.col(value) / MEDIAN_SLICE).alias("_slice"), value).agg(F.sum(weight).alias("_n"))
    middle = middle_slices(sums, keys).select(*[F.col(c).alias(f"_m{c}") for c in (*keys, "_slice")], "_before", "_low", "_high")
    near = sums.join(middle, [F.col(c).eqNullSafe(F.col(f"_m{c}")) for c in (*keys, "_slice")])
    end = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_slice").orderBy(value))

    def holds(rank: str) -> Column:
        return (F.col("_end") - F.col("_n") < F.col(rank)) & (F.col(rank) <= F.col("_end"))

    both = F.max(F.when(holds("_low"), F.col(value))) + F.max(F.when(holds("_high"), F.col(value)))
    return near.withColumn("_end", end).groupBy(*keys).agg((both / 2).alias("median"))


def middle_slices(sums: DataFrame, keys: list[str]) -> DataFrame:
    """The slices that hold a key's middle two places, ``_low`` and ``_high``, and the weight ``_before`` them."""
    group = Window.partitionBy(*keys)
    slices = sums.groupBy(*keys, "_slice").agg(F.sum("_n").alias("_n"))
    ranked = slices.withColumn("_end", F.sum("_n").over(group.orderBy("_slice"))).withColumn("_all", F.sum("_n").over(group))
    return ranked.select(
        *keys, "_slice", "_end", (F.col("_end") - F.col("_n")).alias("_before"),
        F.floor((F.col("_all") + 1) / 2).alias("_low"), (F.floor(F.col("_all") / 2) + 1).alias("_high"),
    ).where("_before < _high and _low <= _end")


def release_report(wh: Warehouse) -> DataFrame:
    """Per product and version: reports, severe ones, those still open or fixed, and median days to a fix."""
    keys = ["product", "version"]
    values = history.last_values(_logs(wh, ("product", "versions", "severity")), "bug_id")
    fixes = wh.cohort.where(F.col("outcome") == FIXED).select("bug_id", (F.col("closing") - F.col("opening")).alias("seconds"))
    reports = (
        _reports(wh).where(F.col("current_resolution") != DUPLICATE)
        .join(values, "bug_id", "left").fillna("", ["product", "versions", "severity"])
        .join(fixes, "bug_id", "left").withColumnRenamed("versions", "version")
    )
    counts = reports.groupBy(*keys).agg(
        F.count("*").alias("reports"),
        F.count_if(F.col("severity").isin("blocker", "critical")).alias("severe"),
        F.count_if(is_open()).alias("still_open"),
        F.count("seconds").alias("fixed"),
    )
    medians = weighted_median(reports.where("seconds is not null").withColumn("n", F.lit(1)), keys, "seconds", "n")
    return counts.join(medians, keys, "left").select(*keys, "reports", "severe", "still_open", "fixed", _days(F.col("median")).alias("median_days"))


def snapshot_mismatches(wh: Warehouse) -> DataFrame:
    """``(bug_id, field, current_value, logged_value, reason)`` where a report contradicts its log.

    The reason is ``missing`` (no log row), ``spelling`` (only case or outer spaces differ),
    ``tie`` (the current value is another one dated at the log's last moment) or ``conflict``.
    """
    sides = {"status": ("current_status", "bug_status"), "resolution": ("current_resolution", "resolution")}
    fields = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(c).alias("current_value")) for f, (c, _) in sides.items()]))
    current = _reports(wh).select("bug_id", fields.alias("f")).select("bug_id", "f.*")
    logged = history.tagged({f: wh.tracker.log(log) for f, (_, log) in sides.items()}, "field").groupBy(F.col("id").alias("bug_id"), "field", "when").agg(
        F.max("what").alias("logged_value"), F.collect_set("what").alias("at_once")
    )
    last = logged.groupBy("bug_id", "field").agg(F.max(F.struct("when", "logged_value", "at_once")).alias("last"))

    def plain(c: str) -> Column:
        ascii_upper, ascii_lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
        return F.translate(F.trim(c), ascii_upper, ascii_lower)

    reason = (
        F.when(F.col("last").isNull(), "missing")
        .when(plain("current_value") == plain("logged_value"), "spelling")
        .when(F.array_contains("last.at_once", F.col("current_value")), "tie")
        .otherwise("conflict")
    )
    both = current.join(last, ["bug_id", "field"], "left").withColumn("logged_value", F.coalesce("last.logged_value", F.lit("")))
    return both.where(F.col("current_value") != F.col("logged_value")).select("bug_id", "field", "current_value", "logged_value", reason.alias("reason"))


def attribute_information(wh: Warehouse) -> DataFrame:
    """``(attribute, value_count, bits, chance_bits)``: mutual information of each attribute at filing and a fix.

    ``chance_bits`` is about what an attribute without influence would show.
    """
    bugs = wh.cohort.select("bug_id", "opening", (F.col("outcome") == FIXED).alias("fixed"))
    values = history.standing_at(bugs, _logs(wh, FILED), F.col("opening"), "bug_id")
    pairs = values.select("fixed", F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in FILED])).alias("p"))
    joint = pairs.groupBy("p.attribute", "p.value", "fixed").agg(F.count("*").alias("n"))
    every, of_value, of_answer = (Window.partitionBy("attribute", *keys) for keys in ((), ("value",), ("fixed",)))
    shares = joint.select(
        "attribute", "value", "n", F.sum("n").over(every).alias("all"),
        (F.col("n") * F.sum("n").over(every) / (F.sum("n").over(of_value) * F.sum("n").over(of_answer))).alias("lift"),
    )
    sums = shares.groupBy("attribute").agg(
        F.count_distinct("value").alias("value_count"), F.sum(F.col("n") / F.col("all") * F.log2("lift")).alias("bits"), F.max("all").alias("n")
    )
    chance = (F.col("value_count") - 1) / (2 * F.col("n") * F.log(F.lit(2.0)))
    names = wh.tracker.spark.createDataFrame([(a,) for a in FILED], "attribute string")
    # rounding noise below zero and a negative zero both read as 0
    bits = F.greatest(F.round("bits", 9), F.lit(0.0))
    return names.join(sums, "attribute", "left").select(
        "attribute", F.coalesce("value_count", F.lit(0)).alias("value_count"), F.when(F.col("n").isNotNull(), bits).alias("bits"), F.round(chance, 9).alias("chance_bits")
    )
