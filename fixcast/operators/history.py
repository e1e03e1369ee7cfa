"""Step functions over time: what a change log said at any moment, and running totals.

A change log ``(id, what, when, who)`` describes one value per entity that holds until the
next change. ``value_history`` turns it into validity intervals, ``standing_at`` looks
values up as of one moment per entity, and ``totals_before`` gives running sums along a
key's timeline.

If several values share a time, the largest one by code point counts, so no result depends
on the order of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Width of the slices, in units of time, into which ``totals_before`` cuts a timeline.
SLICE = 30 * 86_400


def value_history(log: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """``(*keys, value, valid_from, valid_to)``: one row for each value an entity held.

    A value equal to the one before it continues that row. ``valid_to`` is the next row's
    ``valid_from`` and null for the last. The rows of one key neither overlap nor leave gaps.
    """
    timeline = Window.partitionBy(*keys).orderBy("valid_from")
    steps = log.groupBy(*keys, F.col("when").alias("valid_from")).agg(F.max("what").alias("value"))
    changed = ~F.col("value").eqNullSafe(F.lag("value").over(timeline)) | (F.row_number().over(timeline) == 1)
    return (
        steps.withColumn("_changed", changed)
        .where("_changed")
        .select(*keys, "value", "valid_from", F.lead("valid_from").over(timeline).alias("valid_to"))
    )


def tagged(logs: dict[str, DataFrame], tag: str = "attribute") -> DataFrame:
    """The rows of several logs under one another, each with its log's name."""
    return reduce(DataFrame.unionByName, [log.select(F.lit(name).alias(tag), "id", "what", "when") for name, log in logs.items()])


def standing_at(moments: DataFrame, logs: dict[str, DataFrame], at: Column, key: str = "id") -> DataFrame:
    """``moments``, one row per ``key``, with a column per log: its value standing at ``at``.

    The value is ``''`` where the log has no row for the entity by then. All logs meet the
    moments in one join, and one aggregate keeps the latest row of each log.
    """
    asked = moments.select(F.col(key).alias("id"), at.alias("_at"))
    rows = tagged(logs).join(asked, "id").where(F.col("when") <= F.col("_at"))
    latest = [F.max(F.when(F.col("attribute") == name, F.struct("when", "what"))).alias(name) for name in logs]
    found = rows.groupBy(F.col("id").alias(key)).agg(*latest)
    values = found.select(key, *[F.col(name)["what"].alias(name) for name in logs])
    return moments.join(values, key, "left").fillna("", list(logs))


def last_values(logs: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """``key`` and a column per log: the last value of each entity, null where a log has no row."""
    latest = [F.max(F.when(F.col("attribute") == name, F.struct("when", "what"))).alias(name) for name in logs]
    found = tagged(logs).groupBy("id").agg(*latest)
    return found.select(F.col("id").alias(key), *[F.col(name)["what"].alias(name) for name in logs])


def totals_before(rows: DataFrame, key: str, time: str, values: Sequence[str], width: int = SLICE) -> DataFrame:
    """``rows`` with every column of ``values`` replaced by its sum over the earlier rows of the key.

    Earlier means a strictly smaller ``time``. A key's timeline is cut into slices of
    ``width``: sums per slice are carried forward, and rows are only ordered within their
    slice. So a key that holds a large share of all rows is still spread over many tasks.
    """
    cut = rows.withColumn("_slice", F.floor(F.col(time) / F.lit(width)))
    earlier_slices = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        cut.groupBy(key, "_slice")
        .agg(*[F.sum(v).alias(v) for v in values])
        .select(key, "_slice", *[F.coalesce(F.sum(v).over(earlier_slices), F.lit(0)).alias(f"_{v}") for v in values])
    )
    earlier = Window.partitionBy(key, "_slice").orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    sums = [(F.coalesce(F.sum(v).over(earlier), F.lit(0)) + F.col(f"_{v}")).cast("bigint").alias(v) for v in values]
    others = [c for c in rows.columns if c not in values]
    return cut.join(carried, [key, "_slice"]).select(*others, *sums)
