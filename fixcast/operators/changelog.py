"""Generic operators over entity change logs.

A change log has one row per change of one attribute of one entity:
``(id, what, when, who)``. These operators work for any such log and any entity
key; the bug-specific choices live in ``fixcast.plans.warehouse``.

All of them count an exact repeated row once. Deduplication shuffles on the whole
row, which spreads even a single very hot entity evenly; the per-entity aggregate
that follows combines map-side first, so a hot key costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_events(log: DataFrame) -> DataFrame:
    """Each exact row once."""
    return log.distinct()


def latest_event(
    log: DataFrame,
    key: str = "id",
    time: str = "when",
    value: str = "who",
    time_alias: str = "when",
    value_alias: str = "value",
) -> DataFrame:
    """Per key: the latest time, and the largest value among rows at that time.

    Ties at the latest time go to the largest value, so the result never depends on
    row order. A null value never wins over a non-null one (nulls sort first); the
    value is null only if every row at that time has none. The arg-max is one
    aggregate of ``max(struct(time, value))``, reduced map-side before the shuffle.
    Repeated rows cannot change a maximum, so no deduplication is needed.
    """
    ranked = F.max(F.struct(F.col(time).alias("t"), F.col(value).alias("v"))).alias("m")
    out = log.groupBy(key).agg(ranked)
    return out.select(
        F.col(key), F.col("m.t").alias(time_alias), F.col("m.v").alias(value_alias)
    )


def event_count(log: DataFrame, key: str = "id", alias: str = "events", offset: int = 0) -> DataFrame:
    """Per key: number of distinct rows, plus ``offset``."""
    return (
        distinct_events(log)
        .groupBy(key)
        .agg((F.count(F.lit(1)) + F.lit(offset)).cast("bigint").alias(alias))
    )


def value_at(
    log: DataFrame,
    anchors: DataFrame,
    on: list[tuple[str, str]],
) -> DataFrame:
    """Distinct log rows that match an anchor exactly on every ``(log_col, anchor_col)``.

    An equality join on all the columns (not an as-of match): a row one second later
    or by another actor does not match. Hashing on every key column spreads a hot
    entity across tasks. Repeats are dropped among the few matches, not in the whole log.
    """
    cond = [log[lc] == anchors[ac] for lc, ac in on]
    return log.join(anchors, on=cond, how="inner").distinct()


def pair_count(df: DataFrame, pair: list[str], alias: str = "pairs") -> DataFrame:
    """Rows per distinct ordered pair (or any key tuple), combined map-side."""
    return df.groupBy(*pair).agg(F.count(F.lit(1)).alias(alias))


def success_rate(df: DataFrame, key: str, success: Column, alias: str) -> DataFrame:
    """Per key: share of rows where ``success`` holds, unsmoothed."""
    return df.groupBy(key).agg(
        (F.count_if(success).cast("double") / F.count(F.lit(1)).cast("double")).alias(alias)
    )
