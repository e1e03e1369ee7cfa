"""Exact and approximate quantiles of many numeric columns at once.

``percentile`` (exact) keeps every distinct value of a column in one task, which does
not survive a large table. ``exact_quantiles`` instead:

1. brackets each target rank with two approximate quantiles (``percentile_approx``,
   whose rank error is at most ``n / accuracy``), so the target value must lie
   between the two bracket values;
2. counts, in one pass, the rows below each bracket and the rows per distinct value
   inside it (combined map-side, so repeated values cost nothing);
3. walks the cumulative counts of the few distinct values inside each bracket to
   the target rank.

The only data reaching the Spark driver are the bracket values and per-bracket counts:
a few numbers per column and target.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000


def approx_quantiles(
    df: DataFrame, columns: tuple[str, ...], probs: tuple[float, ...], accuracy: int = DEFAULT_ACCURACY
) -> dict[str, list[float]]:
    """Per column, values whose rank is within ``n / accuracy`` of ``p * n``."""
    row = df.agg(
        *[F.percentile_approx(c, list(probs), accuracy).alias(c) for c in columns]
    ).first()
    return {c: [float(v) for v in row[c]] if row[c] is not None else [None] * len(probs) for c in columns}


def _interpolation_ranks(n: int, p: float) -> tuple[int, int, float]:
    pos = p * (n - 1)
    lo = math.floor(pos)
    return lo, min(lo + 1, n - 1), pos - lo


def exact_quantiles(
    df: DataFrame,
    columns: tuple[str, ...],
    probs: tuple[float, ...],
    accuracy: int = DEFAULT_ACCURACY,
) -> dict[str, list[float | None]]:
    """Linear-interpolation quantiles (value at position ``p (n - 1)``) per column.

    Null values are ignored; a column with no values gives ``None``.
    """
    counts = df.agg(
        *[F.count(c).alias(f"n_{i}") for i, c in enumerate(columns)],
        *[F.min(c).alias(f"min_{i}") for i, c in enumerate(columns)],
        *[F.max(c).alias(f"max_{i}") for i, c in enumerate(columns)],
    ).first()
    margin = 2.0 / accuracy
    # Every target: (column index, rank) and the bracket probabilities around it.
    targets: dict[tuple[int, int], tuple[float, float]] = {}
    for i, c in enumerate(columns):
        n = counts[f"n_{i}"]
        if not n:
            continue
        for p in probs:
            lo, hi, _ = _interpolation_ranks(n, p)
            for k in (lo, hi):
                targets[(i, k)] = (max(0.0, k / n - margin), min(1.0, (k + 1) / n + margin))
    if not targets:
        return {c: [None] * len(probs) for c in columns}

    bracket_probs: dict[int, list[float]] = {}
    for (i, _), (a, b) in targets.items():
        bracket_probs.setdefault(i, [])
        bracket_probs[i] += [a, b]
    approx = df.agg(
        *[
            F.percentile_approx(columns[i], sorted(set(ps)), accuracy).alias(f"q_{i}")
            for i, ps in bracket_probs.items()
        ]
    ).first()
    bounds: dict[tuple[int, int], tuple[float, float]] = {}
    for (i, k), (a, b) in targets.items():
        ps = sorted(set(bracket_probs[i]))
        values = approx[f"q_{i}"]
        low = counts[f"min_{i}"] if a == 0.0 else values[ps.index(a)]
        high = counts[f"max_{i}"] if b == 1.0 else values[ps.index(b)]
        bounds[(i, k)] = (float(low), float(high))

    # Targets of one column often share a bracket (few distinct values): count each
    # (column, bracket) once.
    brackets = sorted({(i, lo, hi) for (i, _), (lo, hi) in bounds.items()})
    bracket_of = {key: brackets.index((key[0], *bounds[key])) for key in bounds}
    below = df.agg(
        *[F.count_if(F.col(columns[i]) < F.lit(lo)).alias(f"b_{j}") for j, (i, lo, _) in enumerate(brackets)]
    ).first()
    inside = F.array(
        *[
            F.when(
                F.col(columns[i]).between(F.lit(lo), F.lit(hi)),
                F.struct(F.lit(j).alias("target"), F.col(columns[i]).cast("double").alias("value")),
            )
            for j, (i, lo, hi) in enumerate(brackets)
        ]
    )
    per_value = (
        df.select(F.explode(F.filter(inside, lambda t: t.isNotNull())).alias("t"))
        .groupBy("t.target", "t.value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = Window.partitionBy("target").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    cumulative = per_value.withColumn("before", F.coalesce(F.sum("rows").over(order), F.lit(0)))
    keys = sorted(bounds)
    # Per target rank: its bracket and its rank among the bracket's values.
    wanted = {key: (bracket_of[key], key[1] - below[f"b_{bracket_of[key]}"]) for key in keys}
    conditions = None
    for j, offset in set(wanted.values()):
        cond = (F.col("target") == j) & (F.col("before") <= offset) & (F.col("before") + F.col("rows") > offset)
        conditions = cond if conditions is None else conditions | cond
    hits = cumulative.where(conditions).select("target", "before", "rows", "value").collect()
    found = {}
    for key, (j, offset) in wanted.items():
        for r in hits:
            if r["target"] == j and r["before"] <= offset < r["before"] + r["rows"]:
                found[key] = r["value"]
    missing = [key for key in keys if key not in found]
    if missing:
        raise RuntimeError(f"quantile brackets missed their targets: {missing}")

    out: dict[str, list[float | None]] = {}
    for i, c in enumerate(columns):
        n = counts[f"n_{i}"]
        if not n:
            out[c] = [None] * len(probs)
            continue
        vals = []
        for p in probs:
            lo, hi, frac = _interpolation_ranks(n, p)
            v_lo, v_hi = found[(i, lo)], found[(i, hi)]
            vals.append(v_lo + (v_hi - v_lo) * frac)
        out[c] = vals
    return out
