"""Profiles of the unscaled features and the label: the tables behind box plots and
the correlation chart.

- ``box_stats``: quartiles by linear interpolation and whiskers at the furthest values
  within 1.5 IQR of the box (never inside the box).
- ``box_outliers``: every value beyond its variable's whiskers.
- ``correlation_matrix``: Pearson correlation of every ordered pair of variables; null
  when either is constant.
- ``label_correlation``: each feature against the label.
- ``box_stats_approx``: quartiles from a rank-bounded sketch, for very large inputs.
- ``split_profile``: rows, mean and quartiles of every variable per split.

Every statistic is a one-pass aggregate over the wide feature rows (quartiles take a
few such passes, see ``fixcast.operators.quantiles``); nothing is gathered per row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixcast.operators.quantiles import DEFAULT_ACCURACY, approx_quantiles, exact_quantiles
from fixcast.schemas import FEATURES, VARIABLES

QUARTILES = (0.25, 0.5, 0.75)
WHISKER_REACH = 1.5


def _stats_frame(spark, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def box_summary(matrix: DataFrame, variables: tuple[str, ...] = VARIABLES) -> dict[str, tuple]:
    """Per variable: (q1, median, q3, whisker_low, whisker_high)."""
    quartiles = exact_quantiles(matrix, variables, QUARTILES)
    fences = {}
    for v in variables:
        q1, _, q3 = quartiles[v]
        iqr = q3 - q1
        fences[v] = (q1 - WHISKER_REACH * iqr, q3 + WHISKER_REACH * iqr)
    reach = matrix.agg(
        *[F.min(F.when(F.col(v) >= F.lit(fences[v][0]), F.col(v))).alias(f"lo_{i}") for i, v in enumerate(variables)],
        *[F.max(F.when(F.col(v) <= F.lit(fences[v][1]), F.col(v))).alias(f"hi_{i}") for i, v in enumerate(variables)],
    ).first()
    out = {}
    for i, v in enumerate(variables):
        q1, med, q3 = quartiles[v]
        lo, hi = reach[f"lo_{i}"], reach[f"hi_{i}"]
        low = q1 if lo is None or lo > q1 else float(lo)
        high = q3 if hi is None or hi < q3 else float(hi)
        out[v] = (q1, med, q3, low, high)
    return out


def box_stats(matrix: DataFrame, variables: tuple[str, ...] = VARIABLES) -> DataFrame:
    summary = box_summary(matrix, variables)
    return _stats_frame(
        matrix.sparkSession,
        [(v, *summary[v]) for v in variables],
        "feature string, q1 double, median double, q3 double, whisker_low double, whisker_high double",
    )


def box_outliers(
    matrix: DataFrame, variables: tuple[str, ...] = VARIABLES, summary: dict[str, tuple] | None = None
) -> DataFrame:
    """``(feature, bug_id, value)`` for every value beyond its whiskers."""
    summary = box_summary(matrix, variables) if summary is None else summary
    flagged = F.array(
        *[
            F.when(
                (F.col(v) < F.lit(summary[v][3])) | (F.col(v) > F.lit(summary[v][4])),
                F.struct(F.lit(v).alias("feature"), F.col("bug_id"), F.col(v).cast("double").alias("value")),
            )
            for v in variables
        ]
    )
    return matrix.select(F.explode(F.filter(flagged, lambda t: t.isNotNull())).alias("o")).select("o.*")


def correlation_matrix(matrix: DataFrame, variables: tuple[str, ...] = VARIABLES) -> DataFrame:
    """All ordered pairs of ``variables``: Pearson correlation, null for a constant column.

    Two passes of plain sums: the means, then the centred cross-products of every
    pair. Centring first keeps the sums accurate for columns with large values (open
    time in seconds), and plain sums keep the aggregate small. Only the sums reach
    the Spark driver, which assembles the pairs.
    """
    n = len(variables)
    means_row = matrix.agg(
        *[F.avg(v).alias(f"m{i}") for i, v in enumerate(variables)],
        *[(F.min(v) < F.max(v)).alias(f"varies{i}") for i, v in enumerate(variables)],
    ).first()
    means = [means_row[f"m{i}"] for i in range(n)]
    centred = [F.col(v).cast("double") - F.lit(means[i] or 0.0) for i, v in enumerate(variables)]
    sums = matrix.agg(
        *[F.sum(centred[i] * centred[j]).alias(f"s{i}_{j}") for i in range(n) for j in range(i, n)]
    ).first()
    rows = []
    for i in range(n):
        for j in range(n):
            a, b = min(i, j), max(i, j)
            var_i, var_j = sums[f"s{i}_{i}"], sums[f"s{j}_{j}"]
            # rounding leaves a constant column a tiny variance, so its range decides
            if not (means_row[f"varies{i}"] and means_row[f"varies{j}"] and var_i and var_j):
                corr = None
            elif i == j:
                corr = 1.0
            else:
                corr = max(-1.0, min(1.0, sums[f"s{a}_{b}"] / math.sqrt(var_i * var_j)))
            rows.append((variables[i], variables[j], corr))
    return _stats_frame(matrix.sparkSession, rows, "feature_a string, feature_b string, corr double")


def label_correlation(
    matrix: DataFrame, features: tuple[str, ...] = FEATURES, correlations: DataFrame | None = None
) -> DataFrame:
    """Each feature's correlation with the label, from ``correlations`` if these are known."""
    return (
        (correlations or correlation_matrix(matrix, ("label",) + tuple(features)))
        .where((F.col("feature_a") != "label") & (F.col("feature_b") == "label"))
        .select(F.col("feature_a").alias("feature"), "corr")
    )


def box_stats_approx(
    matrix: DataFrame, variables: tuple[str, ...] = VARIABLES, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Quartiles whose rank is within ``n / accuracy`` of the exact rank."""
    qs = approx_quantiles(matrix, variables, QUARTILES, accuracy)
    return _stats_frame(
        matrix.sparkSession,
        [(v, *qs[v]) for v in variables],
        "feature string, q1 double, median double, q3 double",
    )


def profile_run(matrix: DataFrame, out_dir: str) -> dict[str, str]:
    """Write box statistics, outliers, correlations and label correlations as tables."""
    summary = box_summary(matrix)
    stats = _stats_frame(
        matrix.sparkSession,
        [(v, *summary[v]) for v in VARIABLES],
        "feature string, q1 double, median double, q3 double, whisker_low double, whisker_high double",
    )
    correlations = correlation_matrix(matrix)
    tables = {
        "box_stats": stats,
        "box_outliers": box_outliers(matrix, summary=summary),
        "correlation_matrix": correlations,
        "label_correlation": label_correlation(matrix, correlations=correlations),
    }
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


SPLITS = ("train", "validation", "test")


def split_profile(rows: DataFrame, variables: tuple[str, ...] = VARIABLES) -> DataFrame:
    """Per split and variable: rows, mean and exact quartiles, to compare the splits.

    ``rows`` carries a ``split`` column. Each split's quartiles come from the same
    bracketed counting as ``box_stats``; the means from one grouped aggregate.
    """
    means = {
        r["split"]: r
        for r in rows.groupBy("split")
        .agg(F.count(F.lit(1)).alias("_rows"), *[F.avg(v).alias(v) for v in variables])
        .collect()
    }
    out = []
    for split in SPLITS:
        if split not in means:
            continue
        quartiles = exact_quantiles(rows.where(F.col("split") == split), variables, QUARTILES)
        for v in variables:
            q1, med, q3 = quartiles[v]
            out.append((split, v, int(means[split]["_rows"]), means[split][v], q1, med, q3))
    return _stats_frame(
        rows.sparkSession,
        out,
        "split string, feature string, rows bigint, mean double, q1 double, median double, q3 double",
    )
