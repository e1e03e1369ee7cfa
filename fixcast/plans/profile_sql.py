"""Plain-SQL statements of the profiling queries, for DuckDB over the raw tables."""

from __future__ import annotations

from fixcast.plans.features_sql import FEATURE_CTES, FEATURE_NAMES

VARIABLE_NAMES = ("label",) + FEATURE_NAMES

_LONG = "\nUNION ALL\n".join(
    f"SELECT '{v}' AS feature, bug_id, CAST({v} AS DOUBLE) AS value FROM feature_matrix" for v in VARIABLE_NAMES
)

PROFILE_CTES = (
    FEATURE_CTES
    + f""",
long AS ({_LONG}),
quartiles AS (
  SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY feature),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM quartiles),
reach AS (
  SELECT f.feature, min(l.value) FILTER (WHERE l.value >= f.lo) AS lo_v, max(l.value) FILTER (WHERE l.value <= f.hi) AS hi_v
  FROM fences f JOIN long l ON l.feature = f.feature GROUP BY f.feature),
box_stats AS (
  SELECT f.feature, f.q1, f.median, f.q3,
    CASE WHEN r.lo_v IS NULL OR r.lo_v > f.q1 THEN f.q1 ELSE r.lo_v END AS whisker_low,
    CASE WHEN r.hi_v IS NULL OR r.hi_v < f.q3 THEN f.q3 ELSE r.hi_v END AS whisker_high
  FROM fences f JOIN reach r ON r.feature = f.feature),
pairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b,
    covar_pop(a.value, b.value) AS cov, stddev_pop(a.value) AS sd_a, stddev_pop(b.value) AS sd_b
  FROM long a JOIN long b ON a.bug_id = b.bug_id
  GROUP BY a.feature, b.feature),
correlation_matrix AS (
  SELECT feature_a, feature_b,
    CASE WHEN sd_a = 0 OR sd_b = 0 THEN NULL
         WHEN feature_a = feature_b THEN 1.0
         ELSE greatest(-1.0, least(1.0, cov / (sd_a * sd_b))) END AS corr
  FROM pairs)"""
)


def _with(select: str) -> str:
    return f"WITH {PROFILE_CTES}\n{select}"


BOX_STATS_SQL = _with("SELECT * FROM box_stats")
PROFILE_RUN_SQL = BOX_STATS_SQL
BOX_OUTLIERS_SQL = _with(
    """SELECT l.feature, l.bug_id, l.value FROM long l JOIN box_stats s ON s.feature = l.feature
WHERE l.value < s.whisker_low OR l.value > s.whisker_high"""
)
CORRELATION_MATRIX_SQL = _with("SELECT * FROM correlation_matrix")
LABEL_CORRELATION_SQL = _with(
    "SELECT feature_a AS feature, corr FROM correlation_matrix WHERE feature_b = 'label' AND feature_a <> 'label'"
)

_LONG_SPLIT = "\nUNION ALL\n".join(
    f"SELECT split, '{v}' AS feature, CAST({v} AS DOUBLE) AS value FROM split" for v in VARIABLE_NAMES
)

FEATURE_DRIFT_SQL = _with(
    f"""SELECT split, feature, count(*) AS rows, avg(value) AS mean,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3
FROM ({_LONG_SPLIT}) GROUP BY split, feature"""
)
