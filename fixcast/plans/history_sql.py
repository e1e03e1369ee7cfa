"""Plain-SQL statements of the history reports, for DuckDB over the raw tables.

They say what ``fixcast.plans.history`` must return, by the most direct route: every
question about a past moment looks at all rows up to then.
"""

from __future__ import annotations

from fixcast.plans.warehouse_sql import CTES, _log_cte

VALUE_LOGS = ("resolution", "assigned_to", "product", "op_sys", "component", "bug_status", "priority", "severity", "versions")

_STEPS = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS attribute, id AS bug_id, \"when\" AS valid_from, max(what) AS value FROM {n}_n GROUP BY ALL" for n in VALUE_LOGS
)
_HISTORY = (
    f"WITH {CTES},\n"
    + ",\n".join(_log_cte(n) for n in ("bug_status", "priority", "severity", "versions"))
    + f""",
steps AS ({_STEPS}),
changes AS (
  SELECT * FROM steps
  QUALIFY lag(value) OVER (PARTITION BY attribute, bug_id ORDER BY valid_from) IS DISTINCT FROM value),
history AS (
  SELECT bug_id, attribute, value, valid_from,
         lead(valid_from) OVER (PARTITION BY attribute, bug_id ORDER BY valid_from) AS valid_to
  FROM changes),
r AS (SELECT DISTINCT ON (id) * FROM reports_n),
last_values AS (SELECT bug_id, attribute, value FROM history WHERE valid_to IS NULL)"""
)

ATTRIBUTE_HISTORY_SQL = f"{_HISTORY} SELECT * FROM history"


def _standing(attribute: str, bug: str, moment: str) -> str:
    return (
        f"coalesce((SELECT max(h.value) FROM history h WHERE h.attribute = '{attribute}' AND h.bug_id = {bug} "
        f"AND h.valid_from <= {moment} AND (h.valid_to IS NULL OR h.valid_to > {moment})), '')"
    )


OPENING_FEATURES_SQL = f"""{_HISTORY},
earlier AS (
  SELECT a.id, b.id AS other, a.opening - 1 AS moment
  FROM r a JOIN r b ON a.reporter = b.reporter AND b.opening < a.opening),
record AS (
  SELECT e.id, count(*) AS filed, count(*) FILTER (WHERE h.value NOT IN ('', 'DUPLICATE')) AS closed,
         count(*) FILTER (WHERE h.value = 'FIXED') AS fixed
  FROM earlier e LEFT JOIN history h ON h.bug_id = e.other AND h.attribute = 'resolution'
    AND h.valid_from <= e.moment AND (h.valid_to IS NULL OR h.valid_to > e.moment)
  GROUP BY e.id)
SELECT r.id AS bug_id, r.opening, r.reporter AS reporter_id,
       {_standing("product", "r.id", "r.opening")} AS product,
       {_standing("op_sys", "r.id", "r.opening")} AS os,
       {_standing("component", "r.id", "r.opening")} AS component,
       coalesce(record.filed, 0) AS reporter_filed, coalesce(record.closed, 0) AS reporter_closed,
       coalesce(record.fixed, 0) AS reporter_fixed,
       CASE WHEN cohort.bug_id IS NULL THEN NULL WHEN cohort.outcome = 'FIXED' THEN 1 ELSE 0 END AS label
FROM r LEFT JOIN record ON record.id = r.id LEFT JOIN cohort ON cohort.bug_id = r.id"""

MONTHLY_BACKLOG_SQL = f"""{_HISTORY},
span AS (
  SELECT date_trunc('month', to_timestamp(min("when")) AT TIME ZONE 'UTC') AS lo,
         date_trunc('month', to_timestamp(max("when")) AT TIME ZONE 'UTC') AS hi FROM bug_status_n),
months AS (
  SELECT CAST(m AS DATE) AS month, CAST(epoch(m + INTERVAL 1 MONTH) AS BIGINT) - 1 AS moment
  FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m FROM span))
SELECT m.month, coalesce(p.value, '') AS product, s.value AS status, count(*) AS reports
FROM months m
JOIN history s ON s.attribute = 'bug_status' AND s.valid_from <= m.moment AND (s.valid_to IS NULL OR s.valid_to > m.moment)
LEFT JOIN history p ON p.attribute = 'product' AND p.bug_id = s.bug_id
  AND p.valid_from <= m.moment AND (p.valid_to IS NULL OR p.valid_to > m.moment)
GROUP BY ALL"""

TIME_TO_RESOLUTION_SQL = f"""{_HISTORY},
lasted AS (
  SELECT bug_id, closing - opening AS seconds, 1 AS resolved FROM cohort
  UNION ALL
  SELECT id, (SELECT max("when") FROM resolution_n) - opening, 0 FROM r
  WHERE current_status NOT IN ('RESOLVED', 'CLOSED', 'VERIFIED')),
ends AS (
  SELECT coalesce(p.value, '') AS product, greatest(CAST(floor(seconds / 86400.0) AS BIGINT), 0) AS days, resolved
  FROM lasted LEFT JOIN last_values p ON p.bug_id = lasted.bug_id AND p.attribute = 'product'),
rows AS (
  SELECT e.product, e.days, (SELECT count(*) FROM ends o WHERE o.product = e.product AND o.days >= e.days) AS at_risk,
         sum(e.resolved) AS resolved
  FROM ends e GROUP BY e.product, e.days HAVING sum(e.resolved) > 0)
SELECT product, days, at_risk, CAST(resolved AS BIGINT) AS resolved,
       round(product(1 - resolved / at_risk) OVER (PARTITION BY product ORDER BY days), 12) AS open_share
FROM rows"""

WORKFLOW_REPORT_SQL = f"""{_HISTORY},
stays AS (
  SELECT coalesce(p.value, '') AS product, s.value AS from_status,
         lead(s.value) OVER (PARTITION BY s.bug_id ORDER BY s.valid_from) AS to_status,
         s.bug_id, s.valid_to - s.valid_from AS seconds
  FROM history s LEFT JOIN last_values p ON p.bug_id = s.bug_id AND p.attribute = 'product'
  WHERE s.attribute = 'bug_status')
SELECT product, from_status, to_status, count(*) AS moves, count(DISTINCT bug_id) AS reports,
       count(*) / sum(count(*)) OVER (PARTITION BY product, from_status) AS share, median(seconds) / 86400 AS median_days
FROM stays GROUP BY product, from_status, to_status"""

RELEASE_REPORT_SQL = f"""{_HISTORY},
listed AS (
  SELECT r.id, r.current_status, coalesce(p.value, '') AS product, coalesce(v.value, '') AS version,
         coalesce(s.value, '') AS severity, c.closing - c.opening AS seconds
  FROM r
  LEFT JOIN last_values p ON p.bug_id = r.id AND p.attribute = 'product'
  LEFT JOIN last_values v ON v.bug_id = r.id AND v.attribute = 'versions'
  LEFT JOIN last_values s ON s.bug_id = r.id AND s.attribute = 'severity'
  LEFT JOIN cohort c ON c.bug_id = r.id AND c.outcome = 'FIXED'
  WHERE r.current_resolution <> 'DUPLICATE')
SELECT product, version, count(*) AS reports, count(*) FILTER (WHERE severity IN ('blocker', 'critical')) AS severe,
       count(*) FILTER (WHERE current_status NOT IN ('RESOLVED', 'CLOSED', 'VERIFIED')) AS still_open,
       count(seconds) AS fixed, median(seconds) / 86400 AS median_days
FROM listed GROUP BY product, version"""

SNAPSHOT_MISMATCHES_SQL = f"""{_HISTORY},
both_sides AS (
  SELECT r.id AS bug_id, 'status' AS field, r.current_status AS current_value, 'bug_status' AS attribute FROM r
  UNION ALL
  SELECT r.id, 'resolution', r.current_resolution, 'resolution' FROM r),
ends AS (
  SELECT id AS bug_id, 'bug_status' AS attribute, what FROM bug_status_n b
  WHERE "when" = (SELECT max("when") FROM bug_status_n o WHERE o.id = b.id)
  UNION ALL
  SELECT id, 'resolution', what FROM resolution_n b WHERE "when" = (SELECT max("when") FROM resolution_n o WHERE o.id = b.id)),
compared AS (
  SELECT b.*, coalesce(l.value, '') AS logged_value, l.value IS NULL AS no_log
  FROM both_sides b LEFT JOIN last_values l ON l.bug_id = b.bug_id AND l.attribute = b.attribute)
SELECT bug_id, field, current_value, logged_value,
  CASE WHEN no_log THEN 'missing'
    WHEN lower(trim(current_value)) = lower(trim(logged_value)) THEN 'spelling'
    WHEN EXISTS (SELECT 1 FROM ends e WHERE e.bug_id = c.bug_id AND e.attribute = c.attribute AND e.what = c.current_value) THEN 'tie'
    ELSE 'conflict' END AS reason
FROM compared c WHERE current_value <> logged_value"""

_FILED = ("product", "op_sys", "component", "priority", "severity", "versions")
ATTRIBUTE_INFORMATION_SQL = (
    f"{_HISTORY},\nknown AS ("
    + " UNION ALL ".join(
        f"SELECT '{a}' AS attribute, {_standing(a, 'c.bug_id', 'c.opening')} AS value, c.outcome = 'FIXED' AS fixed FROM cohort c" for a in _FILED
    )
    + """),
joint AS (SELECT attribute, value, fixed, count(*) AS n FROM known GROUP BY ALL),
shares AS (
  SELECT *, n / sum(n) OVER (PARTITION BY attribute) AS p, sum(n) OVER (PARTITION BY attribute) AS total,
         sum(n) OVER (PARTITION BY attribute, value) AS nv, sum(n) OVER (PARTITION BY attribute, fixed) AS ny FROM joint)
SELECT attribute, count(DISTINCT value) AS value_count, round(abs(sum(p * log2(n * total / (nv * ny)))), 9) AS bits,
       round((count(DISTINCT value) - 1) / (2 * max(total) * ln(2)), 9) AS chance_bits
FROM shares GROUP BY attribute"""
)
