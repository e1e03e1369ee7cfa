"""Plain-SQL statements of what each warehouse query returns.

They run on DuckDB over the raw tables registered as views under their own names
(``reports``, ``resolution``, ...), and serve as an independent statement of the
results that the DataFrame plans in ``fixcast.plans.warehouse`` must reproduce.
Each constant is one complete query; they share the common table expressions below.
"""

from __future__ import annotations

LOGS = (
    "resolution",
    "cc",
    "assigned_to",
    "product",
    "op_sys",
    "component",
    "bug_status",
    "priority",
    "severity",
    "versions",
)


def _log_cte(name: str) -> str:
    return (
        f'{name}_n AS (SELECT id, coalesce(what, \'\') AS what, "when", who FROM {name} '
        f'WHERE id IS NOT NULL AND "when" IS NOT NULL)'
    )


_NORMALIZED = ",\n".join(
    [
        "reports_n AS (SELECT DISTINCT id, opening, reporter, coalesce(current_status, '') AS current_status, "
        "coalesce(current_resolution, '') AS current_resolution FROM reports)"
    ]
    + [_log_cte(n) for n in LOGS[:6]]
)

CTES = (
    _NORMALIZED
    + """,
last_res_time AS (SELECT id, max("when") AS closing FROM resolution_n GROUP BY id),
last_resolution AS (
  SELECT t.id AS bug_id, t.closing, max(r.who) AS assignee_id
  FROM last_res_time t JOIN resolution_n r ON r.id = t.id AND r."when" = t.closing
  GROUP BY t.id, t.closing),
cohort AS (
  SELECT r.id AS bug_id, r.current_resolution AS outcome, r.opening, l.closing,
         r.reporter AS reporter_id, l.assignee_id
  FROM reports_n r JOIN last_resolution l ON l.bug_id = r.id
  WHERE r.current_status IN ('RESOLVED', 'CLOSED', 'VERIFIED')
    AND r.current_resolution <> 'DUPLICATE'
    AND r.reporter IS NOT NULL AND l.assignee_id IS NOT NULL),
assignment_count AS (
  SELECT id AS bug_id, count(*) AS assignments
  FROM (SELECT DISTINCT * FROM assigned_to_n) GROUP BY id),
cc_count AS (
  SELECT id AS bug_id, count(*) - 1 AS cc FROM (SELECT DISTINCT * FROM cc_n) GROUP BY id),
activity_counts AS (
  SELECT c.bug_id, a.assignments, k.cc
  FROM cohort c JOIN assignment_count a ON a.bug_id = c.bug_id JOIN cc_count k ON k.bug_id = c.bug_id),
opening_product_rows AS (
  SELECT DISTINCT p.id, p.what, p."when", p.who
  FROM product_n p JOIN cohort c ON p.id = c.bug_id AND p.who = c.reporter_id AND p."when" = c.opening),
product_at_opening AS (SELECT DISTINCT id AS bug_id, what AS product FROM opening_product_rows),
os_at_opening AS (
  SELECT p.id AS bug_id, p.what AS product, o.what AS os
  FROM opening_product_rows p
  JOIN (SELECT DISTINCT * FROM op_sys_n) o ON o.id = p.id AND o.who = p.who AND o."when" = p."when"),
component_time AS (SELECT id, max("when") AS changed FROM component_n GROUP BY id),
latest_component AS (
  SELECT t.id AS bug_id, max(c.what) AS component
  FROM component_time t JOIN component_n c ON c.id = t.id AND c."when" = t.changed
  GROUP BY t.id),
cohort_component AS (
  SELECT c.bug_id, l.component, c.assignee_id, c.reporter_id
  FROM cohort c JOIN latest_component l ON l.bug_id = c.bug_id),
pair_collaboration AS (
  SELECT assignee_id, reporter_id, count(*) AS social FROM cohort_component GROUP BY assignee_id, reporter_id),
pair_top AS (
  SELECT max(bug_id) AS bug_id, assignee_id, reporter_id, count(*) AS social
  FROM cohort_component GROUP BY assignee_id, reporter_id),
pair_representative AS (
  SELECT t.bug_id, t.assignee_id, t.reporter_id, cc.component, t.social
  FROM pair_top t JOIN cohort_component cc ON cc.bug_id = t.bug_id),
bugs AS (
  SELECT c.bug_id, c.outcome, c.opening, c.closing, c.reporter_id, c.assignee_id,
         a.assignments, a.cc, o.product, o.os, p.component, p.social
  FROM pair_representative p
  JOIN cohort c ON c.bug_id = p.bug_id
  JOIN activity_counts a ON a.bug_id = p.bug_id
  JOIN os_at_opening o ON o.bug_id = p.bug_id),
bugs_all_bugs AS (
  SELECT c.bug_id, c.outcome, c.opening, c.closing, c.reporter_id, c.assignee_id,
         a.assignments, a.cc, o.product, o.os, cc.component, pc.social
  FROM cohort_component cc
  JOIN pair_collaboration pc ON pc.assignee_id = cc.assignee_id AND pc.reporter_id = cc.reporter_id
  JOIN cohort c ON c.bug_id = cc.bug_id
  JOIN activity_counts a ON a.bug_id = cc.bug_id
  JOIN os_at_opening o ON o.bug_id = cc.bug_id),
assignee_success AS (
  SELECT assignee_id, CAST(count(*) FILTER (WHERE outcome = 'FIXED') AS DOUBLE) / count(*) AS success_assignee
  FROM bugs GROUP BY assignee_id),
reporter_success AS (
  SELECT reporter_id, CAST(count(*) FILTER (WHERE outcome = 'FIXED') AS DOUBLE) / count(*) AS success_reporter
  FROM bugs GROUP BY reporter_id),
bugs_with_rates AS (
  SELECT b.*, a.success_assignee, r.success_reporter
  FROM bugs b JOIN assignee_success a ON a.assignee_id = b.assignee_id
  JOIN reporter_success r ON r.reporter_id = b.reporter_id)"""
)


def _with(select: str, prefix_ctes: bool = False) -> str:
    """A complete statement: the shared CTEs, then ``select``.

    With ``prefix_ctes`` the statement starts with more CTEs (``, name AS (...)``).
    """
    return f"WITH {CTES}{select}" if prefix_ctes else f"WITH {CTES}\n{select}"


CSV_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS log, id, coalesce(what, '') AS what, \"when\", who FROM {n} "
    f'WHERE id IS NOT NULL AND "when" IS NOT NULL'
    for n in LOGS
)

PROJECT_REPORTS_SQL = _with(
    "SELECT id AS bug_id, current_resolution AS outcome, opening, reporter AS reporter_id FROM reports_n"
)
FILTER_FINISHED_SQL = _with(
    "SELECT * FROM reports_n WHERE current_status IN ('RESOLVED', 'CLOSED', 'VERIFIED')"
)
FILTER_DUPLICATES_SQL = _with("SELECT * FROM reports_n WHERE current_resolution <> 'DUPLICATE'")
LAST_RESOLUTION_SQL = _with("SELECT * FROM last_resolution")
COHORT_SQL = _with("SELECT * FROM cohort")
ASSIGNMENT_COUNT_SQL = _with("SELECT * FROM assignment_count")
CC_COUNT_SQL = _with("SELECT * FROM cc_count")
ACTIVITY_COUNTS_SQL = _with("SELECT * FROM activity_counts")
COHORT_EVENTS_SQL = _with(
    "SELECT DISTINCT e.id, e.what, e.\"when\", e.who FROM cc_n e WHERE e.id IN (SELECT bug_id FROM cohort)"
)
PRODUCT_AT_OPENING_SQL = _with("SELECT * FROM product_at_opening")
OS_AT_OPENING_SQL = _with("SELECT * FROM os_at_opening")
LATEST_COMPONENT_SQL = _with("SELECT * FROM latest_component")
COHORT_COMPONENT_SQL = _with("SELECT * FROM cohort_component")
PAIR_COLLABORATION_SQL = _with("SELECT * FROM pair_collaboration")
PAIR_REPRESENTATIVE_SQL = _with("SELECT * FROM pair_representative")
BUGS_SQL = _with("SELECT * FROM bugs")
BUGS_ALL_BUGS_SQL = _with("SELECT * FROM bugs_all_bugs")
ASSIGNEE_SUCCESS_SQL = _with("SELECT * FROM assignee_success")
REPORTER_SUCCESS_SQL = _with("SELECT * FROM reporter_success")
BUGS_WITH_RATES_SQL = _with("SELECT * FROM bugs_with_rates")
SUCCESS_RATES_ALL_BUGS_SQL = _with(
    """SELECT assignee_id AS person_id, 'assignee' AS role, count(*) AS bugs,
       count(*) FILTER (WHERE outcome = 'FIXED') AS fixed,
       CAST(count(*) FILTER (WHERE outcome = 'FIXED') AS DOUBLE) / count(*) AS rate
FROM bugs_all_bugs GROUP BY assignee_id
UNION ALL
SELECT reporter_id, 'reporter', count(*), count(*) FILTER (WHERE outcome = 'FIXED'),
       CAST(count(*) FILTER (WHERE outcome = 'FIXED') AS DOUBLE) / count(*)
FROM bugs_all_bugs GROUP BY reporter_id"""
)
RESOLUTION_TIES_SQL = _with(
    """SELECT t.id AS bug_id, t.closing, count(DISTINCT r.who) AS actors, max(r.who) AS chosen_assignee,
       count(DISTINCT r.what) AS outcomes
FROM last_res_time t JOIN resolution_n r ON r.id = t.id AND r."when" = t.closing
GROUP BY t.id, t.closing HAVING count(DISTINCT r.who) >= 2"""
)

COHORT_ATTRITION_SQL = _with(
    """, reasons(reason, position) AS (VALUES ('not_finished', 0), ('duplicate', 1), ('no_reporter', 2),
    ('no_resolution', 3), ('no_component', 4), ('no_assignment', 5), ('no_cc', 6),
    ('no_opening_edit', 7), ('pair_collapsed', 8), ('pair_lost', 9), ('kept', 10)),
r AS (SELECT DISTINCT ON (id) id, reporter, current_status, current_resolution FROM reports_n),
members AS (
  SELECT cc.bug_id, t.bug_id AS rep_id
  FROM cohort_component cc JOIN pair_top t ON t.assignee_id = cc.assignee_id AND t.reporter_id = cc.reporter_id),
labelled AS (
  SELECT CASE
    WHEN r.current_status NOT IN ('RESOLVED', 'CLOSED', 'VERIFIED') THEN 'not_finished'
    WHEN r.current_resolution = 'DUPLICATE' THEN 'duplicate'
    WHEN r.reporter IS NULL THEN 'no_reporter'
    WHEN r.id NOT IN (SELECT bug_id FROM last_resolution WHERE assignee_id IS NOT NULL) THEN 'no_resolution'
    WHEN r.id NOT IN (SELECT bug_id FROM latest_component) THEN 'no_component'
    WHEN r.id NOT IN (SELECT bug_id FROM assignment_count) THEN 'no_assignment'
    WHEN r.id NOT IN (SELECT bug_id FROM cc_count) THEN 'no_cc'
    WHEN r.id NOT IN (SELECT bug_id FROM os_at_opening) THEN 'no_opening_edit'
    WHEN r.id IN (SELECT bug_id FROM bugs) THEN 'kept'
    WHEN (SELECT rep_id FROM members m WHERE m.bug_id = r.id) IN (SELECT bug_id FROM bugs) THEN 'pair_collapsed'
    ELSE 'pair_lost' END AS reason
  FROM r)
SELECT reasons.reason, count(labelled.reason) AS bugs
FROM reasons LEFT JOIN labelled ON labelled.reason = reasons.reason
GROUP BY reasons.reason, reasons.position ORDER BY reasons.position""",
    prefix_ctes=True,
)

LOG_QUALITY_REPORT_SQL = (
    "WITH raw AS (\n"
    + "\nUNION ALL\n".join(f"SELECT '{n}' AS \"table\", id, what, \"when\", who FROM {n}" for n in LOGS)
    + """),
openings AS (SELECT id, min(opening) AS opening FROM reports WHERE id IS NOT NULL GROUP BY id),
counts AS (
  SELECT r."table", count(*) AS rows,
    count(*) FILTER (WHERE r.id IS NOT NULL AND r."when" IS NOT NULL AND r.what IS NULL) AS null_what,
    count(*) FILTER (WHERE r.id IS NOT NULL AND r."when" IS NOT NULL AND r.who IS NULL) AS null_who,
    count(*) FILTER (WHERE r.id IS NOT NULL AND r."when" IS NOT NULL AND o.opening IS NULL) AS orphan_rows,
    count(*) FILTER (WHERE r.id IS NOT NULL AND r."when" IS NOT NULL AND r."when" < o.opening) AS early_rows
  FROM raw r LEFT JOIN openings o ON o.id = r.id GROUP BY r."table"),
uniq AS (SELECT "table", count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM raw) GROUP BY "table")
SELECT c."table", c.rows, c.rows - u.distinct_rows AS repeated_rows, c.null_what, c.null_who,
       c.orphan_rows, c.early_rows
FROM counts c JOIN uniq u ON u."table" = c."table"
"""
)

STREAM_LAST_RESOLUTION_SQL = LAST_RESOLUTION_SQL
STREAM_LATEST_COMPONENT_SQL = LATEST_COMPONENT_SQL
STREAM_ACTIVITY_COUNTS_SQL = _with(
    """SELECT coalesce(a.bug_id, c.bug_id) AS bug_id, coalesce(a.assignments, 0) AS assignments,
       coalesce(c.cc + 1, 0) AS cc_rows
FROM assignment_count a FULL OUTER JOIN cc_count c ON c.bug_id = a.bug_id"""
)

_BUGS_COLUMNS = (
    "bug_id",
    "outcome",
    "opening",
    "closing",
    "reporter_id",
    "assignee_id",
    "assignments",
    "cc",
    "product",
    "os",
    "component",
    "social",
)


def _pk(table: str, source: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS \"table\", 'primary_key' AS rule, '{key}' AS \"column\", "
        f"CAST(coalesce(sum(n), 0) AS BIGINT) AS violations "
        f"FROM (SELECT {key}, count(*) AS n FROM {source} GROUP BY {key} HAVING count(*) > 1)"
    )


def _nn(table: str, source: str, column: str) -> str:
    return (
        f"SELECT '{table}', 'not_null', '{column}', CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) "
        f"FROM {source}"
    )


def _fk(column: str, parent: str) -> str:
    return (
        f"SELECT 'bugs', 'foreign_key', '{column}', CAST(count(*) AS BIGINT) FROM bugs b "
        f"WHERE b.{column} NOT IN (SELECT {column} FROM {parent})"
    )


CONSTRAINT_CHECK_SQL = _with(
    "\nUNION ALL\n".join(
        [_pk("opening_attributes", "os_at_opening", "bug_id"), _pk("bugs", "bugs", "bug_id")]
        + [_nn("bugs", "bugs", c) for c in _BUGS_COLUMNS]
        + [_fk("assignee_id", "assignee_success"), _fk("reporter_id", "reporter_success")]
        + [_pk("reporters", "reporter_success", "reporter_id")]
        + [_nn("reporters", "reporter_success", c) for c in ("reporter_id", "success_reporter")]
        + [_pk("assignees", "assignee_success", "assignee_id")]
        + [_nn("assignees", "assignee_success", c) for c in ("assignee_id", "success_assignee")]
    )
)

TABLE_SINK_SQL = _with(
    """SELECT 'bugs' AS "table", count(*) AS rows FROM bugs
UNION ALL SELECT 'reporters', count(*) FROM reporter_success
UNION ALL SELECT 'assignees', count(*) FROM assignee_success"""
)

PERSON_ACTIVITY_SQL = _with(
    """SELECT person_id, CAST(sum(f) AS BIGINT) AS reports_filed, CAST(sum(r) AS BIGINT) AS bugs_resolved,
       CAST(sum(c) AS BIGINT) AS cc_rows, CAST(sum(a) AS BIGINT) AS assignment_events
FROM (
  SELECT reporter AS person_id, 1 AS f, 0 AS r, 0 AS c, 0 AS a FROM reports_n WHERE reporter IS NOT NULL
  UNION ALL SELECT assignee_id, 0, 1, 0, 0 FROM cohort
  UNION ALL SELECT who, 0, 0, 1, 0 FROM (SELECT DISTINCT * FROM cc_n) WHERE who IS NOT NULL
  UNION ALL SELECT who, 0, 0, 0, 1 FROM (SELECT DISTINCT * FROM assigned_to_n) WHERE who IS NOT NULL)
GROUP BY person_id"""
)
