"""Plain-SQL statements of the feature queries, for DuckDB over the raw tables.

They extend the warehouse statements of ``fixcast.plans.warehouse_sql`` and state
what the DataFrame plans of ``fixcast.plans.features`` must return.
"""

from __future__ import annotations

from fixcast.plans.warehouse_sql import CTES

FEATURE_NAMES = (
    "open_time",
    "assignments",
    "cc",
    "product_code",
    "os_code",
    "success_assignee",
    "success_reporter",
    "component_code",
    "social",
    "equal",
)

# Operating-system keywords with their codes and their listing order.
_OS_KEYS = "(VALUES ('Windows', 1, 1), ('Mac', 2, 2), ('Linux', 3, 3), ('Unix', 4, 4), ('Solaris', 5, 5), ('All', 6, 6))"


def _os_code(col: str) -> str:
    return (
        f"coalesce((SELECT k.code FROM {_OS_KEYS} k(key, code, ord) WHERE strpos({col}, k.key) > 0 "
        f"ORDER BY strpos({col}, k.key), k.ord LIMIT 1), 0)"
    )


FEATURE_CTES = (
    CTES
    + f""",
dictionary AS (
  SELECT 'product' AS "column", value, row_number() OVER (ORDER BY first_bug, value) - 1 AS code
  FROM (SELECT product AS value, min(bug_id) AS first_bug FROM bugs_with_rates GROUP BY product)
  UNION ALL
  SELECT 'component', value, row_number() OVER (ORDER BY first_bug, value) - 1
  FROM (SELECT component AS value, min(bug_id) AS first_bug FROM bugs_with_rates GROUP BY component)),
feature_matrix AS (
  SELECT b.bug_id,
    CAST(CASE WHEN b.outcome = 'FIXED' THEN 1 ELSE 0 END AS DOUBLE) AS label,
    CAST(b.closing - b.opening AS DOUBLE) AS open_time,
    CAST(b.assignments AS DOUBLE) AS assignments,
    CAST(b.cc AS DOUBLE) AS cc,
    CAST(p.code AS DOUBLE) AS product_code,
    CAST({_os_code('b.os')} AS DOUBLE) AS os_code,
    b.success_assignee, b.success_reporter,
    CAST(c.code AS DOUBLE) AS component_code,
    CAST(b.social AS DOUBLE) AS social,
    CAST(CASE WHEN b.reporter_id = b.assignee_id THEN 1 ELSE 0 END AS DOUBLE) AS equal
  FROM bugs_with_rates b
  LEFT JOIN dictionary p ON p."column" = 'product' AND p.value = b.product
  LEFT JOIN dictionary c ON c."column" = 'component' AND c.value = b.component),
positioned AS (
  SELECT *, row_number() OVER (ORDER BY md5('29:' || CAST(bug_id AS VARCHAR)), bug_id,
      {", ".join(FEATURE_NAMES)}) - 1 AS pos,
    count(*) OVER () AS n
  FROM feature_matrix),
split AS (
  SELECT bug_id, CASE
      WHEN pos < n - ceil(n / 2.0) THEN 'train'
      WHEN pos < n - ceil(ceil(n / 2.0) / 2.0) THEN 'validation'
      ELSE 'test' END AS split,
    {", ".join(FEATURE_NAMES)}, label
  FROM positioned),
standardized AS (
  SELECT bug_id, label, """
    + ",\n    ".join(
        f"CASE WHEN stddev_pop({f}) OVER () = 0 THEN 0.0 ELSE ({f} - avg({f}) OVER ()) / stddev_pop({f}) OVER () END AS {f}"
        for f in FEATURE_NAMES
    )
    + """
  FROM feature_matrix),
training_frame AS (
  SELECT s.bug_id, p.split, s.label, """
    + ", ".join(f"s.{f}" for f in FEATURE_NAMES)
    + """
  FROM standardized s JOIN split p ON p.bug_id = s.bug_id)"""
)


def _with(select: str) -> str:
    """A complete statement; ``select`` may start with more CTEs (``, name AS (...)``)."""
    joiner = "" if select.startswith(",") else "\n"
    return f"WITH {FEATURE_CTES}{joiner}{select}"


CATEGORY_DICTIONARY_SQL = _with("SELECT * FROM dictionary")
OPEN_TIME_SQL = _with("SELECT bug_id, closing - opening AS open_time FROM bugs")
ENCODE_DEFAULT_SQL = _with(
    "SELECT bug_id, outcome, CAST(CASE WHEN outcome = 'FIXED' THEN 1 ELSE 0 END AS INTEGER) AS label FROM bugs"
)
ENCODE_EXHAUSTIVE_SQL = _with(
    """SELECT b.bug_id, p.code AS product_code, c.code AS component_code
FROM bugs_with_rates b
LEFT JOIN dictionary p ON p."column" = 'product' AND p.value = b.product
LEFT JOIN dictionary c ON c."column" = 'component' AND c.value = b.component"""
)
ENCODE_FUZZY_SQL = _with(f"SELECT bug_id, os, CAST({_os_code('os')} AS INTEGER) AS os_code FROM bugs")
SELF_RESOLVED_SQL = _with(
    "SELECT bug_id, CAST(CASE WHEN reporter_id = assignee_id THEN 1 ELSE 0 END AS INTEGER) AS equal FROM bugs"
)
FEATURE_MATRIX_SQL = _with("SELECT * FROM feature_matrix")
STANDARDIZE_SQL = _with("SELECT * FROM standardized")
SPLIT_SQL = _with("SELECT bug_id, split FROM split")
TRAINING_FRAME_SQL = _with("SELECT * FROM training_frame")
MAJORITY_BASELINE_SQL = _with(
    """SELECT split, count(*) AS rows, avg(label) AS fixed_share,
       greatest(avg(label), 1 - avg(label)) AS majority_accuracy
FROM split GROUP BY split"""
)

_FIXED = "CASE WHEN outcome = 'FIXED' THEN 1.0 ELSE 0.0 END"

LEAK_FREE_FEATURES_SQL = _with(
    f""", lf_base AS (
  SELECT b.*, s.split FROM bugs_with_rates b JOIN split s ON s.bug_id = b.bug_id),
lf_train AS (SELECT * FROM lf_base WHERE split = 'train'),
lf_overall AS (SELECT avg({_FIXED}) AS share FROM lf_train),
lf_assignee AS (SELECT assignee_id, avg({_FIXED}) AS rate FROM lf_train GROUP BY assignee_id),
lf_reporter AS (SELECT reporter_id, avg({_FIXED}) AS rate FROM lf_train GROUP BY reporter_id),
lf_dictionary AS (
  SELECT 'product' AS "column", value, row_number() OVER (ORDER BY first_bug, value) - 1 AS code
  FROM (SELECT product AS value, min(bug_id) AS first_bug FROM lf_train GROUP BY product)
  UNION ALL
  SELECT 'component', value, row_number() OVER (ORDER BY first_bug, value) - 1
  FROM (SELECT component AS value, min(bug_id) AS first_bug FROM lf_train GROUP BY component)),
lf_unseen AS (SELECT "column", count(*) AS n FROM lf_dictionary GROUP BY "column"),
lf_matrix AS (
  SELECT b.bug_id, b.split,
    CAST(CASE WHEN b.outcome = 'FIXED' THEN 1 ELSE 0 END AS DOUBLE) AS label,
    CAST(b.closing - b.opening AS DOUBLE) AS open_time,
    CAST(b.assignments AS DOUBLE) AS assignments,
    CAST(b.cc AS DOUBLE) AS cc,
    CAST(coalesce(p.code, (SELECT n FROM lf_unseen WHERE "column" = 'product')) AS DOUBLE) AS product_code,
    CAST({_os_code('b.os')} AS DOUBLE) AS os_code,
    CAST(coalesce(a.rate, (SELECT share FROM lf_overall)) AS DOUBLE) AS success_assignee,
    CAST(coalesce(r.rate, (SELECT share FROM lf_overall)) AS DOUBLE) AS success_reporter,
    CAST(coalesce(c.code, (SELECT n FROM lf_unseen WHERE "column" = 'component')) AS DOUBLE) AS component_code,
    CAST(b.social AS DOUBLE) AS social,
    CAST(CASE WHEN b.reporter_id = b.assignee_id THEN 1 ELSE 0 END AS DOUBLE) AS equal
  FROM lf_base b
  LEFT JOIN lf_assignee a ON a.assignee_id = b.assignee_id
  LEFT JOIN lf_reporter r ON r.reporter_id = b.reporter_id
  LEFT JOIN lf_dictionary p ON p."column" = 'product' AND p.value = b.product
  LEFT JOIN lf_dictionary c ON c."column" = 'component' AND c.value = b.component),
lf_stats AS (
  SELECT """
    + ", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in FEATURE_NAMES)
    + """ FROM lf_matrix WHERE split = 'train')
SELECT x.bug_id, x.split, x.label, """
    + ",\n  ".join(
        f"CASE WHEN s.s_{f} = 0 THEN 0.0 ELSE (x.{f} - s.m_{f}) / s.s_{f} END AS {f}" for f in FEATURE_NAMES
    )
    + """
FROM lf_matrix x, lf_stats s"""
)
