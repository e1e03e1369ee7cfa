"""Plain-SQL statements of the naive Bayes scores and their evaluation, for DuckDB.

Gaussian naive Bayes has a closed form, so its test scores (and the accuracy, ROC
points and AUC built on them) can be stated exactly in SQL over the raw tables.
"""

from __future__ import annotations

from fixcast.plans.features_sql import FEATURE_CTES, FEATURE_NAMES

_F = FEATURE_NAMES


def _loglik(prefix: str) -> str:
    return " + ".join(
        f"(-0.5 * ln(2 * pi() * s.v_{f}) - (t.{f} - s.m_{f}) * (t.{f} - s.m_{f}) / (2 * s.v_{f}))" for f in _F
    )


NAIVE_BAYES_CTES = (
    FEATURE_CTES
    + """,
nb_train AS (SELECT * FROM training_frame WHERE split = 'train'),
nb_eps AS (SELECT 1e-9 * greatest("""
    + ", ".join(f"var_pop({f})" for f in _F)
    + """) AS e FROM nb_train),
nb_stats AS (
  SELECT label, count(*) * 1.0 / (SELECT count(*) FROM nb_train) AS prior, """
    + ", ".join(f"avg({f}) AS m_{f}, var_pop({f}) + (SELECT e FROM nb_eps) AS v_{f}" for f in _F)
    + """
  FROM nb_train GROUP BY label),
nb_loglik AS (
  SELECT t.bug_id, t.split, t.label AS y, s.label AS c, ln(s.prior) + """
    + _loglik("")
    + """ AS ll
  FROM training_frame t, nb_stats s WHERE t.split IN ('validation', 'test')),
nb_scores AS (
  SELECT a.bug_id, a.split, CAST(a.y AS INTEGER) AS label,
         1.0 / (1.0 + exp(a.ll - b.ll)) AS score
  FROM nb_loglik a JOIN nb_loglik b ON a.bug_id = b.bug_id AND a.c = 0.0 AND b.c = 1.0),
nb_predictions AS (
  SELECT 'naive_bayes' AS model, bug_id, split, label, score,
         CAST(CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
  FROM nb_scores),
roc_points AS (
  SELECT model, threshold, pos, neg,
    sum(pos) OVER (PARTITION BY model ORDER BY threshold DESC) AS tps,
    sum(neg) OVER (PARTITION BY model ORDER BY threshold DESC) AS fps,
    sum(pos) OVER (PARTITION BY model) AS positives,
    sum(neg) OVER (PARTITION BY model) AS negatives
  FROM (SELECT model, round(score, 6) AS threshold,
               count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
        FROM nb_predictions WHERE split = 'test' GROUP BY model, round(score, 6))),
roc_marked AS (
  SELECT *,
    lag(tps) OVER w IS NULL OR lead(tps) OVER w IS NULL
    OR lag(tps) OVER w - 2 * tps + lead(tps) OVER w <> 0
    OR lag(fps) OVER w - 2 * fps + lead(fps) OVER w <> 0 AS keep
  FROM roc_points WINDOW w AS (PARTITION BY model ORDER BY threshold DESC))"""
)


def _with(select: str) -> str:
    return f"WITH {NAIVE_BAYES_CTES}\n{select}"


NAIVE_BAYES_SQL = _with("SELECT bug_id, label, score, prediction FROM nb_predictions WHERE split = 'test'")
ACCURACY_SQL = _with(
    """SELECT model, split, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       round(100.0 * avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END), 4) AS percent
FROM nb_predictions GROUP BY model, split"""
)
ROC_CURVE_SQL = _with(
    """SELECT model, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM roc_points GROUP BY model
UNION ALL
SELECT model, threshold, fps * 1.0 / negatives AS fpr, tps * 1.0 / positives AS tpr FROM roc_marked WHERE keep"""
)
AUC_SQL = _with(
    """SELECT model, CASE WHEN max(positives) > 0 AND max(negatives) > 0 THEN sum(area) END AS auc
FROM (SELECT model, positives, negatives,
        (fps * 1.0 / negatives - coalesce(lag(fps * 1.0 / negatives) OVER w, 0.0))
        * (tps * 1.0 / positives + coalesce(lag(tps * 1.0 / positives) OVER w, 0.0)) / 2.0 AS area
      FROM roc_points WINDOW w AS (PARTITION BY model ORDER BY threshold DESC))
GROUP BY model"""
)
