"""End-to-end jobs.

- ``build_warehouse``: raw tables to the curated bugs, reporters and assignees tables,
  validated by ``constraint_check`` before anything is written, all three published
  together as one version (``fixcast.sources.sinks``).
- ``table_sink``: the same tables written typed and non-nullable, with their row
  counts read back.
- ``sql_source``: a caller's SQL over the stored curated tables.
- ``calibration_run``: fit the six models on the train split, accuracy on validation.
- ``test_run``: fit the six models, test accuracy and AUC, save predictions and ROC
  points. ``leak_free_run`` is the same job over the leak-free model input.
- ``calibration_sweep``: alternative settings per model, most accurate kept.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from fixcast import schemas
from fixcast.operators import quality
from fixcast.plans import evaluation, models
from fixcast.plans.warehouse import BUGS_COLUMNS, Warehouse
from fixcast.sources import sinks

# The analysis query over the curated star: bugs with both success rates.
STAR_JOIN_SQL = """
SELECT bugs.*, assignees.success_assignee, reporters.success_reporter
FROM bugs
INNER JOIN assignees ON bugs.assignee_id = assignees.assignee_id
INNER JOIN reporters ON bugs.reporter_id = reporters.reporter_id
"""


class ConstraintViolation(RuntimeError):
    """The curated tables break a key or not-null rule; nothing was written."""


def constraint_report(
    opening_attributes: DataFrame, bugs: DataFrame, reporters: DataFrame, assignees: DataFrame
) -> DataFrame:
    """The 22 rules over the opening-attribute stage and the three curated tables."""
    return quality.report(
        [
            quality.primary_key(opening_attributes, "opening_attributes", "bug_id"),
            quality.primary_key(bugs, "bugs", "bug_id"),
            quality.not_null(bugs, "bugs", list(BUGS_COLUMNS)),
            quality.foreign_key(bugs, "bugs", "assignee_id", assignees, "assignee_id"),
            quality.foreign_key(bugs, "bugs", "reporter_id", reporters, "reporter_id"),
            quality.primary_key(reporters, "reporters", "reporter_id"),
            quality.not_null(reporters, "reporters", ["reporter_id", "success_reporter"]),
            quality.primary_key(assignees, "assignees", "assignee_id"),
            quality.not_null(assignees, "assignees", ["assignee_id", "success_assignee"]),
        ]
    )


def curated_tables(wh: Warehouse) -> dict[str, DataFrame]:
    bugs = wh.bugs("pair")
    return {
        "bugs": bugs,
        "reporters": wh.reporter_success(bugs),
        "assignees": wh.assignee_success(bugs),
    }


def constraint_check(wh: Warehouse) -> DataFrame:
    tables = curated_tables(wh)
    return constraint_report(wh.os_at_opening, tables["bugs"], tables["reporters"], tables["assignees"])


def build_warehouse(wh: Warehouse, out_root: str) -> str:
    """Check, then publish bugs, reporters and assignees as one version of ``out_root``.

    The fact table and the opening-attribute stage are cached for the checks and the
    write, so the raw logs are read once. Raises ``ConstraintViolation`` (writing
    nothing) if any rule is broken; returns the published version's path.
    """
    spark = wh.tracker.spark
    opening = wh.os_at_opening.persist(StorageLevel.MEMORY_AND_DISK)  # first, so that bugs reads it
    bugs = wh.bugs("pair").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reporters = wh.reporter_success(bugs)
        assignees = wh.assignee_success(bugs)
        violations = (
            constraint_report(opening, bugs, reporters, assignees).where(F.col("violations") > 0).collect()
        )
        if violations:
            broken = ", ".join(f"{r['table']}.{r['column']} {r['rule']}: {r['violations']}" for r in violations)
            raise ConstraintViolation(f"warehouse not written; violations: {broken}")
        tables = {
            "bugs": sinks.typed(bugs, schemas.BUGS),
            "reporters": sinks.typed(reporters, schemas.REPORTERS),
            "assignees": sinks.typed(assignees, schemas.ASSIGNEES),
        }
        return sinks.write_tables(spark, out_root, tables)
    finally:
        bugs.unpersist()
        opening.unpersist()


def read_warehouse(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    return {name: sinks.read_table(spark, out_root, name) for name in schemas.CURATED}


def table_sink(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows of each stored curated table, counted by reading it back."""
    stored = read_warehouse(spark, out_root)
    counts = [(name, df.count()) for name, df in stored.items()]
    return spark.createDataFrame(counts, "table string, rows bigint")


def sql_source(spark: SparkSession, out_root: str, query: str = STAR_JOIN_SQL) -> DataFrame:
    """Run ``query`` with the stored curated tables visible as bugs, assignees, reporters.

    Double-quoted names are read as identifiers (so ``"when"`` is a column, not a
    string), as in standard SQL. The query runs in a session of its own, so the caller's
    settings and views stay as they are.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.ansi.enabled", "true")
    own.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", "true")
    for name, df in read_warehouse(own, out_root).items():
        df.createOrReplaceTempView(name)
    return own.sql(query)


# -- model jobs ----------------------------------------------------------------------------
def fit_all(frame: DataFrame, settings: models.Settings, store: models.ModelStore | None) -> dict:
    """Fit (or load) the six models.

    The fits are independent Spark jobs submitted side by side: boosting grows in one
    task, and the other fits use the cores it leaves idle. The rows are kept in memory
    until the last fit is done.
    """
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store = store and store.of_rows(frame.where(F.col("split") == "train"))
        with ThreadPoolExecutor(max_workers=len(models.MODEL_NAMES)) as pool:
            futures = {name: pool.submit(models.fit, name, frame, settings, store) for name in models.MODEL_NAMES}
            return {name: futures[name].result() for name in models.MODEL_NAMES}
    finally:
        frame.unpersist()


def score_all(fitted: dict, rows: DataFrame) -> DataFrame:
    return evaluation.predictions({name: m.score(rows) for name, m in fitted.items()})


def calibration_run(
    frame: DataFrame, settings: models.Settings | None = None, store: models.ModelStore | None = None
) -> DataFrame:
    """Validation accuracy of each model fitted on the train rows; writes nothing."""
    fitted = fit_all(frame, settings or models.Settings(), store)
    preds = score_all(fitted, frame.where(F.col("split") == "validation"))
    return evaluation.accuracy(preds).select("model", "accuracy")


def test_run(
    frame: DataFrame,
    out_root: str,
    settings: models.Settings | None = None,
    store: models.ModelStore | None = None,
) -> DataFrame:
    """Test accuracy and AUC per model; saves predictions and ROC points below ``out_root``."""
    spark = frame.sparkSession
    fitted = fit_all(frame, settings or models.Settings(), store)
    preds = score_all(fitted, frame.where(F.col("split") == "test")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        acc = evaluation.accuracy(preds)
        percents = {r["model"]: r["percent"] for r in acc.collect()}
        for name in models.MODEL_NAMES:
            rows = preds.where(F.col("model") == name)
            sinks.write_predictions(spark, f"{out_root}/predictions", name, rows, percents[name])
        sinks.write_tables(spark, f"{out_root}/roc", {"roc": evaluation.roc_curve(preds)})
        result = acc.join(evaluation.auc(preds), "model").select("model", "accuracy", "auc")
        sinks.write_tables(spark, f"{out_root}/summary", {"summary": result})
    finally:
        preds.unpersist()
    return sinks.read_table(spark, f"{out_root}/summary", "summary")


# Alternative settings tried per model by the calibration sweep.
SWEEP = {
    "logistic_regression": [{"C": c} for c in (0.1, 1.0, 10.0)],
    "random_forest": [{"max_depth": d} for d in (8, 15)],
    "gradient_boosting": [{"max_depth": d} for d in (3, 6)],
    "rbf_svm": [{"C": c} for c in (0.2, 0.8, 3.2)],
    "neural_network": [{"epochs": e} for e in (10, 50)],
}


def calibration_sweep(
    frame: DataFrame,
    store: models.ModelStore | None = None,
    grid: dict[str, list[dict]] | None = None,
    base: models.Settings | None = None,
) -> DataFrame:
    """Per model, the tried settings with the best validation accuracy.

    Each entry of ``grid`` overrides some fields of ``base`` for one model; a model
    without entries is fitted once with ``base``. The fits run side by side, as in ``fit_all``.
    """
    spark = frame.sparkSession
    grid = SWEEP if grid is None else grid
    base = base or models.Settings()
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    validation = frame.where(F.col("split") == "validation")

    def attempt(name: str, overrides: dict) -> tuple[str, str, float]:
        settings = models.with_overrides(base, {name: overrides} if overrides else {})
        preds = evaluation.predictions({name: models.fit(name, frame, settings, store).score(validation)})
        acc = evaluation.accuracy(preds).first()["accuracy"]
        return name, json.dumps(settings.of(name), sort_keys=True), float(acc)

    try:
        store = store and store.of_rows(frame.where(F.col("split") == "train"))
        with ThreadPoolExecutor(max_workers=len(models.MODEL_NAMES)) as pool:
            attempts = [pool.submit(attempt, name, overrides) for name in models.MODEL_NAMES for overrides in grid.get(name, [{}])]
            rows = [a.result() for a in attempts]
    finally:
        frame.unpersist()
    tried = spark.createDataFrame(rows, "model string, settings string, accuracy double")
    best = tried.groupBy("model").agg(F.max(F.struct("accuracy", "settings")).alias("b"))
    return best.select("model", F.col("b.settings").alias("settings"), F.col("b.accuracy").alias("accuracy"))
