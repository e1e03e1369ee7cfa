"""The model jobs end to end on built rows, with small model settings."""

from __future__ import annotations

import threading
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixcast import queries
from fixcast.plans import jobs, models, network
from fixcast.schemas import FEATURES
from fixcast.sources import sinks

SMALL = models.Settings(
    random_forest=models.ForestSettings(trees=20, max_depth=6),
    gradient_boosting=models.BoostingSettings(stages=20, max_depth=3),
    rbf_svm=models.SvmSettings(components=64, max_iter=50),
    neural_network=network.NetworkSettings(epochs=5),
)


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.RandomState(4)
    n = 1200
    x = rng.normal(size=(n, len(FEATURES)))
    y = (x[:, 0] + 0.5 * x[:, 1] + 0.3 * rng.normal(size=n) > 0).astype(float)
    splits = np.array(["train"] * 600 + ["validation"] * 300 + ["test"] * 300)
    rows = [(i, str(splits[i]), float(y[i]), *map(float, x[i])) for i in range(n)]
    schema = "bug_id long, split string, label double, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema).cache()


def test_calibration_run_scores_validation_rows_of_every_model(spark, frame):
    out = {r.model: r.accuracy for r in jobs.calibration_run(frame, SMALL).collect()}
    assert set(out) == set(models.MODEL_NAMES)
    assert all(acc > 0.75 for acc in out.values()), out


def test_test_run_saves_predictions_roc_and_summary(spark, frame, tmp_path):
    root = str(tmp_path / "test_run")
    store = models.ModelStore(spark, str(tmp_path / "models"))
    summary = {r.model: (r.accuracy, r.auc) for r in jobs.test_run(frame, root, SMALL, store).collect()}
    assert set(summary) == set(models.MODEL_NAMES)
    test_ids = {r.bug_id for r in frame.where(F.col("split") == "test").select("bug_id").collect()}
    for name, (acc, auc) in summary.items():
        assert 0.5 < auc <= 1.0
        rows, header = sinks.read_predictions(spark, f"{root}/predictions", name)
        assert {r.bug_id for r in rows.collect()} == test_ids
        assert header.first().header == f"ACCURACY: {round(acc * 100, 4):.4f}%"
    roc = sinks.read_table(spark, f"{root}/roc", "roc")
    assert {r.model for r in roc.select("model").distinct().collect()} == set(models.MODEL_NAMES)
    # A second run finds every model in the store and returns the same summary.
    again = {r.model: (r.accuracy, r.auc) for r in jobs.test_run(frame, str(tmp_path / "again"), SMALL, store).collect()}
    assert again == summary


def test_sweep_keeps_the_most_accurate_setting_per_model(spark, frame):
    from fixcast.plans import evaluation

    options = [{"C": 1e-6}, {"C": 1.0}]
    tiny = {name: [{}] for name in models.MODEL_NAMES}
    tiny["logistic_regression"] = options
    out = jobs.calibration_sweep(frame, grid=tiny, base=SMALL).collect()
    assert {r.model for r in out} == set(models.MODEL_NAMES)
    validation = frame.where(F.col("split") == "validation")
    tried = []
    for o in options:
        fitted = models.fit("logistic_regression", frame, models.with_overrides(SMALL, {"logistic_regression": o}))
        preds = evaluation.predictions({"logistic_regression": fitted.score(validation)})
        tried.append(evaluation.accuracy(preds).first().accuracy)
    lr = next(r for r in out if r.model == "logistic_regression")
    assert lr.accuracy == max(tried)


def test_sweep_fits_run_side_by_side(frame, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    class Fitted:
        def score(self, rows):
            return rows.select("bug_id", "split", "label", F.lit(1.0).alias("score"), F.lit(1).alias("prediction"))

    def fit(name, rows, settings, store):
        both.wait()  # fails unless another fit is under way
        return Fitted()

    monkeypatch.setattr(models, "fit", fit)
    assert len(jobs.calibration_sweep(frame, base=SMALL, grid={}).collect()) == len(models.MODEL_NAMES)


def test_scores_by_product_score_every_row_once(spark, frame, monkeypatch):
    scored = spark.sparkContext.accumulator(0)
    rows = [("m", i, "test", i % 2, i / 20, int(i > 10)) for i in range(20)]
    preds = spark.createDataFrame(rows, "model string, bug_id long, split string, label int, score double, prediction int")

    def score(batches):
        for batch in batches:
            scored.add(len(batch))
            yield batch

    products = SimpleNamespace(rows=spark.range(20).select(F.col("id").alias("bug_id"), F.lit("p").alias("product")))
    monkeypatch.setattr(queries, "_model_inputs", lambda *_: (frame, None))
    monkeypatch.setattr(queries, "_features", lambda *_: products)
    monkeypatch.setattr(jobs, "fit_all", lambda *_: {})
    monkeypatch.setattr(jobs, "score_all", lambda *_: preds.mapInPandas(score, preds.schema))
    assert [r.rows for r in queries.model_scores_by_product(spark, "").collect()] == [20]
    assert scored.value == 20


def test_training_rows_are_digested_once_for_all_models(spark, frame, tmp_path, monkeypatch):
    digests, digest = [], models.ModelStore.digest

    def counted(store, train):
        digests.append(digest(store, train))
        return digests[-1]

    monkeypatch.setattr(models.ModelStore, "digest", counted)
    monkeypatch.setattr(models, "fit", lambda name, rows, settings, store: store.key(name, {}, rows.where("split = 'train'")))
    found = jobs.fit_all(frame, SMALL, models.ModelStore(spark, str(tmp_path)))
    assert len(set(found.values())) == len(models.MODEL_NAMES)
    assert len(digests) == 1
