"""Models on small built rows: exact objectives and problems a linear model cannot solve."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixcast.plans import jobs, models, network, trees
from fixcast.schemas import FEATURES


def _frame(spark, x: np.ndarray, y: np.ndarray, train_share: float = 0.75, partitions: int = 4):
    n = len(y)
    cut = int(n * train_share)
    rows = []
    for i in range(n):
        feats = [float(v) for v in x[i]] + [0.0] * (len(FEATURES) - x.shape[1])
        rows.append((i, "train" if i < cut else "test", float(y[i]), *feats))
    schema = "bug_id long, split string, label double, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema).repartition(partitions)


def _accuracy(scored) -> float:
    return scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def _newton_logistic(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Minimise C * sum(logloss) + |w|^2 / 2 with a free intercept (last entry)."""
    xb = np.hstack([x, np.ones((len(y), 1))])
    w = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1]) / c
    reg[-1, -1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + reg @ w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(hess, grad)
    return w


def _xor(n: int, seed: int = 29):
    rng = np.random.RandomState(seed)
    x = rng.normal(size=(n, 2))
    y = (np.sign(x[:, 0]) != np.sign(x[:, 1])).astype(float)
    return x, y


def test_logistic_regression_matches_a_newton_solution(spark):
    rng = np.random.RandomState(5)
    x = rng.normal(size=(600, 10))
    y = (x @ rng.normal(size=10) + rng.normal(size=600) > 0).astype(float)
    frame = _frame(spark, x, y, train_share=1.0)
    fitted = models.fit("logistic_regression", frame)
    lr = fitted.model.stages[-1]
    want = _newton_logistic(x, y, 1.0)
    np.testing.assert_allclose(list(lr.coefficients) + [lr.intercept], want, atol=1e-5)


def test_naive_bayes_matches_the_closed_form(spark):
    rng = np.random.RandomState(9)
    x = rng.normal(size=(400, 10)) + np.repeat([[0.0], [1.0]], 200, axis=0)
    y = np.repeat([0.0, 1.0], 200)
    frame = _frame(spark, x, y, train_share=1.0)
    fitted = models.fit("naive_bayes", frame)
    scored = {r.bug_id: r.score for r in fitted.score(frame).collect()}
    eps = 1e-9 * x.var(axis=0).max()
    loglik = []
    for c in (0.0, 1.0):
        xc = x[y == c]
        mean, var = xc.mean(axis=0), xc.var(axis=0) + eps
        loglik.append(
            np.log(len(xc) / len(y)) - 0.5 * np.sum(np.log(2 * np.pi * var) + (x - mean) ** 2 / var, axis=1)
        )
    want = 1 / (1 + np.exp(loglik[0] - loglik[1]))
    np.testing.assert_allclose([scored[i] for i in range(len(y))], want, atol=1e-9)


def test_kernel_svm_and_its_calibration_solve_xor(spark):
    x, y = _xor(2000)
    frame = _frame(spark, x, y)
    fitted = models.fit("rbf_svm", frame)
    scored = fitted.score(frame.where(F.col("split") == "test")).collect()
    acc = np.mean([r.prediction == r.label for r in scored])
    assert acc > 0.9
    assert all(0.0 < r.score < 1.0 for r in scored)
    ordered = sorted(scored, key=lambda r: r.margin)
    assert all(a.score <= b.score + 1e-15 for a, b in zip(ordered, ordered[1:]))
    assert all(r.prediction == int(r.margin > 0) for r in scored)


def test_network_solves_xor_with_several_partitions(spark):
    x, y = _xor(2000)
    frame = _frame(spark, x, y)
    settings = models.Settings(neural_network=network.NetworkSettings())
    fitted = models.fit("neural_network", frame, settings)
    assert _accuracy(fitted.score(frame.where(F.col("split") == "test"))) > 0.9


def test_linear_model_cannot_solve_xor(spark):
    x, y = _xor(2000)
    frame = _frame(spark, x, y)
    fitted = models.fit("logistic_regression", frame)
    assert _accuracy(fitted.score(frame.where(F.col("split") == "test"))) < 0.65


@pytest.mark.parametrize("name", ["random_forest", "gradient_boosting"])
def test_tree_ensembles_solve_xor(spark, name):
    x, y = _xor(1000)
    frame = _frame(spark, x, y)
    small = models.with_overrides(
        models.Settings(), {"random_forest": {"trees": 20}, "gradient_boosting": {"stages": 20}}
    )
    fitted = models.fit(name, frame, small)
    assert _accuracy(fitted.score(frame.where(F.col("split") == "test"))) > 0.9


def test_fitted_models_are_reused_from_the_store(spark, tmp_path):
    x, y = _xor(300)
    frame = _frame(spark, x, y)
    store = models.ModelStore(spark, str(tmp_path / "models"))
    first = models.fit("naive_bayes", frame, store=store)
    second = models.fit("naive_bayes", frame, store=store)
    a = sorted((r.bug_id, r.score) for r in first.score(frame).collect())
    b = sorted((r.bug_id, r.score) for r in second.score(frame).collect())
    assert a == b
    assert len(list((tmp_path / "models" / "naive_bayes").iterdir())) == 1


def test_one_boosting_stage_matches_a_hand_worked_step():
    # made-up rows: the only useful cut is between 1 and 2
    x = np.zeros((4, len(FEATURES)), np.float32)
    x[:, 0] = [0, 1, 2, 3]
    y = np.array([0.0, 0.0, 1.0, 1.0])
    settings = {"max_bins": 32, "seed": 1, "stages": 1, "max_depth": 1, "learning_rate": 0.1}
    base, tree = trees.boost(x, y, settings)
    # base odds 0; each side has slope sum -1 or 1, weight sum 1/2 and one unit of ridge
    assert trees.values(base, x).tolist() == [0, 0, 0, 0]
    np.testing.assert_allclose(trees.values(tree, x), np.array([-1, -1, 1, 1]) * 0.1 / 1.5, rtol=1e-6)


def test_a_single_tree_separates_its_rows():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, len(FEATURES))).astype(np.float32)
    y = (rng.random(300) < 0.5).astype(float)
    tree = trees.grow(trees.Bins(x, 400), np.arange(300), y, np.ones(300), 40, len(FEATURES), rng)
    assert (trees.values(tree, x) == y).all()


def test_rows_stay_cached_until_the_last_fit(spark, monkeypatch):
    x, y = _xor(200)
    frame = _frame(spark, x, y)
    cached = {}

    def fit(name, rows, settings, store):
        cached[name] = rows.storageLevel.useMemory
        rows.count()
        return name

    monkeypatch.setattr(models, "fit", fit)
    assert set(jobs.fit_all(frame, models.Settings(), None)) == set(models.MODEL_NAMES)
    assert all(cached.values())


def test_fits_spread_over_more_tasks_as_rows_grow(spark):
    assert [network.NetworkSettings().workers(n) for n in (0, 1024, 1025, 10**6, 10**9)] == [1, 1, 2, 32, 989]
    rng = np.random.default_rng(4)
    rows = [(i, float(i % 2), *map(float, rng.normal(i % 2, 1, len(FEATURES)))) for i in range(900)]
    train = spark.createDataFrame(rows, ["bug_id", "label", *FEATURES])
    boosted = trees.fit_boosting(train, {"stages": 5, "max_depth": 3, "max_bins": 8, "learning_rate": 0.3, "seed": 1, "group_rows": 300, "most_groups": 64, "sample_rows": 10**6})
    grown = [np.frombuffer(r["nodes"], trees.NODE) for r in boosted.collect()]
    assert len(grown) == 3 * 6
    x, y = np.array([r[2:] for r in rows], np.float32), np.array([r[1] for r in rows])
    assert ((sum(trees.values(t, x) for t in grown) > 0) == y).mean() > 0.9


def test_more_rows_boost_no_more_trees(spark, monkeypatch):
    monkeypatch.setattr(trees, "PART_ROWS", 100)
    rng = np.random.default_rng(6)
    rows = [(i, float(i % 2), *map(float, rng.normal(i % 2, 1, len(FEATURES)))) for i in range(1500)]
    train = spark.createDataFrame(rows, ["bug_id", "label", *FEATURES])
    settings = models.with_overrides(models.Settings(), {"gradient_boosting": {"stages": 30, "group_rows": 50}})
    grown = [np.frombuffer(r["nodes"], trees.NODE) for r in trees.fit_boosting(train, settings.of("gradient_boosting")).collect()]
    assert len(grown) == 4 * 31
    x, y = np.array([r[2:] for r in rows], np.float32), np.array([r[1] for r in rows])
    assert ((trees.summed(grown, x) > 0) == y).mean() > 0.9


def test_rows_that_take_turns_all_shape_the_trees():
    # made-up rows: each part alone sees one of the two cuts
    x = np.zeros((400, len(FEATURES)), np.float32)
    part, side = np.arange(400) % 2, np.arange(400) // 2 % 2
    x[np.arange(400), part] = np.where(side, 1, -1)
    settings = {"max_bins": 32, "seed": 1, "stages": 60, "max_depth": 2, "learning_rate": 0.3}
    grown = list(trees.boost(x, side.astype(float), settings, parts=2))
    assert len(grown) == 61
    assert ((trees.summed(grown, x) > 0) == side).all()


def test_the_svm_reaches_the_least_hinge_loss_in_few_passes(spark):
    x, y = _xor(1500)
    rows = _frame(spark, x, y, train_share=1.0)
    settings = models.SvmSettings(components=32, tol=1e-6)
    fourier = models.FourierMap.draw(settings, len(FEATURES))
    z, sign = fourier.function()(np.hstack([x, np.zeros((len(x), len(FEATURES) - 2))]).astype(np.float32)).astype(float), 2 * y - 1

    def loss(w):
        return 0.5 * w[:-1] @ w[:-1] + settings.C * np.maximum(1 - sign * (z @ w), 0).sum()

    found = models._fit_svm(rows, fourier, settings)
    rng = np.random.default_rng(7)
    for step in (0.3, 0.1, 0.03):  # the loss is convex, so no lower neighbour means no lower point
        assert all(loss(found + step * rng.normal(size=len(found))) > loss(found) for _ in range(50))
    assert loss(models._fit_svm(rows, fourier, models.SvmSettings(components=32))) < 1.01 * loss(found)


def test_many_trees_are_summed_at_once():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, len(FEATURES))).astype(np.float32).round(1)
    x[::50, 2] = np.nan
    y = (rng.random(3000) < 0.5).astype(float)
    for depth in (6, 12):  # at most 64 leaves, and more
        settings = {"max_bins": 32, "seed": 1, "stages": 40, "max_depth": depth, "learning_rate": 0.1}
        grown = list(trees.boost(np.nan_to_num(x), y, settings)) * 2
        one_by_one = sum(trees.values(t, x).astype(float) for t in grown)
        np.testing.assert_allclose(trees.summed(grown, x, at_once=30, rows=700), one_by_one, rtol=1e-12, atol=1e-12)
        assert trees.LeafMasks(grown, len(FEATURES)).fits == (depth == 6)


def test_the_svm_gathers_no_more_sums_as_rows_grow(spark, monkeypatch):
    x, y = _xor(600)
    parts = []

    def fit(rows, fourier, settings, start=None):
        parts.append(rows.rdd.getNumPartitions())
        return np.zeros(len(fourier.offsets) + 1)

    monkeypatch.setattr(models, "PASS_ROWS", 10)
    monkeypatch.setattr(models, "_fit_svm", fit)
    models.fit("rbf_svm", _frame(spark, x, y, train_share=1.0))
    assert len(parts) == 2 and max(parts) <= max(8, spark.sparkContext.defaultParallelism)
