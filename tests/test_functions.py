"""Encoders, scaling, the split, profile statistics and ROC on small built rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixcast.functions import encoders
from fixcast.operators.quantiles import approx_quantiles, exact_quantiles
from fixcast.plans import evaluation, features, profile
from fixcast.schemas import FEATURES


def test_encode_default_is_exact_and_misses_give_zero(spark):
    df = spark.createDataFrame([("FIXED",), ("fixed",), ("",), (None,), ("FIXED ",)], "o string")
    got = [r[0] for r in df.select(encoders.encode_default("o", {"FIXED": 1})).collect()]
    assert got == [1, 0, 0, 0, 0]


def test_encode_exhaustive_miss_is_null(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "bug_id long, product string")
    dictionary = spark.createDataFrame([("product", "a", 0)], "column string, value string, code long")
    got = sorted(features.encode_exhaustive(rows, dictionary, "product", "code").collect())
    assert [(r.bug_id, r.code) for r in got] == [(1, 0), (2, None)]


@pytest.mark.parametrize(
    "text, code",
    [
        ("Windows All", 1),
        ("All Windows", 6),
        ("MacOS X", 2),
        ("linux", 0),
        (None, 0),
        ("", 0),
        ("Unix All", 4),
        ("Linux-GTK", 3),
        ("HP-UX", 0),
        ("Solaris 10 (All)", 5),
    ],
)
def test_os_family_is_the_leftmost_keyword(spark, text, code):
    df = spark.createDataFrame([(text,)], "os string")
    assert df.select(encoders.os_code("os")).first()[0] == code


def test_fuzzy_keys_are_literal(spark):
    df = spark.createDataFrame([("Cxx",), ("C++ app",), ("a.b",), ("axb",)], "t string")
    got = [r[0] for r in df.select(encoders.encode_fuzzy("t", {"C++": 1, "a.b": 2})).collect()]
    assert got == [0, 1, 2, 0]


def test_standardize_uses_the_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    out = features.standardize(df, ("x", "c")).orderBy("x").collect()
    assert [round(r.x, 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert [r.c for r in out] == [0.0, 0.0, 0.0]


@pytest.mark.parametrize("n, sizes", [(10, (5, 2, 3)), (9643, (4821, 2411, 2411)), (1, (0, 0, 1)), (2, (1, 0, 1))])
def test_split_sizes_round_the_held_out_parts_up(n, sizes):
    assert features.split_sizes(n) == sizes


def test_split_is_disjoint_complete_and_independent_of_partitioning(spark):
    df = spark.range(1, 2001).withColumnRenamed("id", "bug_id")
    a = {r.bug_id: r.split for r in features.seeded_split(df).collect()}
    b = {r.bug_id: r.split for r in features.seeded_split(df.repartition(7)).collect()}
    assert a == b and len(a) == 2000
    counts = {s: list(a.values()).count(s) for s in ("train", "validation", "test")}
    assert counts == {"train": 1000, "validation": 500, "test": 500}
    digests = sorted((features.split_digest_text(k), k) for k in a)
    assert [a[k] for _, k in digests[:1000]] == ["train"] * 1000


def test_box_statistics_of_the_worked_example(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 100])], "bug_id long, x double")
    q1, med, q3, lo, hi = profile.box_summary(df, ("x",))["x"]
    assert (q1, med, q3, lo, hi) == (2.25, 3.5, 4.75, 1.0, 5.0)
    out = profile.box_outliers(df, ("x",)).collect()
    assert [(r.feature, r.bug_id, r.value) for r in out] == [("x", 5, 100.0)]


def test_exact_quantiles_match_numpy_with_many_repeats(spark):
    rng = np.random.RandomState(7)
    data = {
        "a": rng.normal(size=3000),
        "b": rng.randint(0, 3, size=3000).astype(float),
        "c": np.concatenate([np.zeros(2900), rng.exponential(size=100)]),
    }
    rows = [tuple(float(data[k][i]) for k in "abc") for i in range(3000)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(5)
    probs = (0.25, 0.5, 0.75)
    got = exact_quantiles(df, ("a", "b", "c"), probs, accuracy=200)
    for k in "abc":
        np.testing.assert_allclose(got[k], np.quantile(data[k], probs), rtol=0, atol=1e-12)
    approx = approx_quantiles(df, ("a",), probs, accuracy=100)["a"]
    ranks = [np.searchsorted(np.sort(data["a"]), v, side="right") for v in approx]
    assert all(abs(r - p * 3000) <= 0.01 * 3000 + 1 for r, p in zip(ranks, probs))


def test_correlation_is_null_for_a_constant_column_and_symmetric(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 7.0), (2.0, 4.1, 7.0), (3.0, 5.9, 7.0), (4.0, 8.2, 7.0)], "a double, b double, k double"
    )
    out = {(r.feature_a, r.feature_b): r.corr for r in profile.correlation_matrix(df, ("a", "b", "k")).collect()}
    assert len(out) == 9
    assert out[("a", "a")] == 1.0 and out[("k", "k")] is None and out[("a", "k")] is None
    assert out[("a", "b")] == out[("b", "a")]
    assert out[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3, 4], [2, 4.1, 5.9, 8.2])[0, 1], abs=1e-12)


def test_correlations_with_a_constant_that_has_no_exact_mean_are_null(spark, tmp_path):
    rows = [(i, float(i % 2), *[0.1 if f == FEATURES[0] else float((i + 1) ** 2 * (j + 1) % 17) for j, f in enumerate(FEATURES)]) for i in range(10)]
    df = spark.createDataFrame(rows, "bug_id long, label double, " + ", ".join(f"{f} double" for f in FEATURES))
    constant = FEATURES[0]
    out = {(r.feature_a, r.feature_b): r.corr for r in profile.correlation_matrix(df).collect()}
    assert all((corr is None) == (constant in pair) for pair, corr in out.items())
    by_label = {r.feature: r.corr for r in profile.label_correlation(df).collect()}
    assert by_label[constant] is None and by_label[FEATURES[1]] == out[(FEATURES[1], "label")]
    paths = profile.profile_run(df, str(tmp_path / "profile"))
    for name in ("correlation_matrix", "label_correlation"):
        stored = spark.read.parquet(paths[name])
        assert stored.where(F.col(stored.columns[0]) == constant).where("corr is not null").count() == 0


def _preds(spark, pairs):
    rows = [("m", i, "test", y, s, int(s > 0.5)) for i, (y, s) in enumerate(pairs)]
    return spark.createDataFrame(rows, "model string, bug_id long, split string, label int, score double, prediction int")


def test_roc_points_and_area_of_the_worked_example(spark):
    preds = _preds(spark, [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.5), (0, 0.3), (0, 0.1)])
    curve = sorted((round(r.fpr, 9), round(r.tpr, 9)) for r in evaluation.roc_curve(preds).collect())
    third = round(1 / 3, 9)
    assert curve == [(0, 0), (0, third), (third, round(2 / 3, 9)), (third, 1), (1, 1)]
    assert evaluation.auc(preds).first().auc == pytest.approx(0.833333, abs=1e-6)


def test_auc_equals_the_rank_statistic(spark):
    rng = np.random.RandomState(11)
    labels = rng.randint(0, 2, size=400)
    scores = np.round(rng.uniform(size=400) * 0.6 + labels * 0.3, 3)
    preds = _preds(spark, list(zip(labels.tolist(), scores.tolist())))
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    exact = wins / (len(pos) * len(neg))
    assert evaluation.auc(preds).first().auc == pytest.approx(exact, abs=1e-12)
    binned = evaluation.auc_binned(preds, "m").first().auc
    assert abs(binned - exact) < 0.01


def test_auc_is_null_with_one_class(spark):
    preds = _preds(spark, [(1, 0.9), (1, 0.4)])
    assert evaluation.auc(preds).first().auc is None
    points = evaluation.roc_curve(preds).collect()
    assert len(points) == 3 and all(math.isclose(p.tpr, 1.0) or p.threshold is None for p in points[1:] if p.threshold == 0.4)


def test_scores_by_group_agree_with_each_group_alone(spark):
    rng = np.random.RandomState(21)
    rows = []
    for i in range(300):
        y = int(rng.randint(0, 2))
        s = float(np.round(rng.uniform() * 0.7 + 0.3 * y, 3))
        rows.append(("m", i, "test", y, s, int(s > 0.5), "P" + str(i % 3)))
    preds = spark.createDataFrame(
        rows, "model string, bug_id long, split string, label int, score double, prediction int, product string"
    )
    out = {r.product: r for r in evaluation.scores_by_group(preds, "product").collect()}
    assert set(out) == {"P0", "P1", "P2"} and sum(r.rows for r in out.values()) == 300
    for p, r in out.items():
        alone = preds.where(F.col("product") == p)
        assert r.auc == pytest.approx(evaluation.auc(alone).first().auc, abs=1e-12)
        assert r.accuracy == pytest.approx(evaluation.accuracy(alone).first().accuracy, abs=1e-12)


def test_only_buckets_with_a_border_are_ranked(spark):
    # four ids in four buckets: both borders lie between buckets
    rows = spark.range(4).withColumnRenamed("id", "bug_id")
    assert len({features.split_digest_text(i)[:3] for i in range(4)}) == 4
    split = features.seeded_split(rows)
    assert "Window" not in split._jdf.queryExecution().toString()
    ranked = sorted(split.collect(), key=lambda r: features.split_digest_text(r.bug_id))
    assert [r.split for r in ranked] == ["train", "train", "validation", "test"]


def test_split_ranks_repeated_ids_within_a_bucket(spark):
    rows = spark.range(9).selectExpr("1 as bug_id", "id as x")
    found = {r.x: r.split for r in features.seeded_split(rows, tiebreak=("x",)).collect()}
    assert [found[x] for x in range(9)] == ["train"] * 4 + ["validation"] * 2 + ["test"] * 3
