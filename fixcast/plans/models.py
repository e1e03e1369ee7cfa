"""Six classifiers that predict whether a bug gets fixed.

Every model is fitted on the training rows of a training frame (ten standardized
features plus ``label``) and scores rows as ``(bug_id, split, label, score,
prediction)``; the SVM adds its ``margin``.

- ``naive_bayes``: Gaussian naive Bayes (MLlib; class priors, per-class means and
  population variances plus 1e-9 times the largest feature variance).
- ``logistic_regression``: L2 logistic regression, ``C = 1``: MLlib's objective
  (mean loss + regParam/2 |w|^2) with ``regParam = 1 / (C n)`` is the same problem.
- ``random_forest``: 1000 bootstrapped Gini trees of depth at most 15, three
  candidate features per split; see ``fixcast.plans.trees``.
- ``gradient_boosting``: 1000 log-loss stages of depth at most 6, rate 0.1, grown in
  groups of training rows; see ``fixcast.plans.trees``.
- ``rbf_svm``: a soft-margin SVM with kernel ``exp(-gamma |x - x'|^2)``, approximated
  by random Fourier features (Rahimi and Recht, 2007), one matrix product per batch, and a
  linear SVM on them. Its probability is Platt's sigmoid fitted on margins of training
  rows held out from a second SVM fit.
- ``neural_network``: see ``fixcast.plans.network``.

Fitted models are saved below a shared folder, keyed by a fingerprint of the training
rows and the settings, so every job that needs a model fitted on the same rows with
the same settings loads it instead of fitting it again.
"""

from __future__ import annotations

import hashlib
import json
import math
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from fixcast.plans import network, trees
from fixcast.schemas import FEATURES
from fixcast.sources import sinks

MODEL_NAMES = (
    "naive_bayes",
    "logistic_regression",
    "random_forest",
    "gradient_boosting",
    "rbf_svm",
    "neural_network",
)
SEED = 29
#: Rows in a partition that is passed over many times, about.
PASS_ROWS = 50_000
#: Part of a stored model's key; raise it when a fit changes, so that old models aren't reused.
FIT_VERSION = 5


@dataclass(frozen=True)
class LogisticSettings:
    C: float = 1.0
    tol: float = 1e-9
    max_iter: int = 1000


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 1000
    max_depth: int = 15
    features_per_split: int = 3
    max_bins: int = 32
    # Groups of trees grown on their own draws of about this many training rows.
    groups: int = 64
    group_rows: int = 10_000
    seed: int = SEED


@dataclass(frozen=True)
class BoostingSettings:
    stages: int = 1000
    max_depth: int = 6
    learning_rate: float = 0.1
    max_bins: int = 32
    # Groups of about this many training rows boost side by side. Beyond ``most_groups`` they grow.
    group_rows: int = 5_000
    most_groups: int = 4
    seed: int = SEED


@dataclass(frozen=True)
class SvmSettings:
    C: float = 0.8
    gamma: float | None = None  # None: 1 / number of features
    components: int = 256
    # Each iteration is a pass over the rows, until the loss falls by less than this share.
    max_iter: int = 60
    tol: float = 1e-4
    calibration_share: int = 5  # one training row in this many calibrates the sigmoid
    seed: int = SEED


@dataclass(frozen=True)
class Settings:
    """Settings of all six models; callers override single fields with ``replace``."""

    logistic_regression: LogisticSettings = field(default_factory=LogisticSettings)
    random_forest: ForestSettings = field(default_factory=ForestSettings)
    gradient_boosting: BoostingSettings = field(default_factory=BoostingSettings)
    rbf_svm: SvmSettings = field(default_factory=SvmSettings)
    neural_network: network.NetworkSettings = field(default_factory=network.NetworkSettings)

    def of(self, name: str) -> dict:
        return asdict(getattr(self, name)) if hasattr(self, name) else {}


def assembled(frame: DataFrame, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol=out).transform(frame)


def _scored(df: DataFrame, score: Column, extra: list[Column] | None = None) -> DataFrame:
    return df.select(
        "bug_id",
        "split",
        F.col("label").cast("int").alias("label"),
        *(extra or []),
        score.cast("double").alias("score"),
    ).withColumn("prediction", (F.col("score") > 0.5).cast("int"))


# -- storage of fitted models --------------------------------------------------------
class ModelStore:
    """Fitted models below ``root``, one folder per (model, settings, training rows).

    ``known`` is the digest of the training rows, if all fits have the same ones.
    """

    def __init__(self, spark: SparkSession, root: str, known: list[int] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.known = known

    def of_rows(self, train: DataFrame) -> ModelStore:
        """The same store for several fits on ``train``, which is gone through once for all of them."""
        return ModelStore(self.spark, self.root, self.digest(train))

    def find(self, path: str) -> str | None:
        """The finished model at ``path``, if there is one."""
        return sinks.latest_committed(self.spark, path)

    def add(self, path: str, write) -> None:
        """Let ``write(folder)`` fill a new folder, which counts only once it is whole."""
        version = sinks.new_version(path)
        write(version)
        sinks.commit(self.spark, version)

    def digest(self, train: DataFrame) -> list[int]:
        """Number and order-independent digest of the training rows.

        Features enter the digest rounded to nine decimals: the scaler's statistics
        may differ in the last bits between runs (floating-point sums merged in a
        different order), which must not count as different training rows.
        """
        cols = [F.col("bug_id"), F.col("label")] + [F.round(F.col(f), 9) for f in FEATURES]
        return list(train.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.pmod(F.xxhash64(*cols), F.lit(2147483647))).alias("h1"),
            F.sum(F.pmod(F.hash(*cols), F.lit(2147483647))).alias("h2"),
        ).first())

    def key(self, name: str, settings: dict, train: DataFrame) -> str:
        """Model path from the settings and the digest of the training rows."""
        text = json.dumps({"fit": FIT_VERSION, "settings": settings, "rows": self.known or self.digest(train)}, sort_keys=True, default=str)
        return f"{self.root}/{name}/{hashlib.sha256(text.encode()).hexdigest()[:24]}"


# -- fitted models -----------------------------------------------------------------
class FittedModel:
    name: str

    def score(self, frame: DataFrame) -> DataFrame:
        raise NotImplementedError


@dataclass
class PipelineClassifier(FittedModel):
    name: str
    model: PipelineModel

    def score(self, frame: DataFrame) -> DataFrame:
        out = self.model.transform(frame)
        return _scored(out, vector_to_array("probability")[1])


@dataclass
class FourierMap:
    """Random Fourier features ``z_j = sqrt(2/D) cos(w_j . x + b_j)`` of the ten features.

    With ``w ~ N(0, 2 gamma)`` and ``b ~ U(0, 2 pi)``, ``z(x) . z(x')`` approximates the
    kernel ``exp(-gamma |x - x'|^2)``. The map is one matrix product per Arrow batch.
    """

    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def draw(cls, settings: SvmSettings, n_features: int) -> FourierMap:
        gamma = settings.gamma if settings.gamma is not None else 1.0 / n_features
        rng = np.random.RandomState(settings.seed)
        w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(settings.components, n_features))
        b = rng.uniform(0.0, 2.0 * math.pi, size=settings.components)
        return cls(w, b)

    def function(self):
        """Maps the rows of a matrix and adds a column of ones, for the intercept."""
        weights, offsets = self.weights.T.astype(np.float32), self.offsets.astype(np.float32)
        scale = np.float32(math.sqrt(2.0 / len(offsets)))

        def mapped(x: np.ndarray) -> np.ndarray:
            return np.column_stack([scale * np.cos(x @ weights + offsets), np.ones(len(x), np.float32)])

        return mapped


@dataclass
class KernelSvm(FittedModel):
    name: str
    features: FourierMap
    coefficients: np.ndarray  # of the mapped features, and the intercept
    slope: float
    intercept: float

    def margins(self, frame: DataFrame) -> DataFrame:
        mapped, coefficients = self.features.function(), self.coefficients

        @F.pandas_udf("double")
        def margin(*features: pd.Series) -> pd.Series:
            return pd.Series(mapped(np.column_stack([f.to_numpy(np.float32) for f in features])) @ coefficients)

        return frame.withColumn("margin", margin(*[F.col(f).cast("float") for f in FEATURES]))

    def score(self, frame: DataFrame) -> DataFrame:
        """Platt score ``1 / (1 + exp(A m + B))``, kept strictly inside (0, 1)."""
        out = self.margins(frame)
        z = F.lit(self.slope) * F.col("margin") + F.lit(self.intercept)
        prob = F.least(F.greatest(1.0 / (1.0 + F.exp(-z)), F.lit(1e-15)), F.lit(1.0 - 1e-15))
        return _scored(out, prob, [F.col("margin")]).withColumn(
            "prediction", (F.col("margin") > 0).cast("int")
        )


@dataclass
class TreeEnsemble(FittedModel):
    name: str
    nodes: list[bytes]

    def score(self, frame: DataFrame) -> DataFrame:
        packed = frame.sparkSession.sparkContext.broadcast(self.nodes)
        rows = frame.select("bug_id", "split", F.col("label").cast("int").alias("label"), *[F.col(f).cast("float").alias(f) for f in FEATURES])
        fn = trees.score_function(packed, boosted=self.name == "gradient_boosting")
        scored = rows.mapInPandas(fn, "bug_id long, split string, label int, score double")
        return scored.withColumn("prediction", (F.col("score") > 0.5).cast("int"))


@dataclass
class DenseNetwork(FittedModel):
    name: str
    params: np.ndarray
    settings: network.NetworkSettings

    def score(self, frame: DataFrame) -> DataFrame:
        spark = frame.sparkSession
        packed = spark.sparkContext.broadcast(self.params)
        rows = frame.select("bug_id", "split", F.col("label").cast("int").alias("label"), *[F.col(f).cast("double").alias(f) for f in FEATURES])
        fn = network.score_function(packed, len(FEATURES), self.settings.hidden)
        scored = rows.mapInPandas(fn, "bug_id long, split string, label int, score double")
        return scored.withColumn("prediction", (F.col("score") > 0.5).cast("int"))


# -- fitting ---------------------------------------------------------------------------
def _pipeline_estimator(name: str, settings: dict, n: int):
    if name == "naive_bayes":
        return NaiveBayes(modelType="gaussian", featuresCol="features", labelCol="label")
    if name == "logistic_regression":
        return LogisticRegression(
            featuresCol="features",
            labelCol="label",
            regParam=1.0 / (settings["C"] * n),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            tol=settings["tol"],
            maxIter=settings["max_iter"],
        )
    raise ValueError(name)


def packed_rows(rows: DataFrame) -> DataFrame:
    """``first, features, labels``: the training rows in blocks of raw 32-bit numbers.

    Passing over them again and again skips the conversion of single values. ``first`` is a block's first bug id.
    """
    names = list(FEATURES)

    def pack(batches):
        for b in batches:
            if len(b):
                x, y = b[names].to_numpy(np.float32), b["label"].to_numpy(np.float32)
                yield pd.DataFrame({"first": b["bug_id"].iloc[:1].to_numpy(), "features": [np.ascontiguousarray(x).tobytes()], "labels": [y.tobytes()]})

    plain = rows.select("bug_id", F.col("label").cast("float").alias("label"), *[F.col(f).cast("float").alias(f) for f in FEATURES])
    return plain.mapInPandas(pack, "first long, features binary, labels binary")


def _fit_svm(rows: DataFrame, fourier: FourierMap, settings: SvmSettings, start: np.ndarray | None = None) -> np.ndarray:
    """Coefficients of the linear SVM on the mapped features, from ``start`` on.

    They minimise ``|w|^2 / 2 + C * sum(hinge loss)`` by majorization (Groenen, Nalbantov and Bioch,
    2008). A parabola lies on top of each row's loss and touches it at the row's current margin.
    One pass sums the parabolas up, and a small linear system gives their lowest point, so the
    loss never grows, not even by a step of twice that length, which gets there sooner. The features
    are mapped anew in each pass and never stored.
    """
    size = len(fourier.offsets) + 1
    mapped = fourier.function()
    ridge = np.diag([1.0] * (size - 1) + [1e-9])
    found, before = np.zeros(size) if start is None else start, math.inf
    blocks = packed_rows(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for step in range(settings.max_iter):

            def parabolas(batches, current=found.astype(np.float32)):
                total = np.zeros(size * size + size + 1)
                for features, labels in (block for b in batches for block in zip(b["features"], b["labels"], strict=True)):
                    z = mapped(np.frombuffer(features, np.float32).reshape(-1, len(FEATURES)))
                    y = np.where(np.frombuffer(labels, np.float32) > 0, 1, -1).astype(np.float32)
                    short = 1 - y * (z @ current)
                    away = np.maximum(np.abs(short), np.float32(1e-3))
                    weighted = z * np.sqrt(0.5 / away)[:, None]
                    total[: size * size] += (weighted.T @ weighted).ravel()  # symmetric, so half the work
                    total[size * size : -1] += (y * (0.5 + 0.5 / away)) @ z
                    total[-1] += np.maximum(short, 0).sum(dtype=float)
                yield pd.DataFrame({"sums": [total]})

            sums = blocks.mapInPandas(parabolas, "sums array<double>").select(array_to_vector("sums").alias("v"))
            total = sums.agg(Summarizer.sum(F.col("v")).alias("s")).first()["s"].toArray()
            loss = 0.5 * found[:-1] @ found[:-1] + settings.C * total[-1]
            if before - loss < settings.tol * loss:
                break
            before = loss
            lowest = np.linalg.solve(ridge + settings.C * total[: size * size].reshape(size, size), settings.C * total[size * size : -1])
            found = lowest if step < 3 else 2 * lowest - found
    finally:
        blocks.unpersist()
    return found


def _fit_platt(margins: DataFrame) -> tuple[float, float]:
    """Maximum-likelihood sigmoid of the label on the margin, slope kept non-negative."""
    lr = LogisticRegression(
        featuresCol="m",
        labelCol="label",
        regParam=0.0,
        standardization=False,
        lowerBoundsOnCoefficients=Matrices.dense(1, 1, [0.0]),
        maxIter=200,
        tol=1e-10,
    )
    fitted = lr.fit(margins.select("label", array_to_vector(F.array("margin")).alias("m")))
    return float(fitted.coefficients[0]), float(fitted.intercept)


def _fit_network(train: DataFrame, settings: network.NetworkSettings) -> np.ndarray:
    spark = train.sparkSession
    rows = (
        train.select("bug_id", F.col("label").cast("float").alias("label"), *[F.col(f).cast("float").alias(f) for f in FEATURES])
        .repartition(settings.workers(train.count()), "bug_id")
        .sortWithinPartitions("bug_id")
    )
    rows = packed_rows(rows).persist(StorageLevel.MEMORY_AND_DISK)
    params = network.init_params(len(FEATURES), settings)
    state = np.zeros_like(params)
    try:
        for epoch in range(settings.epochs):
            packed = spark.sparkContext.broadcast(np.concatenate([params, state]))
            fn = network.epoch_function(packed, len(FEATURES), settings, epoch)
            updates = rows.mapInPandas(fn, "rows double, packed array<double>")
            mean = (
                updates.select(array_to_vector("packed").alias("v"), "rows")
                .agg(Summarizer.mean(F.col("v"), F.col("rows")).alias("m"))
                .first()["m"]
                .toArray()
            )
            packed.unpersist()
            params, state = mean[: len(params)], mean[len(params) :]
    finally:
        rows.unpersist()
    return params


def _write_svm(spark: SparkSession, folder: str, svm: KernelSvm) -> None:
    fourier = svm.features
    rows = [(j, fourier.weights[j].tolist(), float(fourier.offsets[j])) for j in range(len(fourier.offsets))]
    spark.createDataFrame(rows, "j int, w array<double>, b double").write.parquet(f"{folder}/fourier")
    fitted = [(svm.coefficients.tolist(), svm.slope, svm.intercept)]
    spark.createDataFrame(fitted, "coefficients array<double>, slope double, intercept double").write.parquet(f"{folder}/svm")


def fit(
    name: str,
    frame: DataFrame,
    settings: Settings | None = None,
    store: ModelStore | None = None,
) -> FittedModel:
    """Fit model ``name`` on the ``train`` rows of ``frame`` (or load it from ``store``)."""
    settings = settings or Settings()
    options = settings.of(name)
    train = frame.where(F.col("split") == "train")
    path = store.key(name, options, train) if store else None
    found = store.find(path) if store else None
    spark = frame.sparkSession

    if name in ("random_forest", "gradient_boosting"):
        if found:
            grown = spark.read.parquet(f"{found}/trees")
        else:
            grown = (trees.fit_forest if name == "random_forest" else trees.fit_boosting)(train, options)
            if store:
                store.add(path, lambda folder, fitted=grown: fitted.write.parquet(f"{folder}/trees"))
                grown = spark.read.parquet(f"{store.find(path)}/trees")
        return TreeEnsemble(name, [bytes(r["nodes"]) for r in grown.orderBy("tree").collect()])

    if name == "neural_network":
        net = settings.neural_network
        if found:
            params = np.array(spark.read.parquet(f"{found}/network").first()["params"])
        else:
            params = _fit_network(train, net)
            if store:
                table = spark.createDataFrame([(params.tolist(),)], "params array<double>")
                store.add(path, lambda folder: table.write.parquet(f"{folder}/network"))
        return DenseNetwork(name, params, net)

    if name == "rbf_svm":
        svm = settings.rbf_svm
        if found:
            w = spark.read.parquet(f"{found}/fourier").orderBy("j").collect()
            fourier = FourierMap(np.array([r["w"] for r in w]), np.array([r["b"] for r in w]))
            coefficients, slope, intercept = spark.read.parquet(f"{found}/svm").first()
            return KernelSvm(name, fourier, np.array(coefficients), slope, intercept)
        fourier = FourierMap.draw(svm, len(FEATURES))
        # few full partitions, no more than run at once, as every iteration gathers the sums of each
        parts = min(train.count() // PASS_ROWS + 1, max(8, spark.sparkContext.defaultParallelism))
        data = (
            train.select("bug_id", "label", *[F.col(f).cast("float").alias(f) for f in FEATURES])
            .repartition(parts, "bug_id")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            held = F.pmod(F.xxhash64(F.col("bug_id"), F.lit(svm.seed)), F.lit(svm.calibration_share)) == 0
            calibrating = _fit_svm(data.where(~held), fourier, svm)
            slope, intercept = _fit_platt(KernelSvm(name, fourier, calibrating, 1.0, 0.0).margins(data.where(held)))
            fitted = KernelSvm(name, fourier, _fit_svm(data, fourier, svm, calibrating), slope, intercept)
        finally:
            data.unpersist()
        if store:
            store.add(path, lambda folder: _write_svm(spark, folder, fitted))
        return fitted

    if found:
        return PipelineClassifier(name, PipelineModel.load(f"{found}/pipeline"))
    estimator = _pipeline_estimator(name, options, train.count())
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), estimator]).fit(train)
    if store:
        store.add(path, lambda folder: model.write().save(f"{folder}/pipeline"))
    return PipelineClassifier(name, model)


def with_overrides(settings: Settings, overrides: dict[str, dict]) -> Settings:
    """Settings with some fields of some models replaced, e.g. ``{'random_forest': {'trees': 10}}``."""
    out = settings
    for name, fields in overrides.items():
        out = replace(out, **{name: replace(getattr(out, name), **fields)})
    return out
