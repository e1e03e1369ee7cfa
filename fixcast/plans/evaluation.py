"""Scoring and evaluation of classifiers.

- ``majority_baseline``: class balance per split and the accuracy of always guessing
  the majority class, the bar every model must beat.
- ``predictions``: class and probability per bug and model, one long table.
- ``accuracy``: share of correct classes per model and split, also as a percentage.
- ``roc_curve``: false and true positive rates at each distinct (rounded) score,
  without the interior points that lie on a straight line with their neighbours.
- ``auc``: trapezoid area under that curve; ``auc_binned`` the area from at most
  1000 score bins, for very large scored sets.
- ``scores_by_group``: accuracy and AUC per model and group (such as product).

The ROC windows run per model over distinct scores rounded to six decimals, so each
model's window holds at most 1,000,001 rows however many bugs are scored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixcast.plans.features import seeded_split
from fixcast.schemas import FEATURES

SCORE_DECIMALS = 6


def majority_baseline(matrix: DataFrame) -> DataFrame:
    """Per split: rows, share of label 1, and the majority-class accuracy."""
    splits = seeded_split(matrix, tiebreak=FEATURES)
    return splits.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("label").alias("fixed_share"),
        F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority_accuracy"),
    )


def predictions(scored: dict[str, DataFrame]) -> DataFrame:
    """One long table ``(model, bug_id, split, label, score, prediction)``."""
    parts = [
        df.select(F.lit(name).alias("model"), "bug_id", "split", "label", "score", "prediction")
        for name, df in scored.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def accuracy(preds: DataFrame) -> DataFrame:
    """Per model and split: share of rows with prediction = label, and as a percentage."""
    acc = preds.groupBy("model", "split").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")
    )
    return acc.withColumn("percent", F.round(F.col("accuracy") * 100.0, 4))


def _rate_points(preds: DataFrame) -> DataFrame:
    """Per model and distinct rounded score: cumulative counts from the top score down."""
    rounded = preds.select(
        "model", F.round("score", SCORE_DECIMALS).alias("threshold"), F.col("label").cast("int").alias("label")
    )
    per_score = rounded.groupBy("model", "threshold").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg")
    )
    down = Window.partitionBy("model").orderBy(F.col("threshold").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = Window.partitionBy("model")
    return per_score.select(
        "model",
        "threshold",
        F.sum("pos").over(down).alias("tps"),
        F.sum("neg").over(down).alias("fps"),
        F.sum("pos").over(totals).alias("positives"),
        F.sum("neg").over(totals).alias("negatives"),
    )


def roc_curve(preds: DataFrame) -> DataFrame:
    """``(model, threshold, fpr, tpr)``; the first point (0, 0) has a null threshold."""
    points = _rate_points(preds)
    order = Window.partitionBy("model").orderBy(F.col("threshold").desc())

    def second_diff(c: str):
        return F.lag(c).over(order) - 2 * F.col(c) + F.lead(c).over(order)

    edge = F.lag("tps").over(order).isNull() | F.lead("tps").over(order).isNull()
    keep = edge | (second_diff("tps") != 0) | (second_diff("fps") != 0)
    kept = points.withColumn("_keep", keep).where(F.col("_keep"))
    curve = kept.select(
        "model",
        F.col("threshold").cast("double"),
        F.try_divide(F.col("fps").cast("double"), F.col("negatives")).alias("fpr"),
        F.try_divide(F.col("tps").cast("double"), F.col("positives")).alias("tpr"),
    )
    origin = points.select("model").distinct().select(
        "model",
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(curve)


def auc(preds: DataFrame) -> DataFrame:
    """Trapezoid area under the ROC curve per model; null with only one class."""
    points = _rate_points(preds)
    order = Window.partitionBy("model").orderBy(F.col("threshold").desc())
    fpr = F.try_divide(F.col("fps").cast("double"), F.col("negatives"))
    tpr = F.try_divide(F.col("tps").cast("double"), F.col("positives"))
    steps = points.select(
        "model",
        "threshold",
        "positives",
        "negatives",
        fpr.alias("fpr"),
        tpr.alias("tpr"),
    ).select(
        "model",
        "positives",
        "negatives",
        (
            (F.col("fpr") - F.coalesce(F.lag("fpr").over(order), F.lit(0.0)))
            * (F.col("tpr") + F.coalesce(F.lag("tpr").over(order), F.lit(0.0)))
            / 2.0
        ).alias("area"),
    )
    return steps.groupBy("model").agg(
        F.when((F.max("positives") > 0) & (F.max("negatives") > 0), F.sum("area")).alias("auc")
    )


def auc_binned(preds: DataFrame, model: str, bins: int = 1000) -> DataFrame:
    """Area under the ROC curve from Spark's binned curve (at most ``bins`` points)."""
    rows = preds.where(F.col("model") == model).select(
        F.col("score").cast("double").alias("score"), F.col("label").cast("double").alias("label")
    )
    classes = rows.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") != 1).alias("q")).first()
    value = None
    if classes["p"] and classes["q"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=bins
        )
        value = float(evaluator.evaluate(rows))
    return preds.sparkSession.createDataFrame([(model, value)], "model string, auc double")


def scores_by_group(preds: DataFrame, group: str) -> DataFrame:
    """Per model and value of ``group``: rows, accuracy and AUC.

    ``preds`` holds predictions with a ``group`` column (for example the bug's
    product). The AUC reuses ``auc`` with the model keyed by (model, group), so each
    group's ROC windows stay bounded by its distinct rounded scores.
    """
    acc = preds.groupBy("model", group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )
    keyed = preds.withColumn("model", F.struct(F.col("model").alias("m"), F.col(group).alias("g")))
    areas = auc(keyed).select(F.col("model.m").alias("model"), F.col("model.g").alias(group), "auc")
    return acc.join(areas, ["model", group]).select("model", group, "rows", "accuracy", "auc")
