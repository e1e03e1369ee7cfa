"""From the curated star to the model input.

- ``category_dictionary``: products and components numbered from 0 in order of the
  smallest bug id carrying each value.
- ``feature_matrix``: the label and the ten numeric features per bug, unscaled.
- ``standardize``: each feature to zero mean and unit population variance.
- ``seeded_split``: a 50/25/25 train/validation/test split that depends only on the
  bug ids (through an MD5 digest of the seed and the id), not on row order.
- ``training_frame``: standardized features, label and split, written once and read
  back so that every model fit starts from the same stored rows.
- ``leak_free_features``: the same frame with success rates, category codes and the
  scaler fitted on training rows only.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixcast.functions import encoders
from fixcast.plans.warehouse import FIXED, Warehouse
from fixcast.schemas import FEATURES

CATEGORY_COLUMNS = ("product", "component")
SPLIT_SEED = 29
# MD5 digests are uniform, so their first three hex digits make 4096 even buckets
# that follow the digest order.
SPLIT_BUCKET_DIGITS = 3


def category_dictionary(rows: DataFrame, columns: tuple[str, ...] = CATEGORY_COLUMNS) -> DataFrame:
    """``(column, value, code)``: values numbered from 0 by their smallest bug id.

    Ties (possible only with repeated bug ids) go by value. The numbering window runs
    over the distinct values of one column, whose count is the category cardinality,
    not the number of bugs.
    """
    parts = []
    for name in columns:
        parts.append(
            rows.groupBy(F.col(name).alias("value"))
            .agg(F.min("bug_id").alias("first_bug"))
            .withColumn("column", F.lit(name))
        )
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    order = Window.partitionBy("column").orderBy("first_bug", "value")
    return values.select(
        "column", "value", (F.row_number().over(order) - 1).cast("bigint").alias("code")
    )


def encode_exhaustive(rows: DataFrame, dictionary: DataFrame, column: str, alias: str) -> DataFrame:
    """Add ``alias``: the code of ``column`` in ``dictionary``; a missing value gives null."""
    codes = dictionary.where(F.col("column") == column).select(
        F.col("value").alias(column), F.col("code").alias(alias)
    )
    return rows.join(codes, column, "left")


def feature_columns(rows: DataFrame) -> list[Column]:
    """Label and the ten features as DOUBLE, from a row with codes and rates attached."""
    return [
        F.col("bug_id"),
        encoders.label("outcome").cast("double").alias("label"),
        encoders.open_time("closing", "opening").cast("double").alias("open_time"),
        F.col("assignments").cast("double").alias("assignments"),
        F.col("cc").cast("double").alias("cc"),
        F.col("product_code").cast("double").alias("product_code"),
        encoders.os_code("os").cast("double").alias("os_code"),
        F.col("success_assignee").cast("double").alias("success_assignee"),
        F.col("success_reporter").cast("double").alias("success_reporter"),
        F.col("component_code").cast("double").alias("component_code"),
        F.col("social").cast("double").alias("social"),
        encoders.self_resolved("reporter_id", "assignee_id").cast("double").alias("equal"),
    ]


def feature_matrix(rows: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """One row per bugs-with-rates row: ``bug_id``, ``label`` and the ten features."""
    dictionary = category_dictionary(rows) if dictionary is None else dictionary
    coded = encode_exhaustive(rows, dictionary, "product", "product_code")
    coded = encode_exhaustive(coded, dictionary, "component", "component_code")
    return coded.select(*feature_columns(coded))


def fit_scaler(rows: DataFrame, features: tuple[str, ...] = FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each feature: one aggregate row."""
    stats = rows.agg(
        *[F.avg(f).alias(f"{f}__mean") for f in features],
        *[F.stddev_pop(f).alias(f"{f}__sd") for f in features],
    ).first()
    out = {}
    for f in features:
        mean, sd = stats[f"{f}__mean"], stats[f"{f}__sd"]
        out[f] = (0.0 if mean is None else float(mean), 0.0 if sd is None or math.isnan(sd) else float(sd))
    return out


def apply_scaler(rows: DataFrame, scaler: dict[str, tuple[float, float]]) -> DataFrame:
    """Scale every fitted feature; a feature with standard deviation 0 becomes 0."""
    out = rows
    for f, (mean, sd) in scaler.items():
        scaled = F.lit(0.0) if sd == 0.0 else (F.col(f) - F.lit(mean)) / F.lit(sd)
        out = out.withColumn(f, scaled.cast("double"))
    return out


def standardize(rows: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Features scaled with statistics over all ``rows``; other columns unchanged."""
    return apply_scaler(rows, fit_scaler(rows, features))


def split_digest(key: str = "bug_id", seed: int = SPLIT_SEED) -> Column:
    """Lower-case hex MD5 of the text ``'<seed>:<key>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def split_digest_text(bug_id: int, seed: int = SPLIT_SEED) -> str:
    """The digest of ``split_digest`` for one id, computed locally."""
    return hashlib.md5(f"{seed}:{bug_id}".encode()).hexdigest()


def split_sizes(n: int) -> tuple[int, int, int]:
    """Train, validation and test sizes: the held-out half and its test half round up."""
    held = math.ceil(n / 2)
    test = math.ceil(held / 2)
    return n - held, held - test, test


def seeded_split(
    rows: DataFrame, key: str = "bug_id", seed: int = SPLIT_SEED, tiebreak: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``split``: rows ordered by digest, first half train, last quarter test.

    The digest's first digits make even buckets in digest order. Their sizes tell the split of all
    rows but those of the one or two buckets that a border runs through. Only these are ranked.
    """
    digest = split_digest(key, seed)
    bucket = F.conv(F.substring(digest, 1, SPLIT_BUCKET_DIGITS), 16, 10).cast("int")
    sizes = sorted(rows.groupBy(bucket.alias("bucket")).count().collect())
    train, validation, _ = split_sizes(sum(size for _, size in sizes))
    borders, before, cut = (train, train + validation), 0, {}
    starts = [16**SPLIT_BUCKET_DIGITS] * len(borders)  # the first bucket wholly behind each border
    for number, size in sizes:
        for i, border in enumerate(borders):
            if before >= border:
                starts[i] = min(starts[i], number)
            elif border < before + size:
                cut[number] = before
        before += size

    def split(place: Column, ends: list[int] | tuple[int, ...]) -> Column:
        return F.when(place < ends[0], "train").when(place < ends[1], "validation").otherwise("test")

    whole = rows.withColumn("split", split(bucket, starts))
    if not cut:
        return whole
    order = Window.partitionBy("_bucket").orderBy(digest, F.col(key), *[F.col(c) for c in tiebreak])
    offset = F.element_at(F.create_map(*[F.lit(n) for pair in cut.items() for n in pair]), F.col("_bucket"))
    ranked = rows.withColumn("_bucket", bucket).where(F.col("_bucket").isin(*cut))
    ranked = ranked.withColumn("split", split(offset + F.row_number().over(order) - 1, borders)).drop("_bucket")
    return whole.where(~bucket.isin(*cut)).unionByName(ranked)


class FeaturePlan:
    """Feature stages over one warehouse, at pair grain by default."""

    def __init__(self, warehouse: Warehouse, grain: str = "pair"):
        self.warehouse = warehouse
        self.grain = grain

    @property
    def rows(self) -> DataFrame:
        return self.warehouse.bugs_with_rates(self.grain)

    @property
    def dictionary(self) -> DataFrame:
        return category_dictionary(self.rows)

    @property
    def matrix(self) -> DataFrame:
        return feature_matrix(self.rows)

    def split(self) -> DataFrame:
        return seeded_split(self.matrix, tiebreak=FEATURES).select("bug_id", "split")

    def training_frame(self, store: str | None = None) -> DataFrame:
        """Split, label and standardized features (scaler fitted on all rows).

        With ``store`` the unscaled matrix is written there first, so the scaler fit,
        the row count and the ranking read stored rows instead of recomputing the
        warehouse, and the finished frame is written and read back from ``store``.
        """
        matrix = self.matrix
        if store:
            matrix = materialize(matrix, f"{store}/feature_matrix")
        frame = seeded_split(standardize(matrix), tiebreak=FEATURES).select(
            "bug_id", "split", "label", *FEATURES
        )
        return materialize(frame, f"{store}/training_frame") if store else frame

    def leak_free_features(self, store: str | None = None) -> DataFrame:
        """Model input whose rates, codes and scaler come from training rows only."""
        rows = self.rows
        tagged = seeded_split(
            rows.withColumn("os_code", encoders.os_code("os").cast("double")),
            tiebreak=("os_code", "product", "component"),
        ).drop("os_code")
        if store:
            # The fits below make several passes over these rows; rank them once.
            tagged = materialize(tagged, f"{store}/split_rows")
        frame = leak_free_frame(tagged)
        return materialize(frame, f"{store}/leak_free_features") if store else frame


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a new folder) and return it read back.

    Cuts the lineage: later stages read stored rows, and a lost executor costs a
    re-read, not a recomputation of everything upstream.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def leak_free_frame(rows: DataFrame) -> DataFrame:
    """Features from bugs rows with a ``split`` column, fitted on train rows only."""
    train = rows.where(F.col("split") == "train")
    fixed = (F.col("outcome") == F.lit(FIXED)).cast("double")
    overall = train.agg(F.avg(fixed).alias("share"), F.count(F.lit(1)).alias("n")).first()
    overall_share = 0.0 if overall["share"] is None else float(overall["share"])

    out = rows.drop("success_assignee", "success_reporter")
    for person, alias in (("assignee_id", "success_assignee"), ("reporter_id", "success_reporter")):
        rates = train.groupBy(person).agg(F.avg(fixed).alias(alias))
        out = out.join(rates, person, "left").withColumn(
            alias, F.coalesce(F.col(alias), F.lit(overall_share))
        )
    dictionary = category_dictionary(train)
    for column, alias in (("product", "product_code"), ("component", "component_code")):
        known = dictionary.where(F.col("column") == column)
        unseen = known.count()
        out = encode_exhaustive(out, dictionary, column, alias).withColumn(
            alias, F.coalesce(F.col(alias), F.lit(unseen))
        )
    matrix = out.select(*feature_columns(out), "split")
    scaler = fit_scaler(matrix.where(F.col("split") == "train"))
    return apply_scaler(matrix, scaler).select("bug_id", "split", "label", *FEATURES)
