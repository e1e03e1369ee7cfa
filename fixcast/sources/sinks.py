"""Writing results so that readers only ever see whole, finished outputs.

A *versioned folder* holds one subfolder per write (``v-<time>-<id>``). A write fills
its own new subfolder and, only when every part is written, adds a ``_COMMITTED``
marker. Readers take the newest committed version. So a write stopped halfway leaves
the previous version readable, a rerun replaces a result whole, several tables
written together (the warehouse's bugs, reporters and assignees) never mix runs, and
no earlier output has to be deleted for a new one to replace it.

Paths go through Hadoop's FileSystem API, so the same code works on local disk, HDFS
or object storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def new_version(root: str) -> str:
    """A fresh version folder name below ``root``, ordered by creation time."""
    return f"{root.rstrip('/')}/v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, version: str) -> None:
    fs, p = _fs(spark, f"{version}/{COMMIT_MARKER}")
    fs.create(p, False).close()


def latest_committed(spark: SparkSession, root: str) -> str | None:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith("v-") and exists(spark, f"{root.rstrip('/')}/{name}/{COMMIT_MARKER}"):
            return f"{root.rstrip('/')}/{name}"
    return None


def _placeholder(dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.lit(0.0).cast(dtype)
    return F.lit(0).cast(dtype)


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` cast to ``schema``; fields declared non-null get a non-null type.

    Only for rows already checked to hold no nulls: the placeholder of ``coalesce`` is
    never used, it only lets Spark store the column as required.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.coalesce(c, _placeholder(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_tables(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> str:
    """Write several tables as one new version of ``root``; return the version path."""
    version = new_version(root)
    for name, df in tables.items():
        writer = df.write.mode("errorifexists").format(fmt)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save(f"{version}/{name}")
    commit(spark, version)
    return version


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Table ``name`` of the newest committed version of ``root``."""
    version = latest_committed(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version below {root}")
    reader = spark.read.format(fmt)
    schema = options.pop("schema", None)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(f"{version}/{name}")


def write_predictions(spark: SparkSession, root: str, model: str, rows: DataFrame, percent: float) -> str:
    """Save one model's predictions: CSV part files plus a header with its accuracy.

    ``rows`` holds ``(bug_id, prediction)``. The header table holds the line
    ``ACCURACY: <percent>%`` for this model only; a new save replaces the model's
    earlier output for every reader.
    """
    header = spark.createDataFrame(
        [(model, f"ACCURACY: {percent:.4f}%", float(percent))],
        "model string, header string, accuracy_percent double",
    )
    return write_tables(
        spark,
        f"{root.rstrip('/')}/{model}",
        {"header": header, "rows": rows.select("bug_id", "prediction")},
        fmt="csv",
        options={"header": "true"},
    )


def read_predictions(spark: SparkSession, root: str, model: str) -> tuple[DataFrame, DataFrame]:
    """The newest saved predictions of ``model``: (rows, header)."""
    base = f"{root.rstrip('/')}/{model}"
    rows = read_table(spark, base, "rows", fmt="csv", header="true", schema="bug_id long, prediction int")
    header = read_table(
        spark, base, "header", fmt="csv", header="true", schema="model string, header string, accuracy_percent double"
    )
    return rows, header
