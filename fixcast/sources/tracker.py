"""Typed reading of the raw tracker tables.

A tracker export is a ``reports`` snapshot table plus ten change logs that share one
schema. Tables are read by column name (column order in the files does not matter)
and cast to fixed types. Text is kept exactly as stored; the only normalisation is
that a missing text value reads as ``''``, the way an empty field of the original CSV
export reads. Change-log rows without an id or a time cannot be placed on any bug's
timeline, so they are set aside in a quarantine frame instead of being returned.

Repeated rows are kept here; every aggregate downstream counts an exact repeat once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixcast import schemas


def _text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def read_raw(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table by column name and cast to ``schema`` without normalising."""
    if fmt == "csv":
        # All CSV columns arrive as text; the header names them.
        raw = spark.read.option("header", True).option("escape", '"').csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    return raw.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def normalize_reports(raw: DataFrame) -> DataFrame:
    """Reports with null status or resolution read as ``''``."""
    return raw.select(
        "id",
        "opening",
        "reporter",
        _text("current_status").alias("current_status"),
        _text("current_resolution").alias("current_resolution"),
    )


def normalize_log(raw: DataFrame) -> DataFrame:
    """Valid change-log rows (id and time present), with a null value read as ``''``."""
    return raw.where(F.col("id").isNotNull() & F.col("when").isNotNull()).select(
        "id", _text("what").alias("what"), "when", "who"
    )


def quarantined_log(raw: DataFrame, log: str) -> DataFrame:
    """Change-log rows that lack an id or a time, tagged with the log's name."""
    return raw.where(F.col("id").isNull() | F.col("when").isNull()).select(
        F.lit(log).alias("log"), "id", "what", "when", "who"
    )


@dataclass
class Tracker:
    """Lazily read raw tracker tables below one folder.

    ``root`` holds one table per name (``reports``, ``resolution``, ...), stored as
    ``<root>/<name>.<ext>`` for Parquet or CSV. Nothing is read until a plan that uses
    a table runs, and only the columns that plan needs are scanned.
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        ext = "csv" if self.fmt == "csv" else self.fmt
        return f"{self.root.rstrip('/')}/{name}.{ext}"

    def raw(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        schema = schemas.REPORTS if name == "reports" else schemas.LOG
        return read_raw(self.spark, self.path(name), schema, self.fmt)

    @property
    def reports(self) -> DataFrame:
        return normalize_reports(self.raw("reports"))

    def log(self, name: str) -> DataFrame:
        return normalize_log(self.raw(name))

    def quarantine(self, logs: tuple[str, ...] = schemas.LOG_TABLES) -> DataFrame:
        return reduce(DataFrame.unionByName, [quarantined_log(self.raw(n), n) for n in logs])


def tracker_from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Tracker:
    """A tracker over in-memory frames (raw, unnormalised), e.g. one batch of rows."""
    return Tracker(spark, root="", overrides=dict(frames))
