"""Stage a raw tracker export as typed Parquet tables.

The input step of every job: each raw table (CSV or Parquet, any column order) is
read by column name into its fixed schema with missing text read as ``''`` and
written as one typed table; change-log rows without an id or a time go to a separate
``quarantine`` table instead. Later jobs read the staged tables, which are columnar,
typed and prunable.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixcast import schemas
from fixcast.sources.tracker import Tracker

PARALLEL_WRITES = 4


def stage_tracker(
    tracker: Tracker, out_dir: str, logs: tuple[str, ...] = schemas.LOG_TABLES
) -> Tracker:
    """Write ``reports``, each log and ``quarantine`` below ``out_dir``; return a reader."""
    out = out_dir.rstrip("/")
    tables = {"reports": tracker.reports, "quarantine": tracker.quarantine(logs)}
    tables.update({name: tracker.log(name) for name in logs})

    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").parquet(f"{out}/{name}.parquet")

    # The tables are independent, so their write jobs run side by side.
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        for done in [pool.submit(write, name) for name in tables]:
            done.result()
    return Tracker(tracker.spark, out)


def scanned_logs(spark: SparkSession, staged_dir: str, logs: tuple[str, ...] = schemas.LOG_TABLES) -> DataFrame:
    """All rows of the staged logs in one frame, tagged with the log's name."""
    staged = Tracker(spark, staged_dir)
    frames = [
        staged.raw(n).select(F.lit(n).alias("log"), "id", "what", "when", "who") for n in logs
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
