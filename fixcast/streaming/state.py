"""Per-bug change-log state maintained by Structured Streaming.

- ``latest_resolution``: each bug's latest resolution time and resolver.
- ``activity_counts``: each bug's distinct assignment and CC rows.
- ``latest_component``: each bug's current component.

Change-log rows arrive in any order, repeated or late; none is ever too late, so the
streams run without a watermark and keep one state entry per bug (and, for the
counts, per distinct row: a copy arriving much later must still count once). The
aggregates are order-independent (arg-max and distinct counts), so the final state
equals the batch result however the rows are split into micro-batches.

Exactly-once across restarts: the streaming checkpoint holds the state and the source
offsets, and each micro-batch's changed keys are written by ``foreachBatch`` to their
own folder, committed last (``fixcast.sources.sinks``). A batch replayed after a stop
rewrites identical rows under the same batch id, so reading the newest row per key
never double counts. ``read_state`` returns the current value of every key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fixcast import schemas
from fixcast.sources import sinks
from fixcast.sources.tracker import normalize_log


def read_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A change log read as a stream from Parquet files below ``source``.

    ``source`` is a folder that receives new files, or one file (watched by pattern).
    Rows are read by column name into the fixed log schema and normalised as in batch.
    """
    path = source
    if source.endswith(".parquet") and not source.endswith("/"):
        # A single file is watched as a one-file pattern: its parent folder may
        # hold other tables.
        path = source[:-1] + "[" + source[-1] + "]"
    reader = spark.readStream.schema(schemas.LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return normalize_log(reader.parquet(path))


def latest_resolution_state(resolution: DataFrame) -> DataFrame:
    return resolution.groupBy("id").agg(F.max(F.struct("when", "who")).alias("m")).select(
        F.col("id").alias("bug_id"), F.col("m.when").alias("closing"), F.col("m.who").alias("assignee_id")
    )


def latest_component_state(component: DataFrame) -> DataFrame:
    return component.groupBy("id").agg(F.max(F.struct("when", "what")).alias("m")).select(
        F.col("id").alias("bug_id"), F.col("m.what").alias("component")
    )


def activity_counts_state(assigned_to: DataFrame, cc: DataFrame) -> DataFrame:
    tagged = assigned_to.withColumn("log", F.lit("assigned_to")).unionByName(cc.withColumn("log", F.lit("cc")))
    distinct_rows = tagged.dropDuplicates(["log", "id", "what", "when", "who"])
    return distinct_rows.groupBy(F.col("id").alias("bug_id")).agg(
        F.count_if(F.col("log") == "assigned_to").cast("bigint").alias("assignments"),
        F.count_if(F.col("log") == "cc").cast("bigint").alias("cc_rows"),
    )


def _batch_writer(sink_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = f"{sink_root.rstrip('/')}/b-{batch_id:012d}-{os.urandom(4).hex()}"
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(
            f"{version}/rows"
        )
        sinks.commit(spark, version)

    return write


def run(state: DataFrame, sink_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start the stateful query; with ``once`` process what is available, then stop."""
    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(sink_root))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def committed_batches(spark: SparkSession, sink_root: str) -> list[str]:
    fs, p = sinks._fs(spark, sink_root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        path = f"{sink_root.rstrip('/')}/{name}"
        if name.startswith("b-") and sinks.exists(spark, f"{path}/{sinks.COMMIT_MARKER}"):
            out.append(f"{path}/rows")
    return sorted(out)


def read_state(spark: SparkSession, sink_root: str, key: str, columns: list[str], schema: str) -> DataFrame:
    """The newest value of every key over all committed micro-batch outputs."""
    paths = committed_batches(spark, sink_root)
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(*paths)
    newest = rows.groupBy(key).agg(F.max(F.struct("batch", *columns)).alias("m"))
    return newest.select(key, *[F.col(f"m.{c}").alias(c) for c in columns])


def latest_resolution(
    spark: SparkSession, source: str, sink_root: str, checkpoint: str
) -> DataFrame:
    """Run the resolution stream over what is available; return the current state."""
    run(latest_resolution_state(read_log_stream(spark, source)), sink_root, checkpoint).awaitTermination()
    return read_state(
        spark, sink_root, "bug_id", ["closing", "assignee_id"], "bug_id bigint, closing bigint, assignee_id bigint"
    )


def latest_component(spark: SparkSession, source: str, sink_root: str, checkpoint: str) -> DataFrame:
    run(latest_component_state(read_log_stream(spark, source)), sink_root, checkpoint).awaitTermination()
    return read_state(spark, sink_root, "bug_id", ["component"], "bug_id bigint, component string")


def activity_counts(
    spark: SparkSession, assigned_to: str, cc: str, sink_root: str, checkpoint: str
) -> DataFrame:
    state = activity_counts_state(read_log_stream(spark, assigned_to), read_log_stream(spark, cc))
    run(state, sink_root, checkpoint).awaitTermination()
    return read_state(
        spark, sink_root, "bug_id", ["assignments", "cc_rows"], "bug_id bigint, assignments bigint, cc_rows bigint"
    )
