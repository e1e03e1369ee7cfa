"""Fixed schemas of the raw tracker tables and the curated tables."""

from __future__ import annotations

from pyspark.sql import types as T

REPORTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("opening", T.LongType()),
        T.StructField("reporter", T.LongType()),
        T.StructField("current_status", T.StringType()),
        T.StructField("current_resolution", T.StringType()),
    ]
)

# Every change log has one row per change: report id, new value, time, actor.
LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("what", T.StringType()),
        T.StructField("when", T.LongType()),
        T.StructField("who", T.LongType()),
    ]
)

# The ten change logs a tracker export holds, one table each.
LOG_TABLES = (
    "resolution",
    "cc",
    "assigned_to",
    "product",
    "op_sys",
    "component",
    "bug_status",
    "priority",
    "severity",
    "versions",
)

# The logs the warehouse reads; the other four are exported but carry no feature.
WAREHOUSE_LOGS = ("resolution", "cc", "assigned_to", "product", "op_sys", "component")

SCANNED_LOG = T.StructType([T.StructField("log", T.StringType())] + LOG.fields)


def _not_null(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, False) for f in schema.fields])


BUGS = _not_null(
    T.StructType(
        [
            T.StructField("bug_id", T.LongType()),
            T.StructField("outcome", T.StringType()),
            T.StructField("opening", T.LongType()),
            T.StructField("closing", T.LongType()),
            T.StructField("reporter_id", T.LongType()),
            T.StructField("assignee_id", T.LongType()),
            T.StructField("assignments", T.LongType()),
            T.StructField("cc", T.LongType()),
            T.StructField("product", T.StringType()),
            T.StructField("os", T.StringType()),
            T.StructField("component", T.StringType()),
            T.StructField("social", T.LongType()),
        ]
    )
)

REPORTERS = _not_null(
    T.StructType(
        [
            T.StructField("reporter_id", T.LongType()),
            T.StructField("success_reporter", T.DoubleType()),
        ]
    )
)

ASSIGNEES = _not_null(
    T.StructType(
        [
            T.StructField("assignee_id", T.LongType()),
            T.StructField("success_assignee", T.DoubleType()),
        ]
    )
)

CURATED = {"bugs": BUGS, "reporters": REPORTERS, "assignees": ASSIGNEES}

# The ten model features in their fixed order, then the label.
FEATURES = (
    "open_time",
    "assignments",
    "cc",
    "product_code",
    "os_code",
    "success_assignee",
    "success_reporter",
    "component_code",
    "social",
    "equal",
)
LABEL = "label"
VARIABLES = ("label",) + FEATURES
