"""fixcast: issue-tracker analytics on Spark.

Turns a bug tracker's report snapshot and per-attribute change logs into a curated
star schema (bugs, reporters, assignees), derives per-bug features, profiles them,
and trains and evaluates classifiers that predict whether a bug will be fixed.

Subpackages:

- ``sources``: typed readers for the raw tracker tables, table and prediction sinks,
  and SQL over the stored curated tables.
- ``functions``: column expressions (label and category encoders, OS keyword codes).
- ``operators``: reusable DataFrame operators over change logs, global ordering,
  exact quantiles and data-quality rules.
- ``plans``: the warehouse, feature, profiling, model and evaluation plans and the
  end-to-end jobs built from them.
- ``streaming``: Structured Streaming versions of the per-bug change-log state.
- ``queries``: one function per named query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
