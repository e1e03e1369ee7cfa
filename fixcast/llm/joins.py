"""Joins that hold when one key has a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key are spread over so many tasks.
SALTS = 16


def lookup(rows: DataFrame, table: DataFrame, keys: list[str], spread_by: str) -> DataFrame:
    """``rows`` left joined to ``table``, which has one row per key at most.

    The rows of a key are dealt out by the hash of their ``spread_by`` column, and each row of
    ``table`` is sent to all ``SALTS`` places. Keep ``table`` to the keys that need it.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    copies = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [*keys, "_salt"], "left").drop("_salt")
