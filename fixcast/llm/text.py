"""Column expressions that several text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space and the control characters tab to carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(c: Column) -> Column:
    """``c`` with A-Z in lower case and every other character as it is."""
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as ``df`` needs to tell it from its own columns."""
    while name.lower() in (c.lower() for c in df.columns):
        name += "_"
    return name


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    from fixcast.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
