"""Time bounds as literals of the column's own timestamp type.

Casting the bound (and not the column) keeps the comparison a plain range on the
stored value, which Parquet can push down and use for row-group skipping.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def time_literal(df: DataFrame, column: str, text: str) -> Column:
    """The wall-clock time ``text`` as a literal of ``df[column]``'s type."""
    return F.lit(text).cast(df.schema[column].dataType)


def next_midnight(text: str) -> str:
    """Midnight at the start of the day after the day of ``text``."""
    day = datetime.fromisoformat(text).date() + timedelta(days=1)
    return f"{day.isoformat()} 00:00:00"


def period_condition(
    df: DataFrame, column: str, start: str, end: str, whole_end_day: bool = False
) -> Column:
    """``column`` lies from ``start`` to ``end`` inclusive (NULL is outside).

    With ``whole_end_day`` the range runs to the end of ``end``'s calendar day.
    """
    c = F.col(column)
    lo = time_literal(df, column, start)
    if whole_end_day:
        return (c >= lo) & (c < time_literal(df, column, next_midnight(end)))
    return (c >= lo) & (c <= time_literal(df, column, end))
