"""Generic building blocks for histories of effective-dated versions.

The jobs in :mod:`versionist.plans` use these with the customer tables' column names;
here every name is a parameter, and no key type is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versionist.functions.dates import OPEN_END
from versionist.operators.sequence import with_neighbours


def filter_successor_or_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], start: str, dedupe_on: str | None = None
) -> DataFrame:
    """Keeps versions whose successor has a start date, and every key's last version, and
    adds that start as ``<start>_next``. Rows that repeat a ``dedupe_on`` id count once.
    With unique, non-NULL starts this keeps every row; a version followed by one with
    a NULL start is dropped."""
    marked = with_neighbours(df, keys, order, following=[start], has_next="__has_next", dedupe_on=dedupe_on)
    keep = F.col(f"{start}_next").isNotNull() | ~F.col("__has_next")
    return marked.where(keep).drop("__has_next")


def latest_flag(end: str | Column, next_start: str | Column, sentinel: dt.date = OPEN_END) -> Column:
    """'Y' when both the end and the (filled) next start are the open-end date, else
    'N', also when the end is NULL."""
    e = F.col(end) if isinstance(end, str) else end
    n = F.col(next_start) if isinstance(next_start, str) else next_start
    s = F.lit(sentinel)
    return F.when((e == s) & (n == s), F.lit("Y")).otherwise(F.lit("N"))
