"""Predicates that compare tracked columns with their previous values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pairs(columns: Sequence[str], suffix: str) -> list[tuple[Column, Column]]:
    return [(F.col(c), F.col(f"{c}{suffix}")) for c in columns]


def value_changed(current: Column, previous: Column, null_safe: bool) -> Column:
    """TRUE when a value changed. Plain comparison counts only two non-NULL values that
    differ; null-safe comparison also counts a change to or from NULL. Never NULL."""
    if null_safe:
        return ~current.eqNullSafe(previous)
    return F.coalesce(current != previous, F.lit(False))


def any_changed(columns: Sequence[str], null_safe: bool = False, suffix: str = "_prev") -> Column:
    """TRUE when at least one column differs from its ``<column><suffix>`` twin."""
    return reduce(or_, [value_changed(c, p, null_safe) for c, p in _pairs(columns, suffix)])


def all_changed(columns: Sequence[str], null_safe: bool = False, suffix: str = "_prev") -> Column:
    """TRUE when every column differs from its ``<column><suffix>`` twin."""
    return reduce(and_, [value_changed(c, p, null_safe) for c, p in _pairs(columns, suffix)])
