"""Deterministic previews of results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def preview(df: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order``: a top-n table, the same on every run. Spark
    keeps only ``n`` candidates per task, so no task sorts the whole input."""
    return df.orderBy(*order).limit(n)
