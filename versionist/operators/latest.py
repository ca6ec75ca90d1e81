"""The last row of each key in a given order, as an aggregation.

``max_by`` over a struct of the ordering columns is computed partially on every map
task before the shuffle, so a key with many rows sends one candidate per task rather
than all of its rows to one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that sorts last by ``order`` (ascending, NULLs first).

    The last order column should be unique per key so that the choice is
    deterministic; exact copies of a row are interchangeable.
    """
    keys, order = list(keys), list(order)
    columns = [c for c in (columns or df.columns) if c not in keys]
    ordering = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)])
    payload = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("__latest"))
    return picked.select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in columns])
