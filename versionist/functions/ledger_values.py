"""Values written into the processing ledger."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from versionist.sources.tables import STATS_TYPE

# Ledger statuses, spelled as the ledger stores them.
NOT_PROCESSED = "no processed"
PROCESSED = "processed"
FAILED = "failed"


def typed_null(dtype: DataType | str) -> Column:
    """A NULL of the given type."""
    return F.lit(None).cast(dtype)


def processing_time(now: dt.datetime | None = None) -> Column:
    """One processing time for a whole run: ``now`` if given, else the query's start time."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def stats_value(metrics: Mapping[str, Column | str | int] | None = None) -> Column:
    """``[{name: value, ...}]`` with every value as text; ``[{}]`` when there are none."""
    if not metrics:
        return F.array(F.create_map().cast("map<string,string>")).cast(STATS_TYPE)
    parts: list[Column] = []
    for name, value in metrics.items():
        col = value if isinstance(value, Column) else F.lit(value)
        parts += [F.lit(name), col.cast("string")]
    return F.array(F.create_map(*parts)).cast(STATS_TYPE)
