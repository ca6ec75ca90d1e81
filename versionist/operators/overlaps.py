"""Joins two tables of time intervals on their overlaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Width of the cells of the time grid.
CELL_DAYS = 365


def join_overlapping(left: DataFrame, right: DataFrame, key: str, start: str, end: str, cell_days: int = CELL_DAYS) -> DataFrame:
    """Every pair of a ``left`` and a ``right`` row of the same key whose intervals share some time:
    the key, the structs ``left`` and ``right`` with all columns of the two rows, and ``start`` and
    ``end`` of the time they share.

    Intervals are timestamps from ``start`` up to, but not including, ``end``; a NULL end is open.
    Rows without a key or a start and empty intervals overlap nothing. Intervals of one table
    may overlap each other.

    Time is cut into cells. Rows are joined on key and cell, so that the intervals of a key with
    very many are spread over tasks, and each pair is reported only in the cell in which the
    later of the two begins. After its own start, a row meets only rows of the other table that
    start later, so its cells end with the last start there.

    Spark takes a table for as small as it was before its rows were repeated for every cell. The
    join therefore sorts both sides; broadcast, one of them may not fit into the driver's memory.
    """
    seconds = cell_days * 86_400
    cell = lambda time: F.floor(F.unix_seconds(time) / seconds)

    def placed(table: DataFrame, side: str, other: DataFrame) -> DataFrame:
        last = other.agg(F.max(start)).first()[0]
        real = table.where(F.col(key).isNotNull() & F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(start) < F.col(end))))
        ends = F.greatest(F.col(start), F.least(F.col(end), F.lit(last))) if last else F.col(start)
        cells = F.explode(F.sequence(cell(F.col(start)), cell(ends)))
        return real.select(F.col(key).alias(f"{side}_key"), F.struct("*").alias(side), cells.alias(f"{side}_cell"))

    def before(a: Column, b: Column) -> Column:
        return b.isNull() | (a < b)

    a, b = F.col("left"), F.col("right")
    begins = F.greatest(a[start], b[start])
    together = (
        (F.col("left_key") == F.col("right_key"))
        & (F.col("left_cell") == F.col("right_cell"))
        & (F.col("left_cell") == cell(begins))
        & before(a[start], b[end])
        & before(b[start], a[end])
    )
    pairs = placed(left, "left", right).hint("merge").join(placed(right, "right", left), together)
    return pairs.select(F.col("left_key").alias(key), "left", "right", begins.alias(start), F.least(a[end], b[end]).alias(end))
