"""Which of several overlapping date intervals counts on each day."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versionist.operators.components import checkpointed
from versionist.operators.sequence import with_neighbours

# Blocks of 1, 4, 16, ... days; the longest are about 45 years.
FAN = 4
LEVELS = 8


def _between(first: Column, end: Column) -> Column:
    """The numbers from ``first`` to before ``end``."""
    return F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<bigint>"))


def _at_level(level: int, block: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), block.alias("block"))


def _cover(start: Column, end: Column) -> Column:
    """The fewest aligned blocks that make up the days from ``start`` to before ``end``, as structs of
    ``level`` and ``block``: at each level those that fit in but whose larger block doesn't."""
    blocks = []
    for level in range(LEVELS):
        size = FAN**level
        first, last = F.ceil(start / size), F.floor(end / size)
        if level < LEVELS - 1:
            inner_first, inner_last = F.ceil(start / (size * FAN)) * FAN, F.floor(end / (size * FAN)) * FAN
            edges = F.concat(_between(first, inner_first), _between(inner_last, last))
            found = F.when(inner_first < inner_last, edges).otherwise(_between(first, last))
        else:
            found = _between(first, last)
        blocks.append(F.transform(found, partial(_at_level, level)))
    return F.concat(*blocks)


def rows_in_force(rows: DataFrame, key: str, row_id: str, first_day: str, last_day: str) -> DataFrame:
    """For each ``key`` the longest runs of days with the same row in force, as ``key``, ``row_id``,
    ``first_day`` and ``last_day``. A row covers the days from its first to its last. Of those that
    cover a day, the one that began last is in force, and of these the one with the greatest id; an
    interrupted row returns. Rows without a key or a day, and those that end before they begin,
    cover nothing; repeated rows count once.

    The row in force changes only where some row begins or has ended. Days are grouped in blocks of
    growing size. Every interval is a few of them, each block keeps the last row that fills it, and
    a day looks into the one block of each size that it lies in. So no interval is compared
    with all others, however many overlap, and the rows of one key are spread over tasks.
    """
    start, end = F.unix_date(first_day).cast("long"), F.unix_date(last_day).cast("long") + 1
    spans = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(row_id).alias("id"), start.alias("start"), end.alias("end")).where("start < end")
    filled = spans.select("key", F.struct("start", "id").alias("row"), F.inline(_cover(F.col("start"), F.col("end"))))
    filled = filled.groupBy("key", "level", "block").agg(F.max("row").alias("row"))
    turns = spans.select("key", F.explode(F.array("start", "end")).alias("day")).distinct()
    looked = turns.select("key", "day", F.inline(F.array(*[_at_level(k, F.floor(F.col("day") / FAN**k)) for k in range(LEVELS)])))
    held = looked.join(filled, ["key", "level", "block"], "left").groupBy("key", "day").agg(F.max("row").alias("row"))
    states = checkpointed(held.select("key", "day", F.col("row.id").alias("id")))
    changed = with_neighbours(states, ["key"], ["day"], previous=["id"]).where(~F.col("id").eqNullSafe(F.col("id_prev"))).select("key", "day", "id")
    runs = with_neighbours(changed, ["key"], ["day"], following=["day"]).where("id IS NOT NULL")
    return runs.select(
        F.col("key").alias(key), F.col("id").alias(row_id), F.date_from_unix_date(F.col("day").cast("int")).alias(first_day),
        F.date_from_unix_date((F.col("day_next") - 1).cast("int")).alias(last_day),
    )
