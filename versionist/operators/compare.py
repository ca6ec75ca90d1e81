"""Differences between two tables, shuffling only what may differ.

Keys are dealt into a fixed number of ranges of their hash. Each table gives one digest per range,
built up on the map side; ranges with equal digests hold equal rows and are left out before
anything is shuffled. Two deliveries that agree for the most part so cost two scans and little
more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ranges are the leading bits of the key's hash, so their digests and the list of those that
# differ stay under a million rows, whatever the tables hold.
RANGE_BITS = 20


def _range_of(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - RANGE_BITS).cast("int")


def range_digests(table: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """A digest of the rows in every range of keys, whatever their order. Digests can be kept with a
    table and compared without reading it again."""
    # The hash passes over NULLs, so where they stand is hashed too.
    row = F.xxhash64(key, *columns, *[F.col(c).isNull() for c in [key, *columns]])
    return table.groupBy(_range_of(F.col(key)).alias("key_range")).agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(row).alias("digest"))


def differing_ranges(old: DataFrame, new: DataFrame) -> DataFrame:
    """The ranges whose digests differ or that only one table has."""
    pairs = old.withColumnRenamed("key_range", "old_range").join(new, F.col("old_range") == F.col("key_range"), "full_outer")
    same = old["rows"].eqNullSafe(new["rows"]) & old["digest"].eqNullSafe(new["digest"])
    return pairs.where(~same).select(F.coalesce("old_range", "key_range").alias("differing"))


def compare_tables(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """A row per key that one table lacks or whose ``columns`` differ (null-safe): the key, and the
    structs ``old`` and ``new`` with the ``columns`` and ``carry`` of each side, NULL where it
    has no row. Each table has at most one row per key.

    Both tables are read twice; write them first if they are costly to compute.
    """
    differing = F.broadcast(differing_ranges(range_digests(old, key, columns), range_digests(new, key, columns)))

    def rows(table: DataFrame, side: str) -> DataFrame:
        kept = table.join(differing, _range_of(F.col(key)) == F.col("differing"), "left_semi")
        return kept.select(F.col(key).alias(f"{side}_key"), F.struct(*columns, *carry).alias(side))

    joined = rows(old, "old").join(rows(new, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full_outer")
    same = F.lit(True)
    for c in columns:
        same = same & F.col("old")[c].eqNullSafe(F.col("new")[c])
    changed = F.col("old").isNull() | F.col("new").isNull() | ~same
    return joined.where(changed).select(F.coalesce("old_key", "new_key").alias(key), "old", "new")
