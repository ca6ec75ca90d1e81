"""Compares deliveries of the customer attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.operators.compare import compare_tables
from versionist.operators.latest import latest_per_key
from versionist.session import run_folder
from versionist.sources.tables import TRACKED_ATTRIBUTES, read_table, write_table

KEY, ROW_ID = "customer_id", "snapshot_id"


def delivered_states(snapshots: DataFrame, begin: dt.datetime, end: dt.datetime, columns: list[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """One delivery: each customer's row that was loaded last from ``begin`` to before ``end``."""
    loaded = snapshots.where((F.col("loaded_at") >= F.lit(begin)) & (F.col("loaded_at") < F.lit(end)))
    return latest_per_key(loaded, [KEY], ["loaded_at", ROW_ID], [ROW_ID, *columns])


def delivery_diff(old: DataFrame, new: DataFrame, columns: list[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """Customers added, removed or changed (null-safe) between two deliveries, with the rows that
    say so and the names of the columns that changed."""
    found = compare_tables(old, new, KEY, columns, [ROW_ID])
    changed = F.filter(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), c) for c in columns]), lambda name: name.isNotNull())
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return found.select(
        KEY,
        F.when(both, "changed").when(F.col("old").isNull(), "added").otherwise("removed").alias("change"),
        F.col("old")[ROW_ID].alias("old_snapshot_id"),
        F.col("new")[ROW_ID].alias("new_snapshot_id"),
        F.when(both, changed).alias("changed_columns"),
    )


# --- Jobs over the tables ---------------------------------------------------------


def attribute_delivery_diff(spark: SparkSession, tables_dir: str, old_year: int = 2024, new_year: int = 2025) -> DataFrame:
    """What changed between the attributes delivered in one year and in another. Each delivery is
    written once to the shared folder and compared from there."""
    snapshots, folder = read_table(spark, tables_dir, "attribute_snapshots"), run_folder(spark, "attribute_delivery_diff")
    deliveries = []
    for year in (old_year, new_year):
        first_day = lambda y: dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc)
        delivery = delivered_states(snapshots, first_day(year), first_day(year + 1))
        write_table(delivery, f"{folder}/{year}")
        deliveries.append(spark.read.schema(delivery.schema).parquet(f"{folder}/{year}"))
    return delivery_diff(*deliveries)


# --- Expected results as DuckDB SQL, for tests of the jobs above --------------------------------------

_DELIVERY = """
  SELECT * FROM attribute_snapshots WHERE year(timezone('UTC', loaded_at)) = {year}
  QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC, snapshot_id DESC) = 1"""
_DIFFERS = [f"o.{c} IS DISTINCT FROM n.{c}" for c in TRACKED_ATTRIBUTES]

ATTRIBUTE_DELIVERY_DIFF_SQL = f"""
WITH o AS ({_DELIVERY.format(year=2024)}),
n AS ({_DELIVERY.format(year=2025)})
SELECT COALESCE(o.customer_id, n.customer_id) AS customer_id,
       CASE WHEN o.snapshot_id IS NULL THEN 'added' WHEN n.snapshot_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.snapshot_id AS old_snapshot_id, n.snapshot_id AS new_snapshot_id,
       CASE WHEN o.snapshot_id IS NOT NULL AND n.snapshot_id IS NOT NULL
            THEN list_filter([{", ".join(f"CASE WHEN {d} THEN '{c}' END" for c, d in zip(TRACKED_ATTRIBUTES, _DIFFERS))}], lambda x: x IS NOT NULL) END AS changed_columns
FROM o FULL JOIN n ON o.customer_id = n.customer_id
WHERE o.snapshot_id IS NULL OR n.snapshot_id IS NULL OR {" OR ".join(_DIFFERS)}"""
