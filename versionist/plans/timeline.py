"""Jobs that bring a customer's histories together: addresses, attributes and logged changes.

Rows of several tables are merged into one sequence per customer instead of being joined
pair by pair, so a customer with many rows in each table costs no more than their sum, and
the sequence operators keep such a customer's rows spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.operators.sequence import dedupe_copies, with_last_values, with_neighbours, with_running_totals
from versionist.plans.attribute_changes import changes_long
from versionist.session import run_folder
from versionist.sources.tables import TRACKED_ATTRIBUTES, read_table, write_table

CHANGE_COLUMNS = ["change_id", "customer_id", "change_type", "old_value", "new_value", "changed_at"]
SNAPSHOT_COLUMNS = ["snapshot_id", "timestamp_column", *TRACKED_ATTRIBUTES]


def changes_with_snapshot(changes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every logged change with the customer's snapshot in force at that moment: the latest
    one taken at or before it, the greatest id first among equal times; NULL without one.

    Changes and snapshots form one sequence per customer, in which every change sees the
    last snapshot before it."""
    taken = snapshots.where(F.col("customer_id").isNotNull() & F.col("timestamp_column").isNotNull())

    def placed(rows: DataFrame, time: str, is_change: int, row_id: str) -> list:
        return [F.col("customer_id").alias("__customer"), F.col(time).alias("__time"), F.lit(is_change).alias("__is_change"), F.col(row_id).alias("__id")]

    def merged(changed: DataFrame) -> DataFrame:
        left = changed.select(*placed(changed, "changed_at", 1, "change_id"), F.struct(*CHANGE_COLUMNS).alias("__change"))
        right = taken.select(*placed(taken, "timestamp_column", 0, "snapshot_id"), F.struct(*SNAPSHOT_COLUMNS).alias("__snapshot"))
        return left.unionByName(right, allowMissingColumns=True)

    seen = with_last_values(
        merged(dedupe_copies(changes.select(*CHANGE_COLUMNS))), ["__customer"], ["__time", "__is_change", "__id"],
        {"__in_force": F.col("__snapshot")}, sample_from=merged(changes),
    )
    return seen.where("__is_change = 1").select("__change.*", *[F.col(f"__in_force.{c}").alias(c) for c in SNAPSHOT_COLUMNS])


def address_events(versions: DataFrame) -> DataFrame:
    """Versions whose address differs from the customer's previous version."""
    dated = versions.where(F.col("primary_entity_number").isNotNull() & F.col("change_begin_date").isNotNull())
    marked = with_neighbours(
        dated.select("address_version_id", "primary_entity_number", "address", "change_begin_date"),
        ["primary_entity_number"], ["change_begin_date", "address_version_id"],
        previous=["address"], dedupe_on="address_version_id", has_previous="__has_prev",
    )
    return marked.where(F.col("__has_prev") & ~F.col("address").eqNullSafe(F.col("address_prev"))).select(
        F.col("primary_entity_number").cast("string").alias("customer_id"),
        F.timestamp_seconds(F.unix_date("change_begin_date").cast("long") * 86_400).alias("event_time"),
        F.lit("party_address").alias("source"), F.col("address_version_id").alias("source_id"), F.lit("address").alias("item"),
        F.col("address_prev").alias("old_value"), F.col("address").alias("new_value"),
    )


def timeline_events(versions: DataFrame, snapshots: DataFrame, changes: DataFrame) -> DataFrame:
    """All events of the three histories in one form. Customer keys are compared without the
    spaces around them; rows without a customer or a time are ignored."""
    customer = F.trim("customer_id")
    taken = snapshots.where(F.col("customer_id").isNotNull() & F.col("timestamp_column").isNotNull()).withColumn("customer_id", customer)
    attributes = changes_long(taken).select(
        "customer_id", F.col("timestamp_column").alias("event_time"), F.lit("attribute_snapshots").alias("source"),
        F.col("snapshot_id").alias("source_id"), F.col("column_name").alias("item"), "old_value", "new_value",
    )
    logged = dedupe_copies(changes.where(F.col("customer_id").isNotNull() & F.col("changed_at").isNotNull()).select(*CHANGE_COLUMNS)).select(
        customer.alias("customer_id"), F.col("changed_at").alias("event_time"), F.lit("customer_changes").alias("source"),
        F.col("change_id").alias("source_id"), F.col("change_type").alias("item"), "old_value", "new_value",
    )
    return address_events(versions).unionByName(attributes).unionByName(logged)


def numbered_events(events: DataFrame) -> DataFrame:
    """Adds ``event_no``: each customer's events counted from 1 in order of time."""
    numbered = with_running_totals(events, ["customer_id"], ["event_time", "source", "source_id", "item"], {"event_no": F.lit(1).cast("long")})
    return numbered.select("customer_id", "event_no", "event_time", "source", "source_id", "item", "old_value", "new_value")


# --- Jobs over the tables ---------------------------------------------------------


def changes_with_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged change with the customer's attributes at that moment."""
    return changes_with_snapshot(read_table(spark, tables_dir, "customer_changes"), read_table(spark, tables_dir, "attribute_snapshots"))


def customer_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chronological timeline per customer. The events are written once to the shared
    folder, because numbering them reads their keys more than once."""
    tables = [read_table(spark, tables_dir, name) for name in ("party_address", "attribute_snapshots", "customer_changes")]
    events = timeline_events(*tables)
    path = run_folder(spark, "customer_timeline")
    write_table(events, path)
    return numbered_events(spark.read.schema(events.schema).parquet(path))


# --- Expected results as DuckDB SQL, for tests of the jobs above --------------------------------------

_COLS = ", ".join(TRACKED_ATTRIBUTES)

CHANGES_WITH_ATTRIBUTES_SQL = f"""
WITH c AS (SELECT DISTINCT {", ".join(CHANGE_COLUMNS)} FROM customer_changes),
s AS (
  SELECT DISTINCT * FROM attribute_snapshots WHERE timestamp_column IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, timestamp_column ORDER BY snapshot_id DESC) = 1)
SELECT {", ".join(f"c.{name}" for name in CHANGE_COLUMNS)}, s.snapshot_id, s.timestamp_column, {_COLS}
FROM c ASOF LEFT JOIN s ON c.customer_id = s.customer_id AND c.changed_at >= s.timestamp_column"""

_ATTRIBUTE_EVENTS = "\nUNION ALL\n".join(
    f"SELECT customer_id, timestamp_column, 'attribute_snapshots', snapshot_id, '{c}', {c}_prev, {c} FROM s"
    f" WHERE rn > 1 AND {c} IS DISTINCT FROM {c}_prev"
    for c in TRACKED_ATTRIBUTES
)

CUSTOMER_TIMELINE_SQL = f"""
WITH a AS (
  SELECT *, LAG(address) OVER w AS address_prev, ROW_NUMBER() OVER w AS rn
  FROM (SELECT DISTINCT * FROM party_address WHERE primary_entity_number IS NOT NULL AND change_begin_date IS NOT NULL)
  WINDOW w AS (PARTITION BY primary_entity_number ORDER BY change_begin_date, address_version_id)),
s AS (
  SELECT *, {", ".join(f"LAG({c}) OVER w AS {c}_prev" for c in TRACKED_ATTRIBUTES)}, ROW_NUMBER() OVER w AS rn
  FROM (SELECT DISTINCT * REPLACE (trim(customer_id) AS customer_id) FROM attribute_snapshots
        WHERE customer_id IS NOT NULL AND timestamp_column IS NOT NULL)
  WINDOW w AS (PARTITION BY customer_id ORDER BY timestamp_column, snapshot_id)),
events(customer_id, event_time, source, source_id, item, old_value, new_value) AS (
  SELECT CAST(primary_entity_number AS VARCHAR), CAST(CAST(change_begin_date AS TIMESTAMP) AS TIMESTAMPTZ), 'party_address',
         address_version_id, 'address', address_prev, address
  FROM a WHERE rn > 1 AND address IS DISTINCT FROM address_prev
  UNION ALL
  {_ATTRIBUTE_EVENTS}
  UNION ALL
  SELECT DISTINCT ON (change_id) trim(customer_id), changed_at, 'customer_changes', change_id, change_type, old_value, new_value
  FROM customer_changes WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL)
SELECT customer_id, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY event_time, source, source_id, item) AS event_no,
       event_time, source, source_id, item, old_value, new_value
FROM events"""
