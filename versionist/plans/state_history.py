"""Address and attribute histories combined: what held for a customer at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.functions.changes import any_changed
from versionist.functions.dates import OPEN_END, parse_iso_date
from versionist.operators.overlaps import join_overlapping
from versionist.operators.sequence import dedupe_copies, with_last_values, with_neighbours, with_running_totals
from versionist.plans.attribute_changes import validity_intervals
from versionist.session import run_folder
from versionist.sources.tables import TRACKED_ATTRIBUTES, read_table, write_table

STATE_COLUMNS = ["address", *TRACKED_ATTRIBUTES]


def midnight(day: Column) -> Column:
    """The first moment of a date in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)


def state_moments(versions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """A row per customer and moment at which an address version begins or a snapshot was taken,
    with the one of each that counts: that of the greatest id. Customer keys are compared as text
    without the spaces around them."""
    begun = versions.where("primary_entity_number IS NOT NULL AND change_begin_date IS NOT NULL").select(
        F.col("primary_entity_number").cast("string").alias("customer_id"), midnight(F.col("change_begin_date")).alias("valid_from"),
        F.struct("address_version_id", "address").alias("version"),
    )
    taken = snapshots.where("customer_id IS NOT NULL AND timestamp_column IS NOT NULL").select(
        F.trim("customer_id").alias("customer_id"), F.col("timestamp_column").alias("valid_from"), F.struct("snapshot_id", *TRACKED_ATTRIBUTES).alias("snapshot")
    )
    events = begun.unionByName(taken, allowMissingColumns=True)
    return events.groupBy("customer_id", "valid_from").agg(F.max("version").alias("version"), F.max("snapshot").alias("snapshot"))


def combined_history(moments: DataFrame) -> DataFrame:
    """The moments as a history without gaps: a row per longest stretch of time in which a
    customer's address and attributes stay the same (null-safe), up to the next one (exclusive;
    NULL on the last). They are NULL before the first version or snapshot.

    Every moment sees the last version and the last snapshot so far; both tables so merge in time
    proportional to their rows, and a customer with very many is spread over tasks."""
    key, order = ["customer_id"], ["valid_from"]
    held = with_last_values(moments, key, order, {"version_held": F.col("version"), "snapshot_held": F.col("snapshot")})
    states = held.select(
        "customer_id", "valid_from", F.col("version_held.address").alias("address"), *[F.col(f"snapshot_held.{c}").alias(c) for c in TRACKED_ATTRIBUTES]
    )
    marked = with_neighbours(states, key, order, previous=STATE_COLUMNS, following=order, has_previous="__has_prev", keep_slice=True, sample_from=moments)
    opens = (~F.col("__has_prev") | any_changed(STATE_COLUMNS, null_safe=True)).cast("long")
    numbered = with_running_totals(marked, key, order, {"__stretch": opens})
    merged = numbered.groupBy("customer_id", "__stretch").agg(
        F.min("valid_from").alias("valid_from"), F.max_by("valid_from_next", "valid_from").alias("valid_to"), F.first(F.struct(*STATE_COLUMNS)).alias("__state")
    )
    return merged.select("customer_id", "valid_from", "valid_to", "__state.*")


def address_stays(addresses: DataFrame) -> DataFrame:
    """The delivered address intervals as times from ``valid_from`` to before ``valid_to``, NULL where
    open. Rows whose dates aren't real days in ISO form are left out."""
    start, end = parse_iso_date("address_start_date"), parse_iso_date("address_end_date")
    stays = dedupe_copies(addresses).where(F.col("customer_id").isNotNull() & start.isNotNull() & (F.col("address_end_date").isNull() | end.isNotNull()))
    return stays.select(
        F.col("customer_id").cast("string").alias("customer_id"), "address_row_id", "address",
        midnight(start).alias("valid_from"), F.when(end < F.lit(OPEN_END), midnight(F.date_add(end, 1))).alias("valid_to"),
    )


def attributes_by_stay(addresses: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every time that a customer spent at a delivered address with the same attributes. Delivered
    intervals may overlap, so one time can belong to several addresses."""
    states = validity_intervals(snapshots.where("customer_id IS NOT NULL").withColumn("customer_id", F.trim("customer_id")))
    pairs = join_overlapping(address_stays(addresses), states, "customer_id", "valid_from", "valid_to")
    return pairs.select(
        "customer_id", F.col("left.address_row_id").alias("address_row_id"), F.col("left.address").alias("address"), "valid_from", "valid_to",
        *[F.col(f"right.{c}").alias(c) for c in TRACKED_ATTRIBUTES],
    )


# --- Jobs over the tables ---------------------------------------------------------


def customer_state_history(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Writes one history of address and attributes per customer and returns the written table."""
    folder = run_folder(spark, "customer_state_history")
    moments = state_moments(read_table(spark, tables_dir, "party_address"), read_table(spark, tables_dir, "attribute_snapshots"))
    write_table(moments, f"{folder}/moments")
    history = combined_history(spark.read.schema(moments.schema).parquet(f"{folder}/moments"))
    path = output_path or f"{folder}/history"
    write_table(history, path)
    return spark.read.schema(history.schema).parquet(path)


def address_attribute_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which attributes held while a customer had each delivered address, and when."""
    return attributes_by_stay(read_table(spark, tables_dir, "customer_address"), read_table(spark, tables_dir, "attribute_snapshots"))


# --- Expected results as DuckDB SQL, for tests of the jobs above --------------------------------------

_COLS = ", ".join(TRACKED_ATTRIBUTES)
_STATE = ", ".join(STATE_COLUMNS)
_TAKEN = """
  SELECT * REPLACE (trim(customer_id) AS customer_id) FROM attribute_snapshots WHERE timestamp_column IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY trim(customer_id), timestamp_column ORDER BY snapshot_id DESC) = 1"""

CUSTOMER_STATE_HISTORY_SQL = f"""
WITH v AS (
  SELECT CAST(primary_entity_number AS VARCHAR) AS customer_id, CAST(CAST(change_begin_date AS TIMESTAMP) AS TIMESTAMPTZ) AS moment, address
  FROM party_address WHERE change_begin_date IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY primary_entity_number, change_begin_date ORDER BY address_version_id DESC) = 1),
s AS ({_TAKEN}),
m AS (SELECT customer_id, moment FROM v UNION SELECT customer_id, timestamp_column FROM s),
a AS (SELECT m.*, address FROM m ASOF LEFT JOIN v ON m.customer_id = v.customer_id AND m.moment >= v.moment),
b AS (SELECT a.*, {_COLS} FROM a ASOF LEFT JOIN s ON a.customer_id = s.customer_id AND a.moment >= s.timestamp_column),
c AS (SELECT * FROM b WINDOW w AS (PARTITION BY customer_id ORDER BY moment)
      QUALIFY ROW_NUMBER() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM LAG({c}) OVER w" for c in STATE_COLUMNS)})
SELECT customer_id, moment AS valid_from, LEAD(moment) OVER (PARTITION BY customer_id ORDER BY moment) AS valid_to, {_STATE} FROM c"""

_DAY = "try_cast(CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN {0} END AS DATE)"

ADDRESS_ATTRIBUTE_OVERLAPS_SQL = f"""
WITH a AS (
  SELECT DISTINCT address_row_id, CAST(customer_id AS VARCHAR) AS customer_id, address, {_DAY.format("address_start_date")} AS first_day,
         {_DAY.format("address_end_date")} AS last_day
  FROM customer_address WHERE first_day IS NOT NULL AND (address_end_date IS NULL OR last_day IS NOT NULL)),
stay AS (
  SELECT *, CAST(CAST(first_day AS TIMESTAMP) AS TIMESTAMPTZ) AS begins,
         CASE WHEN last_day < DATE '2059-12-31' THEN CAST(CAST(last_day + 1 AS TIMESTAMP) AS TIMESTAMPTZ) END AS ends
  FROM a),
s AS ({_TAKEN}),
c AS (SELECT * FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY timestamp_column)
      QUALIFY ROW_NUMBER() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM LAG({c}) OVER w" for c in TRACKED_ATTRIBUTES)}),
state AS (SELECT *, LEAD(timestamp_column) OVER (PARTITION BY customer_id ORDER BY timestamp_column) AS until FROM c)
SELECT stay.customer_id, address_row_id, address, greatest(begins, timestamp_column) AS valid_from, least(ends, until) AS valid_to, {_COLS}
FROM stay JOIN state ON stay.customer_id = state.customer_id
 AND begins < COALESCE(until, 'infinity') AND timestamp_column < COALESCE(ends, 'infinity') AND begins < COALESCE(ends, 'infinity')"""
