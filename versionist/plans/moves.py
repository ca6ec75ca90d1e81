"""Patterns over a customer's moves and logged changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.operators.sequence import dedupe_copies, with_neighbours, with_running_totals
from versionist.plans.state_history import midnight
from versionist.session import run_folder
from versionist.sources.tables import read_table, write_table

RETURN_DAYS = 90


def stays(versions: DataFrame) -> DataFrame:
    """A row per stay: neighbouring versions of a customer with the same address (exact text) are
    one, which begins with the first of them. Versions without an address or a begin are ignored."""
    known = versions.where("primary_entity_number IS NOT NULL AND address IS NOT NULL AND change_begin_date IS NOT NULL")
    columns = ["primary_entity_number", "change_begin_date", "address_version_id", "address"]
    marked = with_neighbours(known.select(*columns), columns[:1], columns[1:3], previous=["address"], dedupe_on="address_version_id")
    return marked.where(~F.col("address").eqNullSafe(F.col("address_prev"))).select(*columns)


def returns(stays: DataFrame, within_days: int = RETURN_DAYS) -> DataFrame:
    """Stays between two others at one address, the later of which begins within so many days."""
    placed = with_neighbours(
        stays, ["primary_entity_number"], ["change_begin_date", "address_version_id"], previous=["address"], following=["address", "change_begin_date"]
    )
    back = (F.col("address_prev") == F.col("address_next")) & (F.date_diff("change_begin_date_next", "change_begin_date") <= within_days)
    return placed.where(back).select(
        F.col("primary_entity_number").alias("customer_id"), F.col("address_version_id").alias("stay_id"), F.col("change_begin_date").alias("left_on"),
        F.col("change_begin_date_next").alias("returned_on"), F.col("address_prev").alias("home_address"), F.col("address").alias("away_address"),
    )


def counted_changes(spans: DataFrame, changes: DataFrame) -> DataFrame:
    """The number of a customer's changes from the ``left_on`` of each span to before its
    ``returned_on``, as (``stay_id``, ``n``), for spans with any.

    Changes and the ends of spans form one sequence, along which changes are counted: the spans
    of a customer are not compared with each of its changes."""
    edge = lambda day, sign: F.struct(midnight(F.col(day)).alias("at"), F.lit(sign).alias("sign"))
    edges = spans.select(F.col("customer_id").cast("string").alias("customer"), "stay_id", F.inline(F.array(edge("left_on", -1), edge("returned_on", 1))))
    logged = changes.select(F.trim("customer_id").alias("customer"), F.col("changed_at").alias("at"), F.col("change_id").alias("id"), F.lit(1).alias("is_change"))
    # An end comes before the changes of its own moment.
    sequence = logged.unionByName(edges.withColumns({"id": F.col("stay_id"), "is_change": F.lit(0)}), allowMissingColumns=True)
    seen = with_running_totals(sequence, ["customer"], ["at", "is_change", "id"], {"seen": F.col("is_change").cast("long")})
    return seen.where("sign IS NOT NULL").groupBy("stay_id").agg(F.sum(F.col("sign") * F.col("seen")).alias("n")).where("n > 0")


# --- Jobs over the tables ---------------------------------------------------------


def moves_away_and_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who moved, changed their phone and moved back within 90 days, as after an account
    was taken over. The moves back, of which there are few, are written to the shared folder once."""
    changes = read_table(spark, tables_dir, "customer_changes").where("change_type = 'phone' AND customer_id IS NOT NULL AND changed_at IS NOT NULL")
    found, path = returns(stays(read_table(spark, tables_dir, "party_address"))), run_folder(spark, "moves_away_and_back")
    write_table(found, path)
    found = spark.read.schema(found.schema).parquet(path)
    customers = found.select(F.col("customer_id").cast("string").alias("moved"))
    phones = dedupe_copies(changes.select("change_id", "customer_id", "changed_at"))
    phones = phones.join(customers, F.trim("customer_id") == F.col("moved"), "left_semi")
    return found.join(counted_changes(found, phones), "stay_id").select(
        "customer_id", "left_on", "returned_on", "home_address", "away_address", F.col("n").alias("phone_changes")
    )


# --- Expected results as DuckDB SQL, for tests of the jobs above --------------------------------------

MOVES_AWAY_AND_BACK_SQL = """
WITH v AS (
  SELECT DISTINCT address_version_id, primary_entity_number, address, change_begin_date FROM party_address
  WHERE address IS NOT NULL AND change_begin_date IS NOT NULL),
stay AS (
  SELECT * FROM v WINDOW w AS (PARTITION BY primary_entity_number ORDER BY change_begin_date, address_version_id)
  QUALIFY address IS DISTINCT FROM LAG(address) OVER w),
back AS (
  SELECT primary_entity_number AS customer_id, change_begin_date AS left_on, LEAD(change_begin_date) OVER w AS returned_on,
         LAG(address) OVER w AS home_address, LEAD(address) OVER w AS next_address, address AS away_address
  FROM stay WINDOW w AS (PARTITION BY primary_entity_number ORDER BY change_begin_date, address_version_id)),
phone AS (SELECT DISTINCT change_id, trim(customer_id) AS customer, changed_at FROM customer_changes WHERE change_type = 'phone')
SELECT customer_id, left_on, returned_on, home_address, away_address, CAST(COUNT(*) AS BIGINT) AS phone_changes
FROM back JOIN phone ON customer = CAST(customer_id AS VARCHAR)
 AND changed_at >= CAST(CAST(left_on AS TIMESTAMP) AS TIMESTAMPTZ) AND changed_at < CAST(CAST(returned_on AS TIMESTAMP) AS TIMESTAMPTZ)
WHERE home_address = next_address AND returned_on - left_on <= 90
GROUP BY ALL"""
