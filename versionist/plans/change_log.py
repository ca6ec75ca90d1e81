"""Monitoring and lookups over the change log (``customer_changes``).

Replayed change rows (a repeated ``change_id``) count once. De-duplication shuffles only
the projected columns by ``change_id``, which spreads evenly; the aggregations after it
are partial, so a customer with a large share of the changes does not load one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.operators.latest import latest_per_key
from versionist.operators.sequence import dedupe_copies
from versionist.plans.ledger import change_type_counts as count_change_types
from versionist.sources.tables import read_table

CONTACT_TYPES = ["phone", "email"]


def daily_counts(changes: DataFrame) -> DataFrame:
    """Change rows per UTC calendar day and exact change type (NULL is its own group);
    rows without a change time are left out."""
    rows = dedupe_copies(changes.select("change_id", "change_type", "changed_at"))
    # Days since the epoch from the instant itself, so the session time zone does not matter.
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("changed_at") / F.lit(86_400_000_000)).cast("int"))
    dated = rows.where(F.col("changed_at").isNotNull()).select(utc_day.alias("change_date"), "change_type")
    return dated.groupBy("change_date", "change_type").agg(F.count(F.lit(1)).alias("changes"))


def latest_contacts(changes: DataFrame, kinds: list[str] = CONTACT_TYPES) -> DataFrame:
    """Each customer's most recent value per contact type (exact type text), by change
    time and then change id; the value is kept as stored, NULL included."""
    rows = changes.where(
        F.col("customer_id").isNotNull() & F.col("changed_at").isNotNull() & F.col("change_type").isin(kinds)
    )
    return latest_per_key(rows, ["customer_id", "change_type"], ["changed_at", "change_id"], ["change_id", "new_value", "changed_at"])


# --- Jobs over the tables ---------------------------------------------------------


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_changes")


def change_type_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone and email change counts per customer key."""
    return count_change_types(_changes(spark, tables_dir))


def change_log_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_counts(_changes(spark, tables_dir))


def latest_contact_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_contacts(_changes(spark, tables_dir))


# --- Expected results as DuckDB SQL, for tests of the jobs above --------------------------------------

CHANGE_TYPE_COUNTS_SQL = """
SELECT customer_id,
       CAST(COUNT(*) FILTER (WHERE change_type = 'phone') AS BIGINT) AS phone_records_processed,
       CAST(COUNT(*) FILTER (WHERE change_type = 'email') AS BIGINT) AS email_records_processed
FROM (SELECT DISTINCT change_id, customer_id, change_type FROM customer_changes)
GROUP BY customer_id"""

CHANGE_LOG_DAILY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS change_date, change_type,
       CAST(COUNT(*) AS BIGINT) AS changes
FROM (SELECT DISTINCT change_id, change_type, changed_at FROM customer_changes WHERE changed_at IS NOT NULL)
GROUP BY 1, 2"""

LATEST_CONTACT_VALUES_SQL = """
SELECT customer_id, change_type, change_id, new_value, changed_at
FROM (SELECT DISTINCT * FROM customer_changes
      WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('phone', 'email'))
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, change_type ORDER BY changed_at DESC, change_id DESC) = 1"""
