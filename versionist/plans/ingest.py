"""Typed ingest with validation and a quarantine of rejected rows.

Each job reads its raw table with the declared schema, drops replayed copies, derives a
``reject_reason`` per row and writes the result once, partitioned by ``quality``:
``<path>/quality=valid`` is the typed table and ``<path>/quality=rejected`` the
quarantine, each readable on its own. One pass over the data serves both outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.functions.dates import parse_iso_date
from versionist.operators.sequence import dedupe_copies
from versionist.session import run_folder
from versionist.sources.tables import read_table

VALID, REJECTED = "valid", "rejected"


def validate_intervals(raw: DataFrame) -> DataFrame:
    """Address intervals with parsed dates and a reason for rejection: ``bad_start``
    when the start is not a strict ISO calendar date (empty text included), else
    ``bad_end`` when an end is present but invalid; a NULL end is valid (open)."""
    rows = dedupe_copies(raw)
    start = parse_iso_date("address_start_date")
    end = parse_iso_date("address_end_date")
    reason = (
        F.when(start.isNull(), F.lit("bad_start"))
        .when(F.col("address_end_date").isNotNull() & end.isNull(), F.lit("bad_end"))
        .otherwise(F.lit(None).cast("string"))
    )
    return rows.select(
        "address_row_id",
        "customer_id",
        "address",
        start.alias("address_start_date"),
        end.alias("address_end_date"),
        "address_type",
        reason.alias("reject_reason"),
    )


def validate_changes(raw: DataFrame) -> DataFrame:
    """Change rows with a reason for rejection: ``missing_customer``, ``missing_type`` or
    ``missing_time`` (the first that applies). Text of only white space is missing; values
    that are present stay as they are."""
    rows = dedupe_copies(raw.select("change_id", "customer_id", "change_type", "changed_at"))

    def missing(column: str) -> Column:
        return F.col(column).isNull() | ~F.col(column).rlike(r"(?U)\S")

    reason = (
        F.when(missing("customer_id"), F.lit("missing_customer"))
        .when(missing("change_type"), F.lit("missing_type"))
        .when(F.col("changed_at").isNull(), F.lit("missing_time"))
        .otherwise(F.lit(None).cast("string"))
    )
    return rows.withColumn("reject_reason", reason)


def write_with_quarantine(checked: DataFrame, path: str) -> None:
    """Writes valid and rejected rows in one pass, split by the ``quality`` folder."""
    quality = F.when(F.col("reject_reason").isNull(), F.lit(VALID)).otherwise(F.lit(REJECTED))
    checked.withColumn("quality", quality).write.mode("errorifexists").partitionBy("quality").parquet(path)


def _run(spark: SparkSession, checked: DataFrame, path: str) -> DataFrame:
    write_with_quarantine(checked, path)
    return spark.read.parquet(path).select(*checked.columns)


def ingest_address_intervals(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    checked = validate_intervals(read_table(spark, tables_dir, "customer_address"))
    return _run(spark, checked, output_path or run_folder(spark, "ingest_address_intervals"))


def validate_change_log(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    checked = validate_changes(read_table(spark, tables_dir, "customer_changes"))
    return _run(spark, checked, output_path or run_folder(spark, "validate_change_log"))


# --- Expected results as DuckDB SQL, for tests of the jobs above --------------------------------------

_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"

INGEST_ADDRESS_INTERVALS_SQL = f"""
WITH p AS (
  SELECT DISTINCT address_row_id, customer_id, address, address_type,
    address_end_date AS end_text,
    CASE WHEN regexp_full_match(address_start_date, {_ISO})
         THEN CAST(try_strptime(address_start_date, '%Y-%m-%d') AS DATE) END AS address_start_date,
    CASE WHEN regexp_full_match(address_end_date, {_ISO})
         THEN CAST(try_strptime(address_end_date, '%Y-%m-%d') AS DATE) END AS address_end_date
  FROM customer_address)
SELECT address_row_id, customer_id, address, address_start_date, address_end_date, address_type,
       CASE WHEN address_start_date IS NULL THEN 'bad_start'
            WHEN end_text IS NOT NULL AND address_end_date IS NULL THEN 'bad_end' END AS reject_reason
FROM p"""

VALIDATE_CHANGE_LOG_SQL = """
SELECT *, CASE WHEN customer_id IS NULL OR regexp_full_match(customer_id, '\\s*') THEN 'missing_customer'
               WHEN change_type IS NULL OR regexp_full_match(change_type, '\\s*') THEN 'missing_type'
               WHEN changed_at IS NULL THEN 'missing_time' END AS reject_reason
FROM (SELECT DISTINCT change_id, customer_id, change_type, changed_at FROM customer_changes)"""
