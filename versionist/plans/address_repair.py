"""Delivered address intervals, which may overlap, as a history with one address a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.functions.dates import fill_open_end, parse_iso_date
from versionist.operators.in_force import rows_in_force
from versionist.operators.sequence import dedupe_copies
from versionist.session import run_folder
from versionist.sources.tables import read_table, write_table


def repaired_history(addresses: DataFrame) -> DataFrame:
    """A row per customer and longest run of days with the same delivered row in force: on each day
    that which began last. Rows whose dates aren't real days in ISO form are left out; a NULL end is
    open. The texts join the runs at the end, so they aren't carried through the search."""
    rows = dedupe_copies(addresses.select("address_row_id", "customer_id", "address", "address_start_date", "address_end_date"))
    end = F.when(F.col("address_end_date").isNull(), fill_open_end(F.lit(None).cast("date"))).otherwise(parse_iso_date("address_end_date"))
    dated = rows.withColumns({"address_start_date": parse_iso_date("address_start_date"), "address_end_date": end})
    runs = rows_in_force(dated, "customer_id", "address_row_id", "address_start_date", "address_end_date")
    texts = rows.select("address_row_id", "address")
    return runs.join(texts, "address_row_id").select("customer_id", "address_row_id", "address", "address_start_date", "address_end_date")


# --- Jobs over the tables ---------------------------------------------------------


def address_history_repaired(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Writes the repaired history and returns the written table."""
    history = repaired_history(read_table(spark, tables_dir, "customer_address"))
    path = output_path or run_folder(spark, "address_history_repaired")
    write_table(history, path)
    return spark.read.schema(history.schema).parquet(path)


# --- Expected results as DuckDB SQL, for tests of the jobs above --------------------------------------

_DAY = "try_cast(CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN {0} END AS DATE)"

ADDRESS_HISTORY_REPAIRED_SQL = f"""
WITH a AS (
  SELECT DISTINCT customer_id, address_row_id, address, {_DAY.format("address_start_date")} AS first_day,
         CASE WHEN address_end_date IS NULL THEN DATE '2059-12-31' ELSE {_DAY.format("address_end_date")} END AS last_day
  FROM customer_address WHERE first_day <= last_day),
turn AS (SELECT customer_id, first_day AS day FROM a UNION SELECT customer_id, last_day + 1 FROM a),
held AS (
  SELECT turn.customer_id, day, max((first_day, address_row_id)) FILTER (WHERE address_row_id IS NOT NULL) AS r
  FROM turn LEFT JOIN a ON a.customer_id = turn.customer_id AND day BETWEEN first_day AND last_day GROUP BY ALL),
changed AS (
  SELECT customer_id, day, r[2] AS address_row_id FROM held
  WINDOW w AS (PARTITION BY customer_id ORDER BY day) QUALIFY ROW_NUMBER() OVER w = 1 OR r IS DISTINCT FROM LAG(r) OVER w),
run AS (SELECT *, LEAD(day) OVER (PARTITION BY customer_id ORDER BY day) - 1 AS last_day FROM changed)
SELECT run.customer_id, address_row_id, address, day AS address_start_date, run.last_day AS address_end_date
FROM run JOIN a USING (address_row_id)"""
