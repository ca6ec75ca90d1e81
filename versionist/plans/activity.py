"""Distinct customers over any period, from sketches kept per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.session import run_folder
from versionist.sources.tables import read_table, write_table

# Logarithm of a sketch's number of registers: counts are off by 0.8 % as a rule.
SKETCH_SIZE = 14
DAYS = 30


def daily_customers(changes: DataFrame) -> DataFrame:
    """A sketch of the distinct customers with a change, per UTC day. Sketches of any days can be
    merged, and repeated rows don't alter them."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("changed_at") / 86_400).cast("int"))
    known = changes.where("customer_id IS NOT NULL AND changed_at IS NOT NULL")
    return known.groupBy(day.alias("change_date")).agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def rolling_customers(daily: DataFrame, days: int = DAYS) -> DataFrame:
    """For each day in ``daily``, about how many customers had a change on it or on one of the days
    before, ``days`` in all. Reads sketches only, however many changes there were."""
    spread = daily.select(F.explode(F.sequence("change_date", F.date_add("change_date", days - 1))).alias("change_date"), "customers")
    present = spread.join(daily.select("change_date"), "change_date", "left_semi")
    return present.groupBy("change_date").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("changed_customers"))


# --- Jobs over the tables ---------------------------------------------------------


def changed_customers_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with a logged change in the 30 days up to each day. The daily sketches are written
    to the shared folder, where other periods can be counted from them."""
    daily, path = daily_customers(read_table(spark, tables_dir, "customer_changes")), run_folder(spark, "daily_customers")
    write_table(daily, path)
    return rolling_customers(spark.read.schema(daily.schema).parquet(path))
