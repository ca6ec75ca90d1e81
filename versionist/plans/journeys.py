"""How customers' attributes develop, counted over all customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.operators.sequence import with_last_values, with_neighbours
from versionist.sources.tables import TRACKED_ATTRIBUTES, read_table

KEY, ORDER = ["customer_id"], ["timestamp_column", "snapshot_id"]


def journeys(snapshots: DataFrame, columns: list[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """A row per column and distinct journey, with the number of customers who had it. A journey is
    the list of a customer's values in order of time, without NULLs and repeats of the value
    before; a customer without any value has the empty one.

    Only the snapshots that bring a new value are gathered per customer, found along the sliced
    sequence of snapshots, so a customer with very many of them is spread over tasks."""
    dated = snapshots.where("customer_id IS NOT NULL AND timestamp_column IS NOT NULL").select(*KEY, *ORDER, *columns)
    marked = with_neighbours(dated, KEY, ORDER, previous=columns, dedupe_on="snapshot_id", has_previous="__has_prev", keep_slice=True)
    # The last value before a snapshot, over the NULLs in between.
    known = with_last_values(marked, KEY, ORDER, {f"{c}_before": F.col(f"{c}_prev") for c in columns})

    def cell(c: str):
        new = F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"{c}_before"))
        # A customer's first snapshot stands for the customer even where it has no value.
        return F.when(new | ~F.col("__has_prev"), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))

    cells = F.filter(F.array(*[cell(c) for c in columns]), lambda x: x.isNotNull())
    steps = known.select(*KEY, *ORDER, F.inline(cells))
    taken = steps.groupBy("customer_id", "column_name").agg(F.sort_array(F.collect_list(F.struct(*ORDER, "value"))).alias("steps"))
    journey = F.filter(F.transform("steps", lambda step: step["value"]), lambda value: value.isNotNull())
    return taken.groupBy("column_name", journey.alias("journey")).agg(F.count(F.lit(1)).alias("customers"))


# --- Jobs over the tables ---------------------------------------------------------


def customer_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers went through the same values, for each tracked attribute."""
    return journeys(read_table(spark, tables_dir, "attribute_snapshots"))


# --- Expected results as DuckDB SQL, for tests of the jobs above --------------------------------------

CUSTOMER_JOURNEYS_SQL = "WITH s AS (SELECT DISTINCT * FROM attribute_snapshots WHERE timestamp_column IS NOT NULL)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, journey, CAST(COUNT(*) AS BIGINT) AS customers FROM (
  SELECT COALESCE(list({c} ORDER BY timestamp_column, snapshot_id) FILTER (WHERE {c} IS NOT NULL AND {c} IS DISTINCT FROM before), []) AS journey
  FROM (SELECT *, LAG({c}) OVER (PARTITION BY customer_id, {c} IS NULL ORDER BY timestamp_column, snapshot_id) AS before FROM s)
  GROUP BY customer_id) GROUP BY journey"""
    for c in TRACKED_ATTRIBUTES
)
