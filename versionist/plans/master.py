"""Brings the customer master up to date from every source."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.functions.decode import full_name
from versionist.operators.latest import latest_per_key
from versionist.operators.lookup import decode_from_lookup
from versionist.session import run_folder
from versionist.sources.tables import SCHEMAS, TRACKED_ATTRIBUTES, scan_table, table_path, write_table

SOURCES = ["party", "party_names", "gender_codes", "party_address", "attribute_snapshots", "customer_changes"]
CONTACTS = ["email", "phone"]
NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def latest_contacts(changes: DataFrame, now: dt.datetime = NOW) -> DataFrame:
    """Per customer key the latest logged e-mail and phone change up to ``now``, as structs of the new
    value and its UTC date; NULL without one."""
    order = F.struct("changed_at", "change_id")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("changed_at") / 86_400).cast("int"))
    change = F.struct(F.col("new_value").alias("value"), day.alias("day"))
    logged = changes.where(F.col("change_type").isin(CONTACTS) & (F.col("changed_at") <= F.lit(now)))
    latest = [F.max_by(change, F.when(F.col("change_type") == kind, order)).alias(f"new_{kind}") for kind in CONTACTS]
    return logged.groupBy(F.trim("customer_id").alias("key")).agg(*latest)


def refreshed_master(sources: dict[str, DataFrame], now: dt.datetime = NOW) -> DataFrame:
    """One row per customer of ``party``, with what the other sources know of it at ``now``.

    A logged e-mail or phone counts if it is newer than the master's own record. Address and
    attributes are the latest ones. Of several names, the first by code point that has both parts is
    taken. Whatever has no source is NULL.

    Every source is first reduced to one row per customer, on the map side as far as it goes, and
    then joined on the same key, so the master is shuffled once."""
    dated = F.col("change_begin_date") <= F.lit(now.date())
    address = latest_per_key(sources["party_address"].where(dated), ["primary_entity_number"], ["change_begin_date", "address_version_id"], ["address"])
    taken = sources["attribute_snapshots"].where(F.col("timestamp_column") <= F.lit(now)).withColumn("key", F.trim("customer_id"))
    attributes = latest_per_key(taken, ["key"], ["timestamp_column", "snapshot_id"], TRACKED_ATTRIBUTES)
    names = sources["party_names"].dropna().groupBy(F.col("id").cast("string").alias("key")).agg(F.min(F.struct("first_name", "last_name")).alias("name"))
    known = [
        address.select(F.col("primary_entity_number").cast("string").alias("key"), "address"),
        attributes,
        names.select("key", "name.*"),
        latest_contacts(sources["customer_changes"], now),
    ]
    master = decode_from_lookup(sources["party"], sources["gender_codes"], "gender", "code", "label", "gender_full_name")
    joined = reduce(lambda rows, source: rows.join(source, "key", "left"), known, master.withColumn("key", F.col("party_number").cast("string")))

    def contact(kind: str) -> Column:
        change = F.col(f"new_{kind}")
        newer = change.isNotNull() & (F.col("last_updated").isNull() | (change["day"] > F.col("last_updated")))
        return F.when(newer, change["value"]).otherwise(F.col(kind)).alias(kind)

    return joined.select(
        "party_number", "last_updated", "party_type", "gender_full_name", full_name().alias("full_name"), *map(contact, CONTACTS), "address", *TRACKED_ATTRIBUTES
    )


# --- Jobs over the tables ---------------------------------------------------------


def customer_master_refresh(spark: SparkSession, tables_dir: str, fmt: str = "parquet", output_path: str | None = None) -> DataFrame:
    """Reads every source table in the given format, writes the refreshed master and returns it."""
    sources = {name: scan_table(spark, table_path(tables_dir, name), fmt, SCHEMAS[name]) for name in SOURCES}
    master = refreshed_master(sources)
    path = output_path or run_folder(spark, "customer_master")
    write_table(master, path)
    return spark.read.schema(master.schema).parquet(path)


# --- Expected results as DuckDB SQL, for tests of the jobs above --------------------------------------

_LATEST_CHANGE = """
  SELECT trim(customer_id) AS key, new_value AS value, CAST(timezone('UTC', changed_at) AS DATE) AS day FROM customer_changes
  WHERE change_type = '{kind}' AND changed_at <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY trim(customer_id) ORDER BY changed_at DESC, change_id DESC) = 1"""

CUSTOMER_MASTER_REFRESH_SQL = f"""
WITH p AS (SELECT *, CAST(party_number AS VARCHAR) AS key FROM party),
e AS ({_LATEST_CHANGE.format(kind="email")}),
t AS ({_LATEST_CHANGE.format(kind="phone")}),
a AS (SELECT CAST(primary_entity_number AS VARCHAR) AS key, address FROM party_address WHERE change_begin_date <= DATE '2027-01-01'
      QUALIFY ROW_NUMBER() OVER (PARTITION BY primary_entity_number ORDER BY change_begin_date DESC, address_version_id DESC) = 1),
s AS (SELECT trim(customer_id) AS key, {", ".join(TRACKED_ATTRIBUTES)} FROM attribute_snapshots
      WHERE timestamp_column <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
      QUALIFY ROW_NUMBER() OVER (PARTITION BY trim(customer_id) ORDER BY timestamp_column DESC, snapshot_id DESC) = 1),
n AS (SELECT CAST(id AS VARCHAR) AS key, first_name || ' ' || last_name AS full_name FROM party_names
      WHERE first_name IS NOT NULL AND last_name IS NOT NULL
      QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY first_name, last_name) = 1)
SELECT party_number, last_updated, party_type, COALESCE(label, gender) AS gender_full_name, full_name,
       CASE WHEN e.key IS NOT NULL AND (last_updated IS NULL OR e.day > last_updated) THEN e.value ELSE email END AS email,
       CASE WHEN t.key IS NOT NULL AND (last_updated IS NULL OR t.day > last_updated) THEN t.value ELSE phone END AS phone,
       address, {", ".join(TRACKED_ATTRIBUTES)}
FROM p LEFT JOIN e USING (key) LEFT JOIN t USING (key) LEFT JOIN a USING (key) LEFT JOIN s USING (key) LEFT JOIN n USING (key)
LEFT JOIN gender_codes g ON g.code = p.gender"""
