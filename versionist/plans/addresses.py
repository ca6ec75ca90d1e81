"""Addresses and contact details compared across customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.operators.components import connected_components
from versionist.operators.near_texts import near_texts
from versionist.plans.address_visibility import moves
from versionist.sources.tables import read_table

# Two spellings of one place differ by so many characters at most.
SPELLING_EDITS = 2


def comparable(text: str) -> Column:
    """A text in lower case without spaces at its ends; NULL where nothing is left."""
    return F.nullif(F.trim(F.lower(text)), F.lit(""))


def delivered_addresses(intervals: DataFrame, versions: DataFrame) -> DataFrame:
    """Every customer's addresses of both histories, whatever their dates."""
    return intervals.select("customer_id", "address").unionAll(versions.select("primary_entity_number", "address"))


def spelling_pairs(addresses: DataFrame, max_edits: int = SPELLING_EDITS) -> DataFrame:
    """Pairs of different addresses that may be one place: their digits are the same, so neither the
    house nor the postcode differs, and few characters do."""
    digits = F.regexp_replace("text", "[^0-9]", "")
    pairs = near_texts(addresses.select(comparable("address").alias("address")), "address", max_edits, digits)
    return pairs.select(F.col("text_a").alias("address_a"), F.col("text_b").alias("address_b"), "distance")


def moves_between_places(moves: DataFrame, max_edits: int = SPELLING_EDITS) -> DataFrame:
    """The moves without those that only changed how the address is written: letter case, spaces
    at its ends or a few characters, but no digit."""
    before, after = comparable("from_address"), comparable("to_address")
    same_digits = F.regexp_replace(before, "[^0-9]", "") == F.regexp_replace(after, "[^0-9]", "")
    respelled = same_digits & (F.levenshtein(before, after, max_edits) >= 0)
    return moves.where(~F.coalesce(respelled, F.lit(False)))


def customer_groups(details: DataFrame) -> DataFrame:
    """Groups of customers who share any detail, directly or through others: ``customer_id``,
    ``group_id`` (the group's smallest customer) and ``group_size``. ``details`` has a row per
    ``customer_id``, ``kind`` and ``value``; NULL is shared by nobody.

    Everyone with a detail is linked to the smallest customer who has it, so there are never more
    links than details, however many customers share one."""
    held = details.where("customer_id IS NOT NULL AND value IS NOT NULL").distinct()
    shared = held.groupBy("kind", "value").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last")).where("first < last")
    groups = connected_components(held.join(shared, ["kind", "value"]), "customer_id", "first")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size")


# --- Jobs over the tables ---------------------------------------------------------


def _addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered_addresses(read_table(spark, tables_dir, "customer_address"), read_table(spark, tables_dir, "party_address"))


def address_spelling_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that may be two spellings of one place, for review before they are merged."""
    return spelling_pairs(_addresses(spark, tables_dir))


def address_moves_between_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moves visible at each customer's last update, without mere respellings of an address."""
    return moves_between_places(moves(read_table(spark, tables_dir, "party"), read_table(spark, tables_dir, "party_address")))


def linked_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers linked through shared addresses, e-mail addresses or phone numbers, such as households
    or fraud rings."""
    detail = lambda kind: F.struct(F.lit(kind).alias("kind"), comparable(kind).alias("value"))
    contacts = read_table(spark, tables_dir, "party").select(F.col("party_number").alias("customer_id"), F.inline(F.array(detail("email"), detail("phone"))))
    places = _addresses(spark, tables_dir).select("customer_id", F.lit("address").alias("kind"), comparable("address").alias("value"))
    return customer_groups(contacts.unionByName(places))


# --- Expected results as DuckDB SQL, for tests of the jobs above --------------------------------------

LINKED_CUSTOMERS_SQL = """
WITH RECURSIVE detail AS (
  SELECT customer_id, 'address' AS kind, address AS value FROM customer_address
  UNION ALL SELECT primary_entity_number, 'address', address FROM party_address
  UNION ALL SELECT party_number, 'email', email FROM party
  UNION ALL SELECT party_number, 'phone', phone FROM party),
held AS (SELECT DISTINCT customer_id, kind, trim(lower(value), ' ') AS value FROM detail WHERE trim(value, ' ') <> ''),
link AS (
  SELECT DISTINCT customer_id AS a, MIN(customer_id) OVER (PARTITION BY kind, value) AS b FROM held
  QUALIFY COUNT(*) OVER (PARTITION BY kind, value) > 1),
both_ways AS (SELECT a, b FROM link UNION SELECT b, a FROM link),
reached AS (
  SELECT a AS customer_id, a AS other FROM both_ways
  UNION SELECT customer_id, b FROM reached JOIN both_ways ON other = a),
grouped AS (SELECT customer_id, MIN(other) AS group_id FROM reached GROUP BY customer_id)
SELECT customer_id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size FROM grouped"""
