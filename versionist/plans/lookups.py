"""Enrichment and decoding of customer rows from lookup tables.

How a lookup is joined is left to the planner and to adaptive execution, which broadcast
it only where its size in bytes is known to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.functions.decode import (
    GENDER_LABELS,
    GENDER_LABELS_KEEP,
    decode_or_default,
    decode_or_keep,
    full_name,
    is_known_code,
)
from versionist.operators.lookup import decode_from_lookup
from versionist.session import run_folder
from versionist.sources.csv_lookup import read_lookup_csv, write_lookup_csv
from versionist.sources.tables import SCHEMAS, read_table

PARTY_COLUMNS = SCHEMAS["party"].fieldNames()


def enrich_names(customers: DataFrame, names: DataFrame, key: str = "party_number", lookup_key: str = "id") -> DataFrame:
    """Left-joins the name lookup and derives ``full_name``. A customer listed twice in
    the lookup gets two rows; a customer without a match keeps one row with NULL names."""
    lookup = names.select(F.col(lookup_key).alias("__id"), "first_name", "last_name")
    joined = customers.join(lookup, customers[key] == lookup["__id"], "left").drop("__id")
    return joined.withColumn("full_name", full_name())


def enrich_from_reference(
    spark: SparkSession, df: DataFrame, path: str, on: str = "id", key: str = "party_number", schema=None, line_breaks: bool = True
) -> DataFrame:
    """Left-joins a name lookup delivered as CSV at ``path`` and derives ``full_name``. Several
    tasks share a large file if ``line_breaks=False`` says that no value holds one."""
    names = read_lookup_csv(spark, path, schema or SCHEMAS["party_names"], line_breaks)
    return enrich_names(df, names, key=key, lookup_key=on)


def decode_gender_lookup(customers: DataFrame, codes: DataFrame, column: str = "gender") -> DataFrame:
    """Adds ``gender_full_name`` from the code lookup; an unmatched code passes through."""
    return decode_from_lookup(customers, codes, column, "code", "label", "gender_full_name")


def profile(customers: DataFrame, names: DataFrame, codes: DataFrame) -> DataFrame:
    """Customer view with names from the name lookup and the decoded gender."""
    return decode_gender_lookup(enrich_names(customers, names), codes)


def duplicate_lookup_ids(names: DataFrame, key: str = "id") -> DataFrame:
    """Lookup ids on more than one row (exact repeats included), with the number of
    rows and of distinct (first_name, last_name) pairs, NULLs equal to each other."""
    grouped = names.groupBy(key).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_distinct(F.struct("first_name", "last_name")).alias("distinct_names"),
    )
    return grouped.where(F.col("count") >= 2)


# --- Jobs over the tables ---------------------------------------------------------


def _party(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "party")


def enrich_party_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_names(_party(spark, tables_dir), read_table(spark, tables_dir, "party_names"))


def decode_gender_from_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_gender_lookup(_party(spark, tables_dir), read_table(spark, tables_dir, "gender_codes"))


def decode_gender_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    party = _party(spark, tables_dir)
    return party.withColumn("gender_full_name", decode_or_keep("gender", GENDER_LABELS_KEEP))


def decode_gender_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    party = _party(spark, tables_dir)
    return party.withColumn("gender_desc", decode_or_default("gender", GENDER_LABELS))


def parties_with_known_gender_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _party(spark, tables_dir).where(is_known_code("gender", GENDER_LABELS))


def party_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile(
        _party(spark, tables_dir),
        read_table(spark, tables_dir, "party_names"),
        read_table(spark, tables_dir, "gender_codes"),
    )


def load_name_lookup_csv(spark: SparkSession, tables_dir: str, csv_path: str | None = None) -> DataFrame:
    """Writes the name lookup as CSV with a header and reads it back with the declared
    schema; the result holds the same rows, repeats included."""
    path = csv_path or run_folder(spark, "load_name_lookup_csv")
    write_lookup_csv(read_table(spark, tables_dir, "party_names"), path)
    return read_lookup_csv(spark, path, SCHEMAS["party_names"])


def enrich_party_from_csv(spark: SparkSession, tables_dir: str, csv_path: str | None = None) -> DataFrame:
    """Delivers the name lookup as CSV with a header and enriches the customers from there."""
    path = csv_path or run_folder(spark, "enrich_party_from_csv")
    write_lookup_csv(read_table(spark, tables_dir, "party_names"), path)
    return enrich_from_reference(spark, _party(spark, tables_dir), path)


def name_lookup_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_lookup_ids(read_table(spark, tables_dir, "party_names"))


# --- Expected results as DuckDB SQL, for tests of the jobs above --------------------------------------

_PARTY = ", ".join(f"p.{c}" for c in PARTY_COLUMNS)

ENRICH_PARTY_NAMES_SQL = f"""
SELECT {_PARTY}, n.first_name, n.last_name, n.first_name || ' ' || n.last_name AS full_name
FROM party p LEFT JOIN party_names n ON p.party_number = n.id"""

ENRICH_PARTY_FROM_CSV_SQL = ENRICH_PARTY_NAMES_SQL

DECODE_GENDER_FROM_LOOKUP_SQL = f"""
SELECT {_PARTY}, COALESCE(g.label, p.gender) AS gender_full_name
FROM party p LEFT JOIN gender_codes g ON p.gender = g.code"""

DECODE_GENDER_KEEP_SQL = f"""
SELECT {_PARTY}, CASE WHEN p.gender = 'M' THEN 'Male' WHEN p.gender = 'F' THEN 'Female' ELSE p.gender END
  AS gender_full_name
FROM party p"""

DECODE_GENDER_DEFAULT_SQL = f"""
SELECT {_PARTY}, CASE p.gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' WHEN 'O' THEN 'Other'
                 ELSE 'Unknown' END AS gender_desc
FROM party p"""

PARTIES_WITH_KNOWN_GENDER_CODE_SQL = f"SELECT {_PARTY} FROM party p WHERE p.gender IN ('M', 'F', 'O')"

PARTY_PROFILE_SQL = f"""
SELECT {_PARTY}, n.first_name, n.last_name, n.first_name || ' ' || n.last_name AS full_name,
       COALESCE(g.label, p.gender) AS gender_full_name
FROM party p LEFT JOIN party_names n ON p.party_number = n.id
LEFT JOIN gender_codes g ON p.gender = g.code"""

LOAD_NAME_LOOKUP_CSV_SQL = "SELECT id, first_name, last_name FROM party_names"

NAME_LOOKUP_DUPLICATE_IDS_SQL = """
SELECT id, CAST(COUNT(*) AS BIGINT) AS count,
       CAST(COUNT(DISTINCT struct_pack(f := first_name, l := last_name)) AS BIGINT) AS distinct_names
FROM party_names GROUP BY id HAVING COUNT(*) >= 2"""
