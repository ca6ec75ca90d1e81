"""Address histories in pages, for customers with more versions than one row should hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.operators.sequence import with_neighbours, with_running_totals
from versionist.session import run_folder
from versionist.sources.tables import read_table, write_table

KEY, ORDER = ["primary_entity_number"], ["change_begin_date", "address_version_id"]
PAGE_VERSIONS = 100


def history_pages(versions: DataFrame, page_versions: int = PAGE_VERSIONS) -> DataFrame:
    """Each customer's dated versions in pages of ``page_versions``, counted from 0 in order of time.

    A page holds its versions as an ordered array and says from when until before when
    (``valid_to``, NULL on the last) they cover the history. Versions are numbered along the
    sliced history and grouped by page, so no task holds the whole history of one customer.
    """
    dated = versions.where("primary_entity_number IS NOT NULL AND change_begin_date IS NOT NULL").select(*KEY, *ORDER, "address")
    ended = with_neighbours(dated, KEY, ORDER, following=["change_begin_date"], dedupe_on="address_version_id", keep_slice=True)
    numbered = with_running_totals(ended, KEY, ORDER, {"__number": F.lit(1).cast("long")})
    entry = F.struct("change_begin_date", "address_version_id", "address", F.col("change_begin_date_next").alias("change_end_date"))
    page = F.floor((F.col("__number") - 1) / page_versions).cast("int")
    paged = numbered.groupBy(F.col("primary_entity_number").alias("customer_id"), page.alias("page")).agg(F.sort_array(F.collect_list(entry)).alias("versions"))
    return paged.select(
        "customer_id", "page", F.get("versions", F.lit(0))["change_begin_date"].alias("valid_from"), F.element_at("versions", -1)["change_end_date"].alias("valid_to"), "versions"
    )


def address_in_pages(pages: DataFrame, day: dt.date) -> DataFrame:
    """Each customer's version in force on ``day``. One page per customer is read; the dates of the
    others tell the scan to pass them over."""
    on = F.lit(day)
    page = pages.where((F.col("valid_from") <= on) & (F.col("valid_to").isNull() | (F.col("valid_to") > on)))
    begun = F.filter("versions", lambda v: v["change_begin_date"] <= on)
    return page.select("customer_id", F.element_at(begun, -1).alias("v")).select("customer_id", "v.address_version_id", "v.address", "v.change_begin_date")


# --- Jobs over the tables ---------------------------------------------------------


def address_history_pages(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Writes the paged address histories and returns the written table."""
    pages = history_pages(read_table(spark, tables_dir, "party_address"))
    path = output_path or run_folder(spark, "address_history_pages")
    write_table(pages, path)
    return spark.read.schema(pages.schema).parquet(path)


# --- Expected results as DuckDB SQL, for tests of the jobs above --------------------------------------

ADDRESS_HISTORY_PAGES_SQL = f"""
WITH v AS (SELECT DISTINCT primary_entity_number AS customer_id, address_version_id, address, change_begin_date
           FROM party_address WHERE change_begin_date IS NOT NULL),
n AS (SELECT *, LEAD(change_begin_date) OVER w AS change_end_date, (ROW_NUMBER() OVER w - 1) // {PAGE_VERSIONS} AS page
      FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY change_begin_date, address_version_id))
SELECT customer_id, page, MIN(change_begin_date) AS valid_from,
       last(change_end_date ORDER BY change_begin_date, address_version_id) AS valid_to,
       list(struct_pack(change_begin_date := change_begin_date, address_version_id := address_version_id, address := address,
                        change_end_date := change_end_date) ORDER BY change_begin_date, address_version_id) AS versions
FROM n GROUP BY customer_id, page"""
