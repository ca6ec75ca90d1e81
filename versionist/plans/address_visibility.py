"""Address history as known at each customer's last update (``party`` + ``party_address``).

A customer sees the address versions that began on or before its own ``last_updated``
date. Ends are *derived*: a version ends (exclusively) when the next visible version
begins, and the last visible version is open (NULL). The cut-off applies before the
ends are derived, so a later, invisible version never closes a visible one.

Versions are ordered by ``change_begin_date``, then ``address_version_id``; rows that
repeat a version id are copies and count once.

The join keeps the equality on the customer number and applies the date cut-off as a
residual condition, so Spark plans a hash or sort-merge join (never a nested loop) and
adaptive execution can split the partition of a customer with very many versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.operators.latest import latest_per_key
from versionist.operators.sequence import with_neighbours
from versionist.session import run_folder
from versionist.sources.tables import read_table, write_table

ORDER = ["change_begin_date", "address_version_id"]


def visible_versions(party: DataFrame, versions: DataFrame) -> DataFrame:
    """Versions joined to their customer when they began by the customer's cut-off.
    A NULL on either side of the join never matches."""
    customers = party.select("party_number", "last_updated")
    candidates = versions.select("address_version_id", "primary_entity_number", "address", "change_begin_date")
    cond = (customers["party_number"] == candidates["primary_entity_number"]) & (
        candidates["change_begin_date"] <= customers["last_updated"]
    )
    return customers.join(candidates, cond, "inner").select(
        "party_number", "address_version_id", "address", "change_begin_date"
    )


def _version_keys(versions: DataFrame) -> DataFrame:
    """The sort columns of the visible versions, read from the versions table alone:
    a cheap source for the slice cut points of the joined rows."""
    return versions.select(
        F.col("primary_entity_number").alias("party_number"), "change_begin_date", "address_version_id"
    )


def _entries(versions: Column) -> Column:
    """Sorted version structs to history entries with derived ends."""
    return F.transform(
        versions,
        lambda v, i: F.struct(
            v["address"].alias("address"),
            v["begin"].alias("change_begin_date"),
            F.try_element_at(versions, i + 2).getField("begin").alias("change_end_date"),
        ),
    )


def _version_arrays(joined: DataFrame) -> DataFrame:
    entry = F.struct(
        F.col("change_begin_date").alias("begin"),
        F.col("address_version_id").alias("id"),
        F.col("address").alias("address"),
    )
    return joined.groupBy("party_number").agg(F.sort_array(F.collect_set(entry)).alias("versions"))


def history_until(party: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per customer with visible versions: the ordered history array."""
    grouped = _version_arrays(visible_versions(party, versions))
    return grouped.select("party_number", _entries(F.col("versions")).alias("address_history"))


def _distinct_addresses(addresses: Column) -> Column:
    return F.size(F.array_compact(F.array_distinct(addresses))).cast("long")


def _moves(column: str) -> Column:
    """Entries of an array column whose address differs from the previous entry's. The
    previous entry is read from the column itself: an expression here would be computed
    again for every entry."""
    entries = F.col(column)
    moved = F.filter(entries, lambda e, i: (i > 0) & ~e["address"].eqNullSafe(F.try_element_at(entries, i)["address"]))
    return F.size(moved).cast("long")


def history_with_moves(party: DataFrame, versions: DataFrame) -> DataFrame:
    """The history array plus the number of distinct addresses (non-NULL, exact text),
    the number of moves (versions whose address differs null-safely from the previous
    one) and the number of versions."""
    grouped = _version_arrays(visible_versions(party, versions))
    addresses = F.transform("versions", lambda v: v["address"])
    return grouped.select(
        "party_number",
        _entries(F.col("versions")).alias("address_history"),
        _distinct_addresses(addresses).alias("distinct_addresses"),
        _moves("versions").alias("moves"),
        F.size("versions").cast("long").alias("versions"),
    )


def visible_versions_flat(party: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per visible version with its derived exclusive end; the flat form of
    :func:`history_until`, with no per-customer array to hold in memory."""
    joined = visible_versions(party, versions)
    out = with_neighbours(
        joined,
        ["party_number"],
        ORDER,
        following=["change_begin_date"],
        dedupe_on="address_version_id",
        sample_from=_version_keys(versions),
    )
    return out.select(
        "party_number",
        "address_version_id",
        "address",
        "change_begin_date",
        F.col("change_begin_date_next").alias("change_end_date"),
    )


def versions_with_end(versions: DataFrame) -> DataFrame:
    """Every version with a begin date and its derived exclusive end over the whole
    history, whether or not the customer is known."""
    dated = versions.where(F.col("change_begin_date").isNotNull()).select(
        "primary_entity_number", "address_version_id", "address", "change_begin_date"
    )
    out = with_neighbours(
        dated, ["primary_entity_number"], ORDER, following=["change_begin_date"], dedupe_on="address_version_id"
    )
    return out.select(
        "primary_entity_number",
        "address_version_id",
        "address",
        "change_begin_date",
        F.col("change_begin_date_next").alias("change_end_date"),
    )


def address_on(versions: DataFrame, as_of: dt.date) -> DataFrame:
    """Each customer's version in force on ``as_of``: the latest begun on or before it."""
    dated = versions.where(F.col("change_begin_date").isNotNull() & (F.col("change_begin_date") <= F.lit(as_of)))
    return latest_per_key(
        dated, ["primary_entity_number"], ORDER, ["address_version_id", "address", "change_begin_date"]
    )


def version_stats(party: DataFrame, versions: DataFrame) -> DataFrame:
    """Per customer with visible versions: distinct addresses, moves and versions.

    Flat and balanced: moves come from :func:`with_neighbours`, and the per-customer
    counts are partial aggregations, so no customer's history is gathered in one place.
    """
    joined = visible_versions(party, versions)
    marked = with_neighbours(
        joined,
        ["party_number"],
        ORDER,
        previous=["address"],
        dedupe_on="address_version_id",
        has_previous="__has_prev",
        sample_from=_version_keys(versions),
    )
    moved = F.col("__has_prev") & ~F.col("address").eqNullSafe(F.col("address_prev"))
    return marked.groupBy("party_number").agg(
        F.count_distinct("address").alias("distinct_addresses"),
        F.count_if(moved).alias("moves"),
        F.count(F.lit(1)).alias("versions"),
    )


def moves(party: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per move in the visible histories: the version that changed the address
    (null-safe), the address before and after, and the day of the move."""
    joined = visible_versions(party, versions)
    marked = with_neighbours(
        joined,
        ["party_number"],
        ORDER,
        previous=["address"],
        dedupe_on="address_version_id",
        has_previous="__has_prev",
        sample_from=_version_keys(versions),
    )
    moved = F.col("__has_prev") & ~F.col("address").eqNullSafe(F.col("address_prev"))
    return marked.where(moved).select(
        "party_number",
        "address_version_id",
        F.col("change_begin_date").alias("moved_on"),
        F.col("address_prev").alias("from_address"),
        F.col("address").alias("to_address"),
    )


def change_count_from_history(
    tracked: DataFrame,
    history: DataFrame,
    tracked_key: str = "customer_id",
    history_key: str = "party_number",
    column: str = "address_history",
    measure: str = "distinct",
) -> DataFrame:
    """Address changes of each distinct tracked customer that has a history array:
    ``measure="distinct"`` counts distinct non-NULL addresses, ``"moves"`` counts
    entries whose address differs (null-safe) from the previous entry. For A, B, A, B
    these are 2 and 3."""
    value = _distinct_addresses(F.col(column)["address"]) if measure == "distinct" else _moves(column)
    keys = tracked.select(F.col(tracked_key).alias("__tracked")).distinct()
    joined = keys.join(history, keys["__tracked"] == history[history_key], "inner")
    return joined.select(F.col("__tracked").alias(tracked_key), value.alias("address_change_count"))


def tracked_keys(tracked: DataFrame) -> DataFrame:
    return tracked.select("customer_id").distinct()


def only_tracked(tracked: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The rows of tracked customers, so that nothing is built for others."""
    keys = tracked.select(F.col("customer_id").alias("__tracked"))
    return rows.join(keys, rows[key] == keys["__tracked"], "left_semi")


def change_counts_for_tracked(tracked: DataFrame, party: DataFrame, versions: DataFrame, include_all: bool) -> DataFrame:
    """Address statistics per distinct tracked customer. ``include_all`` keeps tracked
    customers without visible history, with zero counts."""
    stats = version_stats(only_tracked(tracked, party, "party_number"), versions)
    keys = tracked_keys(tracked)
    how = "left" if include_all else "inner"
    joined = keys.join(stats, keys["customer_id"] == stats["party_number"], how)
    return joined.select(
        "customer_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("distinct_addresses", "moves", "versions")],
    )


def first_visible(party: DataFrame, versions: DataFrame, by: list[str]) -> DataFrame:
    """Customers joined to the earliest version of each group of their versions (``by``
    names the grouping columns), where it is visible. A group has a visible version
    exactly when its earliest one is, so single versions never reach the join."""
    firsts = versions.groupBy("primary_entity_number", *by).agg(F.min("change_begin_date").alias("begin"))
    visible = (party["party_number"] == firsts["primary_entity_number"]) & (firsts["begin"] <= party["last_updated"])
    return party.join(firsts, visible, "inner").select("party_number", *by)


def distinct_address_counts(tracked: DataFrame, party: DataFrame, versions: DataFrame) -> DataFrame:
    """Distinct non-NULL addresses in the history of each tracked customer that has one."""
    visible = first_visible(party, only_tracked(tracked, versions, "primary_entity_number"), ["address"])
    return visible.groupBy(F.col("party_number").alias("customer_id")).agg(F.count_distinct("address").alias("address_change_count"))


def history_list_count(tracked: DataFrame, party: DataFrame, versions: DataFrame) -> DataFrame:
    """The literal count of distinct address *lists* per tracked customer. Each customer
    has one history, so every customer with a visible version counts 1; kept for parity
    with jobs that count lists."""
    present = first_visible(party, only_tracked(tracked, versions, "primary_entity_number"), [])
    keys = tracked_keys(tracked)
    return keys.join(present, keys["customer_id"] == present["party_number"], "left_semi").select(
        "customer_id", F.lit(1).cast("long").alias("address_change_count")
    )


def tracked_histories(tracked: DataFrame, party: DataFrame, versions: DataFrame) -> DataFrame:
    """The history array of every tracked row whose customer has one, keeping both key
    columns; a customer tracked twice gives two rows."""
    history = history_until(only_tracked(tracked, party, "party_number"), versions)
    keys = tracked.select("customer_id")
    return keys.join(history, keys["customer_id"] == history["party_number"], "inner").select(
        "customer_id", "party_number", "address_history"
    )


# --- Jobs over the tables ---------------------------------------------------------

AS_OF_DATE = dt.date(2023, 6, 30)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "party"), read_table(spark, tables_dir, "party_address")


def address_history_until_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_until(*_inputs(spark, tables_dir))


def address_history_until_update_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visible_versions_flat(*_inputs(spark, tables_dir))


def address_history_and_moves(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Entry job: computes the histories with move statistics, writes them as a table
    and returns the written table."""
    result = history_with_moves(*_inputs(spark, tables_dir))
    path = output_path or run_folder(spark, "address_history_and_moves")
    write_table(result, path)
    return spark.read.parquet(path)


def address_versions_with_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions_with_end(read_table(spark, tables_dir, "party_address"))


def address_as_of_date(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    return address_on(read_table(spark, tables_dir, "party_address"), as_of)


def _tracked_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "tracked_customers"), *_inputs(spark, tables_dir))


def address_change_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct addresses per tracked customer: an aggregation only, no ordering needed."""
    return distinct_address_counts(*_tracked_inputs(spark, tables_dir))


def address_move_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = change_counts_for_tracked(*_tracked_inputs(spark, tables_dir), include_all=False)
    return out.select("customer_id", "moves")


def address_change_count_all_tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_counts_for_tracked(*_tracked_inputs(spark, tables_dir), include_all=True)


def address_history_list_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_list_count(*_tracked_inputs(spark, tables_dir))


def address_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moves(*_inputs(spark, tables_dir))


def tracked_address_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracked_histories(*_tracked_inputs(spark, tables_dir))


# --- Expected results as DuckDB SQL, for tests of the jobs above --------------------------------------

_VISIBLE_SQL = """
WITH visible AS (
  SELECT DISTINCT p.party_number, v.address_version_id, v.address, v.change_begin_date
  FROM party p JOIN party_address v
    ON p.party_number = v.primary_entity_number AND v.change_begin_date <= p.last_updated),
ended AS (
  SELECT *, LEAD(change_begin_date) OVER w AS change_end_date,
         ROW_NUMBER() OVER w > 1 AND address IS DISTINCT FROM LAG(address) OVER w AS moved
  FROM visible
  WINDOW w AS (PARTITION BY party_number ORDER BY change_begin_date, address_version_id))"""

ADDRESS_HISTORY_UNTIL_UPDATE_SQL = _VISIBLE_SQL + """
SELECT party_number,
       list(struct_pack(address := address, change_begin_date := change_begin_date,
                        change_end_date := change_end_date)
            ORDER BY change_begin_date, address_version_id) AS address_history
FROM ended GROUP BY party_number"""

ADDRESS_HISTORY_UNTIL_UPDATE_FLAT_SQL = _VISIBLE_SQL + """
SELECT party_number, address_version_id, address, change_begin_date, change_end_date FROM ended"""

ADDRESS_HISTORY_AND_MOVES_SQL = _VISIBLE_SQL + """
SELECT party_number,
       list(struct_pack(address := address, change_begin_date := change_begin_date,
                        change_end_date := change_end_date)
            ORDER BY change_begin_date, address_version_id) AS address_history,
       CAST(COUNT(DISTINCT address) AS BIGINT) AS distinct_addresses,
       CAST(COUNT(*) FILTER (WHERE moved) AS BIGINT) AS moves,
       CAST(COUNT(*) AS BIGINT) AS versions
FROM ended GROUP BY party_number"""

_TRACKED_STATS_SQL = _VISIBLE_SQL + """,
stats AS (
  SELECT party_number, COUNT(DISTINCT address) AS distinct_addresses,
         COUNT(*) FILTER (WHERE moved) AS moves, COUNT(*) AS versions
  FROM ended GROUP BY party_number),
tracked AS (SELECT DISTINCT customer_id FROM tracked_customers)"""

ADDRESS_CHANGE_COUNT_SQL = _TRACKED_STATS_SQL + """
SELECT customer_id, CAST(distinct_addresses AS BIGINT) AS address_change_count
FROM tracked JOIN stats ON customer_id = party_number"""

ADDRESS_MOVE_COUNT_SQL = _TRACKED_STATS_SQL + """
SELECT customer_id, CAST(moves AS BIGINT) AS moves
FROM tracked JOIN stats ON customer_id = party_number"""

ADDRESS_CHANGE_COUNT_ALL_TRACKED_SQL = _TRACKED_STATS_SQL + """
SELECT customer_id,
       CAST(COALESCE(distinct_addresses, 0) AS BIGINT) AS distinct_addresses,
       CAST(COALESCE(moves, 0) AS BIGINT) AS moves,
       CAST(COALESCE(versions, 0) AS BIGINT) AS versions
FROM tracked LEFT JOIN stats ON customer_id = party_number"""

ADDRESS_HISTORY_LIST_COUNT_SQL = _TRACKED_STATS_SQL + """
SELECT customer_id, CAST(1 AS BIGINT) AS address_change_count
FROM tracked JOIN stats ON customer_id = party_number"""

ADDRESS_VERSIONS_WITH_END_SQL = """
WITH v AS (SELECT DISTINCT primary_entity_number, address_version_id, address, change_begin_date
           FROM party_address WHERE change_begin_date IS NOT NULL)
SELECT primary_entity_number, address_version_id, address, change_begin_date,
       LEAD(change_begin_date) OVER (PARTITION BY primary_entity_number
                                     ORDER BY change_begin_date, address_version_id) AS change_end_date
FROM v"""

ADDRESS_AS_OF_DATE_SQL = """
WITH v AS (SELECT DISTINCT primary_entity_number, address_version_id, address, change_begin_date
           FROM party_address
           WHERE change_begin_date IS NOT NULL AND change_begin_date <= DATE '2023-06-30')
SELECT primary_entity_number, address_version_id, address, change_begin_date
FROM v
QUALIFY ROW_NUMBER() OVER (PARTITION BY primary_entity_number
                           ORDER BY change_begin_date DESC, address_version_id DESC) = 1"""

TRACKED_ADDRESS_HISTORIES_SQL = """
WITH h AS (""" + ADDRESS_HISTORY_UNTIL_UPDATE_SQL + """
)
SELECT t.customer_id, h.party_number, h.address_history
FROM tracked_customers t JOIN h ON t.customer_id = h.party_number"""

ADDRESS_MOVES_SQL = _VISIBLE_SQL + """
SELECT party_number, address_version_id, moved_on, from_address, to_address FROM (
  SELECT party_number, address_version_id, change_begin_date AS moved_on,
         LAG(address) OVER w AS from_address, address AS to_address, moved
  FROM ended
  WINDOW w AS (PARTITION BY party_number ORDER BY change_begin_date, address_version_id))
WHERE moved"""
