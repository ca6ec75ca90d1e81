"""Change detection over periodic attribute snapshots (``attribute_snapshots``).

Each customer's snapshots are ordered by ``timestamp_column`` (NULL first), then by
``snapshot_id``; repeated snapshot ids are replays and count once. ``customer_id`` is
compared as exact text, so a padded spelling is a different customer.

Every per-customer comparison goes through
:func:`versionist.operators.sequence.with_neighbours`: one customer may own a large
share of the snapshots, and the neighbour operator keeps that customer's rows spread
over many tasks. Counts per customer or per column are partial aggregations on top.

Comparison rules:

* *plain* - a column changed when both values are non-NULL and differ (a change to or
  from NULL alone is not seen);
* *null-safe* - NULL against a value is a change, two NULLs are equal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.functions.changes import all_changed, any_changed, value_changed
from versionist.functions.fingerprints import composite_key, json_fingerprint, sha256_hex
from versionist.operators.global_order import with_previous_row
from versionist.operators.latest import latest_per_key
from versionist.operators.sequence import dedupe_copies, with_neighbours, with_running_totals
from versionist.session import run_folder
from versionist.sources.tables import SCHEMAS, TRACKED_ATTRIBUTES, read_table, write_table

KEYS = ["customer_id"]
ORDER = ["timestamp_column", "snapshot_id"]
SNAPSHOT_COLUMNS = SCHEMAS["attribute_snapshots"].fieldNames()
PREV_COLUMNS = [f"{c}_prev" for c in TRACKED_ATTRIBUTES]


def previous_values(snapshots: DataFrame, columns: list[str] = TRACKED_ATTRIBUTES, keys: list[str] = KEYS) -> DataFrame:
    """Every distinct snapshot with ``<column>_prev``: the value on the key's previous
    snapshot (NULL on the first), plus ``__has_prev``."""
    return with_neighbours(
        snapshots, keys, ORDER, previous=columns, dedupe_on="snapshot_id", has_previous="__has_prev"
    )


def detect_changes(
    snapshots: DataFrame,
    columns: list[str] = TRACKED_ATTRIBUTES,
    null_safe: bool = False,
    entity: str | None = None,
) -> DataFrame:
    """Snapshots where at least one tracked column changed against the customer's
    previous snapshot, with the previous values. ``entity`` restricts the work to one
    customer; the filter reaches the Parquet scan."""
    if entity is not None:
        snapshots = snapshots.where(F.col("customer_id") == F.lit(entity))
    marked = previous_values(snapshots, columns)
    changed = F.col("__has_prev") & any_changed(columns, null_safe)
    return marked.where(changed).select(*snapshots.columns, *[f"{c}_prev" for c in columns])


def detect_changes_by_hash(snapshots: DataFrame, columns: list[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """Snapshots whose fingerprint (SHA-256 of the columns as a JSON object, NULLs
    kept) differs from the customer's previous snapshot; equals null-safe detection."""
    hashed = snapshots.withColumn("row_hash", json_fingerprint(columns))
    marked = with_neighbours(
        hashed, KEYS, ORDER, previous=["row_hash"], dedupe_on="snapshot_id", has_previous="__has_prev"
    )
    changed = F.col("__has_prev") & ~F.col("row_hash").eqNullSafe(F.col("row_hash_prev"))
    return marked.where(changed).select(*snapshots.columns, "row_hash")


def previous_values_global(snapshots: DataFrame, columns: list[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """Every snapshot with the previous snapshot in global time order, whatever its
    customer: ``prev_snapshot_id`` and ``<column>_prev``."""
    out = with_previous_row(snapshots, ORDER, ["snapshot_id", *columns], dedupe_on="snapshot_id")
    return out.select(
        *snapshots.columns,
        F.col("snapshot_id_prev").alias("prev_snapshot_id"),
        *[f"{c}_prev" for c in columns],
    )


def detect_changes_global(
    snapshots: DataFrame, columns: list[str] = TRACKED_ATTRIBUTES, match: str = "all", entity: str | None = None
) -> DataFrame:
    """Compares each snapshot with its predecessor in global time order and returns the
    tracked columns of rows where ``all`` (or ``any``) columns differ, plain comparison.
    ``entity`` keeps one customer's rows, still compared with whatever row came before."""
    compared = snapshots.select(*dict.fromkeys([*ORDER, *columns, *([] if entity is None else KEYS)]))
    out = with_previous_row(compared, ORDER, columns, dedupe_on="snapshot_id")
    test = all_changed(columns) if match == "all" else any_changed(columns)
    if entity is not None:
        test = test & (F.col("customer_id") == F.lit(entity))
    return out.where(test).select(*columns)


def fingerprints(snapshots: DataFrame, columns: list[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """Composite key (non-NULL values joined by '|') and its SHA-256 per snapshot."""
    keyed = dedupe_copies(snapshots.select("snapshot_id", "customer_id", *columns))
    key = composite_key(columns)
    return keyed.select("snapshot_id", "customer_id", key.alias("composite_key"), sha256_hex(key).alias("row_hash"))


def repeated_states(snapshots: DataFrame, columns: list[str] = TRACKED_ATTRIBUTES, keys: list[str] | None = None) -> DataFrame:
    """Composite keys occurring in more than one snapshot, with their counts; with
    ``keys``, repeats are counted within each key instead of across all customers."""
    keys = keys or []
    keyed = dedupe_copies(snapshots.select("snapshot_id", *keys, composite_key(columns).alias("composite_key")))
    counted = keyed.groupBy(*keys, "composite_key").agg(F.count(F.lit(1)).alias("count"))
    return counted.where(F.col("count") > 1)


def change_counts(snapshots: DataFrame, columns: list[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """Per customer: distinct snapshots and those that changed any column (null-safe)."""
    marked = previous_values(snapshots, columns)
    changed = F.col("__has_prev") & any_changed(columns, null_safe=True)
    return marked.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_if(changed).alias("changes")
    )


def column_frequency(snapshots: DataFrame, columns: list[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """One row per tracked column: how many snapshots changed it (null-safe)."""
    marked = previous_values(snapshots, columns)
    sums = marked.agg(
        *[
            F.count_if(F.col("__has_prev") & value_changed(F.col(c), F.col(f"{c}_prev"), True)).alias(c)
            for c in columns
        ]
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return sums.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, changes)")


def changes_long(snapshots: DataFrame, columns: list[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """Audit log: one row per snapshot and changed column (null-safe), old and new value."""
    marked = previous_values(snapshots, columns).where(F.col("__has_prev") & any_changed(columns, null_safe=True))
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}_prev").alias("old_value"),
                F.col(c).alias("new_value"),
                value_changed(F.col(c), F.col(f"{c}_prev"), True).alias("changed"),
            )
            for c in columns
        ]
    )
    exploded = marked.select("snapshot_id", "customer_id", "timestamp_column", F.inline(F.filter(cells, lambda x: x["changed"])))
    return exploded.drop("changed")


def daily_change_counts(snapshots: DataFrame, columns: list[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """Per UTC day of the snapshot time: snapshots taken and snapshots that changed any
    tracked column (null-safe) against the customer's previous snapshot; snapshots
    without a time form the NULL day."""
    marked = previous_values(snapshots, columns)
    changed = F.col("__has_prev") & any_changed(columns, null_safe=True)
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp_column") / F.lit(86_400_000_000)).cast("int"))
    return marked.groupBy(day.alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_if(changed).alias("changes")
    )


def latest_state(snapshots: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Each customer's most recent snapshot; with ``as_of``, the most recent one taken
    at or before that instant (snapshots without a time are then ignored)."""
    if as_of is not None:
        snapshots = snapshots.where(
            F.col("timestamp_column").isNotNull() & (F.col("timestamp_column") <= F.lit(as_of))
        )
    rest = [c for c in snapshots.columns if c != "customer_id"]
    picked = latest_per_key(snapshots, ["customer_id"], ORDER, rest)
    return picked.select(*snapshots.columns)


def validity_intervals(snapshots: DataFrame, columns: list[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """The snapshots as a history table: one row per stretch of time in which none of a
    customer's columns changed (null-safe), from its first snapshot until the next stretch
    (exclusive; NULL on the last), with its number of snapshots. Of snapshots taken at the
    same time the one with the greatest id counts; those without a time are ignored."""
    moments = latest_per_key(
        snapshots.where(F.col("timestamp_column").isNotNull()), ["customer_id", "timestamp_column"], ["snapshot_id"], columns
    )
    marked = with_neighbours(
        moments, KEYS, ["timestamp_column"], previous=columns, following=["timestamp_column"], has_previous="__has_prev",
        keep_slice=True, sample_from=snapshots,
    )
    opens = (~F.col("__has_prev") | any_changed(columns, null_safe=True)).cast("long")
    numbered = with_running_totals(marked, KEYS, ["timestamp_column"], {"__interval": opens})
    # The snapshot after an interval's last one opens the next interval.
    merged = numbered.groupBy("customer_id", "__interval").agg(
        F.min("timestamp_column").alias("valid_from"),
        F.max_by("timestamp_column_next", "timestamp_column").alias("valid_to"),
        F.first(F.struct(*columns)).alias("__state"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    return merged.select("customer_id", "valid_from", "valid_to", *[F.col(f"__state.{c}").alias(c) for c in columns], "snapshots")


# --- Jobs over the tables ---------------------------------------------------------

HOT_CUSTOMER = "3000000015"
STATE_AS_OF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "attribute_snapshots")


def attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect_changes(_snapshots(spark, tables_dir))


def attribute_changes_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect_changes(_snapshots(spark, tables_dir), null_safe=True)


def attribute_changes_global_one_customer(spark: SparkSession, tables_dir: str, customer: str = HOT_CUSTOMER) -> DataFrame:
    """One customer's snapshots that differ in every attribute from the one before in global order."""
    return detect_changes_global(_snapshots(spark, tables_dir), entity=customer)


def attribute_changes_one_customer(spark: SparkSession, tables_dir: str, customer: str = HOT_CUSTOMER) -> DataFrame:
    return detect_changes(_snapshots(spark, tables_dir), entity=customer)


def attribute_changes_by_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect_changes_by_hash(_snapshots(spark, tables_dir))


def attribute_changes_global_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect_changes_global(_snapshots(spark, tables_dir), match="all")


def attribute_changes_global_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect_changes_global(_snapshots(spark, tables_dir), match="any")


def attribute_previous_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    snapshots = _snapshots(spark, tables_dir)
    return previous_values(snapshots).select(*SNAPSHOT_COLUMNS, *PREV_COLUMNS)


def attribute_previous_values_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    return previous_values_global(_snapshots(spark, tables_dir))


def attribute_row_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fingerprints(_snapshots(spark, tables_dir))


def repeated_attribute_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_states(_snapshots(spark, tables_dir))


def repeated_attribute_states_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_states(_snapshots(spark, tables_dir), keys=["customer_id"])


def attribute_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_counts(_snapshots(spark, tables_dir))


def column_change_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_frequency(_snapshots(spark, tables_dir))


def attribute_changes_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes_long(_snapshots(spark, tables_dir))


def attribute_change_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_change_counts(_snapshots(spark, tables_dir))


def attribute_validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validity_intervals(_snapshots(spark, tables_dir))


def latest_attribute_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_state(_snapshots(spark, tables_dir))


def attribute_state_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = STATE_AS_OF) -> DataFrame:
    return latest_state(_snapshots(spark, tables_dir), as_of)


def ingest_attribute_snapshots(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Loads raw snapshots with the declared schema, drops replayed rows (repeated
    snapshot ids) and writes the de-duplicated table; returns the written table."""
    deduped = dedupe_copies(_snapshots(spark, tables_dir))
    path = output_path or run_folder(spark, "ingest_attribute_snapshots")
    write_table(deduped, path)
    return spark.read.schema(SCHEMAS["attribute_snapshots"]).parquet(path)


# --- Expected results as DuckDB SQL, for tests of the jobs above --------------------------------------

_COLS = ", ".join(TRACKED_ATTRIBUTES)
_PREVS = ", ".join(f"LAG({c}) OVER w AS {c}_prev" for c in TRACKED_ATTRIBUTES)
_PREV_NAMES = ", ".join(PREV_COLUMNS)
_INPUT = "snapshot_id, customer_id, timestamp_column, " + _COLS + ", loaded_at"
_PLAIN_ANY = " OR ".join(f"({c} <> {c}_prev)" for c in TRACKED_ATTRIBUTES)
_SAFE_ANY = " OR ".join(f"({c} IS DISTINCT FROM {c}_prev)" for c in TRACKED_ATTRIBUTES)
_PLAIN_ALL = " AND ".join(f"COALESCE({c} <> {c}_prev, FALSE)" for c in TRACKED_ATTRIBUTES)

_WITH_PREV_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM attribute_snapshots {{where}}),
p AS (
  SELECT *, {_PREVS}, ROW_NUMBER() OVER w AS rn
  FROM s
  WINDOW w AS (PARTITION BY customer_id ORDER BY timestamp_column NULLS FIRST, snapshot_id))"""

ATTRIBUTE_CHANGES_SQL = _WITH_PREV_SQL.replace("{where}", "") + f"""
SELECT {_INPUT}, {_PREV_NAMES} FROM p WHERE rn > 1 AND ({_PLAIN_ANY})"""

ATTRIBUTE_CHANGES_NULL_SAFE_SQL = _WITH_PREV_SQL.replace("{where}", "") + f"""
SELECT {_INPUT}, {_PREV_NAMES} FROM p WHERE rn > 1 AND ({_SAFE_ANY})"""

ATTRIBUTE_CHANGES_ONE_CUSTOMER_SQL = _WITH_PREV_SQL.replace("{where}", "WHERE customer_id = '3000000015'") + f"""
SELECT {_INPUT}, {_PREV_NAMES} FROM p WHERE rn > 1 AND ({_PLAIN_ANY})"""

_JSON = "to_json(struct_pack(" + ", ".join(f"{c} := {c}" for c in TRACKED_ATTRIBUTES) + "))"

ATTRIBUTE_CHANGES_BY_HASH_SQL = _WITH_PREV_SQL.replace("{where}", "") + f"""
SELECT {_INPUT}, sha256({_JSON}) AS row_hash FROM p WHERE rn > 1 AND ({_SAFE_ANY})"""

ATTRIBUTE_PREVIOUS_VALUES_SQL = _WITH_PREV_SQL.replace("{where}", "") + f"""
SELECT {_INPUT}, {_PREV_NAMES} FROM p"""

_GLOBAL_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM attribute_snapshots),
p AS (
  SELECT *, LAG(snapshot_id) OVER w AS prev_snapshot_id, {_PREVS}
  FROM s WINDOW w AS (ORDER BY timestamp_column NULLS FIRST, snapshot_id))"""

ATTRIBUTE_PREVIOUS_VALUES_GLOBAL_SQL = _GLOBAL_SQL + f"""
SELECT {_INPUT}, prev_snapshot_id, {_PREV_NAMES} FROM p"""

ATTRIBUTE_CHANGES_GLOBAL_ALL_SQL = _GLOBAL_SQL + f"""
SELECT {_COLS} FROM p WHERE {_PLAIN_ALL}"""

ATTRIBUTE_CHANGES_GLOBAL_ONE_CUSTOMER_SQL = ATTRIBUTE_CHANGES_GLOBAL_ALL_SQL + " AND customer_id = '3000000015'"

ATTRIBUTE_CHANGES_GLOBAL_ANY_SQL = _GLOBAL_SQL + f"""
SELECT {_COLS} FROM p WHERE COALESCE({_PLAIN_ANY}, FALSE)"""

_KEY = "concat_ws('|', " + _COLS + ")"

ATTRIBUTE_ROW_FINGERPRINTS_SQL = f"""
SELECT snapshot_id, customer_id, {_KEY} AS composite_key, sha256({_KEY}) AS row_hash
FROM (SELECT DISTINCT * FROM attribute_snapshots)"""

REPEATED_ATTRIBUTE_STATES_SQL = f"""
SELECT {_KEY} AS composite_key, CAST(COUNT(*) AS BIGINT) AS count
FROM (SELECT DISTINCT * FROM attribute_snapshots)
GROUP BY composite_key HAVING COUNT(*) > 1"""

REPEATED_ATTRIBUTE_STATES_PER_CUSTOMER_SQL = f"""
SELECT customer_id, {_KEY} AS composite_key, CAST(COUNT(*) AS BIGINT) AS count
FROM (SELECT DISTINCT * FROM attribute_snapshots)
GROUP BY customer_id, composite_key HAVING COUNT(*) > 1"""

ATTRIBUTE_CHANGE_COUNTS_SQL = _WITH_PREV_SQL.replace("{where}", "") + f"""
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS snapshots,
       CAST(COUNT(*) FILTER (WHERE rn > 1 AND ({_SAFE_ANY})) AS BIGINT) AS changes
FROM p GROUP BY customer_id"""

COLUMN_CHANGE_FREQUENCY_SQL = _WITH_PREV_SQL.replace("{where}", "") + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE rn > 1 AND {c} IS DISTINCT FROM {c}_prev) AS BIGINT)"
    f" AS changes FROM p"
    for c in TRACKED_ATTRIBUTES
)

ATTRIBUTE_CHANGES_LONG_SQL = _WITH_PREV_SQL.replace("{where}", "") + "\n" + "\nUNION ALL\n".join(
    f"SELECT snapshot_id, customer_id, timestamp_column, '{c}' AS column_name, {c}_prev AS old_value,"
    f" {c} AS new_value FROM p WHERE rn > 1 AND {c} IS DISTINCT FROM {c}_prev"
    for c in TRACKED_ATTRIBUTES
)

LATEST_ATTRIBUTE_STATE_SQL = f"""
SELECT {_INPUT} FROM (SELECT DISTINCT * FROM attribute_snapshots)
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id
                           ORDER BY timestamp_column DESC NULLS LAST, snapshot_id DESC) = 1"""

ATTRIBUTE_STATE_AS_OF_SQL = f"""
SELECT {_INPUT} FROM (SELECT DISTINCT * FROM attribute_snapshots
                      WHERE timestamp_column IS NOT NULL
                        AND timestamp_column <= TIMESTAMPTZ '2024-01-01 00:00:00+00')
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY timestamp_column DESC, snapshot_id DESC) = 1"""

INGEST_ATTRIBUTE_SNAPSHOTS_SQL = f"SELECT DISTINCT {_INPUT} FROM attribute_snapshots"

ATTRIBUTE_CHANGE_DAILY_COUNTS_SQL = _WITH_PREV_SQL.replace("{where}", "") + f"""
SELECT CAST(timezone('UTC', timestamp_column) AS DATE) AS snapshot_date, CAST(COUNT(*) AS BIGINT) AS snapshots,
       CAST(COUNT(*) FILTER (WHERE rn > 1 AND ({_SAFE_ANY})) AS BIGINT) AS changes
FROM p GROUP BY 1"""

ATTRIBUTE_VALIDITY_INTERVALS_SQL = f"""
WITH s AS (
  SELECT DISTINCT * FROM attribute_snapshots WHERE timestamp_column IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, timestamp_column ORDER BY snapshot_id DESC) = 1),
p AS (SELECT *, {_PREVS}, ROW_NUMBER() OVER w AS rn FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY timestamp_column)),
n AS (
  SELECT *, COUNT(*) FILTER (WHERE rn = 1 OR {_SAFE_ANY}) OVER (PARTITION BY customer_id ORDER BY timestamp_column) AS number
  FROM p),
i AS (SELECT customer_id, number, {_COLS}, MIN(timestamp_column) AS valid_from, CAST(COUNT(*) AS BIGINT) AS snapshots
      FROM n GROUP BY ALL)
SELECT customer_id, valid_from, LEAD(valid_from) OVER (PARTITION BY customer_id ORDER BY number) AS valid_to, {_COLS}, snapshots
FROM i"""
