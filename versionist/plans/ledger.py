"""The per-customer processing ledger.

One row per customer key: ``customerid``, ``status`` (``no processed``, ``processed``
or ``failed``), the ``timestamp`` of the last processing and ``stats``, an array of
string maps. A run is one set-based job: it computes the change statistics of every
key with one aggregation, applies them to the ledger with one join, and writes one new
complete ledger version stamped with one processing time. The cost does not grow with
the number of keys in jobs or commits, only in data.

Keys are matched with column expressions, never pasted into SQL text, so any key
spelling is safe. A NULL key never matches anything and keeps its row unchanged.
"""

from __future__ import annotations

import datetime as dt
import pickle
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.functions.ledger_values import FAILED, NOT_PROCESSED, PROCESSED, processing_time, stats_value, typed_null
from versionist.operators.key_rows import ReadRows, read_key_rows, ship_with_task
from versionist.operators.sequence import dedupe_copies
from versionist.session import run_folder
from versionist.sources.ledger_store import BucketedTable, VersionedTable
from versionist.sources.tables import SCHEMAS, STATS_TYPE, read_table, table_path

LEDGER_SCHEMA = SCHEMAS["ledger_state"]
LEDGER_COLUMNS = LEDGER_SCHEMA.fieldNames()
RUN_TIME = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
PHONE, EMAIL = "phone", "email"
COUNT_NAMES = {PHONE: "phone_records_processed", EMAIL: "email_records_processed"}


def init_ledger(source: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per distinct key (NULL counts as one key) in the initial state:
    ``no processed``, no timestamp and ``[{}]`` as stats."""
    keys = source.select(F.col(key).alias("customerid")).distinct()
    return keys.select(
        "customerid",
        F.lit(NOT_PROCESSED).alias("status"),
        typed_null("timestamp").alias("timestamp"),
        stats_value().alias("stats"),
    )


def _apply(ledger: DataFrame, updates: DataFrame, assignments: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """Left-joins one update row per key and sets columns where ``__hit`` holds; every
    assignment reads the old row. Ledger rows without an update keep their values."""
    joined = ledger.join(updates, ledger["customerid"] == updates["__key"], "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    new = assignments(hit)
    return joined.select(
        *[(F.when(hit, new[c]).otherwise(F.col(c)) if c in new else F.col(c)).alias(c) for c in LEDGER_COLUMNS]
    )


def _selected(keys: DataFrame, column: str) -> DataFrame:
    return keys.where(F.col(column).isNotNull()).select(F.col(column).alias("__key")).distinct().withColumn(
        "__hit", F.lit(True)
    )


def mark_processed(ledger: DataFrame, keys: DataFrame, column: str, stats: Mapping[str, object], now: dt.datetime | None = None) -> DataFrame:
    """Sets the selected keys to ``processed`` with the time and the given stats."""
    return _apply(
        ledger,
        _selected(keys, column),
        lambda hit: {"status": F.lit(PROCESSED), "timestamp": processing_time(now), "stats": stats_value(stats)},
    )


def mark_failed(ledger: DataFrame, keys: DataFrame, column: str, now: dt.datetime | None = None) -> DataFrame:
    """Sets the selected keys to ``failed`` with the time and NULL stats."""
    return _apply(
        ledger,
        _selected(keys, column),
        lambda hit: {"status": F.lit(FAILED), "timestamp": processing_time(now), "stats": typed_null(STATS_TYPE)},
    )


def change_type_counts(changes: DataFrame) -> DataFrame:
    """Phone and email change counts per customer key (exact text; NULL is one group),
    replayed change rows counted once. Partial aggregation keeps a key with very many
    changes from gathering its rows in one task."""
    rows = dedupe_copies(changes.select("change_id", "customer_id", "change_type"))
    return rows.groupBy("customer_id").agg(
        *[F.count_if(F.col("change_type") == F.lit(kind)).alias(name) for kind, name in COUNT_NAMES.items()]
    )


def _change_stats(changes: DataFrame, fail_when: Column | None) -> DataFrame:
    rows = dedupe_copies(changes.select("change_id", "customer_id", "change_type"))
    aggs = [F.count_if(F.col("change_type") == F.lit(kind)).alias(name) for kind, name in COUNT_NAMES.items()]
    aggs.append(F.bool_or(fail_when if fail_when is not None else F.lit(False)).alias("__fail"))
    return rows.groupBy("customer_id").agg(*aggs)


def process_change_stats(
    ledger: DataFrame,
    changes: DataFrame,
    now: dt.datetime | None = None,
    fail_when: Column | None = None,
    only_pending: bool = False,
) -> DataFrame:
    """Processes ledger keys with their phone and email change counts.

    Every key with a non-NULL value becomes ``processed`` with ``now`` and one stats
    map of the counts as text (``'0'`` when there are none), replacing earlier stats.
    ``fail_when`` marks a key ``failed`` (NULL stats) when any of its change rows
    satisfies it; the failure is data, so it touches that key only. ``only_pending``
    leaves keys already ``processed`` as they are, so a rerun changes nothing.
    Change-log keys missing from the ledger are not inserted.
    """
    stats = _change_stats(changes, fail_when).withColumnRenamed("customer_id", "__key")
    joined = ledger.join(stats, ledger["customerid"] == stats["__key"], "left")
    todo = F.col("customerid").isNotNull()
    if only_pending:
        todo = todo & ~F.coalesce(F.col("status") == F.lit(PROCESSED), F.lit(False))
    failed = F.coalesce(F.col("__fail"), F.lit(False))
    counts = {name: F.coalesce(F.col(name), F.lit(0)) for name in COUNT_NAMES.values()}
    new_stats = F.when(failed, typed_null(STATS_TYPE)).otherwise(stats_value(counts))
    return joined.select(
        "customerid",
        F.when(todo, F.when(failed, F.lit(FAILED)).otherwise(F.lit(PROCESSED))).otherwise(F.col("status")).alias("status"),
        F.when(todo, processing_time(now)).otherwise(F.col("timestamp")).alias("timestamp"),
        F.when(todo, new_stats).otherwise(F.col("stats")).alias("stats"),
    )


def add_change_stats(ledger: DataFrame, changes: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Processes one delivery of the change log: keys with changes in it become ``processed`` with
    ``now``, and their phone and email changes are added to the counts they have. Other keys keep
    their values, and keys that the ledger lacks are not inserted."""

    def added(name: str) -> Column:
        return F.coalesce(F.try_element_at(F.try_element_at("stats", F.lit(1)), F.lit(name)).cast("long"), F.lit(0)) + F.col(name)

    updates = change_type_counts(changes).withColumnRenamed("customer_id", "__key").withColumn("__hit", F.lit(True))
    new = {"status": F.lit(PROCESSED), "timestamp": processing_time(now), "stats": stats_value({name: added(name) for name in COUNT_NAMES.values()})}
    return _apply(ledger, updates, lambda hit: new)


def refresh_ledger(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Brings the ledger up to date with the change log: ``processed`` keys with a change later
    than their processing time return to the initial state, and keys that the ledger lacks are
    added in it. Every other row keeps its values, so a second run changes nothing."""
    latest = changes.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("changed_at").alias("__latest"))
    joined = ledger.withColumn("__known", F.lit(True)).join(latest, F.col("customerid") == F.col("customer_id"), "full_outer")
    added = F.col("__known").isNull()
    reopened = (F.col("status") == F.lit(PROCESSED)) & (F.col("__latest") > F.col("timestamp"))
    fresh = added | F.coalesce(reopened, F.lit(False))
    return joined.select(
        F.coalesce("customerid", "customer_id").alias("customerid"),
        F.when(fresh, F.lit(NOT_PROCESSED)).otherwise(F.col("status")).alias("status"),
        F.when(~fresh, F.col("timestamp")).alias("timestamp"),
        F.when(fresh, stats_value()).otherwise(F.col("stats")).alias("stats"),
    )


def process_entities(
    ledger: DataFrame,
    data: DataFrame,
    summary: Mapping[str, Column],
    logic: Callable[[Mapping[str, object]], Mapping[str, object]],
    data_key: str = "customer_id",
    now: dt.datetime | None = None,
) -> DataFrame:
    """Runs user ``logic`` once per ledger key; an exception fails that key only.

    ``logic`` receives the key's summary - the ``summary`` aggregations of its data
    rows, computed by Spark with partial aggregation, plus ``customerid`` - and returns
    the stats map for a ``processed`` key, or raises to mark it ``failed``. Summaries
    are one row per key, so no key's raw rows are gathered in one Python worker.
    Keys without data get NULL summary values; NULL keys keep their row.
    """
    ship_with_task(logic)
    stamp = processing_time(now)
    agg = data.groupBy(F.col(data_key).alias("__key")).agg(*[expr.alias(name) for name, expr in summary.items()])
    joined = ledger.join(agg, ledger["customerid"] == agg["__key"], "left").select(
        *LEDGER_COLUMNS, *summary.keys(), stamp.alias("__now")
    )
    names = list(summary.keys())

    def run(batches):
        for pdf in batches:
            status, stamps, stats = [], [], []
            columns = list(pdf.columns)
            for row in pdf.itertuples(index=False, name=None):
                values = dict(zip(columns, row))
                if values["customerid"] is None:
                    status.append(values["status"])
                    stamps.append(values["timestamp"])
                    stats.append(values["stats"])
                    continue
                try:
                    summary_row = {n: (None if pd.api.types.is_scalar(values[n]) and pd.isna(values[n]) else values[n]) for n in names}
                    result = logic({"customerid": values["customerid"], **summary_row})
                    status.append(PROCESSED)
                    stats.append([{str(k): (None if v is None else str(v)) for k, v in result.items()}])
                except Exception:
                    status.append(FAILED)
                    stats.append(None)
                stamps.append(values["__now"])
            yield pd.DataFrame({"customerid": pdf["customerid"], "status": status, "timestamp": stamps, "stats": stats})

    return joined.mapInPandas(run, LEDGER_SCHEMA)


def process_rows(
    ledger: DataFrame,
    data: DataFrame,
    read: ReadRows,
    decide: Callable[[str, list], Mapping[str, object]],
    order: Sequence[str],
    *,
    data_key: str = "customer_id",
    dedupe_on: str | None = None,
    stretches: int | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Runs user logic over every ledger key's own data rows; an exception fails that key only.

    ``read(key, batches)`` gets the key's rows in ``order`` as Arrow batches and returns what it
    noted. A key that holds much of the data is cut into stretches of that order, read one by
    one (never with ``stretches=1``). ``decide(key, notes)`` then gets the notes of all
    stretches in order, none for a key without data, and returns the stats map. Rows whose key
    the ledger lacks are read too, but change nothing. NULL keys keep their row.
    """
    notes = read_key_rows(data.where(F.col(data_key).isNotNull()), data_key, order, read, dedupe_on=dedupe_on, stretches=stretches)
    ship_with_task(decide)

    def logic(summary: Mapping[str, object]) -> Mapping[str, object]:
        noted = [] if summary["noted"] is None else list(summary["noted"])
        if errors := [n["error"] for n in noted if n["error"]]:
            raise RuntimeError(errors[0])
        return decide(summary["customerid"], [pickle.loads(n["note"]) for n in noted])

    by_stretch = F.sort_array(F.collect_list(F.struct("stretch", "note", "error")))
    return process_entities(ledger, notes, {"noted": by_stretch}, logic, data_key, now)


def keys_missing_from_ledger(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Change-log keys that have no ledger row, with their number of distinct changes;
    the ledger jobs never insert them, so they need attention upstream."""
    rows = dedupe_copies(changes.select("change_id", "customer_id")).where(F.col("customer_id").isNotNull())
    counted = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("changes"))
    known = ledger.select(F.col("customerid").alias("customer_id"))
    return counted.join(known, "customer_id", "left_anti")


def status_summary(ledger: DataFrame) -> DataFrame:
    """Number of ledger rows per status, the NULL-key row included."""
    return ledger.groupBy("status").agg(F.count(F.lit(1)).alias("customers"))


def stats_flat(ledger: DataFrame) -> DataFrame:
    """One row per entry of every stats map: key, metric and value."""
    maps = ledger.select("customerid", F.explode("stats").alias("__map"))
    return maps.select("customerid", F.explode("__map").alias("metric", "value"))


# --- Jobs over the tables ---------------------------------------------------------


def _store(spark: SparkSession, tables_dir: str, job: str, root: str | None) -> VersionedTable:
    """A ledger store whose state before its first version is the given ledger table."""
    return VersionedTable(spark, root or run_folder(spark, job), LEDGER_SCHEMA, base=table_path(tables_dir, "ledger_state"))


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_changes")


def _run(store: VersionedTable, update: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Reads the current ledger version, writes the updated ledger as the next complete
    version and returns that version."""
    version = store.commit(update(store.current()))
    return store.spark.read.schema(LEDGER_SCHEMA).parquet(store.path_of(version))


def ledger_init(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Creates the ledger from the change log's keys, replacing any earlier ledger."""
    store = VersionedTable(spark, root or run_folder(spark, "ledger_init"), LEDGER_SCHEMA)
    version = store.commit(init_ledger(_changes(spark, tables_dir)))
    return spark.read.schema(LEDGER_SCHEMA).parquet(store.path_of(version))


def ledger_mark_processed(spark: SparkSession, tables_dir: str, root: str | None = None, now: dt.datetime = RUN_TIME) -> DataFrame:
    changes = _changes(spark, tables_dir)
    store = _store(spark, tables_dir, "ledger_mark_processed", root)
    return _run(store, lambda ledger: mark_processed(ledger, changes, "customer_id", {"table_name": "customer_changes"}, now))


def ledger_mark_failed(spark: SparkSession, tables_dir: str, root: str | None = None, now: dt.datetime = RUN_TIME) -> DataFrame:
    unclassified = _changes(spark, tables_dir).where(F.col("change_type").isNull())
    store = _store(spark, tables_dir, "ledger_mark_failed", root)
    return _run(store, lambda ledger: mark_failed(ledger, unclassified, "customer_id", now))


def ledger_change_stats(spark: SparkSession, tables_dir: str, root: str | None = None, now: dt.datetime = RUN_TIME) -> DataFrame:
    changes = _changes(spark, tables_dir)
    store = _store(spark, tables_dir, "ledger_change_stats", root)
    return _run(store, lambda ledger: process_change_stats(ledger, changes, now))


def ledger_change_stats_with_failures(
    spark: SparkSession, tables_dir: str, root: str | None = None, now: dt.datetime = RUN_TIME
) -> DataFrame:
    changes = _changes(spark, tables_dir)
    store = _store(spark, tables_dir, "ledger_change_stats_with_failures", root)
    unclassified = F.col("change_type").isNull()
    return _run(store, lambda ledger: process_change_stats(ledger, changes, now, fail_when=unclassified))


def ledger_change_stats_resume(spark: SparkSession, tables_dir: str, root: str | None = None, now: dt.datetime = RUN_TIME) -> DataFrame:
    changes = _changes(spark, tables_dir)
    store = _store(spark, tables_dir, "ledger_change_stats_resume", root)
    return _run(store, lambda ledger: process_change_stats(ledger, changes, now, only_pending=True))


def ledger_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Adds new customers to the ledger and reopens processed ones that changed since."""
    changes = _changes(spark, tables_dir)
    return _run(_store(spark, tables_dir, "ledger_refresh", root), lambda ledger: refresh_ledger(ledger, changes))


def ledger_yearly_deliveries(
    spark: SparkSession, tables_dir: str, root: str | None = None, now: dt.datetime = RUN_TIME, buckets: int | None = None
) -> DataFrame:
    """Processes the change log as it came in, year by year, and returns the ledger after the last.

    The ledger is kept in hash buckets by customer (``buckets``; as many as shuffle partitions by
    default), so each run shuffles the counts of its own delivery and never the ledger. Changes
    without a time are a delivery of their own."""
    changes, n = _changes(spark, tables_dir), buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = BucketedTable(spark, root or run_folder(spark, "ledger_yearly_deliveries"), LEDGER_SCHEMA, "customerid", n)
    store.commit(init_ledger(changes))
    store.commit(add_change_stats(store.current(), changes.where("changed_at IS NULL"), now))
    first, last = changes.agg(*[F.year(edge("changed_at")) for edge in (F.min, F.max)]).first()
    for year in range(first, last + 1) if first is not None else ():
        start, end = (F.make_timestamp(F.lit(y), *map(F.lit, (1, 1, 0, 0, 0))) for y in (year, year + 1))
        delivery = changes.where((F.col("changed_at") >= start) & (F.col("changed_at") < end))
        store.commit(add_change_stats(store.current(), delivery, now))
    return store.current()


def contact_change_summary() -> dict[str, Column]:
    """Per-key summary for :func:`contact_change_logic`."""
    return {
        "phone": F.count_if(F.col("change_type") == F.lit(PHONE)),
        "email": F.count_if(F.col("change_type") == F.lit(EMAIL)),
        "unclassified": F.count_if(F.col("change_type").isNull()),
    }


def contact_change_logic(summary: Mapping[str, object]) -> Mapping[str, object]:
    """Example per-key logic: refuses keys with unclassified changes, otherwise reports
    the key's phone and email change counts."""
    if (summary.get("unclassified") or 0) > 0:
        raise ValueError(f"unclassified changes for customer {summary['customerid']!r}")
    return {COUNT_NAMES[PHONE]: int(summary.get("phone") or 0), COUNT_NAMES[EMAIL]: int(summary.get("email") or 0)}


def read_contact_changes(customer: str, batches: Iterator[pa.RecordBatch]) -> Counter:
    """Example logic over a customer's changes: counts their types, and refuses a customer with
    an unclassified one."""
    found: Counter = Counter()
    for batch in batches:
        found.update(batch.column("change_type").to_pylist())
    if found[None]:
        raise ValueError(f"unclassified changes for customer {customer!r}")
    return found


def contact_change_stats(customer: str, notes: list[Counter]) -> Mapping[str, object]:
    """The ledger's stats from the counts of :func:`read_contact_changes`."""
    return {name: sum(found[kind] for found in notes) for kind, name in COUNT_NAMES.items()}


def ledger_process_custom(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    now: dt.datetime = RUN_TIME,
    read: ReadRows = read_contact_changes,
    decide: Callable[[str, list], Mapping[str, object]] = contact_change_stats,
) -> DataFrame:
    """Runs user logic over each ledger key's rows of the change log, in order of time, and
    writes the resulting ledger version."""
    store = _store(spark, tables_dir, "ledger_process_custom", root)
    changes = _changes(spark, tables_dir)
    return _run(store, lambda ledger: process_rows(ledger, changes, read, decide, ["changed_at", "change_id"], dedupe_on="change_id", now=now))


def change_keys_missing_from_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys_missing_from_ledger(read_table(spark, tables_dir, "ledger_state"), _changes(spark, tables_dir))


def ledger_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_summary(read_table(spark, tables_dir, "ledger_state"))


def ledger_stats_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats_flat(read_table(spark, tables_dir, "ledger_state"))


# --- Expected results as DuckDB SQL, for tests of the jobs above --------------------------------------

_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT change_id, customer_id, change_type FROM customer_changes),
counts AS (
  SELECT customer_id, COUNT(*) FILTER (WHERE change_type = 'phone') AS p,
         COUNT(*) FILTER (WHERE change_type = 'email') AS e,
         bool_or(change_type IS NULL) AS bad
  FROM c GROUP BY customer_id)"""

_STATS_MAP = "[MAP {'phone_records_processed': CAST(COALESCE(p, 0) AS VARCHAR), " \
    "'email_records_processed': CAST(COALESCE(e, 0) AS VARCHAR)}]"
_NOW = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"

LEDGER_INIT_SQL = """
SELECT customer_id AS customerid, 'no processed' AS status, CAST(NULL AS TIMESTAMPTZ) AS timestamp,
       [CAST(MAP {} AS MAP(VARCHAR, VARCHAR))] AS stats
FROM (SELECT DISTINCT customer_id FROM customer_changes)"""

LEDGER_MARK_PROCESSED_SQL = f"""
WITH sel AS (SELECT DISTINCT customer_id FROM customer_changes WHERE customer_id IS NOT NULL)
SELECT l.customerid,
       CASE WHEN s.customer_id IS NOT NULL THEN 'processed' ELSE l.status END AS status,
       CASE WHEN s.customer_id IS NOT NULL THEN {_NOW} ELSE l.timestamp END AS timestamp,
       CASE WHEN s.customer_id IS NOT NULL THEN [MAP {{'table_name': 'customer_changes'}}] ELSE l.stats END AS stats
FROM ledger_state l LEFT JOIN sel s ON l.customerid = s.customer_id"""

LEDGER_MARK_FAILED_SQL = f"""
WITH sel AS (SELECT DISTINCT customer_id FROM customer_changes
             WHERE customer_id IS NOT NULL AND change_type IS NULL)
SELECT l.customerid,
       CASE WHEN s.customer_id IS NOT NULL THEN 'failed' ELSE l.status END AS status,
       CASE WHEN s.customer_id IS NOT NULL THEN {_NOW} ELSE l.timestamp END AS timestamp,
       CASE WHEN s.customer_id IS NOT NULL THEN NULL ELSE l.stats END AS stats
FROM ledger_state l LEFT JOIN sel s ON l.customerid = s.customer_id"""

LEDGER_CHANGE_STATS_SQL = _COUNTS_SQL + f"""
SELECT l.customerid,
       CASE WHEN l.customerid IS NOT NULL THEN 'processed' ELSE l.status END AS status,
       CASE WHEN l.customerid IS NOT NULL THEN {_NOW} ELSE l.timestamp END AS timestamp,
       CASE WHEN l.customerid IS NOT NULL THEN {_STATS_MAP} ELSE l.stats END AS stats
FROM ledger_state l LEFT JOIN counts c ON l.customerid = c.customer_id"""

LEDGER_CHANGE_STATS_WITH_FAILURES_SQL = _COUNTS_SQL + f"""
SELECT l.customerid,
       CASE WHEN l.customerid IS NULL THEN l.status WHEN COALESCE(bad, FALSE) THEN 'failed'
            ELSE 'processed' END AS status,
       CASE WHEN l.customerid IS NOT NULL THEN {_NOW} ELSE l.timestamp END AS timestamp,
       CASE WHEN l.customerid IS NULL THEN l.stats WHEN COALESCE(bad, FALSE) THEN NULL
            ELSE {_STATS_MAP} END AS stats
FROM ledger_state l LEFT JOIN counts c ON l.customerid = c.customer_id"""

LEDGER_PROCESS_CUSTOM_SQL = LEDGER_CHANGE_STATS_WITH_FAILURES_SQL

LEDGER_CHANGE_STATS_RESUME_SQL = _COUNTS_SQL + f"""
SELECT l.customerid,
       CASE WHEN l.customerid IS NOT NULL THEN 'processed' ELSE l.status END AS status,
       CASE WHEN l.customerid IS NOT NULL AND l.status <> 'processed' THEN {_NOW} ELSE l.timestamp END AS timestamp,
       CASE WHEN l.customerid IS NOT NULL AND l.status <> 'processed' THEN {_STATS_MAP} ELSE l.stats END AS stats
FROM ledger_state l LEFT JOIN counts c ON l.customerid = c.customer_id"""

LEDGER_YEARLY_DELIVERIES_SQL = _COUNTS_SQL + f"""
SELECT customer_id AS customerid,
       CASE WHEN customer_id IS NULL THEN 'no processed' ELSE 'processed' END AS status,
       CASE WHEN customer_id IS NOT NULL THEN {_NOW} END AS timestamp,
       CASE WHEN customer_id IS NULL THEN [CAST(MAP {{}} AS MAP(VARCHAR, VARCHAR))] ELSE {_STATS_MAP} END AS stats
FROM counts"""

LEDGER_STATUS_SUMMARY_SQL = "SELECT status, CAST(COUNT(*) AS BIGINT) AS customers FROM ledger_state GROUP BY status"

LEDGER_STATS_FLAT_SQL = """
SELECT customerid, e.key AS metric, e.value AS value
FROM (SELECT customerid, unnest(map_entries(m)) AS e
      FROM (SELECT customerid, unnest(stats) AS m FROM ledger_state))"""

LEDGER_REFRESH_SQL = """
WITH latest AS (SELECT customer_id, MAX(changed_at) AS at FROM customer_changes WHERE customer_id IS NOT NULL GROUP BY 1),
reopened AS (
  SELECT l.*, COALESCE(l.status = 'processed' AND c.at > l.timestamp, FALSE) AS again
  FROM ledger_state l LEFT JOIN latest c ON l.customerid = c.customer_id)
SELECT customerid, CASE WHEN again THEN 'no processed' ELSE status END AS status,
       CASE WHEN NOT again THEN timestamp END AS timestamp,
       CASE WHEN again THEN [CAST(MAP {} AS MAP(VARCHAR, VARCHAR))] ELSE stats END AS stats
FROM reopened
UNION ALL
SELECT customer_id, 'no processed', NULL, [CAST(MAP {} AS MAP(VARCHAR, VARCHAR))]
FROM latest c WHERE NOT EXISTS (SELECT 1 FROM ledger_state l WHERE l.customerid = c.customer_id)"""

CHANGE_KEYS_MISSING_FROM_LEDGER_SQL = """
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS changes
FROM (SELECT DISTINCT change_id, customer_id FROM customer_changes WHERE customer_id IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM ledger_state l WHERE l.customerid = c.customer_id)
GROUP BY customer_id"""
