"""Structured Streaming versions of change detection, ledger statistics and export.

Each job reads a table folder as a file stream (new Parquet files are new data), keeps
its progress in a checkpoint folder and writes every micro-batch into its own folder,
``<output>/batch_id=<n>/attempt=<id>``; a batch replayed after a failure writes a new
attempt and readers take one complete attempt per batch. A restart from the
checkpoint therefore neither loses nor duplicates output, and nothing is deleted.
The final result is the union of the batches.

* :func:`stream_attribute_changes` keeps each customer's last arrived snapshot as state
  (per-batch deltas plus periodic snapshots) and compares every arriving snapshot with
  the customer's previous arrival. Rows are compared in arrival order: the stored last
  row first, then the batch's rows by ``loaded_at`` and ``snapshot_id``.
* :func:`stream_change_counts` keeps running phone and email counts per customer in a
  streaming aggregation and records each batch's updated totals; the ledger is then
  rebuilt from the latest totals.
* :func:`stream_customer_export` encodes each micro-batch of customers as Avro messages.

Replayed input rows (a repeated id) are dropped with streaming de-duplication, whose
state holds the ids seen so far. Micro-batches are processed with Spark's own
operators only; no per-key Python code runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from versionist.functions.changes import any_changed
from versionist.functions.ledger_values import PROCESSED, processing_time, stats_value
from versionist.operators.latest import latest_per_key
from versionist.operators.sequence import with_neighbours
from versionist.plans.export import CUSTOMER_EXPORT_AVRO_SQL, CUSTOMER_ID_FIELDS, CUSTOMER_TOPIC, avro_messages
from versionist.plans.ledger import COUNT_NAMES, LEDGER_SCHEMA
from versionist.session import run_folder
from versionist.sources.ledger_store import BatchFolders, VersionedTable
from versionist.sources.tables import SCHEMAS, STATS_TYPE, TRACKED_ATTRIBUTES, read_table, table_pattern
from versionist.sources.topic_sink import TopicSink, publish_records

# Every this many micro-batches, per-batch state updates are compacted into one snapshot.
COMPACT_EVERY = 20

MESSAGE_SCHEMA = StructType(
    [StructField("topic", StringType()), StructField("key", BinaryType()), StructField("value", BinaryType())]
)
SNAPSHOT_SCHEMA = SCHEMAS["attribute_snapshots"]
SNAPSHOT_COLUMNS = SNAPSHOT_SCHEMA.fieldNames()
CHANGE_OUTPUT_SCHEMA = StructType(
    SNAPSHOT_SCHEMA.fields + [StructField(f"{c}_prev", SNAPSHOT_SCHEMA[c].dataType, True) for c in TRACKED_ATTRIBUTES]
)


def read_table_stream(
    spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over ``folder``, or a path pattern, with a declared schema; ``file_glob``
    selects files by name, ``max_files_per_trigger`` bounds the size of a micro-batch."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def use_disk_state(spark: SparkSession) -> None:
    """Keeps streaming state (such as every id seen so far) in RocksDB on the executors' disks
    instead of their memory, unless the session names a state store itself."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if "HDFSBacked" in spark.conf.get(key, "HDFSBacked"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


ARRIVAL_ORDER = ["__arrival", "loaded_at", "snapshot_id"]


def changes_against_last_rows(batch: DataFrame, last_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One micro-batch of change detection.

    ``last_rows`` holds each customer's last arrived snapshot before this batch. Only the
    customers present in the batch are read from it; each such row is placed before
    the customer's batch rows, which follow in arrival order. Returns the emitted
    changes and the new last rows of the customers in the batch.
    """
    rows = batch.select(*SNAPSHOT_COLUMNS).withColumn("__arrival", F.lit(1))
    touched = rows.select("customer_id").distinct()
    carried = last_rows.join(touched, "customer_id", "left_semi").select(*SNAPSHOT_COLUMNS).withColumn(
        "__arrival", F.lit(0)
    )
    combined = rows.unionByName(carried)
    marked = with_neighbours(
        combined,
        ["customer_id"],
        ARRIVAL_ORDER,
        previous=TRACKED_ATTRIBUTES,
        has_previous="__has_prev",
        sample_from=rows,
    )
    emitted = marked.where(
        (F.col("__arrival") == 1) & F.col("__has_prev") & any_changed(TRACKED_ATTRIBUTES, null_safe=True)
    ).select(*CHANGE_OUTPUT_SCHEMA.fieldNames())
    latest = latest_per_key(combined, ["customer_id"], ARRIVAL_ORDER, SNAPSHOT_COLUMNS[:1] + SNAPSHOT_COLUMNS[2:])
    return emitted, latest.select(*SNAPSHOT_COLUMNS)


# Per-customer state rows: the last arrived snapshot and the batch that wrote it.
STATE_SCHEMA = StructType(SNAPSHOT_SCHEMA.fields + [StructField("state_batch", LongType())])


def last_rows_before(deltas: BatchFolders, snapshots: VersionedTable, batch_id: int, keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Each key's last written state row before ``batch_id``: the newest state snapshot
    taken before it plus the per-batch deltas written after that snapshot, the latest
    batch (``state_batch``) winning."""
    taken = [v for v in snapshots.versions() if v < batch_id]
    after = taken[-1] if taken else None
    rows = snapshots.current(before=batch_id).unionByName(deltas.read(snapshots.schema, after=after, upto=batch_id - 1))
    return latest_per_key(rows, keys, ["state_batch"])


def stream_attribute_changes(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Processes every snapshot file available under ``source`` (resuming from
    ``checkpoint``) and returns all changes emitted so far.

    The per-customer state - each customer's last arrived snapshot - is kept under the
    checkpoint folder as per-batch deltas (the last rows of the customers each batch
    touched) plus a full snapshot every ``compact_every`` batches. A replayed batch
    reads the state before it and writes new attempts of its own output and delta, so
    the result is exactly once. Only Spark's JVM operators run; the comparison uses the
    neighbour operator, which stays balanced under hot customers.
    """
    use_disk_state(spark)
    root = checkpoint.rstrip("/")
    deltas = BatchFolders(spark, f"{root}/last_rows_delta")
    snapshots = VersionedTable(spark, f"{root}/last_rows", STATE_SCHEMA)
    changes = BatchFolders(spark, output)

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several jobs; keep it so its source and de-duplication run once.
        batch = batch.persist()
        try:
            previous = last_rows_before(deltas, snapshots, batch_id)
            emitted, latest = changes_against_last_rows(batch, previous)
            changes.write(emitted, batch_id)
            deltas.write(latest.withColumn("state_batch", F.lit(batch_id).cast("long")), batch_id)
            if compact_every and (batch_id + 1) % compact_every == 0:
                snapshots.write_version(last_rows_before(deltas, snapshots, batch_id + 1), batch_id)
        finally:
            batch.unpersist()

    snapshots_stream = read_table_stream(spark, source, SNAPSHOT_SCHEMA, file_glob, max_files_per_trigger)
    query = (
        snapshots_stream.dropDuplicates(["snapshot_id"])
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/query")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return changes.read(CHANGE_OUTPUT_SCHEMA).select(*CHANGE_OUTPUT_SCHEMA.fieldNames())


def change_count_stream(changes: DataFrame) -> DataFrame:
    """Streaming transformation: running phone and email counts per customer key."""
    deduped = changes.select("change_id", "customer_id", "change_type").dropDuplicates(["change_id"])
    return deduped.groupBy("customer_id").agg(
        *[F.count_if(F.col("change_type") == F.lit(kind)).alias(name) for kind, name in COUNT_NAMES.items()]
    )


COUNT_UPDATE_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        *[StructField(name, LongType()) for name in COUNT_NAMES.values()],
        StructField("batch_time", TimestampType()),
        StructField("batch_id", LongType()),
    ]
)


def latest_count_updates(updates: BatchFolders, totals: VersionedTable, upto: int | None = None) -> DataFrame:
    """The count updates needed to know every key's latest totals: the newest compacted
    snapshot (at or before ``upto``) and the batches written after it."""
    snapshots = [v for v in totals.versions() if upto is None or v <= upto]
    if not snapshots:
        return updates.read(COUNT_UPDATE_SCHEMA, upto=upto)
    base = totals.current(before=snapshots[-1] + 1)
    return base.unionByName(updates.read(COUNT_UPDATE_SCHEMA, after=snapshots[-1], upto=upto))


def _count_writer(output: BatchFolders, totals: VersionedTable, compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumns({"batch_time": F.current_timestamp(), "batch_id": F.lit(batch_id).cast("long")})
        output.write(stamped.select(*COUNT_UPDATE_SCHEMA.fieldNames()), batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            # Later readers start from this snapshot instead of every earlier batch.
            latest = latest_per_key(
                latest_count_updates(output, totals, upto=batch_id), ["customer_id"], ["batch_id"]
            )
            totals.write_version(latest.select(*COUNT_UPDATE_SCHEMA.fieldNames()), batch_id)

    return write


def ledger_from_count_updates(ledger: DataFrame, updates: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Applies the latest streamed totals to the ledger: every non-NULL key becomes
    ``processed`` with its counts (``'0'`` when it never had any) and the time of the
    batch that last updated it (``now`` for keys no batch touched)."""
    latest = updates.groupBy("customer_id").agg(
        F.max_by(F.struct(*COUNT_NAMES.values(), "batch_time"), F.col("batch_id")).alias("__t")
    )
    joined = ledger.join(latest, ledger["customerid"] == latest["customer_id"], "left")
    todo = F.col("customerid").isNotNull()
    counts = {name: F.coalesce(F.col(f"__t.{name}"), F.lit(0)) for name in COUNT_NAMES.values()}
    stamp = F.coalesce(F.col("__t.batch_time"), processing_time(now))
    return joined.select(
        "customerid",
        F.when(todo, F.lit(PROCESSED)).otherwise(F.col("status")).alias("status"),
        F.when(todo, stamp).otherwise(F.col("timestamp")).alias("timestamp"),
        F.when(todo, stats_value(counts)).otherwise(F.col("stats")).cast(STATS_TYPE).alias("stats"),
    )


def stream_change_counts(
    spark: SparkSession,
    ledger: DataFrame,
    source: str,
    output: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Processes every change file available under ``source`` (resuming from
    ``checkpoint``) and returns the ledger with the counts accumulated so far.

    Each micro-batch records the updated totals of the keys it touched; every
    ``compact_every`` batches the latest totals of all keys are written as one
    snapshot, so reading the ledger never goes through more than that many batches."""
    use_disk_state(spark)
    changes = read_table_stream(spark, source, SCHEMAS["customer_changes"], file_glob, max_files_per_trigger)
    updates = BatchFolders(spark, output)
    totals = VersionedTable(spark, f"{checkpoint.rstrip('/')}/totals", COUNT_UPDATE_SCHEMA)
    query = (
        change_count_stream(changes)
        .writeStream.outputMode("update")
        .foreachBatch(_count_writer(updates, totals, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ledger_from_count_updates(ledger, latest_count_updates(updates, totals)).select(*LEDGER_SCHEMA.fieldNames())


def stream_customer_export(
    spark: SparkSession,
    source: str,
    sink: TopicSink,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Encodes every customer file available under ``source`` as Avro messages and publishes
    each micro-batch to ``sink``. A micro-batch that is repeated after a failure publishes
    its messages again, so each is delivered at least once."""
    party = read_table_stream(spark, source, SCHEMAS["party"], file_glob, max_files_per_trigger)
    query = (
        avro_messages(party, CUSTOMER_TOPIC, CUSTOMER_ID_FIELDS)
        .writeStream.foreachBatch(lambda batch, _: publish_records(batch, sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- Jobs over the tables ---------------------------------------------------------


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    root = run_folder(spark, job)
    return f"{root}/output", f"{root}/checkpoint"


def attribute_changes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the snapshot table through change detection and returns all changes."""
    output, checkpoint = _folders(spark, "attribute_changes_stream")
    return stream_attribute_changes(spark, table_pattern(tables_dir, "attribute_snapshots"), output, checkpoint, "*")


def change_stats_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the change log into running counts and returns the updated ledger."""
    output, checkpoint = _folders(spark, "change_stats_incremental")
    ledger = read_table(spark, tables_dir, "ledger_state")
    return stream_change_counts(spark, ledger, table_pattern(tables_dir, "customer_changes"), output, checkpoint, "*")


def customer_export_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the customer table into Avro messages and returns all messages."""
    output, checkpoint = _folders(spark, "customer_export_incremental")
    stream_customer_export(spark, table_pattern(tables_dir, "party"), TopicSink(path=output), checkpoint, "*")
    return spark.read.schema(MESSAGE_SCHEMA).parquet(output)


# --- Expected results as DuckDB SQL, for tests of the jobs above --------------------------------------

_COLS = ", ".join(TRACKED_ATTRIBUTES)
_PREVS = ", ".join(f"LAG({c}) OVER w AS {c}_prev" for c in TRACKED_ATTRIBUTES)
_SAFE_ANY = " OR ".join(f"({c} IS DISTINCT FROM {c}_prev)" for c in TRACKED_ATTRIBUTES)

ATTRIBUTE_CHANGES_STREAM_SQL = f"""
WITH p AS (
  SELECT *, {_PREVS}, ROW_NUMBER() OVER w AS rn
  FROM (SELECT DISTINCT * FROM attribute_snapshots)
  WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at, snapshot_id))
SELECT snapshot_id, customer_id, timestamp_column, {_COLS}, loaded_at,
       {", ".join(f"{c}_prev" for c in TRACKED_ATTRIBUTES)}
FROM p WHERE rn > 1 AND ({_SAFE_ANY})"""

CUSTOMER_EXPORT_INCREMENTAL_SQL = CUSTOMER_EXPORT_AVRO_SQL
