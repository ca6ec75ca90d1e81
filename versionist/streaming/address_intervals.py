"""A table of address intervals kept current while address versions arrive as a stream.

Each micro-batch is merged with the stored intervals of the customers it names, and only
the rows that this changes are written: new versions, and earlier ones whose end or flag
they move. The stored table is the latest written row per customer and start date. Which
versions remain depends on their ids alone, so neither the order of arrival nor the cut
into micro-batches matters, and a version delivered twice changes nothing; no list of seen
ids is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from versionist.functions.dates import OPEN_END
from versionist.operators.latest import latest_per_key
from versionist.operators.sequence import with_neighbours
from versionist.session import run_folder
from versionist.sources.ledger_store import BatchFolders, VersionedTable
from versionist.sources.tables import SCHEMAS, table_pattern
from versionist.streaming.jobs import COMPACT_EVERY, last_rows_before, read_table_stream

KEYS = ["customer_id", "address_start_date"]
INTERVAL_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("address_version_id", LongType()),
        StructField("address", StringType()),
        StructField("address_start_date", DateType()),
        StructField("address_end_date", DateType()),
        StructField("Latest_record_indicator", StringType()),
    ]
)
_STATE_SCHEMA = StructType([*INTERVAL_SCHEMA.fields, StructField("state_batch", LongType())])


def changed_intervals(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """The interval rows that arriving ``versions`` add to the ``stored`` ones or change.

    Of versions that start on the same day the one with the greatest id remains. An interval
    ends the day before the customer's next start, the last one on the open-end date."""
    arrived = versions.where(F.col("change_begin_date").isNotNull()).select(
        F.col("primary_entity_number").alias("customer_id"), "address_version_id", "address", F.col("change_begin_date").alias("address_start_date")
    )
    touched = arrived.select("customer_id").distinct()
    known = stored.join(touched, "customer_id", "left_semi").select(*INTERVAL_SCHEMA.fieldNames())
    # A stored row comes before an arriving copy of it, so that copies change nothing.
    merged = latest_per_key(
        known.withColumn("__stored", F.lit(1)).unionByName(arrived.withColumn("__stored", F.lit(0)), allowMissingColumns=True),
        KEYS, ["address_version_id", "__stored"], [c for c in INTERVAL_SCHEMA.fieldNames() if c not in KEYS],
    )
    following = with_neighbours(merged, ["customer_id"], ["address_start_date"], following=["address_start_date"])
    next_start = F.col("address_start_date_next")
    end = F.coalesce(F.date_sub(next_start, 1), F.lit(OPEN_END))
    flag = F.when(next_start.isNull(), "Y").otherwise("N")
    same = F.col("address_end_date").eqNullSafe(end) & F.col("Latest_record_indicator").eqNullSafe(flag)
    return following.where(~same).withColumns({"address_end_date": end, "Latest_record_indicator": flag}).select(*INTERVAL_SCHEMA.fieldNames())


def stream_address_intervals(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Processes every file of address versions available under ``source`` (resuming from
    ``checkpoint``) and returns the interval table kept under ``output``.

    A micro-batch that is repeated after a failure starts from the table before it, so it
    is applied once. Every ``compact_every`` batches the whole table is written as one."""
    root = output.rstrip("/")
    deltas = BatchFolders(spark, f"{root}/changed")
    whole = VersionedTable(spark, f"{root}/whole", _STATE_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch names the customers and brings their rows; read its files once.
        batch = batch.persist()
        try:
            changed = changed_intervals(batch, last_rows_before(deltas, whole, batch_id, KEYS))
            deltas.write(changed.withColumn("state_batch", F.lit(batch_id).cast("long")), batch_id)
            if compact_every and (batch_id + 1) % compact_every == 0:
                whole.write_version(last_rows_before(deltas, whole, batch_id + 1, KEYS), batch_id)
        finally:
            batch.unpersist()

    query = (
        read_table_stream(spark, source, SCHEMAS["party_address"], file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return last_rows_before(deltas, whole, 1 << 62, KEYS).select(*INTERVAL_SCHEMA.fieldNames())


def address_intervals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the address versions into the interval table and returns it."""
    root = run_folder(spark, "address_intervals_stream")
    return stream_address_intervals(spark, table_pattern(tables_dir, "party_address"), f"{root}/output", f"{root}/checkpoint", "*")


# Expected result as DuckDB SQL, for tests of the job above.
ADDRESS_INTERVALS_STREAM_SQL = """
WITH v AS (
  SELECT DISTINCT primary_entity_number AS customer_id, address_version_id, address, change_begin_date AS address_start_date
  FROM party_address WHERE change_begin_date IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY primary_entity_number, change_begin_date ORDER BY address_version_id DESC) = 1),
n AS (SELECT *, LEAD(address_start_date) OVER (PARTITION BY customer_id ORDER BY address_start_date) AS next_start FROM v)
SELECT customer_id, address_version_id, address, address_start_date,
       COALESCE(next_start - 1, DATE '2059-12-31') AS address_end_date,
       CASE WHEN next_start IS NULL THEN 'Y' ELSE 'N' END AS "Latest_record_indicator"
FROM n"""
