"""Export of customer records as Avro messages.

Messages are built as column expressions - project the exported fields, encode them
into one raw Avro datum per row, add topic and key - and written by the executors in
the same stage that scans the table: no shuffle, and no row reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.functions.avro import AvroField, avro_record
from versionist.plans.attribute_changes import ATTRIBUTE_CHANGES_NULL_SAFE_SQL, detect_changes
from versionist.session import run_folder
from versionist.sources.tables import read_table
from versionist.sources.topic_sink import MESSAGE_COLUMNS, TopicSink, publish_records

CUSTOMER_TOPIC = "customers"
CHANGES_TOPIC = "attribute-changes"

CUSTOMER_ID_FIELDS = [AvroField("customer_id", "party_number", "long")]
CUSTOMER_RECORD_FIELDS = [
    AvroField("customer_id", "party_number", "long"),
    AvroField("last_updated", "last_updated", "date", nullable=True),
    AvroField("gender", "gender", "string", nullable=True),
    AvroField("email", "email", "string", nullable=True),
]
CHANGE_FIELDS = [
    AvroField("snapshot_id", "snapshot_id", "long"),
    AvroField("customer_id", "customer_id", "string"),
]


def avro_messages(df: DataFrame, topic: str, fields: Sequence[AvroField], key: str | None = None) -> DataFrame:
    """One message per row: ``topic``, ``key`` (UTF-8 of the ``key`` column, or NULL)
    and ``value``, the Avro datum of ``fields``. Only the exported columns are read."""
    needed = sorted({f.source for f in fields} | ({key} if key else set()))
    projected = df.select(*needed)
    key_col = F.encode(F.col(key), "UTF-8") if key else F.lit(None).cast("binary")
    return projected.select(F.lit(topic).alias("topic"), key_col.alias("key"), avro_record(fields).alias("value"))


def export_customers(
    df: DataFrame, fields: Sequence[AvroField], topic: str, sink: TopicSink, key: str | None = None
) -> None:
    """Publishes every row of ``df`` as one Avro message on ``topic``: projection,
    encoding and the write all run on the executors, in one stage."""
    publish_records(avro_messages(df, topic, fields, key), sink)


def _publish(spark: SparkSession, messages: DataFrame, job: str, sink: TopicSink | None) -> DataFrame:
    sink = sink or TopicSink(path=run_folder(spark, job))
    publish_records(messages, sink)
    if sink.path is None:
        return messages
    return spark.read.parquet(sink.path).select(*MESSAGE_COLUMNS)


def customer_export_avro(spark: SparkSession, tables_dir: str, sink: TopicSink | None = None) -> DataFrame:
    """Publishes every customer as an Avro record holding only its customer id."""
    messages = avro_messages(read_table(spark, tables_dir, "party"), CUSTOMER_TOPIC, CUSTOMER_ID_FIELDS)
    return _publish(spark, messages, "customer_export_avro", sink)


def customer_export_avro_record(spark: SparkSession, tables_dir: str, sink: TopicSink | None = None) -> DataFrame:
    """Publishes every customer as an Avro record of id, last update, gender and e-mail."""
    messages = avro_messages(read_table(spark, tables_dir, "party"), CUSTOMER_TOPIC, CUSTOMER_RECORD_FIELDS)
    return _publish(spark, messages, "customer_export_avro_record", sink)


def export_attribute_changes_avro(spark: SparkSession, tables_dir: str, sink: TopicSink | None = None) -> DataFrame:
    """Publishes every null-safe attribute change as an Avro record keyed by customer."""
    changes = detect_changes(read_table(spark, tables_dir, "attribute_snapshots"), null_safe=True)
    messages = avro_messages(changes, CHANGES_TOPIC, CHANGE_FIELDS, key="customer_id")
    return _publish(spark, messages, "export_attribute_changes_avro", sink)


# --- Expected results as DuckDB SQL, for tests of the jobs above --------------------------------------


def _duck_varint_hex(expr: str) -> str:
    """DuckDB text: hex of the zig-zag varint of a non-negative-safe BIGINT expression."""
    zz = f"CAST(xor(({expr}) * 2, CASE WHEN ({expr}) < 0 THEN -1 ELSE 0 END) AS UBIGINT)"
    parts = []
    for k in range(10):
        rest = f"({zz} >> {7 * k})"
        more = f"({zz} >> {7 * (k + 1)}) > 0"
        byte = f"printf('%02x', ({rest} & 127) | CASE WHEN {more} THEN 128 ELSE 0 END)"
        parts.append(byte if k == 0 else f"CASE WHEN {rest} > 0 THEN {byte} ELSE '' END")
    return " || ".join(parts)


def _duck_long(expr: str) -> str:
    return f"unhex({_duck_varint_hex(expr)})"


def _duck_string(expr: str) -> str:
    return f"({_duck_long(f'octet_length(encode({expr}))')} || encode({expr}))"


def _duck_nullable(encoded: str, expr: str) -> str:
    return f"(CASE WHEN {expr} IS NULL THEN unhex('00') ELSE unhex('02') || {encoded} END)"


CUSTOMER_EXPORT_AVRO_SQL = f"""
SELECT 'customers' AS topic, CAST(NULL AS BLOB) AS key, {_duck_long('party_number')} AS value FROM party"""

CUSTOMER_EXPORT_AVRO_RECORD_SQL = f"""
SELECT 'customers' AS topic, CAST(NULL AS BLOB) AS key,
       {_duck_long('party_number')}
       || {_duck_nullable(_duck_long("datediff('day', DATE '1970-01-01', last_updated)"), 'last_updated')}
       || {_duck_nullable(_duck_string('gender'), 'gender')}
       || {_duck_nullable(_duck_string('email'), 'email')} AS value
FROM party"""

EXPORT_ATTRIBUTE_CHANGES_AVRO_SQL = f"""
WITH changes AS ({ATTRIBUTE_CHANGES_NULL_SAFE_SQL})
SELECT 'attribute-changes' AS topic, encode(customer_id) AS key,
       {_duck_long('snapshot_id')} || {_duck_string('customer_id')} AS value
FROM changes"""
