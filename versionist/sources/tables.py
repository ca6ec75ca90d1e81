"""Declared schemas of the customer tables and readers that use them.

Every job reads its inputs with a declared schema: no inference pass over the data,
and a column that changes type upstream fails at read time instead of deep inside a
plan. Tables are addressed as ``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRACKED_ATTRIBUTES = [f"col{i}" for i in range(1, 11)]

STATS_TYPE = ArrayType(MapType(StringType(), StringType()))

SCHEMAS: dict[str, StructType] = {
    "party": _schema(
        ("party_number", LongType()),
        ("last_updated", DateType()),
        ("gender", StringType()),
        ("party_type", StringType()),
        ("email", StringType()),
        ("phone", StringType()),
        ("created_at", TimestampType()),
    ),
    "party_names": _schema(("id", LongType()), ("first_name", StringType()), ("last_name", StringType())),
    "gender_codes": _schema(("code", StringType()), ("label", StringType())),
    "customer_address": _schema(
        ("address_row_id", LongType()),
        ("customer_id", LongType()),
        ("address", StringType()),
        ("address_start_date", StringType()),
        ("address_end_date", StringType()),
        ("address_type", StringType()),
    ),
    "party_address": _schema(
        ("address_version_id", LongType()),
        ("primary_entity_number", LongType()),
        ("address", StringType()),
        ("change_begin_date", DateType()),
        ("recorded_at", TimestampType()),
    ),
    "tracked_customers": _schema(("customer_id", LongType()), ("added_at", TimestampType())),
    "attribute_snapshots": _schema(
        ("snapshot_id", LongType()),
        ("customer_id", StringType()),
        ("timestamp_column", TimestampType()),
        *[(c, StringType()) for c in TRACKED_ATTRIBUTES],
        ("loaded_at", TimestampType()),
    ),
    "customer_changes": _schema(
        ("change_id", LongType()),
        ("customer_id", StringType()),
        ("change_type", StringType()),
        ("old_value", StringType()),
        ("new_value", StringType()),
        ("changed_at", TimestampType()),
        ("source_system", StringType()),
    ),
    "ledger_state": _schema(
        ("customerid", StringType()),
        ("status", StringType()),
        ("timestamp", TimestampType()),
        ("stats", STATS_TYPE),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_pattern(tables_dir: str, name: str) -> str:
    """A path pattern that only the table matches, be it one file or a folder of files. File streams
    take a single file by a pattern only."""
    return table_path(tables_dir, f"{{{name}}}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one of the customer tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Reads any table by path and format (``parquet``, ``delta``, ``orc``, ...)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


# Table formats that keep earlier versions when overwritten (files are only marked removed).
VERSIONED_FORMATS = ("delta", "iceberg")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Creates a new table at ``path``; an existing table there is an error, never
    replaced."""
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Creates a table at ``path`` or replaces its contents, without deleting anything.

    Parquet tables are kept as complete versions (see
    :class:`versionist.sources.ledger_store.VersionedTable`; read them with
    ``read_current``); formats that keep their own versions, such as ``delta``, are
    overwritten through their writer. Returns the folder that holds the new contents.
    """
    if fmt in VERSIONED_FORMATS:
        df.write.format(fmt).mode("overwrite").save(path)
        return path
    if fmt != "parquet":
        raise ValueError(f"replacing a {fmt!r} table would delete its files; use parquet or a versioned format")
    from versionist.sources.ledger_store import VersionedTable

    store = VersionedTable(df.sparkSession, path, df.schema)
    return store.path_of(store.commit(df))


def ingest_typed(
    spark: SparkSession,
    rows_or_df: DataFrame | Iterable[tuple],
    schema: StructType,
    date_columns: Sequence[str] = (),
    on_error: str = "raise",
) -> DataFrame:
    """Builds a typed table from tuples or a DataFrame whose ``date_columns`` hold ISO
    ``YYYY-MM-DD`` text, returning them as ``date`` columns of ``schema``.

    Malformed dates (day-first text, impossible days, empty text) raise ``ValueError``
    with ``on_error="raise"`` - checking costs one pass over the date columns - and
    become NULL with ``on_error="null"``.
    """
    from versionist.functions.dates import parse_iso_date

    text_schema = StructType(
        [StructField(f.name, StringType(), True) if f.name in date_columns else f for f in schema.fields]
    )
    df = rows_or_df if isinstance(rows_or_df, DataFrame) else spark.createDataFrame(list(rows_or_df), text_schema)
    typed = df.select(
        *[
            (parse_iso_date(f.name) if f.name in date_columns else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )
    if on_error == "raise" and date_columns:
        bad = F.lit(False)
        for c in date_columns:
            bad = bad | (F.col(c).isNotNull() & parse_iso_date(c).isNull())
        sample = df.where(bad).select(*date_columns).limit(1).collect()
        if sample:
            raise ValueError(f"malformed ISO date in {list(date_columns)}: {tuple(sample[0])}")
    elif on_error not in ("raise", "null"):
        raise ValueError("on_error must be 'raise' or 'null'")
    return typed
