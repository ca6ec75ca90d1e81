"""Reusable building blocks: typed ingest, histories, lookups, export."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from versionist.operators.history import (
    filter_successor_or_last,
    latest_flag,
)
from versionist.operators.preview import preview
from versionist.plans import export as ex
from versionist.plans import lookups as rd
from versionist.sources.csv_lookup import read_reference_csv, write_lookup_csv
from versionist.sources.ledger_store import VersionedTable, read_current
from versionist.sources.tables import ingest_typed
from versionist.sources.topic_sink import TopicSink

SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("address", StringType()),
        StructField("start", DateType()),
        StructField("end", DateType()),
    ]
)


def test_ingest_typed_parses_iso_dates(spark):
    df = ingest_typed(spark, [(1, "A", "2022-01-01", None)], SCHEMA, ["start", "end"])
    assert df.schema == SCHEMA
    assert df.first() == (1, "A", dt.date(2022, 1, 1), None)


def test_ingest_typed_raises_or_nulls_on_malformed_dates(spark):
    rows = [(1, "A", "31-12-2059", "2022-01-01")]
    with pytest.raises(ValueError):
        ingest_typed(spark, rows, SCHEMA, ["start", "end"])
    assert ingest_typed(spark, rows, SCHEMA, ["start", "end"], on_error="null").first().start is None


def test_successor_or_last(spark):
    df = spark.createDataFrame(
        [(1, None, 1), (1, None, 2), (1, dt.date(2022, 1, 1), 3), (2, dt.date(2022, 1, 1), 4)],
        "k long, start date, id long",
    )
    kept = sorted(r.id for r in filter_successor_or_last(df, ["k"], ["start", "id"], "start").collect())
    assert kept == [2, 3, 4]


def test_latest_flags(spark):
    open_end = dt.date(2059, 12, 31)
    df = spark.createDataFrame(
        [(1, dt.date(2022, 1, 1), open_end, open_end), (2, dt.date(2022, 1, 1), None, dt.date(2022, 1, 1)), (3, dt.date(2022, 1, 1), dt.date(2022, 1, 5), dt.date(2022, 1, 9))],
        "id long, start date, end date, nxt date",
    )
    flags = {r.id: r.f for r in df.select("id", latest_flag("end", "nxt").alias("f")).collect()}
    assert flags == {1: "Y", 2: "N", 3: "N"}


def test_preview_is_a_top_n(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    assert [r.k for r in preview(df, ["k"], 3).collect()] == [0, 1, 2]


def test_reference_csv_with_schema_keeps_codes(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "codes")
    write_lookup_csv(spark.createDataFrame([("007", "Agent")], "code string, label string"), folder)
    typed = read_reference_csv(spark, folder, "code string, label string").first()
    inferred = read_reference_csv(spark, folder).first()
    assert typed.code == "007" and inferred.code == 7


def test_enrich_from_reference_csv(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "names")
    # made-up names for the test
    write_lookup_csv(spark.createDataFrame([(1, "Ann", "Lee")], "id long, first_name string, last_name string"), folder)
    party = spark.createDataFrame([(1,), (2,)], "party_number long")
    out = {r.party_number: r.full_name for r in rd.enrich_from_reference(spark, party, folder).collect()}
    assert out == {1: "Ann Lee", 2: None}


def test_export_customers_writes_messages(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="topic-"), "customers")
    df = spark.createDataFrame([(1,), (64,)], "party_number long")
    ex.export_customers(df, ex.CUSTOMER_ID_FIELDS, "customers", TopicSink(path=folder))
    got = sorted(bytes(r.value).hex() for r in spark.read.parquet(folder).collect())
    assert got == ["02", "8001"]


def test_read_current(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="store-"), "t")
    store = VersionedTable(spark, root, StructType([StructField("k", LongType())]))
    store.commit(spark.createDataFrame([(1,)], "k long"))
    store.commit(spark.createDataFrame([(1,), (2,)], "k long"))
    assert read_current(spark, root, store.schema).count() == 2


def test_ingest_writes_typed_table_and_quarantine_in_one_pass(spark, small_tables):
    from versionist.plans import ingest

    path = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "intervals")
    everything = ingest.ingest_address_intervals(spark, small_tables, output_path=path)
    valid = spark.read.parquet(os.path.join(path, "quality=valid"))
    rejected = spark.read.parquet(os.path.join(path, "quality=rejected"))
    assert valid.count() + rejected.count() == everything.count()
    assert valid.where("reject_reason IS NOT NULL").count() == 0
    assert rejected.where("reject_reason IS NULL").count() == 0
    assert {r.reject_reason for r in rejected.select("reject_reason").distinct().collect()} <= {"bad_start", "bad_end"}
    with pytest.raises(Exception):
        ingest.ingest_address_intervals(spark, small_tables, output_path=path)  # never replaces a table
