"""Streaming jobs: results equal the batch computation, also across a restart that
finds new files; a restart with nothing new changes nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from oracle import assert_same_result, duck_connection
from versionist.plans import attribute_changes as ac
from versionist.plans import export as ex
from versionist.plans import ledger as lg
from versionist.sources.tables import read_table
from versionist.sources.topic_sink import TopicSink
from versionist.streaming import jobs as st
from versionist.streaming.address_intervals import ADDRESS_INTERVALS_STREAM_SQL, address_intervals_stream, stream_address_intervals


def _split(df, folder, parts, order):
    """Writes ``df`` as ``parts`` files that arrive one after another in ``order``."""
    ranked = df.withColumn("__part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(*order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return [os.path.join(folder, f"part{p}") for p in range(1, parts + 1)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_change_stream_survives_restart_and_matches_batch(spark, small_tables):
    snapshots = read_table(spark, small_tables, "attribute_snapshots")
    scratch = tempfile.mkdtemp(prefix="stream-")
    parts = _split(snapshots, os.path.join(scratch, "staged"), 3, ["loaded_at", "snapshot_id"])
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    output, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def arrive(part):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(source, f"{os.path.basename(part)}-{name}"))

    arrive(parts[0])
    st.stream_attribute_changes(spark, source, output, checkpoint)
    arrive(parts[1])
    arrive(parts[2])
    result = st.stream_attribute_changes(spark, source, output, checkpoint)
    again = st.stream_attribute_changes(spark, source, output, checkpoint)

    marked = ac.with_neighbours(
        snapshots, ["customer_id"], ["loaded_at", "snapshot_id"], previous=ac.TRACKED_ATTRIBUTES,
        dedupe_on="snapshot_id", has_previous="__has_prev",
    )
    expected = marked.where(F.col("__has_prev") & ac.any_changed(ac.TRACKED_ATTRIBUTES, null_safe=True)).select(
        *st.CHANGE_OUTPUT_SCHEMA.fieldNames()
    )
    assert _rows(result) == _rows(expected)
    assert _rows(again) == _rows(expected)


def test_change_count_stream_matches_batch_ledger(spark, small_tables):
    scratch = tempfile.mkdtemp(prefix="stream-")
    ledger = read_table(spark, small_tables, "ledger_state")
    streamed = st.stream_change_counts(
        spark, ledger, small_tables, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"), "customer_changes.parquet"
    )
    batch = lg.process_change_stats(ledger, read_table(spark, small_tables, "customer_changes"))
    norm = lambda df: sorted((str(r.customerid), r.status, str(r.stats)) for r in df.collect())
    assert norm(streamed) == norm(batch)


def test_export_stream_delivers_every_message(spark, small_tables):
    scratch = tempfile.mkdtemp(prefix="stream-")
    sink = TopicSink(path=os.path.join(scratch, "out"))
    for _ in range(2):  # a restart finds nothing new and loses nothing
        st.stream_customer_export(spark, small_tables, sink, os.path.join(scratch, "ckpt"), "party.parquet")
    streamed = spark.read.parquet(sink.path)
    batch = ex.avro_messages(read_table(spark, small_tables, "party"), ex.CUSTOMER_TOPIC, ex.CUSTOMER_ID_FIELDS)
    assert set(map(lambda r: (r.topic, r.key, bytes(r.value)), streamed.collect())) == set(
        map(lambda r: (r.topic, r.key, bytes(r.value)), batch.collect())
    )


def test_jobs_stream_tables_that_are_folders_of_files(spark, small_tables):
    folder = tempfile.mkdtemp(prefix="stream-")
    for name in ("party", "attribute_snapshots", "customer_changes", "party_address", "ledger_state"):
        read_table(spark, small_tables, name).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    expected = duck_connection(small_tables)
    for job, sql in (
        (st.customer_export_incremental, st.CUSTOMER_EXPORT_INCREMENTAL_SQL),
        (st.attribute_changes_stream, st.ATTRIBUTE_CHANGES_STREAM_SQL),
        (address_intervals_stream, ADDRESS_INTERVALS_STREAM_SQL),
    ):
        assert assert_same_result(job(spark, folder), expected, sql) > 0
    norm = lambda df: sorted((str(r.customerid), r.status, str(r.stats)) for r in df.collect())
    assert norm(st.change_stats_incremental(spark, folder)) == norm(st.change_stats_incremental(spark, small_tables))


def test_change_counts_compact_across_many_batches(spark, small_tables):
    from versionist.sources.ledger_store import VersionedTable

    changes = read_table(spark, small_tables, "customer_changes")
    scratch = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    for part in _split(changes, os.path.join(scratch, "staged"), 5, ["change_id"]):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(source, f"{os.path.basename(part)}-{name}"))
    ledger = read_table(spark, small_tables, "ledger_state")
    checkpoint = os.path.join(scratch, "ckpt")
    streamed = st.stream_change_counts(
        spark, ledger, source, os.path.join(scratch, "out"), checkpoint, max_files_per_trigger=1, compact_every=2
    )
    batch = lg.process_change_stats(ledger, changes)
    norm = lambda df: sorted((str(r.customerid), r.status, str(r.stats)) for r in df.collect())
    assert norm(streamed) == norm(batch)
    assert VersionedTable(spark, os.path.join(checkpoint, "totals"), st.COUNT_UPDATE_SCHEMA).versions() == [1, 3]


def test_change_stream_over_many_batches_with_compacted_state(spark, small_tables):
    snapshots = read_table(spark, small_tables, "attribute_snapshots")
    scratch = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    for part in _split(snapshots, os.path.join(scratch, "staged"), 5, ["loaded_at", "snapshot_id"]):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(source, f"{os.path.basename(part)}-{name}"))
    result = st.stream_attribute_changes(
        spark, source, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"), max_files_per_trigger=1, compact_every=2
    )
    marked = ac.with_neighbours(
        snapshots, ["customer_id"], ["loaded_at", "snapshot_id"], previous=ac.TRACKED_ATTRIBUTES,
        dedupe_on="snapshot_id", has_previous="__has_prev",
    )
    expected = marked.where(F.col("__has_prev") & ac.any_changed(ac.TRACKED_ATTRIBUTES, null_safe=True)).select(
        *st.CHANGE_OUTPUT_SCHEMA.fieldNames()
    )
    assert _rows(result) == _rows(expected)


def test_address_intervals_take_late_versions_in_any_order(spark, small_tables):
    versions = read_table(spark, small_tables, "party_address")
    scratch = tempfile.mkdtemp(prefix="stream-")
    # Later versions arrive first, over several micro-batches and a restart.
    parts = _split(versions.withColumn("late", -F.unix_date("change_begin_date")), os.path.join(scratch, "staged"), 4, ["late", "address_version_id"])
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for arriving in (parts[:3], parts[3:], []):
        for part in arriving:
            for name in os.listdir(part):
                if name.endswith(".parquet"):
                    os.link(os.path.join(part, name), os.path.join(source, f"{os.path.basename(part)}-{name}"))
        result = stream_address_intervals(spark, source, table, checkpoint, max_files_per_trigger=1, compact_every=2)
    assert assert_same_result(result, duck_connection(small_tables), ADDRESS_INTERVALS_STREAM_SQL) > 0
