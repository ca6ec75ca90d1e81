"""The processing ledger: initial state, updates, failure isolation and versions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from versionist.functions.ledger_values import stats_value
from versionist.plans import ledger as lg
from versionist.sources.ledger_store import BucketedTable, VersionedTable

NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
CHANGES = "change_id long, customer_id string, change_type string"


def _ledger(spark, keys):
    return lg.init_ledger(spark.createDataFrame([(k,) for k in keys], "customer_id string"))


def _by_key(df):
    return {r.customerid: r for r in df.collect()}


def test_init_ledger_one_row_per_distinct_key(spark):
    rows = _ledger(spark, ["c1", "c1", "c2"]).collect()
    assert sorted(r.customerid for r in rows) == ["c1", "c2"]
    assert all(r.status == "no processed" and r.timestamp is None and r.stats == [{}] for r in rows)


def test_mixed_stats_values_become_text(spark):
    row = spark.range(1).select(stats_value({"table_name": "t", "rows_processed": 10}).alias("s")).first()
    assert row.s == [{"table_name": "t", "rows_processed": "10"}]


def test_change_counts_update_every_key_and_insert_none(spark):
    ledger = _ledger(spark, ["c1", "c2"])
    changes = spark.createDataFrame(
        [(1, "c1", "phone"), (2, "c1", "phone"), (3, "c1", "email"), (4, "c1", "fax"), (5, "c9", "phone"), (2, "c1", "phone")],
        CHANGES,
    )
    out = _by_key(lg.process_change_stats(ledger, changes, NOW))
    assert set(out) == {"c1", "c2"}
    assert out["c1"].stats == [{"phone_records_processed": "2", "email_records_processed": "1"}]
    assert out["c2"].stats == [{"phone_records_processed": "0", "email_records_processed": "0"}]
    assert out["c1"].status == out["c2"].status == "processed"


def test_one_bad_key_fails_alone(spark):
    ledger = _ledger(spark, ["c1", "c2"])
    changes = spark.createDataFrame([(1, "c1", "phone"), (2, "c2", "email")], CHANGES)

    def logic(summary):
        if summary["customerid"] == "c2":
            raise RuntimeError("made-up failure for the test")
        return {"phone": summary["phone"]}

    out = _by_key(lg.process_entities(ledger, changes, lg.contact_change_summary(), logic, now=NOW))
    assert out["c1"].status == "processed" and out["c1"].stats == [{"phone": "1"}]
    assert out["c2"].status == "failed" and out["c2"].stats is None


def test_awkward_keys(spark):
    ledger = _ledger(spark, ["o'brien", None])
    changes = spark.createDataFrame([(1, "o'brien", "phone"), (2, None, "phone")], CHANGES)
    out = lg.mark_processed(ledger, changes, "customer_id", {"table_name": "customer_changes"}, NOW).collect()
    status = {r.customerid: r.status for r in out}
    assert status == {"o'brien": "processed", None: "no processed"}


def test_resume_is_idempotent(spark):
    ledger = _ledger(spark, ["c1", "c2"])
    changes = spark.createDataFrame([(1, "c1", "phone")], CHANGES)
    once = lg.process_change_stats(ledger, changes, NOW, only_pending=True)
    twice = lg.process_change_stats(once, changes, NOW, only_pending=True)
    norm = lambda df: sorted((r.customerid, r.status, r.timestamp, str(r.stats)) for r in df.collect())
    assert norm(once) == norm(twice)


def test_versioned_table_reads_latest_complete_version(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "ledger")
    store = VersionedTable(spark, root, lg.LEDGER_SCHEMA)
    with pytest.raises(FileNotFoundError):
        store.current()
    assert store.current(before=1).count() == 0
    assert store.commit(_ledger(spark, ["a"])) == 1
    assert store.commit(_ledger(spark, ["a", "b"])) == 2
    assert store.versions() == [1, 2]
    assert store.current().count() == 2
    assert store.current(before=2).count() == 1
    # an interrupted write leaves no success marker and is never read
    os.makedirs(os.path.join(root, "version=3"))
    assert store.versions() == [1, 2]


def test_jobs_write_a_new_version_and_leave_the_input(spark, tables):
    root = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "ledger")
    first = lg.ledger_change_stats(spark, tables, root=root)
    assert VersionedTable(spark, root, lg.LEDGER_SCHEMA).versions() == [1]
    again = lg.ledger_change_stats_resume(spark, tables, root=root)
    assert VersionedTable(spark, root, lg.LEDGER_SCHEMA).versions() == [1, 2]
    assert first.count() == again.count()
    assert again.where(F.col("customerid").isNotNull() & (F.col("status") != "processed")).count() == 0


def test_batch_folders_read_one_attempt_per_batch(spark):
    from versionist.sources.ledger_store import BatchFolders

    root = os.path.join(tempfile.mkdtemp(prefix="batches-"), "out")
    out = BatchFolders(spark, root)
    rows = spark.createDataFrame([(1,), (2,)], "k long")
    out.write(rows, 0)
    out.write(rows, 0)  # the same batch replayed after a failure
    out.write(rows.limit(1), 1)
    os.makedirs(os.path.join(root, "batch_id=2", "attempt=ffff"))  # interrupted, never read
    assert sorted(r.k for r in out.read(rows.schema).collect()) == [1, 1, 2]


def test_overwrite_table_keeps_earlier_contents(spark):
    from versionist.sources.tables import overwrite_table

    path = os.path.join(tempfile.mkdtemp(prefix="table-"), "t")
    first = overwrite_table(spark.createDataFrame([(1,)], "k long"), path)
    second = overwrite_table(spark.createDataFrame([(2,)], "k long"), path)
    assert [r.k for r in spark.read.parquet(second).collect()] == [2]
    assert [r.k for r in spark.read.parquet(first).collect()] == [1]
    schema = spark.createDataFrame([(2,)], "k long").schema
    assert [r.k for r in read_current_rows(spark, path, schema)] == [2]


def read_current_rows(spark, path, schema):
    from versionist.sources.ledger_store import read_current

    return read_current(spark, path, schema).collect()


def test_a_delivery_adds_to_the_counts_and_leaves_the_ledger_in_its_buckets(spark):
    store = BucketedTable(spark, tempfile.mkdtemp(), lg.LEDGER_SCHEMA, "customerid", 8)
    store.commit(_ledger(spark, ["c1", "c2", "it's", None]))
    first = spark.createDataFrame([(1, "c1", "phone"), (1, "c1", "phone"), (2, "it's", "email"), (3, "c9", "phone"), (4, None, "phone")], CHANGES)
    second = spark.createDataFrame([(5, "c1", "phone"), (6, "c1", "email")], CHANGES)
    before, spread = NOW - dt.timedelta(days=1), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store.commit(lg.add_change_stats(store.current(), first, before))
        run = lg.add_change_stats(store.current(), second, NOW).repartition(8, "customerid")
        plan = run._jdf.queryExecution().executedPlan().toString()
        ledger_side = plan[plan.index("SortMergeJoin") : plan.index("Bucketed: true")]
        assert "Exchange" not in ledger_side and "Exchange" not in plan[: plan.index("SortMergeJoin")]
        store.commit(run)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", spread)
    out = _by_key(store.current())
    assert set(out) == {"c1", "c2", "it's", None} and store.versions() == [1, 2, 3]
    assert out["c1"].stats == [{"phone_records_processed": "2", "email_records_processed": "1"}]
    assert out["it's"].stats == [{"phone_records_processed": "0", "email_records_processed": "1"}]
    assert out["c1"].timestamp > out["it's"].timestamp
    assert out["c2"].status == out[None].status == "no processed" and out["c2"].stats == [{}]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("versionist_")]
