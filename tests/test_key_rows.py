"""User logic over the rows of each key."""

from __future__ import annotations

import datetime as dt
import pickle
import resource

import pytest
from pyspark.sql import functions as F

from versionist.operators.key_rows import read_key_rows
from versionist.plans import ledger as lg

NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
CHANGES = "change_id long, customer_id string, change_type string"


def _logic():
    """Functions made here travel to the workers, which can't import this module."""

    def types_in_order(customer, batches):
        rows = [row for batch in batches for row in batch.to_pylist()]
        if customer == "bad":
            raise ValueError("made-up failure for the test")
        return [row["change_type"] for row in rows]

    def joined(customer, notes):
        return {"types": "".join(t for note in notes for t in note), "stretches": len(notes) > 1}

    return types_in_order, joined


@pytest.mark.parametrize("stretches", [1, None, 8])
def test_logic_sees_every_row_once_and_in_order(spark, stretches):
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(i, "hot", letters[i % 26]) for i in range(500)] + [(600, "small", "x"), (601, "bad", "y"), (602, None, "z"), (603, "stranger", "z")]
    changes = spark.createDataFrame(rows + rows[:50], CHANGES).repartition(7)
    ledger = lg.init_ledger(spark.createDataFrame([(k,) for k in ("hot", "small", "bad", "idle", None)], "customer_id string"))
    out = {r.customerid: r for r in lg.process_rows(ledger, changes, *_logic(), ["change_id"], dedupe_on="change_id", stretches=stretches, now=NOW).collect()}
    assert set(out) == {"hot", "small", "bad", "idle", None}
    assert out["hot"].stats == [{"types": "".join(letters[i % 26] for i in range(500)), "stretches": str(stretches == 8)}]
    assert out["small"].stats == [{"types": "x", "stretches": "False"}] and out["idle"].stats == [{"types": "", "stretches": "False"}]
    assert (out["bad"].status, out["bad"].stats) == ("failed", None)
    assert (out[None].status, out[None].stats) == ("no processed", [{}])


def test_a_key_with_many_rows_is_read_in_bounded_memory(spark):
    def count_and_growth(customer, batches):
        before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
        rows = sum(batch.num_rows for batch in batches)
        return rows, (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024

    rows = spark.range(3_000_000).select("id", F.lit("hot").alias("customer"), F.repeat(F.lit("x"), 100).alias("text"))
    note = read_key_rows(rows, "customer", ["id"], count_and_growth, stretches=1).first().note
    count, grown_mb = pickle.loads(note)
    assert count == 3_000_000 and grown_mb < 100  # the rows take 350 MB


@pytest.mark.parametrize("stretches", [1, 4])
def test_rows_are_shuffled_and_sorted_once(spark, stretches):
    changes = spark.createDataFrame([(i, "c1", "phone") for i in range(50)], CHANGES)
    found = read_key_rows(changes, "customer_id", ["change_id"], _logic()[0], stretches=stretches)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1
