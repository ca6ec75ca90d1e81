"""Comparing tables by ranges of keys, and joining intervals, against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from versionist.operators.compare import compare_tables, differing_ranges, range_digests
from versionist.operators.overlaps import join_overlapping

ROWS = "k string, a string, b string, id long"


def _table(rng: random.Random, keys: int) -> dict:
    some = lambda: rng.choice([None, "x", "y"])
    return {f"k{i}": (some(), some(), rng.randrange(9)) for i in range(keys)} | {None: ("x", None, 1)}


@pytest.mark.parametrize("changes", [0, 7, 400])
def test_differences_match_rows_compared_one_by_one(spark, changes):
    rng = random.Random(changes)
    old = _table(rng, 300)
    new = dict(old)
    for _ in range(changes):
        key = f"k{rng.randrange(330)}"
        if rng.random() < 0.3:
            new.pop(key, None)
        else:
            new[key] = (rng.choice([None, "x", "y"]), rng.choice([None, "x", "y"]), 5)
    frames = [spark.createDataFrame([(k, *v) for k, v in table.items()], ROWS) for table in (old, new)]
    found = compare_tables(*frames, "k", ["a", "b"], ["id"])
    side = lambda table, k: table.get(k)
    expected = {k: (side(old, k), side(new, k)) for k in {*old, *new} if (k in old) != (k in new) or old[k][:2] != new[k][:2]}
    assert {r.k: tuple(None if s is None else tuple(s) for s in (r.old, r.new)) for r in found.collect()} == expected


def test_only_ranges_that_differ_are_read_on(spark):
    old = spark.range(50_000).select(F.col("id").alias("k"), F.lit("x").alias("a"), F.lit(None).cast("string").alias("b"))
    new = old.withColumns({"a": F.when(F.col("k") != 77, F.col("a")), "b": F.when(F.col("k") == 77, "x")}).withColumn("a", F.when(F.col("k") == 77, F.lit(None)).otherwise("x"))
    differing = differing_ranges(range_digests(old, "k", ["a", "b"]), range_digests(new, "k", ["a", "b"]))
    assert differing.count() == 1  # a value that changes its column is seen
    assert [r.k for r in compare_tables(old, new, "k", ["a", "b"]).collect()] == [77]
    plan = compare_tables(old, new, "k", ["a", "b"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") == 2 and plan.index("Join FullOuter") < plan.index("Join LeftSemi")


def test_each_overlap_is_found_once(spark):
    rng = random.Random(5)
    day = lambda n: dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)

    def intervals(n):
        rows = []
        for i in range(n):
            start = rng.randrange(9000)
            end = start + rng.choice([0, 1, 30, 400, 9000])
            rows.append((rng.choice(["hot", "hot", "a", "b", None]), i, rng.choice([day(start)] * 9 + [None]), rng.choice([day(end), day(end), None])))
        return rows

    left, right = intervals(120), intervals(90)
    real = lambda r: r[0] is not None and r[2] is not None and (r[3] is None or r[2] < r[3])
    meets = lambda a, b: (b[3] is None or a[2] < b[3]) and (a[3] is None or b[2] < a[3])
    ends = lambda a, b: min((e for e in (a[3], b[3]) if e is not None), default=None)
    expected = [(a[0], a[1], b[1], max(a[2], b[2]), ends(a, b)) for a in left if real(a) for b in right if real(b) and a[0] == b[0] and meets(a, b)]
    frames = [spark.createDataFrame(rows, "k string, id long, s timestamp, e timestamp") for rows in (left, right)]
    for cell_days in (20, 365, 100_000):
        found = join_overlapping(*frames, "k", "s", "e", cell_days).select("k", "left.id", "right.id", F.unix_seconds("s"), F.unix_seconds("e")).collect()
        seconds = lambda t: None if t is None else int(t.timestamp())
        assert sorted(map(repr, map(tuple, found))) == sorted(repr((k, a, b, seconds(s), seconds(e))) for k, a, b, s, e in expected)
    assert join_overlapping(frames[0].limit(0), frames[1].limit(0), "k", "s", "e").count() == 0
    assert join_overlapping(frames[0], frames[1].limit(0), "k", "s", "e").count() == 0


def test_rows_repeated_for_every_cell_are_not_broadcast(spark):
    # One interval of 2,700 years takes as many cells, but looks like one row to Spark.
    day = lambda year: dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)
    left = spark.createDataFrame([("a", day(1000), None), ("b", day(2000), None)], "k string, s timestamp, e timestamp")
    right = spark.createDataFrame([("a", day(3700), None), ("b", day(1990), day(1991))], "k string, s timestamp, e timestamp")
    found = join_overlapping(left, right, "k", "s", "e")
    assert [(r.k, r.s.year, r.e) for r in found.collect()] == [("a", 3700, None)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
