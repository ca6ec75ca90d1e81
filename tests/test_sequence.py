"""Neighbour values and running totals against a plain per-key computation."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from versionist.operators.sequence import ROWS_PER_SLICE_CONF, with_last_values, with_neighbours, with_running_totals


def _rows(seed: int, hot_share: float = 0.4, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 7 if rnd.random() < hot_share else rnd.choice([1, 2, 3, None, 9, 11])
        ts = rnd.choice([None, *range(20)])
        val = rnd.choice(["a", "b", None, "c"])
        rows.append((key, ts, i, val))
    # exact copies of some rows
    rows += [rows[j] for j in rnd.sample(range(n), 30)]
    rnd.shuffle(rows)
    return rows


def _expected(rows):
    pdf = pd.DataFrame(rows, columns=["k", "t", "id", "v"]).drop_duplicates("id")
    pdf["k_s"] = pdf["k"].fillna(-1)
    pdf["t_s"] = pdf["t"].fillna(-1)
    pdf = pdf.sort_values(["k_s", "t_s", "id"])
    g = pdf.groupby("k_s", sort=False)
    pdf["v_prev"] = g["v"].shift(1)
    pdf["v_next"] = g["v"].shift(-1)
    pdf["has_prev"] = g.cumcount() > 0
    pdf["n_rows"] = g.cumcount() + 1
    pdf["n_b"] = (pdf["v"] == "b").astype(int).groupby(pdf["k_s"]).cumsum()
    return pdf.set_index("id")


@pytest.mark.parametrize("seed,slices", [(1, 3), (2, 8), (3, 17)])
def test_neighbours_match_per_key_shift(spark, seed, slices):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k long, t long, id long, v string")
    out = with_neighbours(
        df, ["k"], ["t", "id"], previous=["v"], following=["v"], dedupe_on="id", has_previous="hp", slices=slices
    ).toPandas().set_index("id")
    exp = _expected(rows)
    assert len(out) == len(exp)
    for i, row in exp.iterrows():
        got = out.loc[i]
        assert (got["v_prev"] if pd.notna(got["v_prev"]) else None) == (row["v_prev"] if pd.notna(row["v_prev"]) else None), i
        assert (got["v_next"] if pd.notna(got["v_next"]) else None) == (row["v_next"] if pd.notna(row["v_next"]) else None), i
        assert bool(got["hp"]) == bool(row["has_prev"]), i


def test_neighbours_without_keys_follow_global_order(spark):
    rows = [(None, t, i, str(i)) for i, t in enumerate([5, None, 3, 3, 9, None, 1])]
    df = spark.createDataFrame(rows, "k long, t long, id long, v string")
    out = with_neighbours(df, [], ["t", "id"], previous=["id"], slices=3).toPandas()
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
    expected = {r[2]: (order[i - 1][2] if i else None) for i, r in enumerate(order)}
    got = {int(r.id): (None if pd.isna(r.id_prev) else int(r.id_prev)) for r in out.itertuples()}
    assert got == expected


@pytest.mark.parametrize("seed,slices", [(4, 3), (5, 11)])
def test_running_totals_match_cumulative_sums(spark, seed, slices):
    rows = _rows(seed)
    unique = list({r[2]: r for r in rows}.values())
    df = spark.createDataFrame(unique, "k long, t long, id long, v string")
    out = with_running_totals(
        df,
        ["k"],
        ["t", "id"],
        {"n_rows": F.lit(1), "n_b": F.coalesce((F.col("v") == "b").cast("long"), F.lit(0))},
        slices=slices,
    ).toPandas().set_index("id")
    exp = _expected(rows)
    assert (out.loc[exp.index, "n_rows"].astype(int).values == exp["n_rows"].values).all()
    assert (out.loc[exp.index, "n_b"].astype(int).values == exp["n_b"].values).all()


@pytest.mark.parametrize("seed,slices", [(6, 1), (7, 3), (8, 14)])
def test_last_values_match_forward_fill(spark, seed, slices):
    unique = list({r[2]: r for r in _rows(seed, hot_share=0.7)}.values())
    df = spark.createDataFrame(unique, "k long, t long, id long, v string")
    # Only a few rows bring a value, so that some slices have none to hand on.
    out = with_last_values(df, ["k"], ["t", "id"], {"seen": F.when(F.col("id") % 40 == 0, F.struct("id"))}, slices=slices)
    got = {r.id: r.seen and r.seen.id for r in out.collect()}
    last: dict = {}
    for k, _, i, _ in sorted(unique, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2])):
        if i % 40 == 0:
            last[k] = i
        assert got[i] == last.get(k), i


def test_cut_points_fall_only_inside_hot_keys(spark):
    from versionist.operators.sequence import ROWS_PER_SLICE_CONF, _cut_points

    # key 7 holds half of the rows; every other key holds one row
    rows = [(7, i) for i in range(2000)] + [(1000 + i, 0) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, t long")
    points = _cut_points(df, [F.col("k"), F.col("t")], 16, 1)
    assert points == sorted(points) and len(set(points)) == len(points)
    assert points and all(p[0] == 7 for p in points)
    assert 4 <= len(points) <= 12


@pytest.mark.parametrize("hot_key", [None, 7])
def test_a_hot_null_key_is_split_too(spark, hot_key):
    rnd = random.Random(11)
    rows = [(hot_key if i % 2 else rnd.choice([1, 2, 3]), rnd.choice([None, *range(50)]), i, rnd.choice(["a", "b", None])) for i in range(600)]
    df = spark.createDataFrame(rows, "k long, t long, id long, v string")
    out = with_neighbours(df, ["k"], ["t", "id"], previous=["v"], has_previous="hp", slices=12).toPandas().set_index("id")
    exp = _expected(rows)
    for i, row in exp.iterrows():
        got = out.loc[i]
        assert (None if pd.isna(got["v_prev"]) else got["v_prev"]) == (None if pd.isna(row["v_prev"]) else row["v_prev"]), i
        assert bool(got["hp"]) == bool(row["has_prev"]), i


def test_cut_points_of_other_types_round_trip(spark):
    import decimal

    rows = [(decimal.Decimal("1.50"), float(i % 3) if i % 7 else float("nan"), f"it's {i % 5}", i) for i in range(400)]
    df = spark.createDataFrame(rows, "d decimal(10,2), f double, s string, id long")
    out = with_neighbours(df, ["d"], ["f", "s", "id"], previous=["id"], has_previous="hp", slices=8)
    got = {r.id: r.id_prev for r in out.collect()}
    order = sorted(rows, key=lambda r: (0 if r[1] == r[1] else 1, r[1] if r[1] == r[1] else 0, r[2], r[3]))
    expected = {r[3]: (order[i - 1][3] if i else None) for i, r in enumerate(order)}
    assert got == expected


def test_a_hot_key_is_split_whatever_the_source(spark):
    """Neither a cached table nor a micro-batch names files, and both are sliced by rows."""
    rows = spark.range(4000).selectExpr("if(id % 2 = 0, 7, id) AS k", "id").cache()
    seen = []
    query = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 4000).load()
        .writeStream.foreachBatch(lambda batch, _: seen.append(_plan(with_neighbours(batch.selectExpr("7L AS k", "value AS id"), ["k"], ["id"], previous=["id"]))))
        .trigger(availableNow=True)
    )
    spark.conf.set(ROWS_PER_SLICE_CONF, "250")
    try:
        assert "__slice" in _plan(with_neighbours(rows, ["k"], ["id"], previous=["id"]))
        running = query.start()
        running.processAllAvailable()
        running.stop()
    finally:
        spark.conf.unset(ROWS_PER_SLICE_CONF)
        rows.unpersist()
    assert seen and all("__slice" in plan for plan in seen)


def test_two_slices_of_a_whole_table_are_two(spark):
    rows = spark.range(1000).toDF("id")
    out = with_neighbours(rows, [], ["id"], previous=["id"], slices=2, keep_slice=True)
    assert out.groupBy("__slice").count().count() == 2


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
