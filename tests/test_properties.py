"""Properties over generated rows: results ignore row order and partitioning,
nesting loses nothing, the fingerprint agrees with null-safe comparison, and ledger
updates keep the key set and are idempotent."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from versionist.plans import address_history as ah
from versionist.plans import attribute_changes as ac
from versionist.plans import ledger as lg
from versionist.sources.tables import SCHEMAS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

_dates = st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 3, 1)).map(lambda d: d.isoformat()), st.just("31-12-2059"))
_interval = st.tuples(st.integers(1, 4), st.sampled_from(["A", "B", "a", None]), _dates, _dates, st.sampled_from(["x", "y", None]))


def _interval_rows(raw):
    # row ids are unique; a few rows are repeated exactly
    rows = [(i + 1, *r) for i, r in enumerate(raw)]
    return rows + rows[: len(rows) // 4]


def _canon(df):
    return sorted(map(repr, df.collect()))


@SETTINGS
@given(st.lists(_interval, min_size=1, max_size=25), st.integers(1, 5))
def test_history_ignores_row_order_and_partitioning(spark, raw, parts):
    rows = _interval_rows(raw)
    schema = SCHEMAS["customer_address"]
    one = ah.parsed_intervals(spark.createDataFrame(rows, schema))
    other = ah.parsed_intervals(spark.createDataFrame(list(reversed(rows)), schema).repartition(parts))
    for job in (ah.full_history, ah.closed_history, ah.segmented_history, ah.next_starts):
        assert _canon(job(one)) == _canon(job(other))


@SETTINGS
@given(st.lists(_interval, min_size=1, max_size=25))
def test_exploding_full_history_restores_the_versions(spark, raw):
    rows = _interval_rows(raw)
    intervals = ah.parsed_intervals(spark.createDataFrame(rows, SCHEMAS["customer_address"]))
    exploded = ah.full_history(intervals).select("customer_id", F.inline("address_history"))
    expected = intervals.dropDuplicates(["address_row_id"]).select(
        "customer_id", "address", "address_start_date", F.col("address_end_date").alias("change_end_date")
    )
    assert _canon(exploded) == _canon(expected)


_snapshot = st.tuples(
    st.sampled_from(["c1", "c2", " c1"]),
    st.one_of(st.none(), st.integers(0, 6)),
    st.sampled_from(["a", "b", None]),
    st.sampled_from(["x", None]),
)


@SETTINGS
@given(st.lists(_snapshot, min_size=1, max_size=30))
def test_fingerprint_changes_equal_null_safe_changes(spark, raw):
    base = dt.datetime(2022, 1, 1)
    rows = [
        (i + 1, c, None if t is None else base + dt.timedelta(hours=t), a, b, *([None] * 8), base)
        for i, (c, t, a, b) in enumerate(raw)
    ]
    df = spark.createDataFrame(rows + rows[:3], SCHEMAS["attribute_snapshots"])
    by_hash = sorted(r.snapshot_id for r in ac.detect_changes_by_hash(df).collect())
    null_safe = sorted(r.snapshot_id for r in ac.detect_changes(df, null_safe=True).collect())
    assert by_hash == null_safe


@SETTINGS
@given(
    st.lists(st.one_of(st.none(), st.sampled_from(["k1", "k2", "o'k", "k4"])), min_size=1, max_size=6),
    st.lists(st.tuples(st.sampled_from(["k1", "k2", "k9", None]), st.sampled_from(["phone", "email", "Phone", None])), max_size=12),
)
def test_ledger_updates_keep_keys_and_are_idempotent(spark, keys, changes):
    ledger = lg.init_ledger(spark.createDataFrame([(k,) for k in keys], "customer_id string"))
    log = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(changes)], "change_id long, customer_id string, change_type string")
    now = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    once = lg.process_change_stats(ledger, log, now, fail_when=F.col("change_type").isNull())
    twice = lg.process_change_stats(once, log, now, fail_when=F.col("change_type").isNull())
    key_set = lambda df: sorted(map(repr, (r.customerid for r in df.collect())))
    assert key_set(once) == key_set(ledger)
    assert _canon(once) == _canon(twice)


_seq_row = st.tuples(st.sampled_from([1, 2, None, 7, 7, 7, 7]), st.one_of(st.none(), st.integers(0, 5)), st.sampled_from(["a", "b", None]))


@SETTINGS
@given(st.lists(_seq_row, min_size=1, max_size=60), st.integers(2, 24))
def test_neighbours_and_running_counts_match_a_plain_scan(spark, raw, slices):
    from versionist.operators.sequence import with_neighbours, with_running_totals

    rows = [(k, t, i, v) for i, (k, t, v) in enumerate(raw)]
    copies = rows + rows[::3]
    df = spark.createDataFrame(copies, "k long, t long, id long, v string")
    neighbours = with_neighbours(
        df, ["k"], ["t", "id"], previous=["v"], following=["v"], dedupe_on="id", has_previous="hp", slices=slices
    )
    counted = with_running_totals(
        spark.createDataFrame(rows, "k long, t long, id long, v string"), ["k"], ["t", "id"], {"n": F.lit(1)}, slices=slices
    )
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2]))
    expected, position = {}, {}
    for i, r in enumerate(ordered):
        same_prev = i > 0 and ordered[i - 1][0] == r[0]
        same_next = i + 1 < len(ordered) and ordered[i + 1][0] == r[0]
        position[r[2]] = position.get(ordered[i - 1][2], 0) + 1 if same_prev else 1
        expected[r[2]] = (ordered[i - 1][3] if same_prev else None, ordered[i + 1][3] if same_next else None, same_prev)
    got = {r.id: (r.v_prev, r.v_next, r.hp) for r in neighbours.collect()}
    assert got == expected
    assert {r.id: r.n for r in counted.collect()} == position
