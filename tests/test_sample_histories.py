"""Small hand-checked samples of address intervals, versions, snapshots and codes, and
the edge cases they call for (NULLs, ties, repeats, unmapped codes)."""

from __future__ import annotations

import datetime as dt

import pytest

from versionist.functions.decode import decode_or_default, decode_or_keep
from versionist.functions.fingerprints import composite_key, json_fingerprint, row_hash
from versionist.plans import address_history as ah
from versionist.plans import address_visibility as av
from versionist.plans import attribute_changes as ac
from versionist.plans import lookups as rd

D = dt.date
RAW_SCHEMA = "address_row_id long, customer_id long, address string, address_start_date string, address_end_date string, address_type string"


def _intervals(spark, active_end: str):
    rows = [
        (1, 1, "123 Main St", "2022-01-01", "2022-01-15", "organization"),
        (2, 1, "456 Oak St", "2022-01-16", "2022-02-28", "organization"),
        (3, 1, "789 Elm St", "2022-03-01", active_end, "individual"),
        (4, 2, "321 Pine St", "2022-01-01", "2022-02-28", "individual"),
        (5, 2, "654 Birch St", "2022-03-01", active_end, "organization"),
    ]
    return ah.parsed_intervals(spark.createDataFrame(rows, RAW_SCHEMA))


def _addresses(df, column="address_history"):
    return {tuple(r[0:-1]): [e["address"] for e in r[-1]] for r in df.collect()}


def test_full_history_keeps_every_version_in_order(spark):
    got = _addresses(ah.full_history(_intervals(spark, "2022-03-31")))
    assert got == {
        (1,): ["123 Main St", "456 Oak St", "789 Elm St"],
        (2,): ["321 Pine St", "654 Birch St"],
    }


def test_closed_history_drops_the_active_row(spark):
    df = _intervals(spark, "2059-12-31")
    assert _addresses(ah.closed_history(df)) == {(1,): ["123 Main St", "456 Oak St"], (2,): ["321 Pine St"]}
    assert _addresses(ah.closed_history(df, keep_active=True)) == {
        (1,): ["123 Main St", "456 Oak St", "789 Elm St"],
        (2,): ["321 Pine St", "654 Birch St"],
    }


def test_latest_flag_before_any_filter(spark):
    flags = {r.address_row_id: r.Latest_record_indicator for r in ah.segment_flags(_intervals(spark, "2059-12-31")).collect()}
    assert flags == {1: "N", 2: "N", 3: "Y", 4: "N", 5: "Y"}


def test_segmented_history(spark):
    df = _intervals(spark, "2059-12-31")
    flat = lambda out: {
        (r.customer_id, r.address_type): [(e["address"], e["Latest_record_indicator"]) for e in r.address_history]
        for r in out.collect()
    }
    assert flat(ah.segmented_history(df)) == {
        (1, "organization"): [("123 Main St", "N"), ("456 Oak St", "N")],
        (2, "individual"): [("321 Pine St", "N")],
    }
    assert flat(ah.segmented_history(df, keep_active=True)) == {
        (1, "organization"): [("123 Main St", "N"), ("456 Oak St", "N")],
        (2, "individual"): [("321 Pine St", "N")],
        (1, "individual"): [("789 Elm St", "Y")],
        (2, "organization"): [("654 Birch St", "Y")],
    }


def test_entries_carry_parsed_dates_and_stored_end(spark):
    row = ah.full_history(_intervals(spark, "2059-12-31")).where("customer_id = 2").first()
    assert [(e["address_start_date"], e["change_end_date"]) for e in row.address_history] == [
        (D(2022, 1, 1), D(2022, 2, 28)),
        (D(2022, 3, 1), D(2059, 12, 31)),
    ]


def test_gender_dictionary_decodes(spark):
    df = spark.createDataFrame([("John", "M"), ("Jane", "F"), ("Alex", "O"), ("Sam", "X"), ("Kim", None)], "name string, gender string")
    out = df.select("name", decode_or_default("gender").alias("desc"), decode_or_keep("gender").alias("keep")).collect()
    assert {r.name: (r.desc, r.keep) for r in out} == {
        "John": ("Male", "Male"),
        "Jane": ("Female", "Female"),
        "Alex": ("Other", "O"),
        "Sam": ("Unknown", "X"),
        "Kim": ("Unknown", None),
    }


# --- edge cases -------------------------------------------------------------------


def test_tied_starts_are_kept_in_id_order_and_superseded_row_is_dropped(spark):
    rows = [
        (11, 7, "A", "2022-01-01", "2022-01-31", "individual"),
        (10, 7, "B", "2022-01-01", "2022-01-31", "individual"),
    ]
    df = ah.parsed_intervals(spark.createDataFrame(rows, RAW_SCHEMA))
    assert _addresses(ah.full_history(df)) == {(7,): ["B", "A"]}
    # the earlier of the tie is superseded the same day; the later one (id 11) survives
    kept = ah.segmented_history(df).first().address_history
    assert [e["address"] for e in kept] == ["A"]


def test_touching_and_only_active_and_null_end(spark):
    rows = [
        (1, 1, "A", "2022-01-01", "2022-02-01", "t"),
        (2, 1, "B", "2022-02-01", "2022-03-01", "t"),
        (3, 2, "C", "2022-01-01", "2059-12-31", "t"),
        (4, 3, "D", "2022-01-01", None, "t"),
    ]
    df = ah.parsed_intervals(spark.createDataFrame(rows, RAW_SCHEMA))
    assert _addresses(ah.closed_history(df)) == {(1,): ["B"]}
    assert _addresses(ah.closed_history(df, keep_active=True)) == {(1,): ["B"], (2,): ["C"]}
    flags = {r.address_row_id: r.Latest_record_indicator for r in ah.segment_flags(df).collect()}
    assert flags[4] == "N"


def test_day_first_dates_are_not_guessed(spark):
    rows = [(1, 1, "A", "31-12-2059", "2022-02-30", "t")]
    df = ah.parsed_intervals(spark.createDataFrame(rows, RAW_SCHEMA))
    r = df.first()
    assert r.address_start_date is None and r.address_end_date is None


def _party_versions(spark, cutoff, starts, addresses=None):
    party = spark.createDataFrame([(1, cutoff)], "party_number long, last_updated date")
    addresses = addresses or [f"addr{i}" for i in range(len(starts))]
    versions = spark.createDataFrame(
        [(i + 1, 1, a, s) for i, (s, a) in enumerate(zip(starts, addresses))],
        "address_version_id long, primary_entity_number long, address string, change_begin_date date",
    )
    return party, versions


def test_cut_off_applies_before_ends_are_derived(spark):
    party, versions = _party_versions(spark, D(2022, 1, 5), [D(2022, 1, 1), D(2022, 1, 5), D(2022, 1, 9)])
    history = av.history_until(party, versions).first().address_history
    assert [(e["change_begin_date"], e["change_end_date"]) for e in history] == [
        (D(2022, 1, 1), D(2022, 1, 5)),
        (D(2022, 1, 5), None),
    ]


@pytest.mark.parametrize("cutoff", [None, dt.date(2021, 12, 31)])
def test_no_visible_version_means_no_row(spark, cutoff):
    party, versions = _party_versions(spark, cutoff, [D(2022, 1, 1)])
    assert av.history_until(party, versions).count() == 0


def test_returning_address_counts_two_addresses_and_three_moves(spark):
    starts = [D(2022, 1, d) for d in (1, 2, 3, 4)]
    party, versions = _party_versions(spark, D(2030, 1, 1), starts, ["A", "B", "A", "B"])
    r = av.history_with_moves(party, versions).first()
    assert (r.distinct_addresses, r.moves, r.versions) == (2, 3, 4)
    s = av.version_stats(party, versions).first()
    assert (s.distinct_addresses, s.moves, s.versions) == (2, 3, 4)


def _snapshots(spark, values):
    rows = [
        (i + 1, "c1", dt.datetime(2022, 1, 1, 0, i), v, *([None] * 9), dt.datetime(2022, 1, 2))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, ac.SCHEMAS["attribute_snapshots"])


def test_null_transitions(spark):
    df = _snapshots(spark, ["a", "a", None, "b", "c"])
    plain = sorted(r.snapshot_id for r in ac.detect_changes(df).collect())
    safe = sorted(r.snapshot_id for r in ac.detect_changes(df, null_safe=True).collect())
    hashed = sorted(r.snapshot_id for r in ac.detect_changes_by_hash(df).collect())
    assert plain == [5]
    assert safe == hashed == [3, 4, 5]


def test_composite_key_collides_where_json_fingerprint_does_not(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    out = df.select(
        composite_key(["x", "y", "z"]).alias("k"), row_hash(["x", "y", "z"]).alias("h"), json_fingerprint(["x", "y", "z"]).alias("j")
    ).collect()
    assert out[0].k == out[1].k == "a|b"
    assert out[0].h == out[1].h
    assert out[0].j != out[1].j


def test_global_all_versus_any(spark):
    rows = [(i + 1, f"c{i}", dt.datetime(2022, 1, 1, i), a, b, *([None] * 8), dt.datetime(2022, 1, 2)) for i, (a, b) in enumerate([("a", "x"), ("b", "x"), ("c", "y")])]
    df = spark.createDataFrame(rows, ac.SCHEMAS["attribute_snapshots"])
    cols = ["col1", "col2"]
    assert [r.col1 for r in ac.detect_changes_global(df, cols, "all").collect()] == ["c"]
    assert sorted(r.col1 for r in ac.detect_changes_global(df, cols, "any").collect()) == ["b", "c"]


def test_shared_state_across_customers(spark):
    base = (dt.datetime(2022, 1, 1), *(["s"] * 10), dt.datetime(2022, 1, 2))
    df = spark.createDataFrame([(1, "c1", *base), (2, "c2", *base)], ac.SCHEMAS["attribute_snapshots"])
    assert [r["count"] for r in ac.repeated_states(df).collect()] == [2]
    assert ac.repeated_states(df, keys=["customer_id"]).count() == 0


def test_lookup_decode_and_enrichment_misses(spark):
    party = spark.createDataFrame([(1, "X"), (2, None), (3, "M")], "party_number long, gender string")
    codes = spark.createDataFrame([("M", "Male"), ("F", "Female")], "code string, label string")
    decoded = {r.party_number: r.gender_full_name for r in rd.decode_gender_lookup(party, codes).collect()}
    assert decoded == {1: "X", 2: None, 3: "Male"}
    names = spark.createDataFrame([(3, "Ann", "Lee"), (3, "", "Lee"), (1, "Bo", None)], "id long, first_name string, last_name string")
    enriched = sorted((r.party_number, r.full_name) for r in rd.enrich_names(party, names).collect())
    assert enriched == [(1, None), (2, None), (3, " Lee"), (3, "Ann Lee")]


@pytest.mark.parametrize("measure,expected", [("distinct", {1: 3, 2: 2}), ("moves", {1: 2, 2: 1})])
def test_change_count_over_full_history(spark, measure, expected):
    history = ah.full_history(_intervals(spark, "2022-03-31"))
    tracked = spark.createDataFrame([(1,), (2,), (2,), (3,)], "customer_id long")
    out = av.change_count_from_history(tracked, history, history_key="customer_id", measure=measure)
    assert {r[0]: r[1] for r in out.collect()} == expected
