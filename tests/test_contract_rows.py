"""Hand-written rows and results for jobs whose rules are easy to get subtly wrong. All
content is made up for the tests."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from versionist.plans import address_visibility as av
from versionist.plans.ingest import validate_changes

PARTY = "party_number long, last_updated date"
VERSIONS = "address_version_id long, primary_entity_number long, address string, change_begin_date date"


def test_change_log_reasons(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [
        (1, "7", " email", None, "a", at, "crm"), (1, "7", " email", None, "a", at, "crm"), (2, " \t", None, None, "a", None, None),
        (3, "7 ", "  ", None, "a", None, None), (4, "7", "fax", None, "a", None, None), (5, None, "fax", None, "a", at, None),
    ]
    raw = spark.createDataFrame(rows, "change_id long, customer_id string, change_type string, old_value string, new_value string, changed_at timestamp, source_system string")
    out = validate_changes(raw)
    assert out.columns == ["change_id", "customer_id", "change_type", "changed_at", "reject_reason"]
    assert sorted((r.change_id, r.customer_id, r.reject_reason) for r in out.where("customer_id IS NOT NULL").collect()) == [
        (1, "7", None), (2, " \t", "missing_customer"), (3, "7 ", "missing_type"), (4, "7", "missing_time"),
    ]
    assert out.where("customer_id IS NULL").first().reject_reason == "missing_customer"


def test_a_customer_tracked_twice_has_two_histories(spark):
    day = dt.date(2024, 1, 1)
    party = spark.createDataFrame([(1, day), (2, day)], PARTY)
    versions = spark.createDataFrame([(10, 1, "A", day), (11, 2, None, day), (12, 2, "B", dt.date(2024, 1, 2))], VERSIONS)
    tracked = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "customer_id long")
    assert sorted(r.customer_id for r in av.tracked_histories(tracked, party, versions).collect()) == [1, 1, 2]
    # Customer 2 sees one version, without an address: present, with no address to count.
    assert sorted(map(tuple, av.distinct_address_counts(tracked, party, versions).collect())) == [(1, 1), (2, 0)]
    assert sorted(map(tuple, av.history_list_count(tracked, party, versions).collect())) == [(1, 1), (2, 1)]


def test_moves_take_time_in_proportion_to_the_versions(spark):
    day = dt.date(2024, 1, 1)
    party = spark.createDataFrame([(1, dt.date(2999, 1, 1))], PARTY)

    def seconds(n: int) -> float:
        versions = spark.range(n).select(F.col("id").alias("address_version_id"), F.lit(1).cast("long").alias("primary_entity_number"), F.col("id").cast("string").alias("address"), F.date_add(F.lit(day), F.col("id").cast("int")).alias("change_begin_date"))
        start = time.monotonic()
        assert av.history_with_moves(party, versions).first().moves == n - 1
        return time.monotonic() - start

    seconds(100)
    assert seconds(40_000) < 10 * max(1.0, seconds(10_000))
