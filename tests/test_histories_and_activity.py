"""Paged histories and rolling counts against plainer ways to the same result."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from versionist.plans.activity import changed_customers_rolling
from versionist.plans.address_visibility import address_on
from versionist.plans.history_pages import address_in_pages, history_pages
from versionist.sources.tables import read_table


@pytest.mark.parametrize("day", [dt.date(2015, 3, 1), dt.date(2023, 6, 30), dt.date(2099, 1, 1)])
def test_a_page_answers_for_its_days(spark, data_root, day):
    versions = read_table(spark, os.path.join(data_root, "odd"), "party_address")
    pages = history_pages(versions, page_versions=3)
    assert pages.where("size(versions) > 3").count() == 0 and pages.where("page > 5").count() > 0
    expected = sorted(map(tuple, address_on(versions, day).collect()), key=repr)
    assert sorted(map(tuple, address_in_pages(pages, day).collect()), key=repr) == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rolling_counts_are_near_the_exact_ones(spark, data_root, folder):
    tables, seen = os.path.join(data_root, folder), defaultdict(set)
    for r in read_table(spark, tables, "customer_changes").selectExpr("customer_id", "unix_seconds(changed_at) DIV 86400 AS day").dropna().collect():
        seen[r.day].add(r.customer_id)
    exact = {day: len(set().union(*[seen.get(day - i, ()) for i in range(30)])) for day in seen}
    found = {(r.change_date - dt.date(1970, 1, 1)).days: r.changed_customers for r in changed_customers_rolling(spark, tables).collect()}
    assert set(found) == set(exact)
    assert all(abs(found[day] - n) <= max(2, 0.05 * n) for day, n in exact.items())
