"""The row in force on each day against a walk over all days."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

from versionist.operators.in_force import rows_in_force

SCHEMA = "customer long, row long, begins date, ends date"


def test_runs_equal_those_of_a_walk_over_all_days(spark):
    rng, rows = random.Random(3), []
    for row in range(300):
        begins = dt.date(1969, 6, 1) + dt.timedelta(days=rng.randint(0, 500))
        rows.append((row % 7, row, begins, begins + dt.timedelta(days=rng.choice([-1, 0, 1, 5, 40, 300, 1500]))))
    long = [(9, 900, dt.date(1, 1, 1), dt.date(9999, 1, 1)), (9, 901, dt.date(2000, 2, 29), dt.date(2000, 2, 29))]
    odd = [(None, 902, dt.date(2000, 1, 1), dt.date(2000, 1, 1)), (9, 903, None, dt.date(2000, 1, 1)), (9, 904, dt.date(2000, 1, 1), None)]
    expected = [(9, 900, dt.date(1, 1, 1), dt.date(2000, 2, 28)), (9, 901, dt.date(2000, 2, 29), dt.date(2000, 2, 29)), (9, 900, dt.date(2000, 3, 1), dt.date(9999, 1, 1))]
    for customer in range(7):
        own = [(begins, row, ends) for c, row, begins, ends in rows if c == customer and begins <= ends]
        first, last = min(r[0] for r in own), max(r[2] for r in own)
        days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        held = [(max((r[:2] for r in own if r[0] <= day <= r[2]), default=(None, None))[1], day) for day in days]
        for row, run in groupby(held, key=lambda x: x[0]):
            run = list(run)
            if row is not None:
                expected.append((customer, row, run[0][1], run[-1][1]))
    table = spark.createDataFrame(rows + rows[:20] + long + odd, SCHEMA)
    found = rows_in_force(table, "customer", "row", "begins", "ends")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert rows_in_force(table.limit(0), "customer", "row", "begins", "ends").isEmpty()
