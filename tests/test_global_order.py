"""Previous rows in one order over a whole table, against a plain scan."""

from __future__ import annotations

import random

import pytest

from versionist.operators.global_order import with_previous_row


def _rows(n: int) -> list[tuple]:
    rng = random.Random(4)
    rows = [(rng.choice([None, *range(n // 3)]), i, rng.choice([None, "a", "b"]), [i]) for i in range(n)]
    return rows + rng.sample(rows, n // 10) * 2  # exact copies


@pytest.mark.parametrize("ranges", [1, 2, 300])
def test_every_number_of_ranges_gives_the_rows_of_a_plain_scan(spark, ranges):
    rows = _rows(600)
    ordered = sorted({r[1]: r for r in rows}.values(), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    before = [(None, None, None, False)] + [(r[1], r[2], r[3], True) for r in ordered[:-1]]
    df = spark.createDataFrame(rows, "t long, id long, v string, list array<long>").repartition(5)
    found = with_previous_row(df, ["t", "id"], ["id", "v", "list"], dedupe_on="id", has_previous="known", ranges=ranges)
    assert found.columns == ["t", "id", "v", "list", "id_prev", "v_prev", "list_prev", "known"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == sorted([(*r, *b) for r, b in zip(ordered, before)], key=lambda r: r[1])


def test_empty_and_single_rows(spark):
    for rows in ([], [(1, 1)], [(None, None)]):
        df = spark.createDataFrame(rows, "t long, id long")
        for ranges in (None, 1, 4):
            found = with_previous_row(df, ["t"], ["id"], dedupe_on="id", has_previous="known", ranges=ranges).collect()
            assert [tuple(r) for r in found] == [(*r, None, False) for r in rows]
