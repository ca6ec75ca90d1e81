"""Every job with expected-result SQL returns exactly the rows DuckDB computes from the same
tables: the regular sf0.01 tables, split into slices as large inputs are (enough of them
that the busiest customers span several), and a
small copy with NULLs, repeated rows and repeated keys, in the single-slice form that
small inputs take."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same_result, duck_connection
from registry import query_cases
from versionist.operators.sequence import SLICES_CONF

CASES = query_cases()
_CONNECTIONS: dict[str, object] = {}


def _con(folder: str):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck_connection(folder)
    return _CONNECTIONS[folder]


def test_every_job_module_has_cases():
    assert len(CASES) >= 60


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_sf001(spark, data_root, name, job, sql):
    folder = os.path.join(data_root, "sf0.01")
    spark.conf.set(SLICES_CONF, "512")
    try:
        assert assert_same_result(job(spark, folder), _con(folder), sql) >= 0
    finally:
        spark.conf.unset(SLICES_CONF)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, name, job, sql):
    folder = os.path.join(data_root, "odd")
    assert assert_same_result(job(spark, folder), _con(folder), sql) >= 0
