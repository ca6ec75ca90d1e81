"""Compare a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, Row):
        return {k: _norm(v) for k, v in value.asDict(recursive=False).items()}
    if isinstance(value, dict):
        return {str(k): _norm(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_norm(v) for v in value]
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return str(value.normalize())
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, bool) or value is None or isinstance(value, (int, str)):
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def canonical_rows(rows, columns) -> Counter:
    out = Counter()
    for row in rows:
        values = [_norm(v) for v in row]
        out[json.dumps(dict(zip(columns, values)), sort_keys=True, default=str)] += 1
    return out


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    return df.columns, canonical_rows([tuple(r) for r in df.collect()], df.columns)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    columns = list(rel.columns)
    return columns, canonical_rows(rel.fetchall(), columns)


def assert_same_result(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if s_rows != d_rows:
        only_spark = list((s_rows - d_rows).items())[:3]
        only_duck = list((d_rows - s_rows).items())[:3]
        raise AssertionError(
            f"rows differ: spark {sum(s_rows.values())}, duckdb {sum(d_rows.values())}\n"
            f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
        )
    return sum(s_rows.values())
