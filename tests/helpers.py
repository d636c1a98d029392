"""Comparison of Spark results with DuckDB reference SQL, as row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "regiones", "departamentos", "municipios", "productos",
    "geografia_lineas", "historial_precios", "operaciones", "ventas_crudas",
    "archivos_recibidos",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def multiset(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def assert_same_rows(df, con, sql: str) -> None:
    got = multiset(tuple(r) for r in df.collect())
    want = multiset(con.execute(sql).fetchall())
    assert sum(got.values()) == sum(want.values())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
