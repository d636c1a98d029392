"""Dimension checks and the geography builder on hand-written rows."""

from __future__ import annotations

from decimal import Decimal

from refresco import schemas
from refresco.operators.geography import build_geography
from refresco.operators.quality import dimension_key_check


def test_dimension_problems(spark):
    reg = spark.createDataFrame([(1, "Norte", "NO"), (2, " ", "SU")], schemas.REGIONES)
    dep = spark.createDataFrame(
        [(5, "A", 1), (5, "A", 2), (6, "B", None), (7, "C", 9)], schemas.DEPARTAMENTOS
    )
    mun = spark.createDataFrame(
        [(5001, "X", 5), (5001, "Y", 5), (6001, None, None), (7001, " ", 8)], schemas.MUNICIPIOS
    )
    pro = spark.createDataFrame(
        [(1, "Cola", "cola", 350, Decimal("1.00"), True), (2, "Uva", "uva", 350, None, True)],
        schemas.PRODUCTOS,
    )
    got = {(r.tabla, r.clave, r.problema): r.veces for r in dimension_key_check(reg, dep, mun, pro).collect()}
    assert got == {
        ("regiones", 2, "null_name"): 1,
        ("departamentos", 5, "duplicate_key"): 2,
        ("departamentos", 5, "multiple_regions"): 2,
        ("departamentos", 6, "no_region"): 1,
        ("departamentos", 7, "unknown_region"): 1,
        ("municipios", 5001, "duplicate_key"): 2,
        ("municipios", 6001, "null_name"): 1,
        ("municipios", 7001, "null_name"): 1,
        ("municipios", 6001, "unknown_department"): 1,
        ("municipios", 7001, "unknown_department"): 1,
        ("productos", 2, "null_price"): 1,
    }


def test_geography_rows(spark):
    rows = [
        ("05", "Antioquia ", "05001", " Medellín", "Capital", None),
        ("05", "Antioquia", "05002", "Zeta", "Municipio", None),
        ("05", "Antioquia", "05002", "Alfa", "Municipio", None),
        ("0X", "Mal", "0X001", "Mal", "Municipio", None),
        (None, None, None, None, None, "11;Viba;11041"),
    ]
    parsed = spark.createDataFrame(rows, schemas.GEOGRAPHY_CSV)
    got = sorted(map(tuple, build_geography(parsed).collect()))
    assert got == [
        (5001, "Medellín", 5, "Antioquia", True),
        (5002, "Alfa", 5, "Antioquia", False),
    ]
