"""Cleansing rules on hand-written raw lines (all values made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from refresco import schemas
from refresco.operators import cleanse
from refresco.operators.cleanse import cleanse_lines, cleanse_loaded
from refresco.sources.tables import Dimensions, read_dimensions, read_table


@pytest.fixture()
def dims(spark):
    return Dimensions(
        spark.createDataFrame([(5, "Dep", 1)], schemas.DEPARTAMENTOS),
        spark.createDataFrame([(5001, "Mun", 5)], schemas.MUNICIPIOS),
        spark.createDataFrame([(1001, "Cola", "cola", 600, None, True)], schemas.PRODUCTOS),
    )


def _lines(spark, rows):
    t0 = dt.datetime(2024, 3, 1, 8, 0, 0)
    data = [
        ("f.csv", i + 2, t0 + dt.timedelta(minutes=i), *fields) for i, fields in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.VENTAS_CRUDAS)


GOOD = ("7", "05", "5001", "1001", "2024-02-29", "3", "entregado")


def test_reasons_and_repairs(spark, dims):
    rows = [
        GOOD,
        ("8", "5", "5001", "1001", "29/02/2024", " -4 ", " Anulado \t"),
        ("R-9", "5", "5001", "1001", "2024-02-29", "1", "X"),
        ("10", "5", "5001", "1001", "2024-02-30", "1", "X"),
        ("11", "5", "5001", "1001", "2024-03-01", "2.5", "X"),
        ("12", "5", "5001", "1001", "2024-03-01", "1e3", "X"),
        ("13", "-1", "5001", "1001", "2024-03-01", "1", "X"),
        ("14", "5", None, "1001", "2024-03-01", "1", "X"),
        ("15", "5", "5001", "9999", "2024-03-01", "1", "X"),
        ("", "x", None, None, "ayer", "N/A", None),
        ("+0016", "+5", "005001", "1001", "2024-03-01", "0", None),
    ]
    result = cleanse_lines(_lines(spark, rows), dims)
    clean = {r.id_registro: r for r in result.clean.collect()}
    assert set(clean) == {7, 8, 16}
    assert clean[8].fecha == dt.date(2024, 2, 29) and clean[8].cantidad == -4
    assert clean[8].estado == "ANULADO" and clean[7].estado == "ENTREGADO"
    assert clean[16].id_departamento == 5 and clean[16].cantidad == 0
    reasons = {r.num_linea: r.reject_reason for r in result.rejected.collect()}
    assert reasons == {
        4: "bad_id", 5: "bad_date", 6: "bad_quantity", 7: "bad_quantity",
        8: "unknown_department", 9: "unknown_municipality", 10: "unknown_product",
        11: "bad_id",
    }


def test_copies_keep_first_arrival_and_the_law(spark, dims):
    rows = [GOOD, ("7", "05", "5001", "1001", "2024-02-29", "3", "ENTREGADO "), GOOD, ("x",) * 7]
    raw = _lines(spark, rows)
    result = cleanse_lines(raw, dims)
    kept = result.validated.collect()
    assert len(kept) == 2
    first = [r for r in kept if r.reject_reason is None][0]
    assert first.num_linea == 2 and first.copias == 3
    assert raw.count() == result.clean.count() + result.rejected.count() + 2


def test_rejected_lines_keep_normalized_text(spark, dims):
    rows = [("R-1", " 05\t", "5001", "1001", "2024-02-29", "3", "entregado ")]
    bad = cleanse_lines(_lines(spark, rows), dims).rejected.first()
    assert (bad.id_registro, bad.id_departamento, bad.estado) == ("R-1", "05", "ENTREGADO")


def test_cleanse_loaded_table(spark, dims):
    day = dt.date(2024, 1, 1)
    rows = [
        (1, 5, 5001, 1001, day, 2, " entregado "),
        (1, 5, 5001, 1001, day, 2, " entregado "),
        (1, 5, 5001, 1001, day, 3, "ENTREGADO"),
        (2, 5, 5001, 1001, None, 1, "X"),
        (3, 5, 5001, 1001, day, None, "X"),
        (4, 99, 5001, 1001, day, 1, "X"),
        (5, 5, None, 1001, day, 1, "X"),
    ]
    ope = spark.createDataFrame(rows, schemas.OPERACIONES)
    clean, rejected = cleanse_loaded(ope, dims)
    assert sorted((r.id_registro, r.cantidad, r.estado) for r in clean.collect()) == [
        (1, 2, "ENTREGADO"), (1, 3, "ENTREGADO"),
    ]
    assert {r.id_registro: r.reject_reason for r in rejected.collect()} == {
        2: "bad_date", 3: "bad_quantity", 4: "unknown_department", 5: "unknown_municipality",
    }


def test_only_the_lines_asked_for_are_folded(spark, dims):
    rows = [
        ("7", "6", "5001", "1001", "2024-02-29", "3", "X"), ("007", "6", "5001", "1001", "29/02/2024", "+3", None),
        ("7", "6", "5001", "1001", "2024-02-29", "3", "x"), GOOD,
    ]
    result = cleanse_lines(_lines(spark, rows), dims)
    texts = {tuple(r[c] for c in schemas.SALE_FIELDS) for r in result.rejected.collect()}
    assert texts == set(rows[:2])
    for lines in (result.clean, result.rejected):
        plan = lines._jdf.queryExecution().optimizedPlan().toString()
        # The reason is decided, and lines are chosen by it, before copies are grouped.
        assert "bad_date" not in plan.split("Aggregate [")[0]


def test_copies_are_dropped_without_the_origin_of_clean_lines(spark, data_dir):
    raw, dims = read_table(spark, f"{data_dir}/odd", "ventas_crudas"), read_dimensions(spark, f"{data_dir}/odd")
    lines = cleanse.drop_copies(cleanse.validate(cleanse.normalize_lines(raw), dims))
    assert lines.where("reject_reason IS NULL AND (archivo IS NOT NULL OR recibido_en IS NOT NULL)").isEmpty()
    whole = cleanse.cleanse_lines(raw, dims)
    for found, expected in zip(cleanse.split_lines(lines), (whole.clean, whole.rejected)):
        assert found.columns == expected.columns and not expected.isEmpty()
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
