"""The sales view on hand-written rows covering each of its rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from refresco import schemas
from refresco.operators import view
from refresco.operators.positions import with_positions
from refresco.sources.tables import Dimensions, read_dimensions, read_table

D = Decimal


@pytest.fixture()
def golden(spark):
    dep = spark.createDataFrame(
        [(1, "Antioquia", 1), (2, "Norte de Santander", 2), (3, "Nariño", 3)], schemas.DEPARTAMENTOS
    )
    mun = spark.createDataFrame(
        [(10, "Medellín", 1), (11, "Abriaquí", 1), (20, "Ocaña", 2), (21, "Ábrego", 2), (22, None, 2)],
        schemas.MUNICIPIOS,
    )
    pro = spark.createDataFrame(
        [
            (1, "Cola", "cola", 350, D("1200.00"), True),
            (2, "Naranja", "naranja", 350, D("950.50"), True),
            (3, "Uva", "uva", 350, None, True),
            (4, "Soda", "soda", 350, D("800.00"), True),
            (4, "Soda light", "soda", 350, D("850.00"), True),
        ],
        schemas.PRODUCTOS,
    )
    day = dt.date(2024, 1, 1)
    sales = [
        (1, 1, 10, 1, 10), (2, 1, 10, 1, 0), (3, 1, 11, 2, -2), (4, 2, 20, 2, None),
        (5, 2, 21, 3, 5), (6, 2, 22, 1, 1), (7, 1, 20, 1, 3), (8, 99, 10, 1, 1),
        (9, 1, None, 1, 1), (10, 1, 10, 99, 1), (11, 1, 10, 4, 2), (12, 2, 20, 1, 2000000),
    ]
    ope = spark.createDataFrame(
        [(i, d, m, p, day, q, "F" if i % 2 else "O") for i, d, m, p, q in sales], schemas.OPERACIONES
    )
    return ope, Dimensions(dep, mun, pro)


def test_rules_and_binary_order(golden):
    ope, dims = golden
    rows = view.sales_view(ope, dims).collect()
    assert [r.id_registro for r in rows] == [3, 1, 2, 11, 11, 7, 12, 4, 5, 6]
    amounts = {(r.id_registro, r.producto): r.venta for r in rows}
    assert amounts[(1, "Cola")] == D("12000.00")
    assert amounts[(2, "Cola")] == D("0.00")
    assert amounts[(3, "Naranja")] == D("-1901.00")
    assert amounts[(4, "Naranja")] is None
    assert amounts[(5, "Uva")] is None
    assert amounts[(11, "Soda")] == D("1600.00")
    assert amounts[(11, "Soda light")] == D("1700.00")
    assert amounts[(12, "Cola")] == D("2400000000.00")
    assert sum(r.venta for r in rows if r.venta is not None) == D("2400018199.00")
    assert {r.estado for r in rows if r.id_registro == 1} == {"F"}
    assert list(rows[0].asDict()) == view.VIEW_COLUMNS


def test_spanish_collation_order(golden):
    ope, dims = golden
    rows = view.sales_view(ope, dims, collation="es").collect()
    assert [r.id_registro for r in rows] == [3, 1, 2, 11, 11, 7, 5, 12, 4, 6]


def test_view_is_registered_and_reads_current_price(spark, golden):
    ope, dims = golden
    view.sales_view(ope, dims)
    first = spark.table(view.VIEW_NAME).where("id_registro = 1").first().venta
    assert first == D("12000.00")
    cheaper = dims.productos.withColumn(
        "precio", F.when(F.col("id_producto") == 1, F.lit(D("1000.00"))).otherwise(F.col("precio"))
    )
    view.sales_view(ope, Dimensions(dims.departamentos, dims.municipios, cheaper))
    assert spark.table(view.VIEW_NAME).where("id_registro = 1").first().venta == D("10000.00")


def test_positions_follow_sort(golden):
    ope, dims = golden
    ranked = with_positions(view.sort_sales(view.sales_rows(ope, dims).repartition(3))).collect()
    assert [r.posicion for r in sorted(ranked, key=lambda r: r.posicion)] == list(range(1, 11))
    in_order = [r.id_registro for r in sorted(ranked, key=lambda r: r.posicion)]
    assert in_order == [3, 1, 2, 11, 11, 7, 12, 4, 5, 6]


def test_plan_broadcasts_dimensions_without_python(spark, data_dir):
    # Stored tables: Spark knows their size and chooses the join by it.
    folder = f"{data_dir}/sf0.001"
    ope, dims = read_table(spark, folder, "operaciones"), read_dimensions(spark, folder)
    plan = view.sales_view(ope, dims)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filter_reaches_parquet_scan(spark, data_dir):
    from refresco.plans import view_reports

    df = view_reports.sales_of_product(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(nombre), EqualTo(nombre,Burbuja Cola 600 ml)" in plan
