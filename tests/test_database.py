"""Versioned catalog tables, and the jobs that load and rewrite them."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from refresco import schemas
from refresco.operators.cleanse import cleanse_lines
from refresco.operators.dictionary import _cells, data_dictionary
from refresco.sources.tables import read_dimensions, read_table
from tests.helpers import multiset

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    folder = f"{data_dir}/odd"
    return read_table(spark, folder, "operaciones"), read_table(spark, folder, "ventas_crudas"), read_dimensions(spark, folder)


def _same(a, b) -> bool:
    return multiset(map(tuple, a.collect())) == multiset(map(tuple, b.collect()))


def test_dictionary_orders_by_value_and_counts_exactly(spark):
    rows = [(10, "b", None, True), (9, "B", None, None), (9, " b", None, False), (None, "", None, True)]
    table = spark.createDataFrame(rows, "n int, s string, d date, f boolean")
    found = {r["columna"]: tuple(r)[3:] for r in data_dictionary({"t": table, "none": table.limit(0).select("n")}).where("tabla = 't'").collect()}
    assert found == {
        "n": ("int", 4, 1, 2, "9", "10"), "s": ("string", 4, 0, 4, "", "b"),
        "d": ("date", 4, 4, 0, None, None), "f": ("boolean", 4, 1, 2, "false", "true")}
    empty = data_dictionary({"none": table.limit(0).select("n")}).collect()
    assert [tuple(r)[4:] for r in empty] == [(0, 0, 0, None, None)]
    with pytest.raises(TypeError):
        data_dictionary({"t": table.select(F.col("n").cast("double").alias("x"))})


def test_dictionary_writes_out_only_the_ends_of_numbers_and_dates(spark):
    table = spark.sql(
        "SELECT 12.50BD AS amount, DATE'0999-01-02' AS d, -3L AS n, 0.123456789012BD AS fine, true AS f UNION ALL "
        "SELECT 7.00BD, DATE'2024-02-29', 20L, 0.123456789013BD, false")
    found = {r["columna"]: tuple(r)[6:] for r in data_dictionary({"t": table}).collect()}
    assert found == {
        "amount": (2, "7.00", "12.50"), "d": (2, "0999-01-02", "2024-02-29"), "n": (2, "-3", "20"),
        "fine": (2, "0.123456789012", "0.123456789013"), "f": (2, "false", "true")}
    assert _cells(0, table.select("amount", "d", "n", "f")).where("texto IS NOT NULL").count() == 0
