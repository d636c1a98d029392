"""CSV, JDBC and catalog round trips."""

from __future__ import annotations

import os

import pytest

from refresco import schemas
from refresco.sources.sales_files import read_sales_files


def test_sales_files_line_numbers(spark, scratch_dir):
    # Made-up distributor file with a quoted line break in one field.
    with open(os.path.join(scratch_dir, "ventas_1.csv"), "w", encoding="utf-8") as fh:
        fh.write(";".join(schemas.SALE_FIELDS) + "\n")
        fh.write('1;5;5001;1001;2024-01-01;2;"ENTRE\nGADO"\n')
        fh.write("2;5;5001;1001;2024-01-01; 3 ;\n")
    rows = read_sales_files(spark, scratch_dir).orderBy("num_linea").collect()
    assert [(r.archivo, r.num_linea) for r in rows] == [("ventas_1.csv", 2), ("ventas_1.csv", 4)]
    assert rows[0].estado == "ENTRE\nGADO" and rows[1].cantidad == " 3 " and rows[1].estado is None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sales_files_keep_quoted_fields_whole(spark, scratch_dir, ansi):
    # Made-up fields with everything that needs quotes in a CSV file.
    fields = ['a "b" c', 'x";y', "two\nlines", "ends in \\", None, "plain", "last"]
    quoted = ['"' + f.replace('"', '""') + '"' if f else "" for f in fields]
    with open(f"{scratch_dir}/ventas.csv", "w", encoding="utf-8") as file:
        file.write("h;" * 6 + "h\n" + ";".join(quoted) + "\n" + ";".join(["1"] * 7) + "\n")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = read_sales_files(spark, scratch_dir).orderBy("num_linea").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert [list(r)[2:] for r in rows] == [fields, ["1"] * 7]
    assert [r["num_linea"] for r in rows] == [2, 4]


def test_sales_files_are_read_in_byte_ranges(spark, scratch_dir):
    # Made-up files with quotes, line breaks and blank lines, one of them with CR LF, cut into many ranges.
    import csv
    import random

    rng = random.Random(2)
    texts = ["", " a ", 'b "q" b', "x;y", "two\nlines", "three\n\n\"lines", "ñandú\u00a0", '"', "\n", "5 in", "z" * 40]
    expected = []
    for name, end in (("ventas_1 ñ+.csv", "\n"), ("ventas_2.csv", "\r\n")):
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8", newline="") as file:
            file.write(";".join(schemas.SALE_FIELDS) + end)
            number = 2
            writer = csv.writer(file, delimiter=";", lineterminator=end)
            for i in range(3_000):
                if i % 50 == 7:
                    file.write(end)
                    number += 1
                elif i % 50 == 9:
                    # A quote inside an unquoted field is text like any other.
                    file.write(f'{i};5" ;3;;;;{end}')
                    expected.append((name, number, str(i), '5" ', "3", None, None, None, None))
                    number += 1
                row = [str(i), *(rng.choice(texts) for _ in range(6))]
                writer.writerow(row)
                expected.append((name, number, *(f or None for f in row)))
                number += 1 + sum(f.count("\n") for f in row)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = read_sales_files(spark, scratch_dir)
        assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 20
        found = [tuple(r) for r in lines.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(found, key=str) == sorted(expected, key=str)
