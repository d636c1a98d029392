"""Streaming jobs: restart from a checkpoint gives the batch result."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from refresco.operators.cleanse import cleanse_lines
from refresco.operators.region import add_region_id
from refresco.sources.tables import read_dimensions, read_table
from refresco.streaming import feed


def test_stream_etl_restart_matches_batch(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    raw = read_table(spark, folder, "ventas_crudas")
    dims = read_dimensions(spark, folder)
    source = os.path.join(scratch_dir, "fuente")
    cut = raw.select(F.expr("percentile_approx(recibido_en, 0.5)")).first()[0]
    targets = feed.StreamTargets(
        checkpoint=os.path.join(scratch_dir, "cp"),
        clean=os.path.join(scratch_dir, "clean"),
        rejects=os.path.join(scratch_dir, "rejects"),
        daily=os.path.join(scratch_dir, "daily"),
    )
    for part in (raw.where(F.col("recibido_en") < cut), raw.where(F.col("recibido_en") >= cut)):
        part.coalesce(1).write.mode("append").parquet(source)
        feed.run_cleansed_feed_stream(spark, source, dims, targets)
    batch = cleanse_lines(raw, dims)
    expected = add_region_id(batch.clean, dims.departamentos)
    got = feed.read_stream_clean(spark, targets.clean)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    rejects = feed.read_stream_rejects(spark, targets.rejects)
    assert rejects.exceptAll(batch.rejected).count() == 0
    assert batch.rejected.exceptAll(rejects).count() == 0
    daily = feed.read_daily_sales(spark, targets.daily)
    assert daily.agg(F.sum("lineas")).first()[0] == batch.clean.count()


def test_ingest_drops_redelivered_copies(spark, data_dir, scratch_dir):
    raw = read_table(spark, f"{data_dir}/sf0.001", "ventas_crudas")
    source = os.path.join(scratch_dir, "fuente")
    landing, cp = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "cp")
    raw.coalesce(1).write.mode("append").parquet(source)
    feed.ingest_raw_feed(spark, source, landing, cp)
    raw.limit(100).coalesce(1).write.mode("append").parquet(source)
    feed.ingest_raw_feed(spark, source, landing, cp)
    got = feed.read_landing(spark, landing)
    assert got.count() == raw.select("archivo", "num_linea").distinct().count()
    assert got.exceptAll(raw.distinct()).count() == 0


def test_ingest_drops_copies_in_later_files(spark, scratch_dir):
    # Made-up lines: three files a day apart; the third redelivers a line of the
    # second and one of the first, each copy with its original's arrival time.
    def line(archivo, n, day, hour):
        return (archivo, n, dt.datetime(2024, 3, day, hour), str(n), "5", "5001", "1001",
                "2024-03-01", "1", "ENTREGADO")

    first = [line("a.csv", n, 1, 8) for n in range(2, 6)]
    second = [line("b.csv", n, 2, 9) for n in range(2, 5)]
    third = [line("c.csv", n, 5, 10) for n in range(2, 4)] + [second[0], first[0]]
    source = os.path.join(scratch_dir, "fuente")
    landing, cp = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "cp")
    for rows in (first, second, third):
        spark.createDataFrame(rows, feed.schemas.VENTAS_CRUDAS).coalesce(1).write.mode(
            "append"
        ).parquet(source)
        feed.ingest_raw_feed(spark, source, landing, cp)
    got = sorted((r.archivo, r.num_linea) for r in feed.read_landing(spark, landing).collect())
    assert got == sorted({(r[0], r[1]) for r in first + second + third})


def test_stream_etl_on_rocksdb_state(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    raw = read_table(spark, folder, "ventas_crudas")
    dims = read_dimensions(spark, folder)
    source = os.path.join(scratch_dir, "fuente")
    targets = feed.StreamTargets(
        checkpoint=os.path.join(scratch_dir, "cp"), rejects=os.path.join(scratch_dir, "rejects")
    )
    before = spark.conf.get(feed.STATE_STORE_PROVIDER, None)
    try:
        spark.conf.unset(feed.STATE_STORE_PROVIDER)
        assert feed.use_rocksdb_state(spark) == feed.ROCKSDB_PROVIDER
        raw.coalesce(1).write.parquet(source)
        query = feed.run_cleansed_feed_stream(spark, source, dims, targets)
        metrics = [op["customMetrics"] for p in query.recentProgress for op in p["stateOperators"]]
        assert metrics and all("rocksdbGetCount" in m for m in metrics)
    finally:
        if before:
            spark.conf.set(feed.STATE_STORE_PROVIDER, before)
        else:
            spark.conf.unset(feed.STATE_STORE_PROVIDER)
    rejects = feed.read_stream_rejects(spark, targets.rejects)
    expected = cleanse_lines(raw, dims).rejected
    assert rejects.exceptAll(expected).count() == 0 and expected.exceptAll(rejects).count() == 0


def test_an_earlier_copy_that_arrives_later_corrects_the_outputs(spark, data_dir, scratch_dir):
    # Files come in reverse order of arrival, cut so that copies are in different ones.
    folder = f"{data_dir}/odd"
    raw, dims = read_table(spark, folder, "ventas_crudas"), read_dimensions(spark, folder)
    # Made up for the test: a rejected line whose first copy comes last.
    late = [("z.csv", 2, dt.datetime(2024, 5, 1, 9, 30)), ("b.csv", 7, dt.datetime(2024, 5, 1, 7, 30)), ("a.csv", 9, dt.datetime(2024, 5, 1, 7, 30))]
    lines = spark.createDataFrame([(*origin, "x", "5", "5001", "1001", "2024-05-01", "1", "ENTREGADO") for origin in late], raw.schema)
    cut = raw.select(F.percentile_approx("recibido_en", F.array(F.lit(0.3), F.lit(0.7)))).first()[0]
    parts = [
        raw.where(F.col("recibido_en") > cut[1]).union(lines.where("archivo = 'z.csv'")),
        raw.where((F.col("recibido_en") > cut[0]) & (F.col("recibido_en") <= cut[1])).union(lines.where("archivo = 'b.csv'")),
        raw.where(F.col("recibido_en") <= cut[0]).union(lines.where("archivo = 'a.csv'")),
    ]
    targets = feed.StreamTargets(**{name: os.path.join(scratch_dir, name) for name in (
        "checkpoint", "clean", "rejects", "daily", "rejects_by_hour")})
    for part in parts:
        part.write.mode("append").parquet(f"{scratch_dir}/source")
        feed.run_cleansed_feed_stream(spark, f"{scratch_dir}/source", dims, targets)
    batch = cleanse_lines(raw.union(lines), dims)
    hour = F.date_trunc("hour", "recibido_en").cast("timestamp_ntz").alias("hora")
    pairs = {
        "clean": (feed.read_stream_clean(spark, targets.clean), add_region_id(batch.clean, dims.departamentos)),
        "rejects": (feed.read_stream_rejects(spark, targets.rejects), batch.rejected),
        "hours": (feed.read_rejects_by_hour(spark, targets.rejects_by_hour),
                  batch.rejected.groupBy(hour, "reject_reason").agg(F.count("*").alias("lineas"))),
        "days": (feed.read_daily_sales(spark, targets.daily), batch.clean.groupBy("fecha", "id_departamento").agg(
            F.count("*").alias("lineas"), F.sum("cantidad").alias("unidades"))),
    }
    for name, (found, expected) in pairs.items():
        assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0, name


def test_state_keeps_text_and_origin_only_where_needed(spark, data_dir):
    dims = read_dimensions(spark, f"{data_dir}/sf0.001")
    lines = read_table(spark, f"{data_dir}/sf0.001", "ventas_crudas")
    held = feed.distinct_lines_stream(lines, dims)
    clean, rejected = held.where("reject_reason IS NULL"), held.where("reject_reason IS NOT NULL")
    assert clean.count() == cleanse_lines(lines, dims).clean.count()
    assert clean.where("archivo IS NOT NULL OR num_linea IS NOT NULL OR recibido_en IS NOT NULL").isEmpty()
    assert not clean.where("texto IS NULL").isEmpty()
    assert not rejected.isEmpty() and rejected.where("archivo IS NULL").isEmpty()


def test_the_state_is_a_hash_per_line_that_tells_fields_apart(spark, data_dir, scratch_dir):
    # Made up for the test: two rejected lines with the same text in different fields.
    when = dt.datetime(2024, 5, 1, 7, 30)
    lines = spark.createDataFrame([
        ("a.csv", 2, when, None, "5", None, "1001", "2024-05-01", "1", "ENTREGADO"),
        ("a.csv", 3, when, None, None, "5", "1001", "2024-05-01", "1", "ENTREGADO"),
    ], feed.schemas.VENTAS_CRUDAS)
    lines.write.parquet(f"{scratch_dir}/source")
    targets = feed.StreamTargets(checkpoint=f"{scratch_dir}/cp", rejects_by_hour=f"{scratch_dir}/hours")
    dims = read_dimensions(spark, f"{data_dir}/sf0.001")
    query = feed.run_cleansed_feed_stream(spark, f"{scratch_dir}/source", dims, targets)
    assert {op["operatorName"] for p in query.recentProgress for op in p["stateOperators"]} == {"dedupe"}
    assert [r["lineas"] for r in feed.read_rejects_by_hour(spark, targets.rejects_by_hour).collect()] == [2]


def test_state_holds_no_clean_lines_if_only_rejects_are_written(spark, data_dir, scratch_dir):
    # Made up for the test: a clean line and a rejected one.
    when, dims = dt.datetime(2024, 5, 1, 7, 30), read_dimensions(spark, f"{data_dir}/sf0.001")
    town, product = dims.municipios.first(), dims.productos.first()
    keys = (str(dims.departamentos.first()["id_departamento"]), str(town["id_municipio"]), str(product["id_producto"]))
    lines = [("a.csv", 2, when, "1", *keys, "2024-05-01", "1", "ENTREGADO"), ("a.csv", 3, when, "x", *keys, "2024-05-01", "1", "ENTREGADO")]
    spark.createDataFrame(lines, feed.schemas.VENTAS_CRUDAS).coalesce(1).write.parquet(f"{scratch_dir}/source")

    def rows_held(**targets):
        paths = {name: f"{scratch_dir}/{name}" for name in targets}
        query = feed.run_cleansed_feed_stream(
            spark, f"{scratch_dir}/source", dims, feed.StreamTargets(checkpoint=f"{scratch_dir}/cp-{len(targets)}", **paths))
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    assert rows_held(rejects_by_hour=True) == 1
    assert rows_held(clean=True, rejects=True) == 2
    assert [r["lineas"] for r in feed.read_rejects_by_hour(spark, f"{scratch_dir}/rejects_by_hour").collect()] == [1]
    assert [r["num_linea"] for r in feed.read_stream_rejects(spark, f"{scratch_dir}/rejects").collect()] == [3]
