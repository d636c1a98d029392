"""Sketch estimates within their stated errors, sampling and the forecast."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from refresco.operators import approx, forecast, view
from refresco.plans import view_reports
from refresco.sources.tables import read_dimensions, read_table


def test_distinct_products_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = view_reports._rows(spark, folder)
    est = approx.approx_distinct_products_by_municipality(rows)
    exact = rows.groupBy("id_municipio").agg(F.countDistinct("id_producto").alias("e"))
    for r in est.join(exact, "id_municipio", "full").collect():
        assert abs(r.productos_distintos - r.e) <= max(1, 0.05 * r.e)


def test_quantile_rank_error(spark, data_dir):
    rows = view_reports._rows(spark, f"{data_dir}/sf0.01")
    got = {r.id_departamento: r for r in approx.approx_sale_quantiles(rows).collect()}
    values = {}
    for r in rows.where("venta IS NOT NULL").select("id_departamento", "venta").collect():
        values.setdefault(r.id_departamento, []).append(r.venta)
    for dep, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[dep].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[dep], name)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_does_not_depend_on_file_layout(spark):
    rows = spark.range(20_000).selectExpr("id % 9000 AS a", "id % 3 AS b")
    one, other = (sorted(map(tuple, approx.audit_sample(rows.repartition(n), 0.05, 7).collect())) for n in (1, 7))
    assert one == other and 800 < len(one) < 1200


def test_sample_is_repeatable_and_bounded(spark, data_dir):
    rows = view_reports._rows(spark, f"{data_dir}/sf0.01")
    a = approx.audit_sample(rows, 0.01, 7).collect()
    b = approx.audit_sample(rows, 0.01, 7).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))
    n = rows.count()
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 2


def test_forecast_recovers_a_line(spark):
    start = dt.date(2024, 1, 1)
    weeks = [start + dt.timedelta(weeks=i) for i in range(30)]
    data = [(5, 1001, w, 10.0 + 2.0 * i) for i, w in enumerate(weeks)]
    weekly = spark.createDataFrame(data, "id_departamento int, id_producto long, semana date, unidades double")
    out = forecast.forecast_units(weekly, weeks[-1], horizon_weeks=4).collect()
    ts = np.arange(30, dtype=float)
    ys = np.array([r[3] for r in data])
    slope, intercept = np.polyfit(ts, ys, 1)
    for r in out:
        expected = intercept + slope * (29 + r.horizonte)
        assert abs(r.unidades_previstas - expected) < 1e-6
        assert r.semana == weeks[-1] + dt.timedelta(weeks=r.horizonte)


def _brute_backtest(rows, holdout, history):
    """Weekly sums, complete weeks, per-series least squares, by plain Python."""
    weekly, last_day = {}, None
    for dep, prod, day, qty, status in rows:
        if day is None or qty is None or status == "ANULADO":
            continue
        week = day - dt.timedelta(days=day.weekday())
        weekly[(dep, prod, week)] = weekly.get((dep, prod, week), 0.0) + qty
        last_day = day if last_day is None else max(last_day, day)
    nxt = last_day + dt.timedelta(days=1)
    last_week = nxt - dt.timedelta(days=nxt.weekday(), weeks=1)
    cutoff = last_week - dt.timedelta(weeks=holdout)
    first = cutoff - dt.timedelta(weeks=history - 1)
    held = [cutoff + dt.timedelta(weeks=h) for h in range(1, holdout + 1)]
    hist_weeks = [first + dt.timedelta(weeks=i) for i in range(history)]
    series = {(d, p) for d, p, _ in weekly}
    out = {}
    for d, p in series:
        ys = np.array([weekly.get((d, p, w), 0.0) for w in hist_weeks])
        has_history = any((d, p, w) in weekly for w in hist_weeks)
        sold = [weekly.get((d, p, w), 0.0) for w in held]
        if not has_history and not any((d, p, w) in weekly for w in held):
            continue
        if has_history:
            slope, intercept = np.polyfit(np.arange(history, dtype=float), ys, 1)
            pred = [max(0.0, intercept + slope * (history - 1 + h)) for h in range(1, holdout + 1)]
        else:
            pred = [0.0] * holdout
        err = sum(abs(a - b) for a, b in zip(pred, sold))
        out[(d, p)] = (sum(sold), sum(pred), err / holdout, (sum(pred) - sum(sold)) / holdout,
                       err / abs(sum(sold)) if sum(sold) != 0 else None)
    return out


def test_forecast_backtest_matches_brute_force(spark):
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(40 * 7):
        day = start + dt.timedelta(days=i)
        rows.append((5, 1001, day, 3 + i // 7, "ENTREGADO"))
        if i % 3 == 0:
            rows.append((8, 1002, day, 20 - (i % 5), "PENDIENTE"))
        if i >= 37 * 7:
            rows.append((11, 1003, day, 4, "ENTREGADO"))  # new in the held-out weeks
        if i < 30 * 7 and i % 7 == 0:
            rows.append((13, 1004, day, 6, "ENTREGADO"))  # sold only before
    # Odd rows: cancelled, missing date or quantity, a partial week at the end.
    rows += [
        (5, 1001, start + dt.timedelta(days=100), 500, "ANULADO"),
        (5, 1001, None, 9, "ENTREGADO"),
        (5, 1001, start + dt.timedelta(days=101), None, "ENTREGADO"),
        (5, 1001, start + dt.timedelta(days=40 * 7 + 1), 1000, "ENTREGADO"),
        (8, 1002, start + dt.timedelta(days=150), -7, None),
    ]
    df = spark.createDataFrame(
        rows, "id_departamento int, id_producto long, fecha date, cantidad int, estado string"
    )
    got = {(r.id_departamento, r.id_producto): r for r in forecast.forecast_backtest(df, 4).collect()}
    expected = _brute_backtest(rows, 4, 36)
    assert set(got) == set(expected)
    for key, (real, pred, mae, bias, wape) in expected.items():
        r = got[key]
        assert r.semanas == 4
        assert r.unidades_reales == real
        assert abs(r.unidades_previstas - pred) < 1e-6
        assert abs(r.error_absoluto_medio - mae) < 1e-6
        assert abs(r.sesgo - bias) < 1e-6
        assert (r.error_porcentual is None) == (wape is None)
        if wape is not None:
            assert abs(r.error_porcentual - wape) < 1e-9
    assert expected[(11, 1003)][1] == 0.0
    assert expected[(13, 1004)][4] is None


def test_sample_of_counted_rows_is_the_sample_of_the_rows(spark, data_dir):
    sales, dims = read_table(spark, f"{data_dir}/odd", "operaciones"), read_dimensions(spark, f"{data_dir}/odd")
    sales, dims = sales.union(sales), replace(dims, productos=dims.productos.union(dims.productos))
    counted = view.counted_sales_rows(sales, dims, "n")
    assert counted.where("n >= 4").count() == counted.count() == counted.drop("n").distinct().count()
    found = approx.audit_sample(counted, 0.3, 7, "n")
    expected = approx.audit_sample(view.sales_rows(sales, dims), 0.3, 7)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty() and not found.isEmpty()
