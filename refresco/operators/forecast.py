"""Weekly demand forecast per department and product.

For every (department, product) series the units of all complete weeks since the
first sale of any series are taken, weeks without sales counting as zero, and a
least squares line over the week index is fitted with Spark's ``regr_slope`` and
``regr_intercept`` aggregates. The forecast for the next ``horizon_weeks``
weeks extends the line, floored at zero units. Cancelled lines (``ANULADO``)
are not demand and are left out.

The last week used is the last complete one: a week that the data ends in
the middle of would look like a drop in demand. ``forecast_backtest`` holds
out the last weeks, forecasts them from the weeks before and reports the
error per series.

Everything is a grouped aggregate or a per-series ``explode``; no series is
collected into one task and no two series are paired. The weekly table is
bounded by series times weeks, not by the number of sales, and is
checkpointed so the sales are scanned once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refresco.session import reliable_checkpoint

SERIES_KEYS = ["id_departamento", "id_producto"]


def weekly_units(rows: DataFrame) -> DataFrame:
    """Units per series and week (weeks start on Monday)."""
    demand = rows.where(
        F.col("fecha").isNotNull()
        & F.col("cantidad").isNotNull()
        & ~F.coalesce(F.col("estado") == "ANULADO", F.lit(False))
    )
    return demand.groupBy(*SERIES_KEYS, F.date_trunc("week", "fecha").cast("date").alias("semana")).agg(
        F.sum("cantidad").cast("double").alias("unidades"),
        F.max("fecha").alias("ultimo_dia"),
    )


def last_complete_week(weekly: DataFrame) -> dt.date | None:
    """Monday of the last week that ends on or before the last day with demand."""
    last_day = weekly.agg(F.max("ultimo_dia").alias("d")).first()["d"]
    if last_day is None:
        return None
    next_day = last_day + dt.timedelta(days=1)
    return next_day - dt.timedelta(days=next_day.weekday(), weeks=1)


def forecast_units(
    weekly: DataFrame,
    last_week: dt.date,
    horizon_weeks: int = 4,
) -> DataFrame:
    """Forecast rows for the ``horizon_weeks`` weeks after ``last_week``.

    Every series with demand up to ``last_week`` gets a forecast.
    """
    first_week = min(weekly.agg(F.min("semana").alias("s")).first()["s"] or last_week, last_week)
    history_weeks = (last_week - first_week).days // 7 + 1
    recent = weekly.where(F.col("semana").between(F.lit(first_week), F.lit(last_week)))
    series = recent.select(*SERIES_KEYS).distinct()
    grid = series.select(
        *SERIES_KEYS,
        F.explode(
            F.sequence(F.lit(first_week), F.lit(last_week), F.expr("INTERVAL 1 WEEK"))
        ).alias("semana"),
    )
    filled = grid.join(recent, SERIES_KEYS + ["semana"], "left").select(
        *SERIES_KEYS,
        (F.datediff("semana", F.lit(first_week)) / 7).cast("double").alias("t"),
        F.coalesce("unidades", F.lit(0.0)).alias("y"),
    )
    fitted = filled.groupBy(*SERIES_KEYS).agg(
        F.regr_slope("y", "t").alias("pendiente"),
        F.regr_intercept("y", "t").alias("intercepto"),
        F.avg("y").alias("media"),
    )
    ahead = fitted.select(
        *SERIES_KEYS,
        "pendiente",
        "intercepto",
        "media",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("horizonte"),
    )
    t_future = F.lit(float(history_weeks - 1)) + F.col("horizonte").cast("double")
    line = F.coalesce(
        F.col("intercepto") + F.col("pendiente") * t_future, F.col("media")
    )
    return ahead.select(
        *SERIES_KEYS,
        F.date_add(F.lit(last_week), F.col("horizonte") * 7).alias("semana"),
        F.col("horizonte").cast("int").alias("horizonte"),
        F.greatest(line, F.lit(0.0)).alias("unidades_previstas"),
    )


def _empty_forecast(weekly: DataFrame, horizon_weeks: int) -> DataFrame:
    return forecast_units(weekly, dt.date(1970, 1, 5), horizon_weeks).where(F.lit(False))


def demand_forecast(rows: DataFrame, horizon_weeks: int = 4) -> DataFrame:
    weekly = reliable_checkpoint(weekly_units(rows))
    last_week = last_complete_week(weekly)
    if last_week is None:
        return _empty_forecast(weekly, horizon_weeks)
    return forecast_units(weekly, last_week, horizon_weeks)


def forecast_backtest(rows: DataFrame, holdout_weeks: int = 4) -> DataFrame:
    """Error of the forecast on the last ``holdout_weeks`` complete weeks.

    The forecast is fitted on all weeks before the held-out ones and compared with what was sold, week by week; a series with no
    history is forecast as zero, and a week without sales counts as zero sold.
    Per series: units sold and forecast over the held-out weeks, the mean
    absolute error per week, the bias (mean forecast minus sold per week) and
    the weighted absolute percentage error (NULL when nothing was sold).
    """
    weekly = reliable_checkpoint(weekly_units(rows))
    last_week = last_complete_week(weekly)
    if last_week is None:
        predicted = _empty_forecast(weekly, holdout_weeks)
        last_week = dt.date(1970, 1, 5)
    else:
        cutoff = last_week - dt.timedelta(weeks=holdout_weeks)
        predicted = forecast_units(weekly, cutoff, holdout_weeks)
    first_held = last_week - dt.timedelta(weeks=holdout_weeks - 1)
    sold = weekly.where(F.col("semana").between(F.lit(first_held), F.lit(last_week)))
    pairs = predicted.select(*SERIES_KEYS, "semana", "unidades_previstas").join(
        sold.select(*SERIES_KEYS, "semana", "unidades"), SERIES_KEYS + ["semana"], "full"
    )
    pairs = pairs.select(
        *SERIES_KEYS,
        F.coalesce("unidades", F.lit(0.0)).alias("real"),
        F.coalesce("unidades_previstas", F.lit(0.0)).alias("prevista"),
    )
    per_series = pairs.groupBy(*SERIES_KEYS).agg(
        F.sum("real").alias("unidades_reales"),
        F.sum("prevista").alias("unidades_previstas"),
        F.sum(F.abs(F.col("prevista") - F.col("real"))).alias("_abs"),
    )
    return per_series.select(
        *SERIES_KEYS,
        F.lit(holdout_weeks).alias("semanas"),
        "unidades_reales",
        "unidades_previstas",
        (F.col("_abs") / holdout_weeks).alias("error_absoluto_medio"),
        ((F.col("unidades_previstas") - F.col("unidades_reales")) / holdout_weeks).alias("sesgo"),
        F.when(F.col("unidades_reales") != 0, F.col("_abs") / F.abs(F.col("unidades_reales"))).alias(
            "error_porcentual"
        ),
    )


# Reference SQL (DuckDB dialect) of the forecast and its backtest over the view
# rows ``vista`` (all complete weeks of history, 4 weeks ahead or held out), used by the
# tests as an independent check. ``w`` is the weekly demand, ``lw`` the last
# complete week.
_WEEKLY_DEMAND_SQL = """
, d AS (SELECT id_departamento, id_producto, fecha, cantidad FROM vista
        WHERE fecha IS NOT NULL AND cantidad IS NOT NULL
          AND NOT coalesce(estado = 'ANULADO', false))
, w AS (SELECT id_departamento, id_producto, CAST(date_trunc('week', fecha) AS DATE) AS semana,
               CAST(sum(cantidad) AS DOUBLE) AS unidades
        FROM d GROUP BY 1, 2, 3)
, lw AS (SELECT CAST(date_trunc('week', max(fecha) + INTERVAL 1 DAY) - INTERVAL 7 DAY AS DATE) AS ultima
         FROM d)
"""

# Least-squares line per series over all weeks up to ``corte``.
_FITTED_SQL = """
, h AS (SELECT corte, least((SELECT min(semana) FROM w), corte) AS primera FROM c)
, s AS (SELECT DISTINCT id_departamento, id_producto FROM w, h
        WHERE semana BETWEEN h.primera AND h.corte)
, g AS (SELECT s.id_departamento, s.id_producto, CAST(x.semana AS DATE) AS semana, h.primera
        FROM s, h, unnest(generate_series(CAST(h.primera AS TIMESTAMP), CAST(h.corte AS TIMESTAMP),
                                          INTERVAL 7 DAY)) AS x(semana))
, f AS (SELECT g.id_departamento, g.id_producto,
               CAST(date_diff('day', g.primera, g.semana) / 7 AS DOUBLE) AS t,
               coalesce(w.unidades, 0.0) AS y
        FROM g LEFT JOIN w USING (id_departamento, id_producto, semana))
, fit AS (SELECT id_departamento, id_producto, regr_slope(y, t) AS pendiente,
                 regr_intercept(y, t) AS intercepto, avg(y) AS media
          FROM f GROUP BY 1, 2)
, p AS (SELECT fit.id_departamento, fit.id_producto,
               CAST(h.corte + INTERVAL (7 * k) DAY AS DATE) AS semana, CAST(k AS INTEGER) AS horizonte,
               greatest(coalesce(intercepto + pendiente * (date_diff('day', h.primera, h.corte) / 7 + k), media), 0.0) AS unidades_previstas
        FROM fit, h, range(1, 5) AS r(k))
"""

DEMAND_FORECAST_SQL = (
    _WEEKLY_DEMAND_SQL
    + ", c AS (SELECT ultima AS corte FROM lw)\n"
    + _FITTED_SQL
    + "SELECT id_departamento, id_producto, semana, horizonte, unidades_previstas FROM p\n"
)

FORECAST_BACKTEST_SQL = (
    _WEEKLY_DEMAND_SQL
    + ", c AS (SELECT CAST(ultima - INTERVAL 28 DAY AS DATE) AS corte FROM lw)\n"
    + _FITTED_SQL
    + """
, sold AS (SELECT w.* FROM w, lw
           WHERE w.semana BETWEEN CAST(lw.ultima - INTERVAL 21 DAY AS DATE) AND lw.ultima)
, pairs AS (SELECT coalesce(p.id_departamento, sold.id_departamento) AS id_departamento,
                   coalesce(p.id_producto, sold.id_producto) AS id_producto,
                   coalesce(sold.unidades, 0.0) AS real, coalesce(p.unidades_previstas, 0.0) AS prevista
            FROM p FULL JOIN sold USING (id_departamento, id_producto, semana))
SELECT id_departamento, id_producto, 4 AS semanas,
       sum(real) AS unidades_reales, sum(prevista) AS unidades_previstas,
       sum(abs(prevista - real)) / 4 AS error_absoluto_medio,
       (sum(prevista) - sum(real)) / 4 AS sesgo,
       CASE WHEN sum(real) <> 0 THEN sum(abs(prevista - real)) / abs(sum(real)) END AS error_porcentual
FROM pairs GROUP BY 1, 2
"""
)
