"""Sales reports over the rows of the sales view.

Every report starts from the unordered view rows (the global sort is never
needed under an aggregate) and uses hash aggregates, whose partial map-side
step keeps hot products and municipalities from concentrating rows in one
task. Ranking windows run only over already aggregated groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refresco import schemas


def _totals(with_lines: bool = True):
    aggs = [F.count(F.lit(1)).alias("lineas")] if with_lines else []
    return aggs + [
        F.sum("cantidad").cast("bigint").alias("unidades"),
        F.sum("venta").cast(schemas.AMOUNT_SUM).alias("venta_total"),
    ]


def _summed_totals():
    """Totals of rows that hold totals already."""
    return [
        F.sum("lineas").alias("lineas"),
        F.sum("unidades").alias("unidades"),
        F.sum("venta_total").cast(schemas.AMOUNT_SUM).alias("venta_total"),
    ]


def with_region(rows: DataFrame, dep: DataFrame) -> DataFrame:
    """View rows with ``id_region`` of their department (NULL if none)."""
    from refresco.operators.region import region_lookup

    lookup = region_lookup(dep)
    return rows.join(lookup, "id_departamento", "left")


def sales_by_department(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("id_departamento", "departamento").agg(
        *_totals(), F.count_if(F.col("venta").isNull()).alias("lineas_sin_valor")
    )
    return grouped.select(
        "id_departamento", "departamento", "lineas", "unidades", "venta_total", "lineas_sin_valor"
    )


def sales_by_region(rows: DataFrame, dep: DataFrame, regions: DataFrame) -> DataFrame:
    grouped = with_region(rows, dep).groupBy("id_region").agg(*_totals())
    names = (
        regions.groupBy("id_region").agg(F.min("nombre").alias("region"))
    )
    return grouped.join(names, "id_region", "left").select(
        "id_region", "region", "lineas", "unidades", "venta_total"
    )


def sales_by_municipality(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id_municipio", "municipio").agg(*_totals())


def sales_by_product(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id_producto", "producto", "precio").agg(*_totals())


def sales_by_status(rows: DataFrame) -> DataFrame:
    return rows.groupBy("estado").agg(*_totals())


def monthly_sales_by_department(rows: DataFrame) -> DataFrame:
    monthly = rows.withColumn("mes", F.trunc("fecha", "month"))
    return monthly.groupBy("mes", "id_departamento").agg(*_totals())


def daily_sales(rows: DataFrame) -> DataFrame:
    return rows.groupBy("fecha").agg(
        *_totals(), F.countDistinct("id_departamento").alias("departamentos")
    )


def geo_rollup(rows: DataFrame, dep: DataFrame) -> DataFrame:
    """Totals per municipality, department, region and overall.

    Sales are summed per municipality first, so only those totals are repeated per level.
    """
    finest = rows.groupBy("id_departamento", "id_municipio").agg(*_totals())
    grouped = (
        with_region(finest, dep)
        .rollup("id_region", "id_departamento", "id_municipio")
        .agg(*_summed_totals(), F.grouping_id().alias("_gid"))
    )
    level = (
        F.when(F.col("_gid") == 0, "municipio")
        .when(F.col("_gid") == 1, "departamento")
        .when(F.col("_gid") == 3, "region")
        .otherwise("total")
    )
    return grouped.select(
        level.alias("nivel"),
        "id_region",
        "id_departamento",
        "id_municipio",
        "lineas",
        "unidades",
        "venta_total",
    )


def product_region_cube(rows: DataFrame, dep: DataFrame) -> DataFrame:
    """Totals over every combination of region and flavour (``rows`` has ``sabor``)."""
    finest = rows.groupBy("id_departamento", "sabor").agg(*_totals())
    grouped = (
        with_region(finest, dep)
        .cube("id_region", "sabor")
        .agg(
            *_summed_totals(),
            F.grouping("id_region").alias("_gr"),
            F.grouping("sabor").alias("_gs"),
        )
    )
    return grouped.select(
        "id_region",
        "sabor",
        (F.col("_gr") == 0).alias("por_region"),
        (F.col("_gs") == 0).alias("por_sabor"),
        "lineas",
        "unidades",
        "venta_total",
    )


def department_share(rows: DataFrame) -> DataFrame:
    """Each department's share of the national amount (rows with a value only)."""
    per_department = (
        rows.where(F.col("venta").isNotNull())
        .groupBy("id_departamento")
        .agg(F.sum("venta").cast(schemas.AMOUNT_SUM).alias("venta_total"))
    )
    # One row per department: the national total is a window over a small result.
    national = F.sum("venta_total").over(Window.partitionBy())
    return per_department.select(
        "id_departamento",
        "venta_total",
        F.when(national != 0, F.col("venta_total").cast("double") / national.cast("double"))
        .alias("participacion"),
    )


def top_products_per_department(rows: DataFrame, places: int = 5) -> DataFrame:
    totals = (
        rows.groupBy("id_departamento", "id_producto", "producto")
        .agg(F.sum("venta").cast(schemas.AMOUNT_SUM).alias("venta_total"))
        .where(F.col("venta_total").isNotNull())
    )
    place = F.rank().over(
        Window.partitionBy("id_departamento").orderBy(F.col("venta_total").desc())
    )
    ranked = totals.withColumn("puesto", place.cast("int"))
    return ranked.where(F.col("puesto") <= places).select(
        "id_departamento", "puesto", "id_producto", "producto", "venta_total"
    )


def top_municipalities_per_region(rows: DataFrame, dep: DataFrame, places: int = 10) -> DataFrame:
    totals = (
        with_region(rows, dep)
        .groupBy("id_region", "id_municipio")
        .agg(F.sum("cantidad").cast("bigint").alias("unidades"))
        .where(F.col("unidades").isNotNull())
    )
    place = F.rank().over(Window.partitionBy("id_region").orderBy(F.col("unidades").desc()))
    ranked = totals.withColumn("puesto", place.cast("int"))
    return ranked.where(F.col("puesto") <= places).select(
        "id_region", "puesto", "id_municipio", "unidades"
    )


def cumulative_sales_by_department(rows: DataFrame) -> DataFrame:
    daily = (
        rows.where(F.col("fecha").isNotNull())
        .groupBy("id_departamento", "fecha")
        .agg(F.sum("venta").cast(schemas.AMOUNT_SUM).alias("venta_dia"))
    )
    running = Window.partitionBy("id_departamento").orderBy("fecha").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "id_departamento",
        "fecha",
        "venta_dia",
        F.sum("venta_dia").over(running).cast("decimal(38,2)").alias("venta_acumulada"),
    )


def month_over_month_growth(rows: DataFrame) -> DataFrame:
    monthly = monthly_sales_by_department(rows).where(F.col("mes").isNotNull())
    by_month = Window.partitionBy("id_departamento").orderBy("mes")
    previous = monthly.select(
        "id_departamento",
        "mes",
        "venta_total",
        F.lag("mes").over(by_month).alias("_mes_previo"),
        F.lag("venta_total").over(by_month).alias("_venta_previa"),
    )
    prior = F.when(
        F.col("_mes_previo") == F.add_months(F.col("mes"), -1), F.col("_venta_previa")
    )
    growth = F.when(
        prior.isNotNull() & (prior != 0) & F.col("venta_total").isNotNull(),
        F.col("venta_total").cast("double") / prior.cast("double") - F.lit(1.0),
    )
    return previous.select(
        "id_departamento",
        "mes",
        "venta_total",
        prior.alias("venta_mes_anterior"),
        growth.alias("crecimiento"),
    )


def cancellation_rate_by_product(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("id_producto", "producto").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.count_if(F.col("estado") == "ANULADO").alias("anuladas"),
    )
    return grouped.withColumn(
        "tasa_anulacion", F.col("anuladas").cast("double") / F.col("lineas").cast("double")
    )


def monthly_region_pivot(rows: DataFrame, dep: DataFrame, regions=(1, 2, 3, 4, 5, 6)) -> DataFrame:
    """Monthly amounts per region side by side; other or missing regions together."""
    dated = with_region(rows.where(F.col("fecha").isNotNull()), dep).withColumn(
        "mes", F.trunc("fecha", "month")
    )
    cells = [
        F.sum(F.when(F.col("id_region") == r, F.col("venta")))
        .cast(schemas.AMOUNT_SUM)
        .alias(f"venta_region_{r}")
        for r in regions
    ]
    other = F.sum(
        F.when(F.col("id_region").isNull() | ~F.col("id_region").isin(*regions), F.col("venta"))
    ).cast(schemas.AMOUNT_SUM)
    return dated.groupBy("mes").agg(*cells, other.alias("venta_otra_region"))


# Reference SQL for the reports, over the view rows named ``vista``.
_VIEW_CTE = "WITH vista AS ({rows})\n"

SALES_BY_DEPARTMENT_SQL = """
SELECT id_departamento, departamento, count(*) AS lineas,
       CAST(sum(cantidad) AS BIGINT) AS unidades,
       CAST(sum(venta) AS DECIMAL(33,2)) AS venta_total,
       count(*) FILTER (WHERE venta IS NULL) AS lineas_sin_valor
FROM vista GROUP BY id_departamento, departamento
"""

SALES_BY_REGION_SQL = """
SELECT d.id_region, r.region, count(*) AS lineas,
       CAST(sum(v.cantidad) AS BIGINT) AS unidades,
       CAST(sum(v.venta) AS DECIMAL(33,2)) AS venta_total
FROM vista v
LEFT JOIN (SELECT id_departamento, min(id_region) AS id_region
           FROM departamentos GROUP BY id_departamento) d USING (id_departamento)
LEFT JOIN (SELECT id_region, min(nombre) AS region FROM regiones GROUP BY id_region) r
  ON r.id_region = d.id_region
GROUP BY d.id_region, r.region
"""

SALES_BY_MUNICIPALITY_SQL = """
SELECT id_municipio, municipio, count(*) AS lineas,
       CAST(sum(cantidad) AS BIGINT) AS unidades,
       CAST(sum(venta) AS DECIMAL(33,2)) AS venta_total
FROM vista GROUP BY id_municipio, municipio
"""

SALES_BY_PRODUCT_SQL = """
SELECT id_producto, producto, precio, count(*) AS lineas,
       CAST(sum(cantidad) AS BIGINT) AS unidades,
       CAST(sum(venta) AS DECIMAL(33,2)) AS venta_total
FROM vista GROUP BY id_producto, producto, precio
"""

SALES_BY_STATUS_SQL = """
SELECT estado, count(*) AS lineas,
       CAST(sum(cantidad) AS BIGINT) AS unidades,
       CAST(sum(venta) AS DECIMAL(33,2)) AS venta_total
FROM vista GROUP BY estado
"""

MONTHLY_SALES_BY_DEPARTMENT_SQL = """
SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, id_departamento, count(*) AS lineas,
       CAST(sum(cantidad) AS BIGINT) AS unidades,
       CAST(sum(venta) AS DECIMAL(33,2)) AS venta_total
FROM vista GROUP BY 1, 2
"""

DAILY_SALES_SQL = """
SELECT fecha, count(*) AS lineas,
       CAST(sum(cantidad) AS BIGINT) AS unidades,
       CAST(sum(venta) AS DECIMAL(33,2)) AS venta_total,
       count(DISTINCT id_departamento) AS departamentos
FROM vista GROUP BY fecha
"""

_REGION_ROWS = """
vr AS (SELECT v.*, d.id_region FROM vista v
       LEFT JOIN (SELECT id_departamento, min(id_region) AS id_region
                  FROM departamentos GROUP BY id_departamento) d USING (id_departamento))
"""

GEO_ROLLUP_SQL = (
    ", "
    + _REGION_ROWS
    + """
SELECT CASE grouping(id_region, id_departamento, id_municipio)
         WHEN 0 THEN 'municipio' WHEN 1 THEN 'departamento'
         WHEN 3 THEN 'region' ELSE 'total' END AS nivel,
       id_region, id_departamento, id_municipio, count(*) AS lineas,
       CAST(sum(cantidad) AS BIGINT) AS unidades,
       CAST(sum(venta) AS DECIMAL(33,2)) AS venta_total
FROM vr GROUP BY ROLLUP (id_region, id_departamento, id_municipio)
"""
)

PRODUCT_REGION_CUBE_SQL = """
, vr AS (
  SELECT ope.cantidad, CAST(ope.cantidad * pro.precio AS DECIMAL(23,2)) AS venta,
         pro.sabor, d.id_region
  FROM operaciones ope
  JOIN departamentos dep ON dep.id_departamento = ope.id_departamento
  JOIN municipios mun ON mun.id_municipio = ope.id_municipio
  JOIN productos pro ON pro.id_producto = ope.id_producto
  LEFT JOIN (SELECT id_departamento, min(id_region) AS id_region
             FROM departamentos GROUP BY id_departamento) d
    ON d.id_departamento = ope.id_departamento)
SELECT id_region, sabor, grouping(id_region) = 0 AS por_region,
       grouping(sabor) = 0 AS por_sabor, count(*) AS lineas,
       CAST(sum(cantidad) AS BIGINT) AS unidades,
       CAST(sum(venta) AS DECIMAL(33,2)) AS venta_total
FROM vr GROUP BY CUBE (id_region, sabor)
"""

DEPARTMENT_SHARE_SQL = """
SELECT id_departamento, CAST(sum(venta) AS DECIMAL(33,2)) AS venta_total,
       CASE WHEN sum(sum(venta)) OVER () <> 0
            THEN CAST(sum(venta) AS DOUBLE) / CAST(sum(sum(venta)) OVER () AS DOUBLE) END
         AS participacion
FROM vista WHERE venta IS NOT NULL GROUP BY id_departamento
"""

TOP_PRODUCTS_PER_DEPARTMENT_SQL = """
SELECT * FROM (
  SELECT id_departamento,
         CAST(rank() OVER (PARTITION BY id_departamento ORDER BY venta_total DESC) AS INTEGER)
           AS puesto,
         id_producto, producto, venta_total
  FROM (SELECT id_departamento, id_producto, producto,
               CAST(sum(venta) AS DECIMAL(33,2)) AS venta_total
        FROM vista GROUP BY 1, 2, 3) t
  WHERE venta_total IS NOT NULL) r
WHERE puesto <= 5
"""

TOP_MUNICIPALITIES_PER_REGION_SQL = (
    ", "
    + _REGION_ROWS
    + """
SELECT * FROM (
  SELECT id_region,
         CAST(rank() OVER (PARTITION BY id_region ORDER BY unidades DESC) AS INTEGER) AS puesto,
         id_municipio, unidades
  FROM (SELECT id_region, id_municipio, CAST(sum(cantidad) AS BIGINT) AS unidades
        FROM vr GROUP BY 1, 2) t
  WHERE unidades IS NOT NULL) r
WHERE puesto <= 10
"""
)

CUMULATIVE_SALES_BY_DEPARTMENT_SQL = """
SELECT id_departamento, fecha, venta_dia,
       CAST(sum(venta_dia) OVER (PARTITION BY id_departamento ORDER BY fecha
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS venta_acumulada
FROM (SELECT id_departamento, fecha, CAST(sum(venta) AS DECIMAL(33,2)) AS venta_dia
      FROM vista WHERE fecha IS NOT NULL GROUP BY 1, 2) d
"""

MONTH_OVER_MONTH_GROWTH_SQL = """
, m AS (SELECT id_departamento, CAST(date_trunc('month', fecha) AS DATE) AS mes,
               CAST(sum(venta) AS DECIMAL(33,2)) AS venta_total
        FROM vista WHERE fecha IS NOT NULL GROUP BY 1, 2)
SELECT m.id_departamento, m.mes, m.venta_total, p.venta_total AS venta_mes_anterior,
       CASE WHEN p.venta_total <> 0 AND m.venta_total IS NOT NULL
            THEN CAST(m.venta_total AS DOUBLE) / CAST(p.venta_total AS DOUBLE) - 1 END
         AS crecimiento
FROM m LEFT JOIN m p
  ON p.id_departamento = m.id_departamento
 AND p.mes = CAST(m.mes - INTERVAL 1 MONTH AS DATE)
"""

CANCELLATION_RATE_BY_PRODUCT_SQL = """
SELECT id_producto, producto, count(*) AS lineas,
       count(*) FILTER (WHERE estado = 'ANULADO') AS anuladas,
       CAST(count(*) FILTER (WHERE estado = 'ANULADO') AS DOUBLE) / count(*) AS tasa_anulacion
FROM vista GROUP BY id_producto, producto
"""

MONTHLY_REGION_PIVOT_SQL = (
    ", "
    + _REGION_ROWS
    + """
SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes,
       CAST(sum(venta) FILTER (WHERE id_region = 1) AS DECIMAL(33,2)) AS venta_region_1,
       CAST(sum(venta) FILTER (WHERE id_region = 2) AS DECIMAL(33,2)) AS venta_region_2,
       CAST(sum(venta) FILTER (WHERE id_region = 3) AS DECIMAL(33,2)) AS venta_region_3,
       CAST(sum(venta) FILTER (WHERE id_region = 4) AS DECIMAL(33,2)) AS venta_region_4,
       CAST(sum(venta) FILTER (WHERE id_region = 5) AS DECIMAL(33,2)) AS venta_region_5,
       CAST(sum(venta) FILTER (WHERE id_region = 6) AS DECIMAL(33,2)) AS venta_region_6,
       CAST(sum(venta) FILTER (WHERE id_region IS NULL OR id_region NOT IN (1, 2, 3, 4, 5, 6))
            AS DECIMAL(33,2)) AS venta_otra_region
FROM vr WHERE fecha IS NOT NULL GROUP BY 1
"""
)


def over_view_rows(report_sql: str, rows_sql: str) -> str:
    """A report's SQL preceded by the view rows as the CTE ``vista``."""
    return _VIEW_CTE.format(rows=rows_sql) + report_sql.lstrip()
