"""Reports over the cleansed raw feed: lateness, corrections, reconciliation.

All of them start from :class:`refresco.operators.cleanse.Cleansed`, so the
feed is normalized, folded and validated once. Per-id and per-file results are
hash aggregates with map-side partial aggregation: a sale id or a file that
holds a large share of the lines is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refresco import schemas
from refresco.operators.cleanse import CLEANSE_LOADED_OPERATIONS_SQL, VALIDATED_LINES_SQL, Cleansed
from refresco.operators.view import view_rows_sql

CHANGE_COLUMNS = ["id_departamento", "id_municipio", "id_producto", "fecha", "cantidad", "estado"]


def late_arrivals(cleansed: Cleansed, min_days: int = 2) -> DataFrame:
    """Clean lines received more than ``min_days`` calendar days after their sale date."""
    lines = cleansed.clean_with_origin.select(
        "archivo",
        "num_linea",
        "id_registro",
        "fecha",
        "recibido_en",
        F.datediff(F.to_date("recibido_en"), F.col("fecha")).alias("dias_retraso"),
    )
    return lines.where(F.col("dias_retraso") > min_days)


def _latest(*fields: str):
    return F.max(F.struct("recibido_en", "archivo", "num_linea", *fields))


def latest_versions(cleansed: Cleansed) -> DataFrame:
    """Per sale id, the latest clean line (greatest arrival, then file, then line)."""
    per_id = cleansed.clean_with_origin.groupBy("id_registro").agg(
        _latest(*CHANGE_COLUMNS).alias("_v")
    )
    return per_id.select(
        "id_registro",
        *[F.col(f"_v.{c}").alias(c) for c in CHANGE_COLUMNS],
        F.col("_v.recibido_en").alias("recibido_en"),
        F.col("_v.archivo").alias("archivo"),
        F.col("_v.num_linea").alias("num_linea"),
    )


def corrections_history(cleansed: Cleansed) -> DataFrame:
    """Sale ids on two or more clean lines, with their version count and final state."""
    per_id = cleansed.clean_with_origin.groupBy("id_registro").agg(
        F.count(F.lit(1)).alias("n_versiones"),
        F.min("recibido_en").alias("primera_recepcion"),
        F.max("recibido_en").alias("ultima_recepcion"),
        _latest("estado", "cantidad").alias("_v"),
    )
    return per_id.where(F.col("n_versiones") >= 2).select(
        "id_registro",
        "n_versiones",
        "primera_recepcion",
        "ultima_recepcion",
        F.col("_v.estado").alias("estado_final"),
        F.col("_v.cantidad").alias("cantidad_final"),
    )


def etl_reconciliation(raw: DataFrame, cleansed: Cleansed) -> DataFrame:
    """Per received file: lines in, copies dropped, clean and rejected lines.

    Copies dropped are counted in their own file as the lines of that file that
    were not the kept copy: ``duplicadas = lineas - limpias - rechazadas``.
    """
    lines = raw.groupBy("archivo").agg(F.count(F.lit(1)).alias("lineas"))
    kept = cleansed.validated.groupBy("archivo").agg(
        F.count_if(F.col("reject_reason").isNull()).alias("limpias"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rechazadas"),
    )
    joined = lines.join(kept, "archivo", "left").select(
        "archivo",
        "lineas",
        F.coalesce("limpias", F.lit(0)).alias("limpias"),
        F.coalesce("rechazadas", F.lit(0)).alias("rechazadas"),
    )
    return joined.select(
        "archivo",
        "lineas",
        (F.col("lineas") - F.col("limpias") - F.col("rechazadas")).alias("duplicadas"),
        "limpias",
        "rechazadas",
    )


def file_number(archivo: Column) -> Column:
    """The digits after ``ventas_distribuidora_`` in a file's name, NULL without any."""
    return F.regexp_extract(archivo, "ventas_distribuidora_([0-9]+)", 1).try_cast("bigint")


def sales_by_distributor(raw: DataFrame, cleansed: Cleansed, files: DataFrame) -> DataFrame:
    """Per distributor: lines received, clean lines and their units.

    Lines are counted per file first, then a file's distributor is looked up in the
    register ``files``. All files without a distributor are one row.
    """
    lines = raw.groupBy("archivo").agg(F.count("*").alias("lineas"))
    clean = cleansed.clean_with_origin.groupBy("archivo").agg(
        F.count("*").alias("limpias"), F.sum("cantidad").alias("unidades"))
    per_file = lines.join(clean, "archivo", "left").withColumn("id_archivo", file_number(F.col("archivo")))
    return per_file.join(files, "id_archivo", "left").groupBy("id_distribuidora").agg(
        F.sum("lineas").alias("lineas"), F.coalesce(F.sum("limpias"), F.lit(0)).alias("limpias"),
        F.sum("unidades").alias("unidades"))


def reject_reason_summary(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("lineas"), F.countDistinct("archivo").alias("archivos")
    )


def feed_vs_loaded_diff(loaded: DataFrame, versions: DataFrame) -> DataFrame:
    """Loaded sales whose latest feed version differs in any of the six fields."""
    new = versions.select(
        "id_registro", *[F.col(c).alias(f"n_{c}") for c in CHANGE_COLUMNS]
    )
    pairs = loaded.select(*schemas.SALES_COLUMNS).join(new, "id_registro", "inner")
    same = F.lit(True)
    for c in CHANGE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"n_{c}"))
    differs = ~same
    per_id = pairs.groupBy("id_registro").agg(
        F.count(F.lit(1)).alias("filas_cargadas"),
        F.count_if(differs).alias("filas_distintas"),
        F.first("n_estado").alias("estado_nuevo"),
        F.first("n_cantidad").alias("cantidad_nueva"),
    )
    return per_id.where(F.col("filas_distintas") > 0)


def merge_versions(loaded: DataFrame, versions: DataFrame) -> DataFrame:
    """Loaded rows of ids absent from the feed, plus one new row per feed id."""
    keep = loaded.select(*schemas.SALES_COLUMNS).join(
        versions.select("id_registro"), "id_registro", "left_anti"
    )
    return keep.unionByName(versions.select(*schemas.SALES_COLUMNS))


# Reference SQL (DuckDB dialect), built on the validated lines ``v`` of
# cleansing, used by the tests as an independent check.
def _over_validated(select_sql: str) -> str:
    return VALIDATED_LINES_SQL + select_sql


_CLEAN_WITH_ORIGIN = (
    ", c AS (SELECT archivo, num_linea, recibido_en, "
    + ", ".join(f"v_{c} AS {c}" for c in schemas.SALE_FIELDS)
    + " FROM v WHERE reject_reason IS NULL)\n"
)

LATE_ARRIVALS_SQL = _over_validated(
    _CLEAN_WITH_ORIGIN
    + """SELECT archivo, num_linea, id_registro, fecha, recibido_en,
       CAST(date_diff('day', fecha, CAST(recibido_en AS DATE)) AS INTEGER) AS dias_retraso
FROM c WHERE date_diff('day', fecha, CAST(recibido_en AS DATE)) > 2"""
)

CORRECTIONS_HISTORY_SQL = _over_validated(
    _CLEAN_WITH_ORIGIN
    + """SELECT id_registro, count(*) AS n_versiones, min(recibido_en) AS primera_recepcion,
       max(recibido_en) AS ultima_recepcion,
       arg_max_null(estado, (recibido_en, archivo, num_linea)) AS estado_final,
       arg_max_null(cantidad, (recibido_en, archivo, num_linea)) AS cantidad_final
FROM c GROUP BY id_registro HAVING count(*) >= 2"""
)

ETL_RECONCILIATION_SQL = _over_validated(
    """, kf AS (SELECT archivo, count(*) FILTER (WHERE reject_reason IS NULL) AS limpias,
                  count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rechazadas
           FROM v GROUP BY archivo),
l AS (SELECT archivo, count(*) AS lineas FROM ventas_crudas GROUP BY archivo)
SELECT l.archivo, l.lineas,
       l.lineas - coalesce(k.limpias, 0) - coalesce(k.rechazadas, 0) AS duplicadas,
       coalesce(k.limpias, 0) AS limpias, coalesce(k.rechazadas, 0) AS rechazadas
FROM l LEFT JOIN kf k USING (archivo)"""
)

SALES_BY_DISTRIBUTOR_SQL = _over_validated(
    """, f AS (SELECT archivo, id_distribuidora
          FROM (SELECT DISTINCT archivo FROM ventas_crudas) n LEFT JOIN archivos_recibidos a
            ON a.id_archivo = try_cast(regexp_extract(n.archivo, 'ventas_distribuidora_([0-9]+)', 1) AS BIGINT)),
l AS (SELECT id_distribuidora, count(*) AS lineas FROM ventas_crudas JOIN f USING (archivo) GROUP BY 1),
c AS (SELECT id_distribuidora, count(*) AS limpias, CAST(sum(v_cantidad) AS BIGINT) AS unidades
      FROM v JOIN f USING (archivo) WHERE reject_reason IS NULL GROUP BY 1)
SELECT l.id_distribuidora, lineas, coalesce(limpias, 0) AS limpias, unidades
FROM l LEFT JOIN c ON c.id_distribuidora IS NOT DISTINCT FROM l.id_distribuidora"""
)

REJECT_REASON_SUMMARY_SQL = _over_validated(
    """SELECT reject_reason, count(*) AS lineas, count(DISTINCT archivo) AS archivos
FROM v WHERE reject_reason IS NOT NULL GROUP BY reject_reason"""
)

_LATEST = (
    _CLEAN_WITH_ORIGIN
    + """, nv AS (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY id_registro
                 ORDER BY recibido_en DESC, archivo DESC, num_linea DESC) AS r FROM c) WHERE r = 1)
"""
)

FEED_VS_LOADED_DIFF_SQL = _over_validated(
    _LATEST
    + """SELECT o.id_registro, count(*) AS filas_cargadas,
       count(*) FILTER (WHERE o.id_departamento IS DISTINCT FROM nv.id_departamento
                           OR o.id_municipio IS DISTINCT FROM nv.id_municipio
                           OR o.id_producto IS DISTINCT FROM nv.id_producto
                           OR o.fecha IS DISTINCT FROM nv.fecha
                           OR o.cantidad IS DISTINCT FROM nv.cantidad
                           OR o.estado IS DISTINCT FROM nv.estado) AS filas_distintas,
       min(nv.estado) AS estado_nuevo, min(nv.cantidad) AS cantidad_nueva
FROM operaciones o JOIN nv USING (id_registro)
GROUP BY o.id_registro
HAVING count(*) FILTER (WHERE o.id_departamento IS DISTINCT FROM nv.id_departamento
                           OR o.id_municipio IS DISTINCT FROM nv.id_municipio
                           OR o.id_producto IS DISTINCT FROM nv.id_producto
                           OR o.fecha IS DISTINCT FROM nv.fecha
                           OR o.cantidad IS DISTINCT FROM nv.cantidad
                           OR o.estado IS DISTINCT FROM nv.estado) > 0"""
)

UPSERT_OPERATIONS_SQL = _over_validated(
    _LATEST
    + """SELECT o.* FROM operaciones o WHERE o.id_registro NOT IN (SELECT id_registro FROM nv)
UNION ALL
SELECT id_registro, id_departamento, id_municipio, id_producto, fecha, cantidad, estado FROM nv"""
)

# The sales after the merge, cleansed and with their region.
FULL_RUN_SQL = f"""
WITH merged AS ({UPSERT_OPERATIONS_SQL}),
clean AS ({CLEANSE_LOADED_OPERATIONS_SQL.replace("FROM operaciones", "FROM merged")})
SELECT clean.*, d.id_region
FROM clean LEFT JOIN (SELECT id_departamento, min(id_region) AS id_region
                      FROM departamentos GROUP BY id_departamento) d USING (id_departamento)
"""

ETL_WITH_REGION_SQL = _over_validated(
    """SELECT v_id_registro AS id_registro, v_id_departamento AS id_departamento,
       v_id_municipio AS id_municipio, v_id_producto AS id_producto, v_fecha AS fecha,
       v_cantidad AS cantidad, v_estado AS estado, d.id_region
FROM v LEFT JOIN (SELECT id_departamento, min(id_region) AS id_region
                  FROM departamentos GROUP BY id_departamento) d
  ON d.id_departamento = v.v_id_departamento
WHERE reject_reason IS NULL"""
)

SALES_OF_REGION_SQL = "SELECT * FROM (" + ETL_WITH_REGION_SQL + ") WHERE id_region = 1"

STREAM_DAILY_SALES_SQL = _over_validated(
    """SELECT v_fecha AS fecha, v_id_departamento AS id_departamento, count(*) AS lineas,
       CAST(sum(v_cantidad) AS BIGINT) AS unidades
FROM v WHERE reject_reason IS NULL GROUP BY 1, 2"""
)

STREAM_REJECTS_BY_HOUR_SQL = _over_validated(
    """SELECT date_trunc('hour', recibido_en) AS hora, reject_reason, count(*) AS lineas
FROM v WHERE reject_reason IS NOT NULL GROUP BY 1, 2"""
)

INGEST_RAW_FEED_SQL = "SELECT DISTINCT * FROM ventas_crudas"

SALES_VIEW_AFTER_ETL_SQL = (
    f"WITH operaciones_limpias AS ({ETL_WITH_REGION_SQL})\n{view_rows_sql('operaciones_limpias')}"
)
