"""Data-quality checks: what the sales view drops and what the dimensions lack."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refresco import schemas
from refresco.functions.text import trim_white_space
from refresco.sources.tables import Dimensions


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    keys = df.select(F.col(key).alias(f"_{flag}")).where(F.col(f"_{flag}").isNotNull()).distinct()
    return keys.withColumn(flag, F.lit(True))


def unmatched_sales(ope: DataFrame, dims: Dimensions) -> DataFrame:
    """Sales the view drops, with the first missing match as ``motivo``."""
    checked = (
        ope.select(*schemas.SALES_COLUMNS)
        .join(_known(dims.departamentos, "id_departamento", "dep_ok"),
              F.col("id_departamento") == F.col("_dep_ok"), "left")
        .join(_known(dims.municipios, "id_municipio", "mun_ok"),
              F.col("id_municipio") == F.col("_mun_ok"), "left")
        .join(_known(dims.productos, "id_producto", "pro_ok"),
              F.col("id_producto") == F.col("_pro_ok"), "left")
    )
    motivo = (
        F.when(F.col("dep_ok").isNull(), "unknown_department")
        .when(F.col("mun_ok").isNull(), "unknown_municipality")
        .when(F.col("pro_ok").isNull(), "unknown_product")
    )
    flagged = checked.select(*schemas.SALES_COLUMNS, motivo.alias("motivo"))
    return flagged.where(F.col("motivo").isNotNull())


def geography_mismatch(ope: DataFrame, mun: DataFrame) -> DataFrame:
    """Sales whose municipality belongs to another department (or to none)."""
    homes = (
        mun.select("id_municipio", F.col("id_departamento").alias("departamento_del_municipio"))
    )
    pairs = ope.where(F.col("id_departamento").isNotNull()).join(homes, "id_municipio", "inner")
    differs = F.col("departamento_del_municipio").isNull() | (
        F.col("departamento_del_municipio") != F.col("id_departamento")
    )
    return pairs.where(differs).select(
        "id_registro", "id_departamento", "id_municipio", "departamento_del_municipio"
    )


def municipalities_without_sales(mun: DataFrame, ope: DataFrame) -> DataFrame:
    sold = ope.select("id_municipio").where(F.col("id_municipio").isNotNull()).distinct()
    return mun.join(sold, "id_municipio", "left_anti").select(
        "id_municipio", "nombre", "id_departamento"
    )


def products_without_sales(pro: DataFrame, ope: DataFrame) -> DataFrame:
    sold = ope.select("id_producto").where(F.col("id_producto").isNotNull()).distinct()
    return pro.join(sold, "id_producto", "left_anti").select(
        "id_producto", "nombre", "precio", "activo"
    )


def _problem(df: DataFrame, table: str, key: str, problem: str, condition) -> DataFrame:
    return (
        df.where(condition)
        .groupBy(F.col(key).cast("bigint").alias("clave"))
        .agg(F.count(F.lit(1)).alias("veces"))
        .select(F.lit(table).alias("tabla"), "clave", F.lit(problem).alias("problema"), "veces")
    )


def _duplicates(df: DataFrame, table: str, key: str) -> DataFrame:
    return (
        df.groupBy(F.col(key).cast("bigint").alias("clave"))
        .agg(F.count(F.lit(1)).alias("veces"))
        .where(F.col("veces") > 1)
        .select(F.lit(table).alias("tabla"), "clave", F.lit("duplicate_key").alias("problema"), "veces")
    )


def _blank(col):
    return col.isNull() | (trim_white_space(col) == "")


def dimension_key_check(
    regiones: DataFrame,
    departamentos: DataFrame,
    municipios: DataFrame,
    productos: DataFrame,
) -> DataFrame:
    """One row per (table, key, problem) with the number of rows showing it."""
    region_keys = (
        regiones.select(F.col("id_region").alias("_r")).where(F.col("_r").isNotNull()).distinct()
    )
    department_keys = (
        departamentos.select(F.col("id_departamento").alias("_d"))
        .where(F.col("_d").isNotNull())
        .distinct()
    )
    dep_regions = departamentos.join(region_keys, F.col("id_region") == F.col("_r"), "left")
    mun_homes = municipios.join(department_keys, F.col("id_departamento") == F.col("_d"), "left")
    multiple_regions = (
        departamentos.where(F.col("id_region").isNotNull())
        .groupBy(F.col("id_departamento").cast("bigint").alias("clave"))
        .agg(
            F.countDistinct("id_region").alias("_regiones"),
            F.count(F.lit(1)).alias("veces"),
        )
        .where(F.col("_regiones") > 1)
        .select(
            F.lit("departamentos").alias("tabla"),
            "clave",
            F.lit("multiple_regions").alias("problema"),
            "veces",
        )
    )
    parts = [
        _duplicates(regiones, "regiones", "id_region"),
        _duplicates(departamentos, "departamentos", "id_departamento"),
        _duplicates(municipios, "municipios", "id_municipio"),
        _duplicates(productos, "productos", "id_producto"),
        _problem(regiones, "regiones", "id_region", "null_name", _blank(F.col("nombre"))),
        _problem(departamentos, "departamentos", "id_departamento", "null_name",
                 _blank(F.col("nombre"))),
        _problem(municipios, "municipios", "id_municipio", "null_name", _blank(F.col("nombre"))),
        _problem(productos, "productos", "id_producto", "null_name", _blank(F.col("nombre"))),
        multiple_regions,
        _problem(departamentos, "departamentos", "id_departamento", "no_region",
                 F.col("id_region").isNull()),
        _problem(dep_regions, "departamentos", "id_departamento", "unknown_region",
                 F.col("id_region").isNotNull() & F.col("_r").isNull()),
        _problem(mun_homes, "municipios", "id_municipio", "unknown_department",
                 F.col("_d").isNull()),
        _problem(productos, "productos", "id_producto", "null_price", F.col("precio").isNull()),
    ]
    return reduce(DataFrame.unionByName, parts)


UNMATCHED_SALES_SQL = """
SELECT ope.*,
       CASE WHEN dep.k IS NULL THEN 'unknown_department'
            WHEN mun.k IS NULL THEN 'unknown_municipality'
            ELSE 'unknown_product' END AS motivo
FROM operaciones ope
LEFT JOIN (SELECT DISTINCT id_departamento AS k FROM departamentos) dep
  ON dep.k = ope.id_departamento
LEFT JOIN (SELECT DISTINCT id_municipio AS k FROM municipios) mun ON mun.k = ope.id_municipio
LEFT JOIN (SELECT DISTINCT id_producto AS k FROM productos) pro ON pro.k = ope.id_producto
WHERE dep.k IS NULL OR mun.k IS NULL OR pro.k IS NULL
"""

GEOGRAPHY_MISMATCH_SQL = """
SELECT ope.id_registro, ope.id_departamento, ope.id_municipio,
       mun.id_departamento AS departamento_del_municipio
FROM operaciones ope JOIN municipios mun ON mun.id_municipio = ope.id_municipio
WHERE ope.id_departamento IS NOT NULL
  AND (mun.id_departamento IS NULL OR mun.id_departamento <> ope.id_departamento)
"""

MUNICIPALITIES_WITHOUT_SALES_SQL = """
SELECT * FROM municipios m
WHERE NOT EXISTS (SELECT 1 FROM operaciones o WHERE o.id_municipio = m.id_municipio)
"""

PRODUCTS_WITHOUT_SALES_SQL = """
SELECT id_producto, nombre, precio, activo FROM productos p
WHERE NOT EXISTS (SELECT 1 FROM operaciones o WHERE o.id_producto = p.id_producto)
"""
