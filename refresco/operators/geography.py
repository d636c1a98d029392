"""Municipality rows built from the statistics office's geography file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+$"


def build_geography(parsed: DataFrame) -> DataFrame:
    """One row per municipality code from the well-formed lines of the file.

    Codes must be all digits; they become integers (leading zeros dropped).
    Names lose their surrounding blanks. When a code appears on several lines
    with different values, the smallest municipality name, then department
    name, wins. The fold is a hash aggregate, so a code repeated on many lines
    is combined map-side.
    """
    ok = parsed.where(
        F.col("linea_corrupta").isNull()
        & F.col("codigo_municipio").rlike(DIGITS)
        & F.col("codigo_departamento").rlike(DIGITS)
    )
    rows = ok.select(
        F.col("codigo_municipio").try_cast("bigint").alias("id_municipio"),
        F.trim("nombre_municipio").alias("municipio"),
        F.col("codigo_departamento").try_cast("int").alias("id_departamento"),
        F.trim("nombre_departamento").alias("departamento"),
        F.coalesce(F.col("tipo") == "Capital", F.lit(False)).alias("es_capital"),
    ).where(F.col("id_municipio").isNotNull() & F.col("id_departamento").isNotNull())
    best = rows.groupBy("id_municipio").agg(
        F.min(F.struct("municipio", "departamento", "id_departamento", "es_capital")).alias("_m")
    )
    return best.select(
        "id_municipio",
        F.col("_m.municipio").alias("municipio"),
        F.col("_m.id_departamento").alias("id_departamento"),
        F.col("_m.departamento").alias("departamento"),
        F.col("_m.es_capital").alias("es_capital"),
    )
