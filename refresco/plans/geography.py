"""Load the statistics office's geography into the tables of departments and municipalities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refresco import schemas
from refresco.plans.database import DATABASE, align_by_name, current_version, replace_table


def _digest(rows: DataFrame) -> tuple:
    """Equal for equal rows in any order: their number and two sums of 64-bit hashes."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *rows.columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(rows.agg(F.count("*"), *sums).first())


def _replace_if_changed(rows: DataFrame, table: str) -> bool:
    """Replace ``table`` by ``rows``, unless those are the rows it has."""
    if _digest(rows) == _digest(current_version(rows.sparkSession, table).select(*rows.columns)):
        return False
    replace_table(rows, table)
    return True


def updated_municipalities(old: DataFrame, places: DataFrame) -> DataFrame:
    """``old`` with the rows of each municipality in ``places`` replaced by its one new row."""
    new = places.select("id_municipio", F.col("municipio").alias("nombre"), "id_departamento")
    return old.join(new, "id_municipio", "left_anti").unionByName(align_by_name(new, schemas.MUNICIPIOS))


def updated_departments(old: DataFrame, places: DataFrame) -> DataFrame:
    """``old`` with the names in ``places``, and their departments that it lacks.

    A known department keeps its region; a new one has none yet. Of several names for one
    department, the first in binary order counts.
    """
    names = places.groupBy("id_departamento").agg(F.min("departamento").alias("nuevo"), F.lit(True).alias("llega"))
    known = old.join(names, "id_departamento", "left").select(
        "id_departamento", F.when(F.col("llega"), F.col("nuevo")).otherwise(F.col("nombre")).alias("nombre"), "id_region")
    added = names.join(old, "id_departamento", "left_anti").select(
        "id_departamento", F.col("nuevo").alias("nombre"), F.lit(None).cast("int").alias("id_region"))
    return known.unionByName(added)


def load_geography(spark: SparkSession, places: DataFrame, database: str = DATABASE) -> list[str]:
    """Bring both tables up to date with ``places``, one row per municipality as
    :func:`refresco.operators.geography.build_geography` returns them.

    Returns the tables that changed: loading the same file again writes nothing.
    """
    updates = {"departamentos": updated_departments, "municipios": updated_municipalities}
    return [
        table for table, updated in updates.items()
        if _replace_if_changed(updated(current_version(spark, f"{database}.{table}"), places), f"{database}.{table}")
    ]


def places_with_region(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Each row of the loaded municipalities with its department's name and region."""
    departments = current_version(spark, f"{database}.departamentos").select(
        "id_departamento", F.col("nombre").alias("departamento"), "id_region")
    return current_version(spark, f"{database}.municipios").join(departments, "id_departamento", "left").select(
        "id_municipio", F.col("nombre").alias("municipio"), "id_departamento", "departamento", "id_region")
