"""Region of each sale, taken from its department."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refresco import schemas


class RegionConflictError(ValueError):
    """A department id is mapped to two different regions."""


def region_lookup(dep: DataFrame) -> DataFrame:
    """One row per department id with its region; fails on a conflicting id.

    A department listed twice with the same region counts once; NULL regions
    are ignored when looking for conflicts.
    """
    per_department = dep.groupBy("id_departamento").agg(
        F.min("id_region").alias("id_region"),
        F.countDistinct("id_region").alias("_regiones"),
    )
    conflicts = per_department.where(F.col("_regiones") > 1).select("id_departamento")
    found = [r.id_departamento for r in conflicts.limit(5).collect()]
    if found:
        raise RegionConflictError(f"departments mapped to two regions: {found}")
    return per_department.where(F.col("id_departamento").isNotNull()).select(
        "id_departamento", "id_region"
    )


def prepared_region_lookup(dep: DataFrame, cache: bool = False) -> DataFrame:
    """:func:`region_lookup` checked once and broadcast when small.

    With ``cache`` the lookup is kept in memory for jobs that apply it to many
    batches.
    """
    lookup = region_lookup(dep)
    return lookup.cache() if cache else lookup


def add_region_id(ope: DataFrame, dep: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """The seven sales columns plus ``id_region``; the row count never changes.

    An ``id_region`` already on the input is replaced, so the job applied to its
    own output gives the same rows. Unknown or NULL departments get NULL.
    ``lookup`` is a :func:`prepared_region_lookup` of ``dep``, built when absent.
    """
    if lookup is None:
        lookup = prepared_region_lookup(dep)
    base = ope.select(*schemas.SALES_COLUMNS)
    return base.join(lookup, "id_departamento", "left").select(
        *schemas.SALES_COLUMNS, "id_region"
    )


ADD_REGION_ID_SQL = """
SELECT ope.*, dep.id_region
FROM operaciones ope
LEFT JOIN (SELECT id_departamento, min(id_region) AS id_region
           FROM departamentos GROUP BY id_departamento) dep
  ON dep.id_departamento = ope.id_departamento
"""
