"""Parquet tables of the sales database, read with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from refresco import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    Nothing is filtered, cast or trimmed; column pruning and filters applied
    later reach the Parquet scan.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, folder: str, name: str = "operaciones") -> DataFrame:
    """The whole table, repeated rows included, with its stored columns."""
    return read_table(spark, folder, name)


@dataclass(frozen=True)
class Dimensions:
    """The three lookup tables every sale is matched against."""

    departamentos: DataFrame
    municipios: DataFrame
    productos: DataFrame


def read_dimensions(spark: SparkSession, folder: str) -> Dimensions:
    return Dimensions(
        departamentos=read_table(spark, folder, "departamentos"),
        municipios=read_table(spark, folder, "municipios"),
        productos=read_table(spark, folder, "productos"),
    )
