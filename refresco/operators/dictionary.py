"""The data dictionary: every column of some tables with its type, fill and range."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refresco import schemas

# Any whole number and any amount fits, so values of all types sort in one column.
ORDER = T.DecimalType(38, 9)
TABLES = ("operaciones", "departamentos", "municipios", "productos", "regiones")


def _place(name: str, kind: T.DataType) -> Column:
    """Where a value stands among those of its column; NULL for text, which sorts as it is."""
    value = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        value = F.lit(None)
    elif isinstance(kind, T.DateType):
        value = F.unix_date(value)
    elif isinstance(kind, T.BooleanType):
        value = value.cast("int")
    elif not isinstance(kind, (T.IntegralType, T.DecimalType)):
        raise TypeError(f"column {name}: the dictionary has no order for {kind.simpleString()}")
    return value.cast(ORDER)


def _has_text(kind: T.DataType) -> bool:
    """Whether a value can't be told from its place alone."""
    if isinstance(kind, T.DecimalType):
        return kind.scale > ORDER.scale or kind.precision - kind.scale > ORDER.precision - ORDER.scale
    return isinstance(kind, T.StringType)


def _written(place: Column, kind: T.DataType) -> Column:
    """The text of the value that stands at ``place``."""
    if isinstance(kind, T.DateType):
        return F.date_from_unix_date(place.cast("int")).cast("string")
    return place.cast(kind).cast("string")


def _cells(first: int, table: DataFrame) -> DataFrame:
    """One row per cell: ``columna``, numbered from ``first``, ``orden``, and ``texto`` if needed."""
    cells = [
        F.struct(F.lit(i).alias("columna"), _place(f.name, f.dataType).alias("orden"),
                 (F.col(f"`{f.name}`") if _has_text(f.dataType) else F.lit(None)).cast("string").alias("texto"))
        for i, f in enumerate(table.schema.fields, first)
    ]
    return table.select(F.inline(F.array(*cells)))


def data_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of ``tables``: rows, NULLs, distinct values, least and greatest.

    All columns of all tables are one long table of cells. Equal cells are counted first,
    within each task and then over all, so distinct counts are exact, a frequent value
    moves once per task, and one job does for any number of columns. A cell is a number
    where it can be; only the least and greatest are written out as text.
    """
    spark = next(iter(tables.values())).sparkSession
    fields = [(name, i, f) for name, table in tables.items() for i, f in enumerate(table.schema.fields, 1)]
    columns = spark.createDataFrame(
        [(n, name, i, f.name, f.dataType.simpleString()) for n, (name, i, f) in enumerate(fields)],
        "n int, tabla string, posicion int, columna string, tipo string")
    first, parts = 0, []
    for table in tables.values():
        parts.append(_cells(first, table))
        first += len(table.columns)
    values = reduce(DataFrame.unionByName, parts).groupBy("columna", "orden", "texto").agg(F.count("*").alias("veces"))
    there = F.col("orden").isNotNull() | F.col("texto").isNotNull()
    value = F.when(there, F.struct("orden", "texto"))
    found = values.groupBy(F.col("columna").alias("n")).agg(
        F.sum("veces").alias("filas"), F.sum(F.when(~there, F.col("veces"))).alias("nulos"),
        F.count(value).alias("distintos"), F.min(value).alias("menor"), F.max(value).alias("mayor"))
    kinds = {f.dataType.simpleString(): f.dataType for *_, f in fields if not _has_text(f.dataType)}

    def text(end: str) -> Column:
        written = [F.when(F.col("tipo") == tipo, _written(F.col(f"{end}.orden"), kind)) for tipo, kind in kinds.items()]
        return F.coalesce(F.col(f"{end}.texto"), *written)

    none = F.lit(0).cast("long")
    return columns.join(found, "n", "left").select(
        "tabla", "posicion", "columna", "tipo",
        *[F.coalesce(c, none).alias(c) for c in ("filas", "nulos", "distintos")],
        text("menor").alias("minimo"), text("mayor").alias("maximo"))


def _column_sql(table: str, position: int, field: T.StructField) -> str:
    name = field.name
    return (
        f"SELECT '{table}' AS tabla, {position} AS posicion, '{name}' AS columna, "
        f"'{field.dataType.simpleString()}' AS tipo, count(*) AS filas, count(*) - count({name}) AS nulos, "
        f"count(DISTINCT {name}) AS distintos, CAST(min({name}) AS VARCHAR) AS minimo, "
        f"CAST(max({name}) AS VARCHAR) AS maximo FROM {table}"
    )


DATA_DICTIONARY_SQL = "\nUNION ALL ".join(
    _column_sql(table, i, field) for table in TABLES for i, field in enumerate(schemas.TABLES[table].fields, 1))
