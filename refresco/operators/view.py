"""The sales view: every sale joined to its department, municipality and product.

Each sale is matched by its own three keys with inner equi-joins, so a NULL or
unknown key drops the sale and a repeated dimension key repeats it. The
municipality's own department is never compared with the sale's. The amount is
the quantity times the product's current price. The published view is sorted
by the three names, binary order, NULLs last.

Spark broadcasts a dimension that is small enough, so the sales then are not
shuffled for the joins; the only shuffle of the sorted view is the range
exchange of its global sort.

``DIMENSIONS`` and ``VIEW_COLUMNS`` describe the view once. The DataFrame and the
SQL text, which the catalog needs to store the view, are both made from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refresco import schemas
from refresco.functions.amounts import sale_amount
from refresco.sources.tables import Dimensions

VIEW_NAME = "vista_operaciones"

VIEW_COLUMNS = [
    "id_registro",
    "departamento",
    "id_departamento",
    "municipio",
    "id_municipio",
    "producto",
    "id_producto",
    "fecha",
    "cantidad",
    "precio",
    "venta",
    "estado",
]

NAME_KEYS = ["departamento", "municipio", "producto"]
# Keys that order rows whose three names tie; rows tied on all are identical.
TIE_BREAK_KEYS = [
    "id_registro",
    "id_departamento",
    "id_municipio",
    "id_producto",
    "fecha",
    "cantidad",
    "precio",
    "estado",
]


@dataclass(frozen=True)
class Dimension:
    """A table that describes sales: its key and what each of its columns is called in the view."""

    table: str
    key: str
    columns: dict[str, str]

    def described(self, rows: DataFrame, *extra: str) -> DataFrame:
        """The key and the described columns of the table's ``rows``, and any ``extra`` ones."""
        return rows.select(self.key, *[F.col(c).alias(name) for c, name in self.columns.items()], *extra)


DEPARTMENT = Dimension("departamentos", "id_departamento", {"nombre": "departamento"})
MUNICIPALITY = Dimension("municipios", "id_municipio", {"nombre": "municipio"})
PRODUCT = Dimension("productos", "id_producto", {"nombre": "producto", "precio": "precio"})
DIMENSIONS = [DEPARTMENT, MUNICIPALITY, PRODUCT]


def _described_sales(ope: DataFrame, dimension: Dimension, rows: DataFrame) -> DataFrame:
    return ope.join(dimension.described(rows), dimension.key).select(
        *schemas.SALES_COLUMNS, *dimension.columns.values()
    )


def join_department(ope: DataFrame, dep: DataFrame) -> DataFrame:
    """Each sale with the name of the department of its own key."""
    return _described_sales(ope, DEPARTMENT, dep)


def join_municipality(ope: DataFrame, mun: DataFrame) -> DataFrame:
    """Each sale with the name of its municipality, matched on the id alone."""
    return _described_sales(ope, MUNICIPALITY, mun)


def join_product(ope: DataFrame, pro: DataFrame) -> DataFrame:
    """Each sale with its product's name and current unit price."""
    return _described_sales(ope, PRODUCT, pro)


def sale_amounts(ope: DataFrame, pro: DataFrame) -> DataFrame:
    """id, product, quantity, price and exact amount of every matched sale."""
    return join_product(ope, pro).select(
        "id_registro",
        "id_producto",
        "cantidad",
        "precio",
        sale_amount(F.col("cantidad"), F.col("precio")).alias("venta"),
    )


def sales_rows(ope: DataFrame, dims: Dimensions, *product_extra: str) -> DataFrame:
    """The view's twelve columns without ordering (plus any product columns asked for)."""
    joined = ope
    for dimension in DIMENSIONS:
        extra = product_extra if dimension is PRODUCT else ()
        rows = dimension.described(getattr(dims, dimension.table), *extra)
        joined = joined.join(rows, dimension.key)
    return joined.select(
        *[
            sale_amount(F.col("cantidad"), F.col("precio")).alias("venta")
            if c == "venta"
            else F.col(c)
            for c in VIEW_COLUMNS
        ],
        *product_extra,
    )


def counted_sales_rows(ope: DataFrame, dims: Dimensions, copies: str = "copias") -> DataFrame:
    """Each different row of the view once, with how often the view has it in ``copies``.

    Sales and dimension rows are counted before they are joined, while they are narrow.
    """
    count = F.count(F.lit(1))
    joined = ope.groupBy(*schemas.SALES_COLUMNS).agg(count.alias(copies))
    for dimension in DIMENSIONS:
        rows = dimension.described(getattr(dims, dimension.table))
        rows = rows.groupBy(*rows.columns).agg(count.alias("_veces"))
        joined = joined.join(rows, dimension.key).withColumn(copies, F.col(copies) * F.col("_veces")).drop("_veces")
    return joined.withColumn("venta", sale_amount(F.col("cantidad"), F.col("precio"))).select(*VIEW_COLUMNS, copies)


def project_sales(ope: DataFrame, dims: Dimensions) -> DataFrame:
    """The rows of the view as a multiset, in no particular order."""
    return sales_rows(ope, dims)


def name_order(collation: str | None = None) -> list[Column]:
    """Sort keys for the three names, NULLs last, optionally collated."""
    keys = []
    for name in NAME_KEYS:
        col = F.col(name) if collation is None else F.collate(F.col(name), collation)
        keys.append(col.asc_nulls_last())
    return keys


def full_order(collation: str | None = None) -> list[Column]:
    """Names first, then the tie-break keys, all ascending with NULLs last."""
    return name_order(collation) + [F.col(c).asc_nulls_last() for c in TIE_BREAK_KEYS]


def sort_sales(rows: DataFrame, collation: str | None = None) -> DataFrame:
    """Rows ordered by department, municipality and product name.

    ``collation`` (for example ``"es"``) applies to the three name keys only;
    the default is binary code-point order.
    """
    return rows.orderBy(*full_order(collation))


def sales_view(
    ope: DataFrame,
    dims: Dimensions,
    *,
    ordered: bool = True,
    collation: str | None = None,
    register: bool = True,
) -> DataFrame:
    """The sales view, registered as the temporary view ``vista_operaciones``.

    The view holds the query plan, not rows: each read re-evaluates it, so a
    price change shows on the next read. ``ordered=False`` skips the global
    sort for callers who aggregate, write or join the result.
    """
    rows = sales_rows(ope, dims)
    view = sort_sales(rows, collation) if ordered else rows
    if register:
        view.createOrReplaceTempView(VIEW_NAME)
    return view


def view_rows_sql(sales: str = "operaciones", database: str = "") -> str:
    """The view's rows, unordered, as SQL over the table ``sales`` and the dimensions."""
    prefix = f"{database}." if database else ""
    amount = f"CAST(CAST(cantidad AS DECIMAL(10,0)) * precio AS {schemas.AMOUNT.simpleString()}) AS venta"
    columns = ", ".join(amount if c == "venta" else c for c in VIEW_COLUMNS)
    joins = "".join(
        f"\nJOIN (SELECT {d.key}, {', '.join(f'{c} AS {name}' for c, name in d.columns.items())}"
        f" FROM {prefix}{d.table}) AS {d.table} USING ({d.key})"
        for d in DIMENSIONS
    )
    return f"SELECT {columns}\nFROM {prefix}{sales}{joins}\n"


def _order_sql(keys: list[str]) -> str:
    return ", ".join(f"{key} NULLS LAST" for key in keys)


def catalog_view_sql(database: str, view_name: str = VIEW_NAME) -> str:
    """``CREATE OR REPLACE VIEW`` text of the persistent view over catalog tables."""
    return (
        f"CREATE OR REPLACE VIEW {database}.{view_name} AS\n"
        f"{view_rows_sql(database=database)}ORDER BY {_order_sql(NAME_KEYS + TIE_BREAK_KEYS)}"
    )


def define_catalog_view(spark: SparkSession, database: str) -> None:
    """Store the view in the catalog over the database's four tables."""
    spark.sql(catalog_view_sql(database))


# SQL of the published results, for other engines over the same tables.
SALES_ROWS_SQL = view_rows_sql()

SALES_VIEW_SQL = f"{SALES_ROWS_SQL}ORDER BY {_order_sql(NAME_KEYS)}"

JOIN_DEPARTMENT_SQL = """
SELECT ope.*, dep.nombre AS departamento
FROM operaciones ope JOIN departamentos dep ON dep.id_departamento = ope.id_departamento
"""

JOIN_MUNICIPALITY_SQL = """
SELECT ope.*, mun.nombre AS municipio
FROM operaciones ope JOIN municipios mun ON mun.id_municipio = ope.id_municipio
"""

JOIN_PRODUCT_SQL = """
SELECT ope.*, pro.nombre AS producto, pro.precio
FROM operaciones ope JOIN productos pro ON pro.id_producto = ope.id_producto
"""

SALE_AMOUNT_SQL = """
SELECT ope.id_registro, ope.id_producto, ope.cantidad, pro.precio,
       CAST(ope.cantidad * pro.precio AS DECIMAL(23,2)) AS venta
FROM operaciones ope JOIN productos pro ON pro.id_producto = ope.id_producto
"""

SORT_SALES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY "
    + _order_sql(NAME_KEYS + TIE_BREAK_KEYS)
    + ") AS BIGINT) AS posicion, * FROM ("
    + SALES_ROWS_SQL
    + ") vista"
)

FIRST_SORTED_SALES_SQL = "SELECT * FROM (" + SORT_SALES_SQL + ") WHERE posicion <= 1000"

SALES_OF_PRODUCT_SQL = (
    "SELECT * FROM (" + SALES_ROWS_SQL + ") vista WHERE producto = 'Burbuja Cola 600 ml'"
)
