"""Jobs over the sales view and the sales table, each reading a table folder.

Every function takes ``(spark, folder)``, where ``folder`` holds one Parquet
dataset per table (``operaciones.parquet``, ``departamentos.parquet``, ...),
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refresco.operators import approx, dictionary, forecast, price_history, quality, region, reports, view
from refresco.operators.positions import with_positions
from refresco.sources.tables import read_dimensions, read_table

# How many sorted rows the first-rows report returns.
FIRST_ROWS = 1000
DEFAULT_PRODUCT = "Burbuja Cola 600 ml"


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "operaciones")


def _rows(spark: SparkSession, folder: str, *product_extra: str) -> DataFrame:
    return view.sales_rows(_sales(spark, folder), read_dimensions(spark, folder), *product_extra)


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    return _sales(spark, folder)


def sales_view(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted sales view, also registered as ``vista_operaciones``."""
    return view.sales_view(_sales(spark, folder), read_dimensions(spark, folder))


def join_department(spark: SparkSession, folder: str) -> DataFrame:
    return view.join_department(_sales(spark, folder), read_table(spark, folder, "departamentos"))


def join_municipality(spark: SparkSession, folder: str) -> DataFrame:
    return view.join_municipality(_sales(spark, folder), read_table(spark, folder, "municipios"))


def join_product(spark: SparkSession, folder: str) -> DataFrame:
    return view.join_product(_sales(spark, folder), read_table(spark, folder, "productos"))


def sale_amount(spark: SparkSession, folder: str) -> DataFrame:
    return view.sale_amounts(_sales(spark, folder), read_table(spark, folder, "productos"))


def project_sales(spark: SparkSession, folder: str) -> DataFrame:
    return view.project_sales(_sales(spark, folder), read_dimensions(spark, folder))


def sort_sales(spark: SparkSession, folder: str) -> DataFrame:
    """View rows in binary name order with their 1-based position."""
    return with_positions(view.sort_sales(_rows(spark, folder)))


def sort_sales_spanish(spark: SparkSession, folder: str) -> DataFrame:
    """View rows in Spanish collation order of the names, with positions."""
    return with_positions(view.sort_sales(_rows(spark, folder), collation="es"))


def first_sorted_sales(spark: SparkSession, folder: str, rows: int = FIRST_ROWS) -> DataFrame:
    """The first ``rows`` rows of the sorted view: a top-k, not a full sort."""
    first = view.sort_sales(_rows(spark, folder)).limit(rows)
    # The window sees only the ``rows`` rows kept by the top-k.
    position = F.row_number().over(Window.orderBy(*view.full_order()))
    return first.select(position.cast("bigint").alias("posicion"), *view.VIEW_COLUMNS)


def sales_of_product(spark: SparkSession, folder: str, product: str = DEFAULT_PRODUCT) -> DataFrame:
    """The view filtered to one product name; the filter reaches the product scan."""
    return view.sales_view(_sales(spark, folder), read_dimensions(spark, folder)).where(
        F.col("producto") == product
    )


def add_region_id(spark: SparkSession, folder: str) -> DataFrame:
    return region.add_region_id(_sales(spark, folder), read_table(spark, folder, "departamentos"))


def sales_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_department(_rows(spark, folder))


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_region(
        _rows(spark, folder),
        read_table(spark, folder, "departamentos"),
        read_table(spark, folder, "regiones"),
    )


def sales_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_municipality(_rows(spark, folder))


def sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_product(_rows(spark, folder))


def sales_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_status(_rows(spark, folder))


def monthly_sales_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales_by_department(_rows(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_sales(_rows(spark, folder))


def geo_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.geo_rollup(_rows(spark, folder), read_table(spark, folder, "departamentos"))


def product_region_cube(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_region_cube(
        _rows(spark, folder, "sabor"), read_table(spark, folder, "departamentos")
    )


def department_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.department_share(_rows(spark, folder))


def top_products_per_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_per_department(_rows(spark, folder))


def top_municipalities_per_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_municipalities_per_region(
        _rows(spark, folder), read_table(spark, folder, "departamentos")
    )


def cumulative_sales_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cumulative_sales_by_department(_rows(spark, folder))


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.month_over_month_growth(_rows(spark, folder))


def cancellation_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_rate_by_product(_rows(spark, folder))


def monthly_region_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_region_pivot(_rows(spark, folder), read_table(spark, folder, "departamentos"))


def unmatched_sales(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_sales(_sales(spark, folder), read_dimensions(spark, folder))


def dimension_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dimension_key_check(
        read_table(spark, folder, "regiones"),
        read_table(spark, folder, "departamentos"),
        read_table(spark, folder, "municipios"),
        read_table(spark, folder, "productos"),
    )


def geography_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.geography_mismatch(_sales(spark, folder), read_table(spark, folder, "municipios"))


def municipalities_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    return quality.municipalities_without_sales(
        read_table(spark, folder, "municipios"), _sales(spark, folder)
    )


def products_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    return quality.products_without_sales(read_table(spark, folder, "productos"), _sales(spark, folder))


def approx_distinct_products_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_products_by_municipality(_rows(spark, folder))


def approx_sale_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_sale_quantiles(_rows(spark, folder))


def audit_sample(spark: SparkSession, folder: str, rate: float = 0.01, seed: int = 20240101) -> DataFrame:
    rows = view.counted_sales_rows(_sales(spark, folder), read_dimensions(spark, folder), "copias")
    return approx.audit_sample(rows, rate, seed, "copias")


def value_sales_at_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale valued at the unit price of its own day."""
    return price_history.value_sales_at_date(_sales(spark, folder), read_table(spark, folder, "historial_precios"))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.demand_forecast(_rows(spark, folder))


def demand_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast error per department and product on the last four complete weeks."""
    return forecast.forecast_backtest(_rows(spark, folder))


def data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the database's tables with its type, fill and range."""
    return dictionary.data_dictionary({name: read_table(spark, folder, name) for name in dictionary.TABLES})
