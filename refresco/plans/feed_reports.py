"""Jobs over the distributors' raw sales feed, each reading a table folder.

Every function takes ``(spark, folder)`` where ``folder`` holds
``ventas_crudas.parquet`` and the dimension tables. Jobs that load data write
into fresh folders under the session's checkpoint folder and return the
loaded result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refresco import schemas
from refresco.operators import feed, view
from refresco.operators.cleanse import Cleansed, cleanse_lines
from refresco.plans import etl
from refresco.session import new_work_dir
from refresco.sources.tables import read_dimensions, read_table

DEFAULT_REGION = 1


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ventas_crudas")


def cleansed_feed(spark: SparkSession, folder: str) -> Cleansed:
    return cleanse_lines(_raw(spark, folder), read_dimensions(spark, folder))


def cleanse_operations(spark: SparkSession, folder: str) -> DataFrame:
    """The clean, typed sales of the raw feed."""
    return cleansed_feed(spark, folder).clean


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected raw lines, with origin and reason, to a table of their own and read it."""
    target = new_work_dir(spark, "ventas_rechazadas")
    cleansed_feed(spark, folder).rejected.write.parquet(target)
    return etl.read_rejects(spark, target)


def run_etl_with_region(spark: SparkSession, folder: str) -> etl.EtlOutput:
    """Run the region ETL from ``folder`` into fresh target folders."""
    target = new_work_dir(spark, "ventas_limpias")
    rejects = new_work_dir(spark, "ventas_rechazadas")
    return etl.etl_with_region(_raw(spark, folder), read_dimensions(spark, folder), target, rejects)


def etl_with_region(spark: SparkSession, folder: str) -> DataFrame:
    """The clean sales table loaded by the region ETL, read back."""
    return etl.read_loaded_sales(spark, run_etl_with_region(spark, folder).target)


def sales_of_region(spark: SparkSession, folder: str, region: int = DEFAULT_REGION) -> DataFrame:
    """Loaded clean sales of one region; only that region's folder is scanned."""
    loaded = etl.read_loaded_sales(spark, run_etl_with_region(spark, folder).target)
    return loaded.where(F.col("id_region") == region)


def sales_view_after_etl(spark: SparkSession, folder: str) -> DataFrame:
    """The sales view over the clean table the region ETL loaded."""
    loaded = etl.read_loaded_sales(spark, run_etl_with_region(spark, folder).target)
    return view.sales_view(loaded.select(*schemas.SALES_COLUMNS), read_dimensions(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return feed.late_arrivals(cleansed_feed(spark, folder))


def corrections_history(spark: SparkSession, folder: str) -> DataFrame:
    return feed.corrections_history(cleansed_feed(spark, folder))


def etl_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return feed.etl_reconciliation(raw, cleanse_lines(raw, read_dimensions(spark, folder)))


def sales_by_distributor(spark: SparkSession, folder: str) -> DataFrame:
    return feed.sales_by_distributor(
        _raw(spark, folder), cleansed_feed(spark, folder), read_table(spark, folder, "archivos_recibidos"))


def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    return feed.reject_reason_summary(cleansed_feed(spark, folder).rejected)


def feed_vs_loaded_diff(spark: SparkSession, folder: str) -> DataFrame:
    versions = feed.latest_versions(cleansed_feed(spark, folder))
    return feed.feed_vs_loaded_diff(read_table(spark, folder, "operaciones"), versions)
