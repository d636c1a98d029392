"""Sales valued at the price that was in force on their own day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refresco import schemas


def value_sales_at_date(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Every sale with ``precio_fecha``, the price on its day, and ``venta_fecha``.

    A price is valid from ``vigente_desde`` to ``vigente_hasta``, both included; without
    an end it stays valid. Where periods overlap, the one that began last counts, then
    the one entered last. A sale without a valid price, date or product keeps its row
    with NULL. Prices are looked up once per product and day, not per sale.
    """
    days = sales.select("id_producto", "fecha").where("id_producto IS NOT NULL AND fecha IS NOT NULL").distinct()
    valid = days.join(prices.select("id_producto", "id_precio", "precio", "vigente_desde", "vigente_hasta"), "id_producto").where(
        (F.col("vigente_desde") <= F.col("fecha"))
        & (F.col("vigente_hasta").isNull() | (F.col("fecha") <= F.col("vigente_hasta")))
    )
    on_day = valid.groupBy("id_producto", "fecha").agg(
        F.max_by("precio", F.struct("vigente_desde", "id_precio")).alias("precio_fecha")
    )
    return sales.join(on_day, ["id_producto", "fecha"], "left").select(
        "id_registro", "id_producto", "fecha", "cantidad", "estado", "precio_fecha",
        (F.col("cantidad") * F.col("precio_fecha")).cast(schemas.AMOUNT).alias("venta_fecha"),
    )


VALUE_SALES_AT_DATE_SQL = """
SELECT id_registro, id_producto, fecha, cantidad, estado, precio AS precio_fecha,
       CAST(cantidad * precio AS DECIMAL(23,2)) AS venta_fecha
FROM (SELECT o.*, (SELECT h.precio FROM historial_precios h
                   WHERE h.id_producto = o.id_producto AND h.vigente_desde <= o.fecha
                     AND (h.vigente_hasta IS NULL OR h.vigente_hasta >= o.fecha)
                   ORDER BY h.vigente_desde DESC, h.id_precio DESC LIMIT 1) AS precio
      FROM operaciones o) v
"""
