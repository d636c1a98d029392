"""The sale amount: quantity times the product's current unit price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refresco import schemas


def sale_amount(cantidad: Column, precio: Column) -> Column:
    """Exact ``cantidad * precio`` in decimal(23,2); NULL if either is NULL.

    The int quantity is widened to decimal(10,0), so the product never
    overflows and is never rounded.
    """
    return (cantidad.cast("decimal(10,0)") * precio.cast(schemas.PRICE)).cast(schemas.AMOUNT)
