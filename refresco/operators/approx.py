"""Sketch-based estimates and sampling over the sales view.

The estimates use Spark's mergeable sketches (HyperLogLog++ for distinct
counts, the Greenwald-Khanna summary behind ``percentile_approx``), so each
partition builds a small sketch and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refresco import schemas

# Relative standard deviation of the HyperLogLog++ counts: 1% gives 2^14
# registers, and small counts are answered by linear counting almost exactly.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_products_by_municipality(rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return rows.groupBy("id_municipio").agg(
        F.approx_count_distinct("id_producto", rsd).alias("productos_distintos")
    )


def approx_sale_quantiles(
    rows: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    valued = rows.where(F.col("venta").isNotNull())
    grouped = valued.groupBy("id_departamento").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("venta", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    return grouped.select(
        "id_departamento",
        "n",
        *[F.col("_q")[i].cast(schemas.AMOUNT).alias(name) for i, name in enumerate(names)],
    )


def audit_sample(
    rows: DataFrame, rate: float = 0.01, seed: int = 20240101, copies: str | None = None
) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``rate``.

    A row is drawn by a hash of its values, the seed and, for repeated rows, its
    number among its copies. The same rows give the same sample in any file layout.
    Rows that are already counted have their number of copies in the column ``copies``
    and no row twice.
    """
    columns = [c for c in rows.columns if c != copies]
    if copies is None:
        counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).cast("int").alias("_copias"))
    else:
        counted = rows.withColumn("_copias", F.col(copies).cast("int"))
    numbered = counted.withColumn("_copia", F.explode(F.sequence(F.lit(1), F.col("_copias"))))
    draw = F.pmod(F.xxhash64(*columns, "_copia", F.lit(seed)), F.lit(1 << 30))
    return numbered.where(draw < int(rate * (1 << 30))).select(*columns)
