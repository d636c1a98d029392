"""Row positions for a globally sorted DataFrame without a single-partition window.

A window ``row_number()`` with no partition key moves every row into one task.
Instead the sorted rows are checkpointed (so their partitioning is fixed and
survives executor loss), each partition is counted, the per-partition counts
are turned into starting offsets, and every row gets offset plus its index
inside its partition. Only one row per partition reaches the driver side of
the small offsets join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refresco.session import reliable_checkpoint

# monotonically_increasing_id() keeps the partition index in the upper bits.
_PARTITION_SHIFT = 33


def with_positions(sorted_df: DataFrame, name: str = "posicion") -> DataFrame:
    """``sorted_df`` with a 1-based position column in its sort order, placed first."""
    staged = reliable_checkpoint(sorted_df)
    tagged = staged.withColumn("_parte", F.spark_partition_id()).withColumn(
        "_fila", F.monotonically_increasing_id()
    )
    per_partition = tagged.groupBy("_parte").agg(F.count(F.lit(1)).alias("_filas"))
    offsets = per_partition.select(
        "_parte",
        F.coalesce(
            F.sum("_filas").over(
                Window.orderBy("_parte").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_inicio"),
    )
    # One row per partition of the checkpoint: bounded by the partition count.
    positioned = tagged.join(F.broadcast(offsets), "_parte").withColumn(
        name,
        F.col("_inicio")
        + (F.col("_fila") - F.shiftleft(F.col("_parte").cast("long"), _PARTITION_SHIFT))
        + F.lit(1),
    )
    return positioned.select(name, *staged.columns)
