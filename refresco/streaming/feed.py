"""Structured Streaming jobs over the raw sales feed.

The feed arrives as Parquet files of raw lines, in arrival order, in a source
folder. Four jobs read it as a stream:

* :func:`ingest_raw_feed` lands every line once, dropping redelivered copies
  by ``(archivo, num_linea)`` with Spark's streaming deduplication, into a
  Parquet file sink whose commit log makes the output exactly-once.
* :func:`stream_etl_with_region`, :func:`stream_daily_sales` and
  :func:`stream_rejects_by_hour` share one stateful step: lines are validated,
  then copies of a normalized line are dropped by Spark's streaming deduplication.
  Its state holds 16 bytes for each line, a 128-bit hash of its text. New lines are
  written in ``foreachBatch`` as the batch's own partition (``lote``), with
  dynamic partition overwrite, so a replayed batch replaces its earlier
  attempt instead of adding to it.

Files may come out of order: a copy that was received earlier can arrive later.
It changes where and when a rejected line was first received, so the outputs that
show this are logs. A batch adds an entry for each new copy of a rejected line, and
readers take the earliest entry of each line.

All progress lives in the checkpoint folder the caller names; stopping and
restarting a job resumes from its last committed batch. For a large feed call
:func:`use_rocksdb_state` and pick the shuffle partition count before the
first run: both are fixed by the checkpoint. RocksDB keeps the state on the
executors' local disks and in the checkpoint, not on the JVM heap.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from refresco import schemas
from refresco.operators.cleanse import (
    Cleansed, DimensionKeys, compact_text, dimension_keys, line_text, normalize_lines, text_columns, validate,
)
from refresco.operators.region import add_region_id, prepared_region_lookup
from refresco.sources.tables import Dimensions

BATCH_COLUMN = "lote"

STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_rocksdb_state(spark: SparkSession) -> str:
    """Keep streaming state in RocksDB unless the session already names a provider.

    Call it before a job first runs with a new checkpoint; a checkpoint keeps
    the provider it was started with. A batch then saves what it changed, not the
    whole state, unless the session says otherwise. Returns the provider in effect.
    """
    current = spark.conf.get(STATE_STORE_PROVIDER, None)
    if not current:
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)
        current = ROCKSDB_PROVIDER
    if current == ROCKSDB_PROVIDER and spark.conf.get(ROCKSDB_CHANGELOG, None) is None:
        spark.conf.set(ROCKSDB_CHANGELOG, "true")
    return current


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The raw lines of ``source`` as a stream, files taken in arrival order."""
    return (
        spark.readStream.schema(schemas.VENTAS_CRUDAS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def _run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    if until_done:
        query.awaitTermination()
    return query


def ingest_raw_feed(
    spark: SparkSession,
    source: str,
    landing: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Append each distinct ``(archivo, num_linea)`` line once to ``landing``.

    Every line ever landed stays in the state, so a copy is dropped and a first
    delivery kept however late they come.
    """
    lines = read_feed_stream(spark, source, max_files_per_trigger).dropDuplicates(["archivo", "num_linea"])
    writer = (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .option("path", landing)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), available_now)


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The landing table of :func:`ingest_raw_feed` (only committed files)."""
    return spark.read.schema(schemas.VENTAS_CRUDAS).parquet(landing)


def _hashes(name: str, text: Column) -> dict[str, Column]:
    """A 128-bit hash of ``text`` in two columns."""
    return {f"{name}_{seed}": F.xxhash64(F.lit(seed), text) for seed in (1, 2)}


def distinct_lines_stream(
    lines: DataFrame, dims: Dimensions, keys: DimensionKeys | None = None, only_rejected: bool = False
) -> DataFrame:
    """Validated lines without the copies that came before.

    A clean line is one row, wherever its copies come from. A rejected line has a row
    for each origin. With ``only_rejected`` clean lines are left out, and the state
    doesn't hold them.
    """
    validated = validate(normalize_lines(lines), dims, keys)
    rejected = F.col("reject_reason").isNotNull()
    if only_rejected:
        validated = validated.where(rejected)
    seen = validated.withColumns({name: F.when(rejected, F.col(name)) for name in schemas.ORIGIN_FIELDS})
    origin = [F.col(name).cast("string") for name in ("recibido_en", "num_linea", "archivo")]
    seen = seen.withColumns(_hashes("clave", F.concat_ws("\n", line_text(), *origin)))
    return compact_text(seen).dropDuplicates(["clave_1", "clave_2"]).drop("clave_1", "clave_2")


def _with_text(batch: DataFrame) -> DataFrame:
    typed = [f"v_{name}" for name in schemas.SALE_FIELDS]
    return batch.select(*schemas.ORIGIN_FIELDS, *text_columns(), *typed, "reject_reason")


def _write_batch(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    # A task for each core, not for each piece of the state: every task writes files of its own.
    (
        df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, BATCH_COLUMN)
        .parquet(path)
    )


@dataclass(frozen=True)
class StreamTargets:
    checkpoint: str
    clean: str | None = None
    rejects: str | None = None
    daily: str | None = None
    rejects_by_hour: str | None = None

    @property
    def only_rejected(self) -> bool:
        """Whether no target is made from clean lines."""
        return not (self.clean or self.daily)


def _batch_writer(
    dims: Dimensions, targets: StreamTargets, prepared: list[DataFrame]
) -> Callable[[DataFrame, int], None]:
    # The dimensions do not change while the stream runs: the region lookup is
    # checked, sized and cached once, not per batch.
    lookup = prepared_region_lookup(dims.departamentos, cache=True) if targets.clean else None
    prepared += [lookup] if lookup is not None else []

    def write(batch: DataFrame, batch_id: int) -> None:
        validated = batch.persist()
        try:
            cleansed = Cleansed(validated)
            # Only rejected lines are written with their text.
            rejected = Cleansed(_with_text(validated)).rejected
            if targets.clean:
                clean = add_region_id(cleansed.clean, dims.departamentos, lookup)
                _write_batch(clean, targets.clean, batch_id, "id_region")
            if targets.rejects:
                _write_batch(rejected, targets.rejects, batch_id)
            if targets.daily:
                daily = cleansed.clean.groupBy("fecha", "id_departamento").agg(
                    F.count(F.lit(1)).alias("lineas"),
                    F.sum("cantidad").cast("bigint").alias("unidades"),
                )
                _write_batch(daily, targets.daily, batch_id)
            if targets.rejects_by_hour:
                hourly = rejected.withColumns(_hashes("linea", line_text()))
                hourly = hourly.select("linea_1", "linea_2", "recibido_en", "reject_reason")
                _write_batch(hourly, targets.rejects_by_hour, batch_id)
        finally:
            validated.unpersist()

    return write


def run_cleansed_feed_stream(
    spark: SparkSession,
    source: str,
    dims: Dimensions,
    targets: StreamTargets,
    *,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Cleanse the arriving feed once and feed the requested targets per batch.

    Fails before starting if a department maps to two regions. A run that ends
    on its own (``available_now``) releases the cached dimension lookups.
    """
    prepared: list[DataFrame] = []
    write = _batch_writer(dims, targets, prepared)
    keys = dimension_keys(dims, cache=True)
    prepared += [keys.departamentos, keys.municipios, keys.productos]
    folded = distinct_lines_stream(read_feed_stream(spark, source, max_files_per_trigger), dims, keys, targets.only_rejected)
    writer = (
        folded.writeStream.outputMode("append")
        .option("checkpointLocation", targets.checkpoint)
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    try:
        return _run(writer.start(), available_now)
    finally:
        if available_now:
            for df in prepared:
                df.unpersist()


def stream_etl_with_region(
    spark: SparkSession,
    source: str,
    dims: Dimensions,
    target: str,
    rejects: str,
    checkpoint: str,
    **options,
) -> StreamingQuery:
    """Continuously cleanse, tag with region and append clean sales and rejects."""
    targets = StreamTargets(checkpoint=checkpoint, clean=target, rejects=rejects)
    return run_cleansed_feed_stream(spark, source, dims, targets, **options)


def read_stream_clean(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType(
        schemas.OPERACIONES_CON_REGION.fields + [T.StructField(BATCH_COLUMN, T.LongType())]
    )
    return spark.read.schema(schema).parquet(target).select(
        *schemas.OPERACIONES_CON_REGION.fieldNames()
    )


def read_stream_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    """Each rejected line once, with the copy of it that was received first."""
    schema = T.StructType(
        schemas.REJECTED_LINES.fields + [T.StructField(BATCH_COLUMN, T.LongType())]
    )
    line = [*schemas.SALE_FIELDS, "reject_reason"]
    first = F.min(F.struct("recibido_en", "archivo", "num_linea")).alias("primera")
    return spark.read.schema(schema).parquet(rejects).groupBy(*line).agg(first).select("primera.*", *line).select(
        *schemas.REJECTED_LINES.fieldNames())


def stream_daily_sales(
    spark: SparkSession, source: str, dims: Dimensions, daily: str, checkpoint: str, **options
) -> StreamingQuery:
    """Per batch, the lines and units each new clean line adds to its day."""
    targets = StreamTargets(checkpoint=checkpoint, daily=daily)
    return run_cleansed_feed_stream(spark, source, dims, targets, **options)


def read_daily_sales(spark: SparkSession, daily: str) -> DataFrame:
    """Daily lines and units per department: the sum of all batch increments."""
    schema = T.StructType(
        [
            T.StructField("fecha", T.DateType()),
            T.StructField("id_departamento", T.IntegerType()),
            T.StructField("lineas", T.LongType()),
            T.StructField("unidades", T.LongType()),
            T.StructField(BATCH_COLUMN, T.LongType()),
        ]
    )
    return (
        spark.read.schema(schema)
        .parquet(daily)
        .groupBy("fecha", "id_departamento")
        .agg(
            F.sum("lineas").cast("bigint").alias("lineas"),
            F.sum("unidades").cast("bigint").alias("unidades"),
        )
    )


def stream_rejects_by_hour(
    spark: SparkSession, source: str, dims: Dimensions, hourly: str, checkpoint: str, **options
) -> StreamingQuery:
    """Per batch, the arrival and reason of each copy of a rejected line that it adds."""
    targets = StreamTargets(checkpoint=checkpoint, rejects_by_hour=hourly)
    return run_cleansed_feed_stream(spark, source, dims, targets, **options)


def read_rejects_by_hour(spark: SparkSession, hourly: str) -> DataFrame:
    """Rejected lines by the hour of their first copy and by reason."""
    schema = f"linea_1 long, linea_2 long, recibido_en timestamp_ntz, reject_reason string, {BATCH_COLUMN} long"
    lines = spark.read.schema(schema).parquet(hourly).groupBy("linea_1", "linea_2", "reject_reason").agg(
        F.min("recibido_en").alias("recibido_en"))
    hour = F.date_trunc("hour", "recibido_en").cast(T.TimestampNTZType()).alias("hora")
    return lines.groupBy(hour, "reject_reason").agg(F.count("*").alias("lineas"))
