"""The distributors' sales files: CSV read in parallel, each line with its file and number.

One file can be larger than what a task should read, so files are read as text in byte
ranges. Two things about a line then depend on all ranges before its own: its number in
the file, and whether it starts inside a quoted field that holds a line break. A first,
small job gets both for all ranges at once:

* It counts the lines of each range. A running sum per file gives the number of a range's
  first line.
* It lists the lines with an odd number of quotes. Only they can open or close a field
  that goes on over several lines. They are paired in file order, and the lines of a pair
  are put together again before the text is parsed.

The lines themselves are only moved where a field holds a line break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refresco import schemas
from refresco.session import stored


def _text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its file, the start of its byte range and its place in the scan."""
    text = spark.read.option("lineSep", "\n").text(folder)
    return text.select(
        F.col("_metadata.file_path").alias("ruta"),
        F.col("_metadata.file_block_start").alias("tramo"),
        F.monotonically_increasing_id().alias("orden"),
        F.col("value").alias("texto"),
    )


def _opens_a_field(text: Column, sep: str) -> Column:
    """Whether the last field of a line starts with a quote and isn't closed in it."""
    s = "\\" + sep
    closed = f'(?:"[^"]*+(?:""[^"]*+)*+"|[^"{s}][^{s}]*+)?+{s}'
    return text.rlike(f'^(?:{closed})*+"[^"]*+(?:""[^"]*+)*+$')


def _ranges(lines: DataFrame, sep: str) -> DataFrame:
    """One row per byte range: ``desfase`` turns a line's place in the scan into its number
    in the file; ``impares`` are the places of lines with an odd number of quotes."""
    quotes = F.length("texto") - F.length(F.replace("texto", F.lit('"'), F.lit("")))
    odd = F.when(quotes % 2 == 1, F.struct("orden", _opens_a_field(F.col("texto"), sep).alias("abre")))
    ranges = lines.groupBy("ruta", "tramo").agg(
        F.min("orden").alias("primera"), F.count("*").alias("lineas"), F.collect_list(odd).alias("impares"))
    earlier = Window.partitionBy("ruta").orderBy("tramo").rowsBetween(Window.unboundedPreceding, -1)
    first_number = F.coalesce(F.sum("lineas").over(earlier), F.lit(0)) + 1
    return ranges.select("ruta", "tramo", (first_number - F.col("primera")).alias("desfase"), "impares")


def _broken_records(ranges: DataFrame) -> DataFrame:
    """The lines of records that go over several lines, with the number of their first.

    A line with a stray quote in an unquoted field opens nothing; it closes a field only
    if one is open. So the state after it is known, and of the opening lines since then
    every other one opens a field. A quote that is never closed is left as it stands.
    """
    odd = ranges.select("ruta", "desfase", F.explode("impares").alias("i")).select(
        "ruta", (F.col("i.orden") + F.col("desfase")).alias("desde"), "i.abre")
    in_file = Window.partitionBy("ruta").orderBy("desde")
    odd = odd.select(
        "*", F.lead("desde").over(in_file).alias("hasta"),
        F.sum((~F.col("abre")).cast("int")).over(in_file).alias("vez"))
    place = F.row_number().over(Window.partitionBy("ruta", "vez").orderBy(F.col("abre"), "desde"))
    # The first of each turn, but for a file's first, is the stray or closing line itself.
    place = place - F.when(F.col("vez") > 0, 1).otherwise(0)
    return odd.withColumn("puesto", place).where("abre AND puesto % 2 = 1 AND hasta IS NOT NULL").select(
        "ruta", "desde", F.explode(F.sequence("desde", "hasta")).alias("num_linea"))


def read_sales_files(spark: SparkSession, folder: str, *, sep: str = ";") -> DataFrame:
    """Every data line of the UTF-8 sales files in ``folder``, all fields as text.

    ``archivo`` is the file's name and ``num_linea`` the physical line where the record
    starts (the header is line 1, blank lines count but give no row). Lines end with LF or
    CR LF. A quoted field keeps its separators, quotes and line breaks; empty fields are
    NULL, missing ones too.
    """
    lines = _text_lines(spark, folder)
    ranges = stored(_ranges(lines, sep), "tramos")
    numbered = lines.join(ranges.drop("impares"), ["ruta", "tramo"]).select(
        "ruta", (F.col("orden") + F.col("desfase")).alias("num_linea"), "texto")
    broken = stored(_broken_records(ranges), "lineas_partidas")
    if not broken.isEmpty():
        parts = numbered.join(broken, ["ruta", "num_linea"], "left")
        in_order = F.array_sort(F.collect_list(F.struct("num_linea", "texto")))
        whole = parts.where("desde IS NOT NULL").groupBy("ruta", "desde").agg(in_order.alias("partes")).select(
            "ruta", F.col("desde").alias("num_linea"), F.array_join("partes.texto", "\n").alias("texto"))
        numbered = parts.where("desde IS NULL").select("ruta", "num_linea", "texto").union(whole)
    record = F.when(F.endswith("texto", F.lit("\r")), F.expr("left(texto, length(texto) - 1)")).otherwise(F.col("texto"))
    options = {
        "sep": sep, "escape": '"', "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }
    fields = T.StructType([T.StructField(c, T.StringType()) for c in schemas.SALE_FIELDS])
    # File names come percent-encoded, with a plus sign as it is.
    name = F.url_decode(F.replace(F.element_at(F.split("ruta", "/"), -1), F.lit("+"), F.lit("%2B")))
    return (
        numbered.where("num_linea > 1").withColumn("texto", record).where("texto <> ''")
        .select(name.alias("archivo"), "num_linea", F.from_csv("texto", F.lit(fields.toDDL()), options).alias("f"))
        .select("archivo", "num_linea", *[F.nullif(F.col(f"f.{c}"), F.lit("")).alias(c) for c in schemas.SALE_FIELDS])
    )
