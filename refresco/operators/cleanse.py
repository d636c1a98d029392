"""Cleansing of the distributors' raw sales lines.

Steps, in order:

1. Normalize the seven sale fields: every run of white space becomes one blank,
   the text is trimmed and empty text becomes NULL. ``estado`` is upper-cased;
   every other field keeps its case and accents.
2. Parse ids and quantity as strict base-10 integers and the date as
   ``yyyy-MM-dd`` or else ``dd/MM/yyyy``, real calendar days only.
3. Reject a line with the first reason that applies: ``bad_id``,
   ``bad_date``, ``bad_quantity``, ``unknown_department``,
   ``unknown_municipality``, ``unknown_product``. Keys are checked against the
   distinct keys of the dimension tables, which Spark broadcasts if they are small.
4. Lines equal in all seven normalized fields are copies of one line. One is
   kept: the copy received first (then by file name, then line number). A partial,
   map-side step collapses a hot group of copies before the shuffle.

Copies get the same verdict, so lines are judged before they are folded. They then
move as numbers, with their text only where the numbers don't give it back, and a
caller that wants only clean or only rejected lines moves no others.

Law: input lines = clean + rejected + duplicate copies dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refresco import schemas
from refresco.functions.text import normalize_text, parse_date, parse_integer, trim_white_space
from refresco.sources.tables import Dimensions

REASONS = (
    "bad_id",
    "bad_date",
    "bad_quantity",
    "unknown_department",
    "unknown_municipality",
    "unknown_product",
)

_INTEGER_FIELDS = {
    "id_registro": T.LongType(),
    "id_departamento": T.IntegerType(),
    "id_municipio": T.LongType(),
    "id_producto": T.LongType(),
    "cantidad": T.IntegerType(),
}


def normalize_lines(raw: DataFrame) -> DataFrame:
    """Origin columns plus the seven sale fields as normalized text."""
    fields = []
    for name in schemas.SALE_FIELDS:
        value = normalize_text(F.col(name))
        if name == "estado":
            value = F.upper(value)
        fields.append(value.alias(name))
    return raw.select(*schemas.ORIGIN_FIELDS, *fields)


def _distinct_keys(df: DataFrame, key: str, alias: str, cache: bool = False) -> DataFrame:
    keys = df.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()
    keys = keys.withColumn(f"{alias}_ok", F.lit(True))
    return keys.cache() if cache else keys


@dataclass(frozen=True)
class DimensionKeys:
    """The known department, municipality and product keys, ready to join."""

    departamentos: DataFrame
    municipios: DataFrame
    productos: DataFrame


def dimension_keys(dims: Dimensions, cache: bool = False) -> DimensionKeys:
    """Distinct non-NULL keys of the three dimensions.

    With ``cache`` the key sets are kept in memory, so a job that validates many
    batches (a stream) reads and sizes the dimensions once, not per batch.
    """
    return DimensionKeys(
        _distinct_keys(dims.departamentos, "id_departamento", "_dep", cache),
        _distinct_keys(dims.municipios, "id_municipio", "_mun", cache),
        _distinct_keys(dims.productos, "id_producto", "_pro", cache),
    )


def parsed_columns() -> dict[str, Column]:
    """Typed values of the seven fields; NULL where the text does not parse."""
    parsed = {name: parse_integer(F.col(name), t) for name, t in _INTEGER_FIELDS.items()}
    parsed["fecha"] = parse_date(F.col("fecha"))
    parsed["estado"] = F.col("estado")
    return parsed


def validate(lines: DataFrame, dims: Dimensions, keys: DimensionKeys | None = None) -> DataFrame:
    """Normalized lines with their typed values (``v_*``) and ``reject_reason``.

    ``reject_reason`` is NULL for a clean line. ``keys`` are prepared
    :func:`dimension_keys`; without them they are built from ``dims``.
    """
    parsed = parsed_columns()
    typed = lines.select(
        *lines.columns, *[parsed[name].alias(f"v_{name}") for name in schemas.SALE_FIELDS]
    )
    keys = keys or dimension_keys(dims)
    dep, mun, pro = keys.departamentos, keys.municipios, keys.productos
    checked = (
        typed.join(dep, F.col("v_id_departamento") == F.col("_dep"), "left")
        .join(mun, F.col("v_id_municipio") == F.col("_mun"), "left")
        .join(pro, F.col("v_id_producto") == F.col("_pro"), "left")
    )
    reason = (
        F.when(F.col("v_id_registro").isNull(), F.lit("bad_id"))
        .when(F.col("v_fecha").isNull(), F.lit("bad_date"))
        .when(F.col("v_cantidad").isNull(), F.lit("bad_quantity"))
        .when(F.col("_dep_ok").isNull(), F.lit("unknown_department"))
        .when(F.col("_mun_ok").isNull(), F.lit("unknown_municipality"))
        .when(F.col("_pro_ok").isNull(), F.lit("unknown_product"))
    )
    return checked.select(*typed.columns, reason.alias("reject_reason"))


# What tells the lines of :func:`compact_text` apart.
LINE_KEY = [*[f"v_{name}" for name in schemas.SALE_FIELDS], "reject_reason", "texto"]


def line_text(prefix: str = "") -> Column:
    """The seven fields as one text, a line feed between them; NULL is empty."""
    # Normalized text holds no line feed and is never empty.
    fields = [F.coalesce(F.col(f"{prefix}{name}").cast("string"), F.lit("")) for name in schemas.SALE_FIELDS]
    return F.concat_ws("\n", *fields)


def compact_text(validated: DataFrame) -> DataFrame:
    """Validated lines with their seven texts as one, ``texto``.

    It is NULL where the typed values, written out, are the text.
    """
    return validated.withColumn("texto", F.nullif(line_text(), line_text("v_"))).drop(*schemas.SALE_FIELDS)


def text_columns() -> list[Column]:
    """The seven normalized texts of lines from :func:`compact_text`."""
    parts = F.split("texto", "\n")
    return [
        F.when(F.col("texto").isNull(), F.col(f"v_{name}").cast("string"))
        .otherwise(F.nullif(parts[i], F.lit(""))).alias(name)
        for i, name in enumerate(schemas.SALE_FIELDS)
    ]


def keep_first_copies(validated: DataFrame) -> DataFrame:
    """One row per distinct normalized line with its first copy's origin.

    ``copias`` counts the copies folded into the row (1 when the line is unique).
    """
    first = F.min(F.struct("recibido_en", "archivo", "num_linea")).alias("_primera")
    folded = compact_text(validated).groupBy(*LINE_KEY).agg(first, F.count(F.lit(1)).alias("copias"))
    return folded.select(
        "_primera.archivo",
        "_primera.num_linea",
        "_primera.recibido_en",
        *text_columns(),
        "copias",
        *[f"v_{name}" for name in schemas.SALE_FIELDS],
        "reject_reason",
    )


def drop_copies(validated: DataFrame) -> DataFrame:
    """Validated lines once each, clean ones without their origin and rejected ones with every origin.

    Without origins there is nothing to compare between copies, so this moves and holds
    much less than :func:`keep_first_copies`. :func:`split_lines` makes both tables of it.
    """
    rejected = F.col("reject_reason").isNotNull()
    origins = {name: F.when(rejected, F.col(name)) for name in schemas.ORIGIN_FIELDS}
    return compact_text(validated).withColumns(origins).select(*LINE_KEY, *schemas.ORIGIN_FIELDS).distinct()


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean sales and the rejected lines of :func:`drop_copies`, in their published shapes."""
    clean = lines.where(F.col("reject_reason").isNull())
    rejected = Cleansed(keep_first_copies(lines.where(F.col("reject_reason").isNotNull()).select(
        *schemas.ORIGIN_FIELDS, *text_columns(), *LINE_KEY[:-1])))
    return clean.select(*clean_columns(clean)), rejected.rejected


def clean_columns(validated: DataFrame) -> list[Column]:
    """The typed sale columns of a validated frame."""
    return [F.col(f"v_{name}").alias(name) for name in schemas.SALE_FIELDS]


@dataclass(frozen=True)
class Cleansed:
    """Result of cleansing raw lines.

    ``validated`` has one row per kept line with origin, normalized text,
    typed values, ``copias`` and ``reject_reason``; ``clean`` and ``rejected``
    are its two halves in their published shapes.
    """

    validated: DataFrame

    @property
    def clean(self) -> DataFrame:
        ok = self.validated.where(F.col("reject_reason").isNull())
        return ok.select(*clean_columns(ok))

    @property
    def clean_with_origin(self) -> DataFrame:
        ok = self.validated.where(F.col("reject_reason").isNull())
        return ok.select(*schemas.ORIGIN_FIELDS, *clean_columns(ok))

    @property
    def rejected(self) -> DataFrame:
        bad = self.validated.where(F.col("reject_reason").isNotNull())
        return bad.select(*schemas.ORIGIN_FIELDS, *schemas.SALE_FIELDS, "reject_reason")


def cleanse_lines(raw: DataFrame, dims: Dimensions) -> Cleansed:
    """Normalize, parse and validate raw sales lines, and fold their copies."""
    return Cleansed(keep_first_copies(validate(normalize_lines(raw), dims)))


def cleanse_loaded(ope: DataFrame, dims: Dimensions) -> tuple[DataFrame, DataFrame]:
    """Cleanse the typed, already loaded sales table.

    Rows equal in all seven columns are folded into one. A kept row is rejected
    when its date or quantity is NULL or a key is NULL or unknown. Returns
    ``(clean, rejected)``; clean rows keep their values with ``estado`` trimmed
    and upper-cased, rejected rows carry ``reject_reason``.
    """
    kept = ope.select(*schemas.SALES_COLUMNS).dropDuplicates()
    dep = _distinct_keys(dims.departamentos, "id_departamento", "_dep")
    mun = _distinct_keys(dims.municipios, "id_municipio", "_mun")
    pro = _distinct_keys(dims.productos, "id_producto", "_pro")
    checked = (
        kept.join(dep, F.col("id_departamento") == F.col("_dep"), "left")
        .join(mun, F.col("id_municipio") == F.col("_mun"), "left")
        .join(pro, F.col("id_producto") == F.col("_pro"), "left")
    )
    reason = (
        F.when(F.col("fecha").isNull(), F.lit("bad_date"))
        .when(F.col("cantidad").isNull(), F.lit("bad_quantity"))
        .when(F.col("_dep_ok").isNull(), F.lit("unknown_department"))
        .when(F.col("_mun_ok").isNull(), F.lit("unknown_municipality"))
        .when(F.col("_pro_ok").isNull(), F.lit("unknown_product"))
    )
    flagged = checked.select(*schemas.SALES_COLUMNS, reason.alias("reject_reason"))
    clean = flagged.where(F.col("reject_reason").isNull()).select(
        *[
            F.upper(trim_white_space(F.col(c))).alias(c) if c == "estado" else F.col(c)
            for c in schemas.SALES_COLUMNS
        ]
    )
    rejected = flagged.where(F.col("reject_reason").isNotNull())
    return clean, rejected


# Reference SQL (DuckDB dialect) of the validated lines, used by the tests as
# an independent check of the cleansing rules. ``v`` has one row per kept line.
_WS = r"[\s\x0B\x{85}\p{Z}]+"


def _norm_sql(name: str) -> str:
    text = f"nullif(trim(regexp_replace({name}, '{_WS}', ' ', 'g')), '')"
    return f"upper({text}) AS {name}" if name == "estado" else f"{text} AS {name}"


def _int_sql(name: str, sql_type: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({name}, '[+-]?[0-9]+') "
        f"THEN try_cast({name} AS {sql_type}) END AS v_{name}"
    )


VALIDATED_LINES_SQL = (
    "WITH n AS (SELECT archivo, num_linea, recibido_en, "
    + ", ".join(_norm_sql(c) for c in schemas.SALE_FIELDS)
    + " FROM ventas_crudas),\n"
    + "k AS (SELECT *, row_number() OVER (PARTITION BY "
    + ", ".join(schemas.SALE_FIELDS)
    + " ORDER BY recibido_en, archivo, num_linea) AS copia FROM n),\n"
    + "p AS (SELECT archivo, num_linea, recibido_en, "
    + ", ".join(schemas.SALE_FIELDS)
    + ", "
    + ", ".join(
        [
            _int_sql("id_registro", "BIGINT"),
            _int_sql("id_departamento", "INTEGER"),
            _int_sql("id_municipio", "BIGINT"),
            _int_sql("id_producto", "BIGINT"),
            _int_sql("cantidad", "INTEGER"),
        ]
    )
    + """,
  CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(fecha, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(fecha, '%d/%m/%Y') AS DATE) END AS v_fecha,
  estado AS v_estado
  FROM k WHERE copia = 1),
v AS (SELECT p.*, CASE
    WHEN v_id_registro IS NULL THEN 'bad_id'
    WHEN v_fecha IS NULL THEN 'bad_date'
    WHEN v_cantidad IS NULL THEN 'bad_quantity'
    WHEN v_id_departamento IS NULL
      OR v_id_departamento NOT IN (SELECT id_departamento FROM departamentos
                                   WHERE id_departamento IS NOT NULL)
      THEN 'unknown_department'
    WHEN v_id_municipio IS NULL
      OR v_id_municipio NOT IN (SELECT id_municipio FROM municipios WHERE id_municipio IS NOT NULL)
      THEN 'unknown_municipality'
    WHEN v_id_producto IS NULL
      OR v_id_producto NOT IN (SELECT id_producto FROM productos WHERE id_producto IS NOT NULL)
      THEN 'unknown_product'
  END AS reject_reason FROM p)
"""
)

CLEANSE_OPERATIONS_SQL = VALIDATED_LINES_SQL + (
    "SELECT "
    + ", ".join(f"v_{c} AS {c}" for c in schemas.SALE_FIELDS)
    + " FROM v WHERE reject_reason IS NULL"
)

QUARANTINE_REJECTS_SQL = VALIDATED_LINES_SQL + (
    "SELECT archivo, num_linea, recibido_en, "
    + ", ".join(schemas.SALE_FIELDS)
    + ", reject_reason FROM v WHERE reject_reason IS NOT NULL"
)

CLEANSE_LOADED_OPERATIONS_SQL = """
SELECT id_registro, id_departamento, id_municipio, id_producto, fecha, cantidad,
       upper(regexp_replace(estado, '^[\\s\\x0B\\x{85}\\p{Z}]+|[\\s\\x0B\\x{85}\\p{Z}]+$', '', 'g'))
         AS estado
FROM (SELECT DISTINCT * FROM operaciones) o
WHERE fecha IS NOT NULL AND cantidad IS NOT NULL
  AND id_departamento IN (SELECT id_departamento FROM departamentos)
  AND id_municipio IN (SELECT id_municipio FROM municipios)
  AND id_producto IN (SELECT id_producto FROM productos)
"""
