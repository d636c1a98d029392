"""Declared schemas of the sales database and of the raw distributor feed.

Every reader in the library applies one of these instead of inferring types,
so a code such as ``05`` never silently becomes the number 5.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Sale amount: int quantity times decimal(12,2) price is exact in decimal(23,2).
PRICE = T.DecimalType(12, 2)
AMOUNT = T.DecimalType(23, 2)
# Exact sums of amounts widen to decimal(33,2), as Spark's sum() does.
AMOUNT_SUM = T.DecimalType(33, 2)

OPERACIONES = T.StructType(
    [
        T.StructField("id_registro", T.LongType()),
        T.StructField("id_departamento", T.IntegerType()),
        T.StructField("id_municipio", T.LongType()),
        T.StructField("id_producto", T.LongType()),
        T.StructField("fecha", T.DateType()),
        T.StructField("cantidad", T.IntegerType()),
        T.StructField("estado", T.StringType()),
    ]
)

OPERACIONES_CON_REGION = T.StructType(
    OPERACIONES.fields + [T.StructField("id_region", T.IntegerType())]
)

REGIONES = T.StructType(
    [
        T.StructField("id_region", T.IntegerType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("codigo", T.StringType()),
    ]
)

DEPARTAMENTOS = T.StructType(
    [
        T.StructField("id_departamento", T.IntegerType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("id_region", T.IntegerType()),
    ]
)

MUNICIPIOS = T.StructType(
    [
        T.StructField("id_municipio", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("id_departamento", T.IntegerType()),
    ]
)

PRODUCTOS = T.StructType(
    [
        T.StructField("id_producto", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("sabor", T.StringType()),
        T.StructField("presentacion_ml", T.IntegerType()),
        T.StructField("precio", PRICE),
        T.StructField("activo", T.BooleanType()),
    ]
)

HISTORIAL_PRECIOS = T.StructType(
    [
        T.StructField("id_precio", T.LongType()),
        T.StructField("id_producto", T.LongType()),
        T.StructField("precio", PRICE),
        T.StructField("vigente_desde", T.DateType()),
        T.StructField("vigente_hasta", T.DateType()),
    ]
)

ARCHIVOS_RECIBIDOS = T.StructType(
    [
        T.StructField("id_archivo", T.LongType()),
        T.StructField("id_distribuidora", T.LongType()),
    ]
)

GEOGRAFIA_LINEAS = T.StructType(
    [
        T.StructField("num_linea", T.LongType()),
        T.StructField("linea", T.StringType()),
    ]
)

# The seven sale fields as a distributor writes them: all text.
SALE_FIELDS = [
    "id_registro",
    "id_departamento",
    "id_municipio",
    "id_producto",
    "fecha",
    "cantidad",
    "estado",
]

# Where a raw line came from.
ORIGIN_FIELDS = ["archivo", "num_linea", "recibido_en"]

VENTAS_CRUDAS = T.StructType(
    [
        T.StructField("archivo", T.StringType()),
        T.StructField("num_linea", T.LongType()),
        T.StructField("recibido_en", T.TimestampNTZType()),
    ]
    + [T.StructField(name, T.StringType()) for name in SALE_FIELDS]
)

REJECTED_LINES = T.StructType(
    VENTAS_CRUDAS.fields + [T.StructField("reject_reason", T.StringType())]
)

# Lines read from files have no arrival time.
REJECTED_FILE_LINES = T.StructType([f for f in REJECTED_LINES.fields if f.name != "recibido_en"])

SALES_FILE_LINES = T.StructType(
    [T.StructField("archivo", T.StringType()), T.StructField("num_linea", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in SALE_FIELDS]
)

# The geography file of the statistics office: five text fields.
GEOGRAPHY_FIELDS = [
    "codigo_departamento",
    "nombre_departamento",
    "codigo_municipio",
    "nombre_municipio",
    "tipo",
]

GEOGRAPHY_CSV = T.StructType(
    [T.StructField(name, T.StringType()) for name in GEOGRAPHY_FIELDS]
    + [T.StructField("linea_corrupta", T.StringType())]
)

TABLES = {
    "operaciones": OPERACIONES,
    "regiones": REGIONES,
    "departamentos": DEPARTAMENTOS,
    "municipios": MUNICIPIOS,
    "productos": PRODUCTOS,
    "historial_precios": HISTORIAL_PRECIOS,
    "geografia_lineas": GEOGRAFIA_LINEAS,
    "archivos_recibidos": ARCHIVOS_RECIBIDOS,
    "ventas_crudas": VENTAS_CRUDAS,
}

SALES_COLUMNS = [f.name for f in OPERACIONES.fields]
