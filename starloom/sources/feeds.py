"""Raw feeds with declared schemas.

Every feed value arrives as text.  Reading with a declared schema skips the
type-inference pass, gives every run the same columns, and lets the loads
enforce field widths before anything is written.  ``line_no`` is the 1-based
position of a row in its feed; delimited files get it from
:func:`file_row_number`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import checkpoint_root


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


FLIGHT_FEED_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType(), False), T.StructField("record_id", T.LongType(), True)]
    + _strings(
        "airline_code", "airline_name", "flight_number", "origin_airport", "destination_airport",
        "departure_datetime", "arrival_datetime", "duration_min", "delay_min", "aircraft_type",
        "status", "cabin_class", "seat",
    )
)

TICKET_FEED_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType(), False)]
    + _strings(
        "passenger_id", "passenger_gender", "passenger_age", "passenger_nationality",
        "booking_datetime", "sales_channel", "payment_method", "ticket_price",
        "ticket_price_usd_est", "currency", "bags_total", "bags_checked",
    )
)

PURCHASE_FEED_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType(), False)]
    + _strings(
        "fecha", "cod_proveedor", "nombre_proveedor", "cod_producto", "nombre_producto",
        "marca_producto", "categoria", "cod_sucursal", "nombre_sucursal", "region",
        "departamento", "unidades", "costo_unitario",
    )
)

SALES_FEED_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType(), False)]
    + _strings(
        "fecha", "cod_cliente", "nombre_cliente", "tipo_cliente", "cod_vendedor",
        "nombre_vendedor", "cod_producto", "nombre_producto", "marca_producto", "categoria",
        "cod_sucursal", "nombre_sucursal", "region", "departamento", "unidades", "precio_unitario",
    )
)

# Maximum widths of the retail feed fields, as the retail file layouts
# declare them (characters).  A wider value fails the load.
PURCHASE_FIELD_WIDTHS = {
    "fecha": 50, "cod_proveedor": 10, "nombre_proveedor": 50, "cod_producto": 10,
    "nombre_producto": 50, "marca_producto": 20, "categoria": 30, "cod_sucursal": 10,
    "nombre_sucursal": 30, "region": 30, "departamento": 30,
}
SALES_FIELD_WIDTHS = {
    "fecha": 50, "cod_cliente": 10, "nombre_cliente": 50, "tipo_cliente": 20,
    "cod_vendedor": 10, "nombre_vendedor": 50, "cod_producto": 10, "nombre_producto": 50,
    "marca_producto": 50, "categoria": 50, "cod_sucursal": 10, "nombre_sucursal": 50,
    "region": 50, "departamento": 50,
}

#: Numeric text fields of the retail feeds; a non-empty value that does not
#: parse as a number fails the load.
PURCHASE_NUMBER_FIELDS = {"unidades": "decimal(11,2)", "costo_unitario": "decimal(10,2)"}
SALES_NUMBER_FIELDS = {"unidades": "decimal(11,2)", "precio_unitario": "decimal(10,2)"}

FEED_SCHEMAS = {
    "flight_feed": FLIGHT_FEED_SCHEMA,
    "ticket_feed": TICKET_FEED_SCHEMA,
    "purchase_feed": PURCHASE_FEED_SCHEMA,
    "sales_feed": SALES_FEED_SCHEMA,
}


class FeedFormatError(ValueError):
    """A feed does not have the declared layout, or a field breaks it."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, in declared order, with declared types.

    A missing column raises; text columns are cast to string so a typed
    source (a number read as ``double``) still yields the raw text.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise FeedFormatError(f"feed lacks declared columns: {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a feed stored as Parquet (one file or a folder) with its declared schema."""
    return conform(spark.read.parquet(path), schema)


def read_named_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the declared schema of feed ``name``."""
    return read_feed(spark, f"{folder.rstrip('/')}/{name}.parquet", FEED_SCHEMAS[name])


def csv_scan_inferred(spark: SparkSession, path: str, sep: str = ",", null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Headed delimited text with inferred column types (exploration only).

    ``null_tokens`` lists extra spellings read as NULL in every column.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("inferSchema", True)
    df = reader.csv(path)
    for token in null_tokens:
        df = df.replace(token, None)
    return df


def csv_scan_typed(
    spark: SparkSession, path: str | list[str], schema: T.StructType, sep: str = ",", quoted: bool = False
) -> DataFrame:
    """Headed delimited text, one file or many, read by position with a declared schema.

    A line with too few or too many fields, or a value that does not fit its type, fails the read.  Without ``quoted``, quotes
    are ordinary characters.  White space is kept and an empty field is NULL.  If the schema has a ``line_no``, it is not read
    but counted: a line's position over all files, ordered by name.
    """
    fields = [f for f in schema.fields if f.name != "line_no"]
    reader = spark.read.schema(T.StructType(fields)).option("header", True).option("sep", sep).option("encoding", "UTF-8")
    reader = reader.option("quote", '"' if quoted else "").option("escape", '"' if quoted else "\\").option("emptyValue", "")
    rows = reader.option("mode", "FAILFAST").option("columnPruning", False).csv(path)
    if "line_no" not in schema.fieldNames():
        return rows
    return file_row_number(rows, "line_no").select(schema.fieldNames())


#: Input splits whose row counts are sent to every task; 32 bytes each.
_MOST_BROADCAST_SPLITS = 1_000_000


def file_row_number(df: DataFrame, name: str = "line_no") -> DataFrame:
    """Number the rows of ``df``, a scan of files, 1..N in file order, without storing or moving them.

    A first pass counts the rows of each input split.  A row's number is then the count of all earlier splits plus its place in
    its own.  Should the files, or the way they are split, change between the passes, the job fails instead of numbering wrongly.
    """
    path, block = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    tags = [F.xxhash64(path, block).alias("_split"), F.monotonically_increasing_id().alias("_at")]
    splits = df.select(path.alias("_file"), block.alias("_block"), *tags).groupBy("_file", "_block", "_split").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    checkpoint_root(df.sparkSession)
    splits = splits.checkpoint()
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_split", "_rows", "_first", F.coalesce(F.sum("_rows").over(order), F.lit(0)).alias("_before"))
    if splits.count() <= _MOST_BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    place = F.col("_at") - F.col("_first")
    number = F.when((place >= 0) & (place < F.col("_rows")), F.col("_before") + place + 1)
    failed = F.raise_error(F.lit("the files were split in another way when their lines were counted")).cast("bigint")
    numbered = df.select("*", *tags).join(splits, "_split", "left")
    return numbered.withColumn(name, F.coalesce(number, failed)).drop("_split", "_at", "_rows", "_first", "_before")


def layout_violations(widths: Mapping[str, int], numbers: Mapping[str, str]) -> list[Column]:
    """Counting expressions for over-wide fields and for number fields that their stored type cannot hold."""
    aggs = [F.count_if(F.length(F.col(c)) > F.lit(w)).alias(f"wide_{c}") for c, w in widths.items()]
    for c, kind in numbers.items():
        col = F.col(c)
        bad = col.isNotNull() & (col != F.lit("")) & col.try_cast(kind).isNull()
        aggs.append(F.count_if(bad).alias(f"nan_{c}"))
    return aggs


def check_layout(
    df: DataFrame, widths: Mapping[str, int], numbers: Mapping[str, str], extra: Mapping[str, Column] | None = None
) -> dict[str, int]:
    """Fail when a field is wider than declared or a number does not fit its stored type.

    ``extra`` adds named counting expressions to the same single pass; their
    counts are returned for the caller to act on.
    """
    aggs = layout_violations(widths, numbers) + [col.alias(name) for name, col in (extra or {}).items()]
    if not aggs:
        return {}
    row = df.agg(*aggs).first().asDict()
    problems = {k: v for k, v in row.items() if v and k not in (extra or {})}
    if problems:
        raise FeedFormatError(f"feed breaks its layout (counts per check): {problems}")
    return {k: row[k] for k in (extra or {})}
