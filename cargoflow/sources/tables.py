"""Reading and writing tables.

``read_table`` attaches the source order of each row (file, then row index
within the file) taken from Parquet metadata. That order is fixed by the
data, not by how Spark splits the files, so "the first row in table order"
means the same thing on one core or a thousand executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargoflow.sources.schemas import SCHEMAS

SOURCE_ORDER = "_src_seq"
ORDER_COLUMNS = (SOURCE_ORDER,)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str, with_order: bool = True) -> DataFrame:
    """Read one table with its declared schema, optionally with its row order.

    The order is the path of the row's file and its index within that file, so
    it comes with the scan itself, however many files there are.
    """
    df = spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
    return _with_order(df) if with_order else df


def read_files(spark: SparkSession, table: str, paths: list[str]) -> DataFrame:
    """The rows of some files of a table (none gives an empty table), with their order."""
    if paths:
        return _with_order(spark.read.schema(SCHEMAS[table]).parquet(*paths))
    order = StructType().add("file", "string").add("row", "long")
    return spark.createDataFrame([], StructType([*SCHEMAS[table].fields]).add(SOURCE_ORDER, order))


def _with_order(df: DataFrame) -> DataFrame:
    order = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return df.select("*", order.alias(SOURCE_ORDER))


def source_order() -> F.Column:
    """Sort key of a row in table order."""
    return F.col(SOURCE_ORDER)


def drop_order(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in ORDER_COLUMNS if c in df.columns])


# CSV dialect shared by the writer and the reader so text round-trips exactly.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
}
# Placeholder the reader returns for a quoted empty field (a private-use code point).
_EMPTY_MARK = "\ue000"


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType, with_order: bool = True,
             breaks_in_fields: bool = True) -> DataFrame:
    """Read a headed CSV table against a declared schema.

    Every field is read as text first and then cast, so malformed numbers
    fail loudly instead of silently becoming NULL. Only empty fields are NULL.
    Integers go through decimal so a value written as ``3.0`` still loads.
    Quoted fields may hold line breaks, so each file is read by one task. Say that
    no field does (``breaks_in_fields=False``), and large files are split.
    """
    text_schema = StructType([f.__class__(f.name, F.StringType(), True) for f in schema.fields])
    raw = spark.read.options(**CSV_OPTIONS).csv(
        path, header=True, schema=text_schema, enforceSchema=False, mode="FAILFAST", multiLine=breaks_in_fields,
        emptyValue=_EMPTY_MARK,
    )
    cols = []
    for field in schema.fields:
        # An unquoted empty field is NULL; a quoted empty field is empty text.
        c = F.when(F.col(field.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(field.name))
        type_name = field.dataType.simpleString()
        if type_name in ("int", "bigint"):
            c = c.cast("decimal(38,6)").cast(field.dataType)
        elif type_name != "string":
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    if with_order:
        # CSV carries no row index: the file, then the split's start offset,
        # then the row's position inside its split give the file order.
        cols.append(F.struct(
            F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id()
        ).alias(SOURCE_ORDER))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder (no index column); a rerun overwrites it.

    Text is written exactly: surrounding spaces are kept (Spark trims them by
    default), quotes are doubled, and NULL and empty text stay distinct.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("header", True).csv(path)
