"""Summary statistics of every column of a set of tables.

All figures come from one list of distinct values with their frequencies. It is
sorted over the whole cluster, so exact quantiles need neither all values of a
column in one task nor a sketch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, NumericType, StringType

from cargoflow.sources.storage import checkpoint_root

QUANTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
_COLUMN = ("table_name", "column_name", "kind")
_VALUE = ("number", "text", "day")


def value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Each distinct value of each column with its number of rows ``n``; every column also has a NULL row."""
    spark = next(iter(tables.values())).sparkSession
    parts, columns = [], []
    for name, df in tables.items():
        cells = []
        for f in df.schema:
            number, day = isinstance(f.dataType, NumericType), isinstance(f.dataType, DateType)
            kind = "number" if number else "date" if day else "text" if isinstance(f.dataType, StringType) else "other"
            columns.append((name, f.name, kind))
            # Numbers of more than 15 digits are told apart by their text, which a double can't do.
            as_text = kind in ("text", "other") or isinstance(f.dataType, LongType) or (
                isinstance(f.dataType, DecimalType) and f.dataType.precision > 15)
            cells.append(F.struct(
                F.lit(f.name).alias("column_name"), F.lit(kind).alias("kind"),
                (F.col(f.name) if number else F.lit(None)).cast("double").alias("number"),
                (F.col(f.name) if as_text else F.lit(None)).cast("string").alias("text"),
                (F.col(f.name) if day else F.lit(None)).cast("date").alias("day")))
        parts.append(df.select(F.explode(F.array(*cells)).alias("c")).select(F.lit(name).alias("table_name"), "c.*", F.lit(1).alias("n")))
    none = spark.createDataFrame(columns, "table_name string, column_name string, kind string").select(
        "*", *(F.lit(None).cast(t).alias(c) for c, t in zip(_VALUE, ("double", "string", "date"), strict=True)), F.lit(0).alias("n"))
    return reduce(DataFrame.union, [*parts, none]).groupBy(*_COLUMN, *_VALUE).agg(F.sum("n").alias("n"))


def summary_statistics(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows, nulls and distinct values, and what suits the column's type.

    Numbers get mean, sample deviation, extremes and quartiles (interpolated
    between neighbours), dates their first and last day, texts their most
    frequent value (on ties the first by code point).
    """
    checkpoint_root(next(iter(tables.values())).sparkSession)
    order = [*_COLUMN, *_VALUE]
    # Stored, so that both passes see the same ranges.
    values = value_counts(tables).repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "part", F.spark_partition_id()).checkpoint()
    is_number = F.col("number").isNotNull()
    sums = values.where(is_number).groupBy(*_COLUMN, "part").agg(F.sum("n").alias("part_n"), F.sum(F.col("number") * F.col("n")).alias("part_sum"))
    column = Window.partitionBy(*_COLUMN)
    offsets = sums.select(
        *_COLUMN, "part",
        F.coalesce(F.sum("part_n").over(column.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("part_n").over(column).alias("numbers"),
        (F.sum("part_sum").over(column) / F.sum("part_n").over(column)).alias("average"))
    within = Window.partitionBy(*_COLUMN, "part").orderBy(*_VALUE)
    # One row per column and partition, so the offsets are small.
    placed = values.join(F.broadcast(offsets), [*_COLUMN, "part"], "left").withColumn(
        "end", F.col("before") + F.sum(F.when(is_number, F.col("n")).otherwise(0)).over(within))

    def at(position):
        inside = is_number & (F.col("end") - F.col("n") <= position) & (position < F.col("end"))
        return F.max(F.when(inside, F.col("number")))

    quantiles = []
    for name, p in QUANTILES.items():
        place = (F.col("numbers") - 1) * F.lit(p)
        quantiles += [at(F.floor(place)).alias(f"{name}_low"), at(F.ceil(place)).alias(f"{name}_high")]
    missing = F.coalesce(*(F.col(c).cast("string") for c in _VALUE)).isNull()
    found = placed.groupBy(*_COLUMN).agg(
        F.sum("n").alias("rows"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("nulls"),
        F.count_if(~missing).alias("distinct_values"), F.max("average").alias("mean"), F.max("numbers").alias("numbers"),
        F.sum(F.col("n") * F.pow(F.col("number") - F.col("average"), F.lit(2))).alias("squares"),
        F.min("number").alias("min_number"), F.max("number").alias("max_number"), *quantiles,
        F.min("day").alias("first_date"), F.max("day").alias("last_date"),
        F.min(F.when((F.col("kind") == "text") & ~missing, F.struct((-F.col("n")).alias("less"), "text"))).alias("top"))

    def between(name: str, p: float):
        place = (F.col("numbers") - 1) * F.lit(p)
        low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
        return (low + (high - low) * (place - F.floor(place))).alias(name)

    return found.select(
        "table_name", "column_name", "rows", "nulls", "distinct_values", "mean",
        F.when(F.col("numbers") > 1, F.sqrt(F.col("squares") / (F.col("numbers") - 1))).alias("stddev"),
        "min_number", *(between(n, p) for n, p in QUANTILES.items()), "max_number", "first_date", "last_date",
        F.col("top.text").alias("top_value"), (-F.col("top.less")).alias("top_count"))
