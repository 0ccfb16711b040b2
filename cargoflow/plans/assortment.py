"""Distinct stock items of any set of warehouses, from stored bitmaps.

Distinct counts of single warehouses can't be added up, since warehouses hold the same
items. Their bitmaps can: each item has a number, each warehouse a bit for
every item it holds, and the items of several warehouses are the bits set in any of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoflow.operators.ranking import global_index
from cargoflow.sources import storage


def item_bitmaps(inventory: DataFrame) -> DataFrame:
    """Per warehouse and range of item numbers (``bucket``), a bitmap of the items it holds.

    Items are distinct non-NULL ``sku_id`` values, numbered in their order. Stock lines
    without a warehouse form a group of their own.
    """
    held = inventory.where(F.col("sku_id").isNotNull()).select("warehouse_id", "sku_id").distinct()
    numbers = global_index(held.select("sku_id").distinct(), [F.col("sku_id")], name="number")
    return held.join(numbers, "sku_id").groupBy("warehouse_id", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("items"))


def store_item_bitmaps(inventory: DataFrame, path: str) -> DataFrame:
    """The bitmaps stored at ``path``; they are made there first unless a finished run has left them."""
    spark = inventory.sparkSession
    if not storage.path_exists(spark, f"{path}/_SUCCESS"):
        item_bitmaps(inventory).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def distinct_items(bitmaps: DataFrame, *by: str | Column) -> DataFrame:
    """Exact number of distinct items (``distinct_skus``) in each group of warehouses."""
    merged = bitmaps.groupBy(*by, "bucket").agg(F.bitmap_or_agg("items").alias("items"))
    names = [c for c in merged.columns if c not in ("bucket", "items")]
    return merged.groupBy(*names).agg(F.sum(F.bitmap_count("items")).alias("distinct_skus"))


def assortment_by_region(warehouses: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Distinct items held in each city, each state and the whole network, with the number of warehouses that hold any.

    ``level`` is 'city', 'state' or 'network'; columns finer than the level are NULL.
    """
    placed = warehouses.select("warehouse_id", "state", "city").join(bitmaps, "warehouse_id")
    levels = {"city": ("state", "city"), "state": ("state",), "network": ()}
    # Each bitmap counts once on each level.
    rows = placed.select("warehouse_id", "bucket", "items", F.explode(F.array(*(
        F.struct(F.lit(level).alias("level"), *((F.col(c) if c in kept else F.lit(None).cast("string")).alias(c) for c in ("state", "city")))
        for level, kept in levels.items()))).alias("place")).select("place.*", "warehouse_id", "bucket", "items")
    holders = rows.groupBy("level", "state", "city").agg(F.count_distinct("warehouse_id").alias("warehouses"))
    items = distinct_items(rows, "level", "state", "city")
    same = [holders[c].eqNullSafe(items[c]) for c in ("level", "state", "city")]
    return holders.join(items, same).select(*(holders[c] for c in ("level", "state", "city", "warehouses")), "distinct_skus")
