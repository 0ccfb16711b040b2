"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoflow.sources.storage import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) for every node that has a link.

    ``links`` has the columns ``a`` and ``b``. In each round every node's
    neighbours are linked to the smallest of them, first the larger ones, then
    the others, until nothing changes. Links are moved by joins, so a node with
    very many neighbours is combined before it is moved and split after.
    """
    checkpoint_root(links.sparkSession)
    links = _down(links).distinct().checkpoint()
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_smallest(both, larger=True)
        links = _to_smallest(links, larger=False).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _down(links: DataFrame) -> DataFrame:
    """Every link from its larger to its smaller node; loops go."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or its smaller) neighbours and itself to the smallest of all of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("least"))
    side = links.where("b > a") if larger else links
    moved = side.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = smallest.select("a", F.col("least").alias("b"))
    return _down(moved.union(own)).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
