"""Exact global ordering on a cluster.

``global_index`` numbers rows 1..N in a total order without a
single-partition window: rows are range-partitioned and sorted on the
order, each partition is counted, the running offsets (one small row per
partition, so a bounded broadcast) are added to the position inside the
partition. The sorted, numbered rows are checkpointed to the shared
checkpoint folder first so both passes see the same partition contents even
if an executor is lost or adaptive execution re-plans a stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoflow.sources.storage import checkpoint_root

_PID, _POS = "__gi_part", "__gi_pos"


def global_index(df: DataFrame, order: Sequence[Column], name: str = "_idx",
                 partitions: int | None = None, total: str | None = None) -> DataFrame:
    """Add a 1-based, gap-free position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so the result
    is deterministic. With ``total``, the number of rows is added as a column
    of that name, taken from the same per-partition counts.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # Without an explicit count, adaptive execution may merge small ranges.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    staged = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = staged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__gi_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum("__gi_n").over(before), F.lit(0)).alias("__gi_off"),
        F.sum("__gi_n").over(everything).alias("__gi_total"),
    )
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    out = (
        staged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("__gi_off") + local + F.lit(1))
    )
    if total:
        out = out.withColumn(total, F.col("__gi_total"))
    return out.drop(_PID, _POS, "__gi_off", "__gi_total")


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """``NTILE(tiles)`` bucket of a 1-based position among ``total`` rows.

    Buckets differ in size by at most one and larger buckets come first.
    """
    k = F.lit(tiles).cast("long")
    q = F.floor(total / k).cast("long")
    m = F.pmod(total, k).cast("long")
    r = position.cast("long")
    head = m * (q + 1)
    return F.when(
        r <= head, F.floor((r - 1) / (q + 1)) + 1
    ).otherwise(m + F.floor((r - 1 - head) / F.greatest(q, F.lit(1))) + 1).cast("int")


#: Leading characters of a key by which rows are counted before any are ranked.
CELL_CHARACTERS = 11


def tile_sums(df: DataFrame, value: str, key: str, tiles: int, sums: dict[str, Column]) -> DataFrame:
    """``NTILE(tiles)`` buckets in order of ``value`` and a unique text ``key``, summed up without sorting the rows.

    One row per bucket that isn't empty: ``tile``, ``least`` and ``greatest`` value, ``n``
    rows and each of ``sums``. Rows are first counted and summed per value and
    beginning of the key, which keeps their order. Only where a bucket ends inside such a
    cell, in ``tiles`` - 1 cells at most, are its rows looked at and ranked. Their keys'
    beginnings are literals, so a scan below can skip all other rows.
    """
    checkpoint_root(df.sparkSession)
    cell = F.substring(F.col(key), 1, CELL_CHARACTERS)
    own = {"n": F.count(F.lit(1)), **{name: F.sum(c) for name, c in sums.items()}}
    cells = df.groupBy(F.col(value).alias("value"), cell.alias("cell")).agg(*(c.alias(n) for n, c in own.items())).checkpoint()
    before = Window.orderBy("value", "cell").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.withColumns({
        "before": F.coalesce(F.sum("n").over(before), F.lit(0)), "total": F.sum("n").over(Window.partitionBy())})
    placed = placed.withColumns({
        "tile": tile_of(F.col("before") + 1, F.col("total"), tiles), "last": tile_of(F.col("before") + F.col("n"), F.col("total"), tiles)})
    found = placed.where("tile = last").select("tile", "value", *own)
    cut = placed.where("tile < last").orderBy("value", "cell").select("value", "cell", "before", "n", "total").collect()
    if cut:
        inside, shift, ranked = F.lit(False), F.lit(None).cast("long"), 0
        for c in cut:
            here = (F.col(value) == F.lit(c.value)) & (cell == F.lit(c.cell))
            inside, shift = inside | here, F.when(here, F.lit(c.before - ranked)).otherwise(shift)
            ranked += c.n
        rows = df.where(cell.isin([c.cell for c in cut])).where(inside)
        position = F.col("_rank") + shift
        tied = global_index(rows, [F.col(value), F.col(key)], name="_rank").withColumn("tile", tile_of(position, F.lit(cut[0].total), tiles))
        found = found.unionByName(tied.groupBy("tile", F.col(value).alias("value")).agg(*(c.alias(n) for n, c in own.items())))
    return found.groupBy("tile").agg(
        F.min("value").alias("least"), F.max("value").alias("greatest"), *(F.sum(n).alias(n) for n in own))
