"""Operations along an ordered sequence of rows per entity.

Tracking scans are grouped by shipment, and one shipment can hold a large
share of all scans. Both operators here therefore bound the work of any one
task instead of putting a whole shipment in a single window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoflow.operators.ranking import global_index


def consecutive_pairs(df: DataFrame, entity: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Pair each row with the next row of the same entity in ``order``.

    Rows are numbered in the global order (entity, *order); row ``i`` and row
    ``i + 1`` form a pair when they share the entity. The pairing is an
    equi-join on the position, which spreads evenly however the entities are
    skewed. Output columns: ``entity``, then ``<col>`` and ``next_<col>`` for
    each of ``columns``.
    """
    keep = list(dict.fromkeys([entity, *order, *columns]))
    ordered = [F.col(entity), *[F.col(c) for c in order]]
    indexed = global_index(df.select(*keep), ordered, name="_i")
    left = indexed.select(F.col("_i"), F.col(entity), *[F.col(c) for c in columns])
    right = indexed.select(
        (F.col("_i") - 1).alias("_i"),
        F.col(entity).alias("_next_entity"),
        *[F.col(c).alias(f"next_{c}") for c in columns],
    )
    return (
        left.join(right, "_i")
        .where(F.col(entity) == F.col("_next_entity"))
        .drop("_i", "_next_entity")
    )


def running_max_before(df: DataFrame, entity: str, seq: str, value: str, chunk: int = 1 << 16) -> DataFrame:
    """Add ``prior_max``: the largest ``value`` among earlier rows of the entity.

    ``seq`` is a unique, increasing integer (arrival order). Rows are cut into
    chunks of ``chunk`` consecutive ``seq`` values: a window inside one
    (entity, chunk) holds at most ``chunk`` rows, and the maxima of earlier
    chunks come from a small per-chunk table.
    """
    with_chunk = df.withColumn("_chunk", F.floor(F.col(seq) / F.lit(chunk)))
    per_chunk = with_chunk.groupBy(entity, "_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier_chunks = Window.partitionBy(entity).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(entity, "_chunk", F.max("_chunk_max").over(earlier_chunks).alias("_carry"))
    within = Window.partitionBy(entity, "_chunk").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_chunk.withColumn("_within", F.max(value).over(within))
        .join(carried, [entity, "_chunk"], "left")
        .withColumn("prior_max", F.greatest("_within", "_carry"))
        .drop("_chunk", "_within", "_carry")
    )
