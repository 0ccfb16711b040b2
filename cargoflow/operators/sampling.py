"""Exact-size stratified sampling without replacement.

Each row draws a pseudo-random number from a hash of (seed, key), so the
draw does not depend on how the input is split. Within a stratum the rows
with the smallest draws are taken, exactly ``round(fraction * size)`` of
them (half to even). The cut-off per stratum is found with an exact global
index over (stratum, draw, key), so no stratum is gathered into one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoflow.operators.ranking import global_index


def hash_uniform(seed: int, *cols: Column) -> Column:
    """A deterministic draw in [0, 1) from a hash of the seed and the columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))


def stratified_sample(df: DataFrame, stratum: Column, fractions: Mapping[str, float], key: str,
                      seed: int = 42) -> DataFrame:
    """Rows of ``df`` sampled per stratum; adds a ``stratum`` column."""
    labelled = df.withColumn("stratum", stratum).where(F.col("stratum").isin(list(fractions)))
    drawn = labelled.withColumn("_draw", hash_uniform(seed, F.col(key)))
    ranked = global_index(drawn, [F.col("stratum"), F.col("_draw"), F.col(key)], name="_pos")
    sizes = ranked.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first")
    )
    # Fractions are applied as exact decimals, so 0.13 of 50 rows is 6.5 and
    # rounds to 6, where a double product could land either side of 6.5.
    frac = F.create_map(*[x for s, f in fractions.items()
                          for x in (F.lit(s), F.lit(repr(float(f))).cast("decimal(20,10)"))])
    wanted = F.bround(F.col("_size").cast("decimal(20,0)") * F.element_at(frac, F.col("stratum")), 0)
    return (
        ranked.join(F.broadcast(sizes), "stratum")
        .where(F.col("_pos") - F.col("_first") < wanted)
        .drop("_draw", "_pos", "_size", "_first")
    )
