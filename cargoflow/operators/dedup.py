"""Keep the first (or last) row per key in a given order.

Rows are numbered per key and the first one is kept. Spark applies that limit
within each map task before the shuffle, so a key that holds a third of all
rows leaves each task as one row. One scan and one shuffle of the columns that
the caller uses are enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cargoflow.sources.tables import ORDER_COLUMNS, drop_order, source_order


def _pick(df: DataFrame, keys: Sequence[str], order: Column | None, last: bool, keep_order: bool) -> DataFrame:
    order = source_order() if order is None else order
    rows = Window.partitionBy(*keys).orderBy(order.desc() if last else order.asc())
    out = df.withColumn("_place", F.row_number().over(rows)).where(F.col("_place") == 1).drop("_place")
    return out if keep_order else drop_order(out)


def first_per_key(df: DataFrame, keys: Sequence[str] | str, order: Column | None = None,
                  keep_order: bool = False) -> DataFrame:
    """The first row per key in ``order`` (table order by default).

    NULL keys form one group, as in pandas ``drop_duplicates``. ``order``
    must be unique per row.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _pick(df, keys, order, last=False, keep_order=keep_order)


def last_per_key(df: DataFrame, keys: Sequence[str] | str, order: Column | None = None,
                 keep_order: bool = False) -> DataFrame:
    """The last row per key in ``order`` (table order by default)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _pick(df, keys, order, last=True, keep_order=keep_order)


#: A key with more than this part of all rows is frequent, and its rows are dealt to so many tasks at least.
FREQUENT, DEALT = 0.001, 64
#: Whole rows that one task sorts, on average at most.
SORTED_ROWS = 1 << 20
#: So many of the most frequent keys are estimated, with so many counters. The error is below a quarter of ``FREQUENT``.
ESTIMATED, COUNTERS = 2000, 10_000


def parts_to_sort(df: DataFrame, rows: int | None = None) -> tuple[int, ...]:
    """The number of parts to deal whole rows to before a sort, as the first arguments of ``repartition``.

    It is empty, which leaves the number to Spark, unless the session's shuffle partitions would hold
    over ``SORTED_ROWS`` rows each. So a larger table takes more tasks, not more memory in
    each. The rows are counted at once, unless ``rows`` says how many they are.
    """
    parts = -(-(df.count() if rows is None else rows) // SORTED_ROWS)
    return (parts,) if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else ()


def count_keys(df: DataFrame, key: str) -> Row:
    """Numbers of rows and of rows with a key, and the most frequent keys with estimated counts, from one pass.

    Only the key is read, in little memory. No frequent key is missing, and no estimate is too low.
    """
    top = F.expr(f"approx_top_k(_key, {ESTIMATED}, {COUNTERS}) filter (where _key is not null)")
    return df.select(F.col(key).alias("_key")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("_key").alias("keyed"), top.alias("top")).first()


def frequent_keys(df: DataFrame, key: str, counted: Row | None = None) -> list:
    """The keys that more than ``FREQUENT`` of all rows have, exactly; only the key is read, in little memory.

    ``counted`` is what ``count_keys`` returned, if it was called before. The rows are
    read again only if a key may be frequent.
    """
    counted = counted or count_keys(df, key)
    least = max(FREQUENT * counted.keyed, DEALT)
    candidates = [t["item"] for t in counted.top or () if t["count"] > least]
    if not candidates:
        return []
    counts = df.where(F.col(key).isin(candidates)).groupBy(F.col(key).alias("_key")).count()
    return [r["_key"] for r in counts.where(F.col("count") > least).collect()]


def first_whole_row_per_key(df: DataFrame, key: str, counted: Row | None = None) -> DataFrame:
    """``first_per_key`` for jobs that keep all columns of a large table; rows without a key are left out.

    Rows are dealt by key before they are sorted. So a task sorts its share of the table, and not
    a whole piece of a file, which may be many times larger once it is unpacked. Rows of frequent
    keys are first reduced in many tasks. Counting rows and finding these keys runs at once,
    without the count if ``counted`` is what ``count_keys`` returned.
    """
    counted = counted or count_keys(df, key)
    parts, frequent = parts_to_sort(df, counted.rows), frequent_keys(df, key, counted)
    rare = df.where(F.col(key).isNotNull() & ~F.col(key).isin(frequent))
    first = first_per_key(rare.repartition(*parts, key), key)
    if not frequent:
        return first
    share = F.pmod(F.xxhash64(source_order()), F.lit(max([DEALT, *parts])))
    dealt = df.where(F.col(key).isin(frequent)).repartition(*parts, F.col(key), share)
    return first.unionByName(first_per_key(dealt, key))


def distinct_copies(df: DataFrame, key: str | None = None) -> DataFrame:
    """One row per key when rows that share a key are identical copies.

    Identical copies collapse under ``distinct``, which groups on the row
    itself and so stays a hash aggregate (keeping the first value of string
    columns per key would need a sort). Project to the needed columns first
    to keep the shuffle narrow. ``key`` documents which column identifies a
    copy.
    """
    return drop_order(df).distinct()


__all__ = ["count_keys", "first_per_key", "first_whole_row_per_key", "last_per_key", "distinct_copies", "parts_to_sort", "ORDER_COLUMNS"]
