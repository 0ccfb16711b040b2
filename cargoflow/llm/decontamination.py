"""Benchmark text in training documents, found with DataFrame functions only.

Benchmark texts are cut into windows of consecutive words, whose hashes form a
table. Documents are scanned window by window against it; the table is broadcast
after a check of its size, and joined by a shuffle beyond that. Either way a
scanned window is a hash and its place. Hits are then compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: Characters up to 7F that are neither letters nor digits stand between words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Most windows whose table is broadcast (about 300 bytes each).
BROADCAST_WINDOWS = 500_000


def words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), BETWEEN), "")


def _gram(parts: Column, at: Column, length: int) -> Column:
    """One hash for ``length`` words from place ``at`` (from 0) on."""
    return F.xxhash64(F.lit(length), *(F.get(parts, at + i) for i in range(length)))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Distinct windows: their words (``part``), ``length`` and hash (``gram``), and the ``items`` that have them.

    An item with fewer words than a window is one window; without words it has none.
    """
    length = F.size("part")
    gram = reduce(lambda other, n: F.when(length == n, _gram(F.col("part"), F.lit(0), n)).otherwise(other), range(1, window + 1), F.lit(None))
    return (
        benchmark.select(F.col(item).alias("item"), words(F.col(text)).alias("words")).where(F.size("words") > 0)
        .select("item", "words", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))).alias("at"))
        .groupBy(F.slice("words", F.col("at"), F.lit(window)).alias("part")).agg(F.collect_set("item").alias("items"))
        .select("part", length.alias("length"), gram.alias("gram"), "items")
    )


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                        item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: its key, ``text_hash``, ``n_words``, ``n_hit`` and ``item_ids``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window;
    ``item_ids`` are the sorted items whose windows occur. Null and empty texts
    have no words. Repeated rows and null keys are judged row by row.
    """
    windows = benchmark_windows(benchmark, item, item_text, window)
    # Short items add windows of their own lengths, fewer than ``window`` different ones.
    sizes = {r.length: r.n for r in windows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if sum(sizes.values()) <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    texts = documents.select(F.col(key), F.xxhash64(text).alias("text_hash"), words(F.coalesce(F.col(text), F.lit(""))).alias("_words"))
    # The last windows run over the end of the text; a null word only makes a hash that is compared in vain.
    at = F.col("_at")
    each = texts.where(F.size("_words") > 0).select("text_hash", "_words", F.explode(F.sequence(F.lit(0), F.size("_words") - 1)).alias("_at"))
    if len(sizes) > 1:
        grams = F.explode(F.array(*(_gram(F.col("_words"), at, n) for n in sorted(sizes))))
    else:
        grams = _gram(F.col("_words"), at, next(iter(sizes), window))
    found = (
        each.select("text_hash", "_at", grams.alias("gram")).join(windows, "gram").groupBy("text_hash")
        .agg(F.collect_set(F.struct(at.alias("start"), (at + F.col("length")).alias("end"), "part", "items")).alias("_found"))
    )
    occurs = F.filter("_found", lambda s: F.slice("_words", s.start + 1, s.end - s.start) == s.part)
    covered = F.aggregate(
        F.array_sort(F.transform("_hits", lambda s: F.struct(s.start, s.end))), F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach")),
        lambda acc, s: F.struct(
            (acc.words + F.greatest(F.lit(0), s.end - F.greatest(s.start, acc.reach))).alias("words"),
            F.greatest(acc.reach, s.end).alias("reach")),
        lambda acc: acc.words)
    none = F.array().cast(f"array<{benchmark.schema[item].dataType.simpleString()}>")
    return texts.join(found, "text_hash", "left").withColumn("_hits", occurs).select(
        key, "text_hash", F.size("_words").cast("long").alias("n_words"), F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.transform("_hits", lambda s: s["items"])))), none).alias("item_ids"))


def is_contaminated() -> Column:
    """Whether at least a twentieth of a document's words come from benchmarks."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    marked = find_benchmark_text(documents, benchmark, key, text).where(is_contaminated()).select(
        F.col(key).alias("_key"), F.col("text_hash").alias("_hash")).distinct()
    return documents.join(marked, F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_hash")), "left_anti")
