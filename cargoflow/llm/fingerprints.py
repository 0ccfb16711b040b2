"""Near-duplicate texts by 64-bit SimHash fingerprints, linked exactly by the generalised pigeonhole principle.

Bits that tend to agree are grouped into one part. If two fingerprints differ in
few bits, then in at least one part they differ in no more than that part's
threshold, provided that the thresholds plus one add up to one more than the
bits allowed. The thresholds may be unequal: sketches of all fingerprints estimate
how many candidates each part would bring with each threshold, and dynamic
programming picks the cheapest choice. Fingerprints are looked up by the parts'
values and candidates are compared in full.

A value that very many fingerprints share is left to another exact way: two
fingerprints that differ in two bits or fewer have a common neighbour one bit
from each, and no more than 65 fingerprints meet at such a neighbour.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoflow.llm.components import connected_components
from cargoflow.llm.texts import TextBlock, share_code, with_columns_from_text
from cargoflow.sources.storage import checkpoint_root

BITS, SEED = 64, 42
#: Most bits in which linked fingerprints differ.
DIFFERENT_BITS = 2
PARTS = 3
#: Fingerprints that share a part's value and are compared with each other; more meet at their neighbours.
CROWD = 64
#: Counters of each sketch, and shingles hashed at a time.
SKETCH, HASHED = 1 << 10, 1 << 16
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def simhashes(block: TextBlock, size: int) -> np.ndarray:
    """The fingerprint of each text in the block: bits set in over half of its word n-grams' hashes."""
    data = block.data + ((block.data >= 65) & (block.data <= 90)).astype(np.uint8) * np.uint8(32)
    rows = len(block.rows)
    counts, total = np.zeros((rows, BITS), np.int64), np.zeros(rows, np.int64)
    is_space = _SPACE[data]
    starts, ends = block.runs(~is_space)
    if not len(starts):
        return np.zeros(rows, np.int64)
    # One space after each word, no other ones.
    kept = ~is_space
    after = ends[ends < len(data)]
    kept[after] |= is_space[after]
    place = np.cumsum(kept) - 1
    joined = np.where(is_space, np.uint8(0x20), data)[kept].tobytes()
    row = block.owner(starts)
    first, last = np.searchsorted(row, row), np.searchsorted(row, row, side="right") - 1
    word = np.arange(len(row))
    # A text with fewer words is one n-gram.
    use = (word + size - 1 <= last) | (word == first)
    begin, stop = place[starts[use]], place[ends[np.minimum(word + size - 1, last)[use]] - 1] + 1
    row = row[use]
    for at in range(0, len(row), HASHED):
        part = slice(at, at + HASHED)
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begin[part].tolist(), stop[part].tolist())),
                             np.uint64, len(row[part]))
        new = np.flatnonzero(np.diff(row[part], prepend=-1))
        counts[row[part][new]] += np.add.reduceat(_as_bits(hashes), new, axis=0, dtype=np.int64)
    np.add.at(total, row, 1)
    return np.packbits(2 * counts > total[:, None], axis=1, bitorder="little").view(np.int64)[:, 0]


def _as_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _summed(prints: DataFrame, counters: int, count: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up ``count`` over all fingerprints; it turns some of them into a fixed number of counters."""
    share_code(prints.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(counters, np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(values), HASHED):
                total += count(values[at:at + HASHED])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "n"])

    out = np.zeros(counters, np.int64)
    for r in prints.select("print").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        out[r.place] = r.n
    return out


def correlated_parts(prints: DataFrame, total: int, parts: int = PARTS) -> list[list[int]]:
    """Group the bits so that those whose values go together share a part."""
    def together(values: np.ndarray) -> np.ndarray:
        bits = _as_bits(values).astype(np.float32)
        return (bits.T @ bits).astype(np.int64).ravel()

    both = _summed(prints, BITS * BITS, together).reshape(BITS, BITS) / max(total, 1)
    share = both.diagonal()
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs((both - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    free, groups = set(range(BITS)), []
    for i in range(parts):
        size = len(free) // (parts - i)
        group = [max(free, key=lambda b: (related[b, list(free)].sum(), -b))]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (related[b, group].sum(), -b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def estimated_work(prints: DataFrame, total: int, groups: list[list[int]]) -> np.ndarray:
    """Lookups and candidates that each part brings with threshold 0 and 1, from sketches of all fingerprints."""
    masks = [np.uint64(sum(1 << b for b in g)) for g in groups]

    def sketch(values: np.ndarray, part: int) -> np.ndarray:
        h = (values + np.uint64(part + 1)) * np.uint64(0x9E3779B97F4A7C15)
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return np.bincount((h >> np.uint64(40)).astype(np.int64) % SKETCH, np.where(h & np.uint64(1 << 63), 1, -1), SKETCH).astype(np.int64)

    def count(values: np.ndarray) -> np.ndarray:
        out = []
        for part, (mask, group) in enumerate(zip(masks, groups, strict=True)):
            own = values & mask
            exact = sketch(own, part)
            out += [exact, exact + sum(sketch(own ^ np.uint64(1 << b), part) for b in group)]
        return np.concatenate(out)

    found = _summed(prints, len(groups) * 2 * SKETCH, count).reshape(len(groups), 2, SKETCH).astype(float)
    # The product of two sketches estimates how many pairs have equal values.
    pairs = np.maximum((found * found[:, :1]).sum(2), 0)
    return pairs + total * np.array([[1, 1 + len(g)] for g in groups])


def thresholds(work: np.ndarray, different: int = DIFFERENT_BITS) -> list[int]:
    """One threshold per part (-1: not looked up), the cheapest that lose no pair."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for costs in work:
        after: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in (-1, 0, 1):
                option = (cost + (costs[t] if t >= 0 else 0.0), [*chosen, t])
                reached = used + t + 1
                if reached <= different + 1 and (reached not in after or option < after[reached]):
                    after[reached] = option
        best = after
    return best[different + 1][1]


def close_pairs(prints: DataFrame, groups: list[list[int]], allowed: list[int]) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (distinct, in column ``print``) with at most two different bits."""
    def signed(bits: int) -> int:
        return bits - (1 << 64) if bits >> 63 else bits

    own, near = [], []
    for part, (group, t) in enumerate(zip(groups, allowed, strict=True)):
        if t < 0:
            continue
        value = F.col("print").bitwiseAND(F.lit(signed(sum(1 << b for b in group))))
        own.append(F.struct(F.lit(part).alias("part"), value.alias("value")))
        flips = [0, *(1 << b for b in group)] if t else [0]
        near += [F.struct(F.lit(part).alias("part"), value.bitwiseXOR(F.lit(signed(f))).alias("value")) for f in flips]
    homes = prints.select("print", F.explode(F.array(*own)).alias("at")).select("print", "at.*")
    lookups = prints.select(F.col("print").alias("other"), F.explode(F.array(*near)).alias("at")).select("other", "at.*")
    where = ["part", "value"]
    crowded = homes.groupBy(*where).count().where(F.col("count") > CROWD).select(*where).checkpoint()
    few = homes.join(crowded, where, "left_anti").join(lookups, where).where(
        (F.col("print") < F.col("other")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= DIFFERENT_BITS))
    # At most 65 different fingerprints have a common neighbour, so these groups are small.
    many = lookups.join(crowded, where, "left_semi").select("other").distinct()
    neighbours = F.array(*(F.lit(signed(f)) for f in [0, *(1 << b for b in range(BITS))]))
    met = many.select("other", F.explode(neighbours).alias("flip")).groupBy(F.col("other").bitwiseXOR(F.col("flip")).alias("neighbour")).agg(
        F.min("other").alias("b"), F.collect_list("other").alias("all"))
    return few.select(F.col("other").alias("a"), F.col("print").alias("b")).union(
        met.where(F.size("all") > 1).select(F.explode("all").alias("a"), "b").where("a != b")).distinct()


def link_fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3) -> DataFrame:
    """One row per text: its key, ``fingerprint`` (a signed 64-bit number) and ``component_id``.

    Words are split at white space, A-Z lower-cased, and hashed in n-grams of
    ``size`` words, repeats included; a text with fewer words is one n-gram.
    Fingerprints link if they differ in at most two bits. Null texts and texts
    without words have fingerprint 0, which links like any other.
    ``component_id`` is the smallest key reachable by links, itself included.
    Repeated rows have equal results; rows without a key link like others, but
    lend no id, so a group of nothing else has none. Other columns are dropped.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    hashed = with_columns_from_text(rows, "_text", "print long", lambda: lambda block: [simhashes(block, size)], keep_text=False).checkpoint()
    prints = hashed.groupBy("print").agg(F.min("_key").alias("least")).checkpoint()
    total = prints.count()
    groups = correlated_parts(prints, total)
    links = close_pairs(prints.select("print"), groups, thresholds(estimated_work(prints, total, groups)))
    roots = connected_components(links)
    known = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print")).checkpoint()
    named = known.join(known.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("print", "component_id")
    return hashed.join(named, "print").select(F.col("_key").alias(key), F.col("print").alias("fingerprint"), "component_id")
