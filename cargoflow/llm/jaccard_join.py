"""Exact join of texts whose sets of word n-grams are nearly equal, by vertical partitioning.

All n-grams have one global order, that of their hashes, and are cut along it
into fragments. Two sets as alike as asked for differ in fewer places than there
are fragments, so at least one fragment is the same in both. Texts that share
one meet in a family, and the overlaps of a family's sets are counted fragment
by fragment and summed for each pair. Families of any size are compared in
blocks, which only pass on what connects them.

n-grams that very many texts contain say little, so fragments are formed without
them where enough others are left. No text and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoflow.llm.components import connected_components
from cargoflow.llm.texts import TextBlock, blocks, mix, share_code, span_hashes, with_columns_from_text
from cargoflow.sources.storage import checkpoint_root

#: Sizes in a class differ by less than this factor; pairs lie in one class or two neighbouring ones.
CLASS_STEP = 1.5
#: Sets compared at a time, and n-grams counted at a time.
BLOCK_SETS, FRAGMENT_COLUMNS = 256, 8_192
#: Rows combined before they leave a task.
COMBINED_ROWS = 1 << 20
#: An n-gram in so many texts is common.
COMMON_TEXTS = 256
#: Counters of a summary of frequent n-grams, and tasks that merge the summaries of all others.
COUNTERS, MERGING_TASKS = 1 << 16, 32
_BREAK = np.ones(256, bool)
_BREAK[[0x20, *range(0x09, 0x0E)]] = False
_FACTORS = np.random.default_rng(2).integers(1, 1 << 62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text as (row, hash), in order. A shorter text is one n-gram."""
    data = block.data + ((block.data >= 65) & (block.data <= 90)).astype(np.uint8) * np.uint8(32)
    starts, ends = block.runs(_BREAK[data])
    row, word = block.owner(starts), span_hashes(data, starts, ends)
    n = len(word)
    total = np.zeros(n, np.uint64)
    for j in range(min(size, n)):
        same = row[j:] == row[:n - j]
        total[:n - j][same] += word[j:][same] * _FACTORS[j]
    first = np.ones(n, bool)
    first[1:] = row[1:] != row[:-1]
    whole = np.zeros(n, bool)
    if n >= size:
        whole[:n - size + 1] = row[size - 1:] == row[:n - size + 1]
    kept = whole | first
    row, total = row[kept], mix(total[kept])
    order = np.lexsort((total, row))
    row, total = row[order], total[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (total[1:] != total[:-1])
    return row[new], total[new]


def set_ids(row: np.ndarray, gram: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each row's set, and a 64-bit id that equal sets share."""
    sizes = np.bincount(row, minlength=rows)
    total = np.zeros(rows, np.uint64)
    np.add.at(total, row, mix(gram * _FACTORS[-1]))
    return sizes, mix(total + sizes.astype(np.uint64) * _FACTORS[-2]).view(np.int64)


def most_different(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Most n-grams that are in only one of two sets of these sizes with that similarity."""
    return (100 - percent) * (a + b) // (100 + percent)


def signatures(row: np.ndarray, gram: np.ndarray, sizes: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, signature) of fragments, so that any two sets as alike as asked for share one."""
    is_common = np.zeros(len(gram), bool)
    if len(common):
        is_common = common[np.minimum(np.searchsorted(common, gram), len(common) - 1)] == gram
    level = np.zeros(len(sizes), np.int64)
    starts = [1]
    while starts[-1] <= 2 * sizes.max(initial=1):
        starts.append(int(np.ceil(starts[-1] * CLASS_STEP)) if starts[-1] > 1 else 2)
    starts = np.array([*starts, int(starts[-1] * CLASS_STEP) + 1])
    level = np.searchsorted(starts, sizes, side="right") - 1
    out = []
    for up in (0, 1):
        lower, upper = starts[np.minimum(level + up, len(starts) - 2)], starts[np.minimum(level + up + 1, len(starts) - 1)] - 1
        partner = np.minimum(100 * sizes // percent, upper)
        differ = most_different(sizes, partner, percent)
        wanted = (sizes > 0) & (differ > 0) & (partner >= lower)
        fragments = (most_different(upper, upper, percent) * 11 // 10 + 2).astype(np.uint64)
        open_rows = wanted
        for tag, usable in ((0, ~is_common), (1, np.ones(len(gram), bool))):
            use = open_rows[row] & usable
            r, g = row[use], gram[use]
            part = ((g >> np.uint64(32)) * fragments[r]) >> np.uint64(32)
            at = np.flatnonzero(np.r_[True, (r[1:] != r[:-1]) | (part[1:] != part[:-1])]) if len(r) else np.zeros(0, np.int64)
            count = np.diff(np.r_[at, len(r)])
            owner = r[at]
            value = np.add.reduceat(g * _FACTORS[3], at) if len(at) else np.zeros(0, np.uint64)
            value = mix(value + part[at] * _FACTORS[4] + fragments[owner] * _FACTORS[5] + np.uint64(tag))
            thick = np.bincount(owner[count > 1], minlength=len(sizes)) > differ
            any_full = np.bincount(owner, minlength=len(sizes)) > differ
            sent = (count > 1) | ~thick[owner]
            out.append((owner[sent], value[sent]))
            # Too few fragments are left to be sure: go on with all n-grams.
            open_rows = open_rows & ~thick & ~any_full
        # Still too few: any two such sets share one of their first n-grams.
        place = np.arange(len(row)) - np.searchsorted(row, row)
        ahead = open_rows[row] & (place <= sizes[row] - -(-percent * sizes[row] // 100))
        out.append((row[ahead], mix(gram[ahead] + np.uint64(2))))
    return np.concatenate([o for o, _ in out]), np.concatenate([v for _, v in out])


def _stars(key: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One (key, smallest node) for each key, and links from its other nodes to that one."""
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    first = np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    centre = node[first][np.cumsum(first) - 1] if len(key) else node
    other = np.flatnonzero(node != centre)
    links = np.unique(np.stack([node[other], centre[other]], 1), axis=0)
    return key[first], node[first], links[:, 0], links[:, 1]


def _combined(parts: Iterator[tuple[np.ndarray, np.ndarray]], last: bool) -> Iterator[pa.RecordBatch]:
    """Combine (signature, set) rows in large groups; ``last`` drops the signatures and keeps only links."""
    keys, nodes, held = [], [], 0

    def flush():
        k, n, a, b = _stars(np.concatenate(keys), np.concatenate(nodes))
        if last:
            k, n = k[:0], n[:0]
        # A link is spread by its own first node.
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[k, a]), pa.array(np.r_[n, b]), pa.array(np.r_[np.zeros(len(k), bool), np.ones(len(a), bool)])],
                                         ["key", "node", "is_link"])

    for k, n in parts:
        keys.append(k)
        nodes.append(n)
        held += len(k)
        if held >= COMBINED_ROWS and not last:
            yield from flush()
            keys, nodes, held = [], [], 0
    if keys:
        yield from flush()


def _families(texts: DataFrame, text: str, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """Links between ids of different sets that share a fragment, enough to connect all that do."""
    schema = "key long, node long, is_link boolean"
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for batch in batches:
                for block in blocks(batch, text):
                    row, gram = shingles(block, size)
                    sizes, ids = set_ids(row, gram, len(block.rows))
                    owner, value = signatures(row, gram, sizes, percent, shared.value)
                    yield value.view(np.int64), ids[owner]

        return _combined(parts(), last=False)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []

        def parts():
            for b in batches:
                key, node, is_link = (c.to_numpy(zero_copy_only=False) for c in b.columns)
                if is_link.any():
                    links.append(b.filter(b.column(2)))
                yield key[~is_link], node[~is_link]

        yield from _combined(parts(), last=True)
        yield from links

    rows = texts.select(text).mapInArrow(scan, schema)
    return rows.repartition("key").mapInArrow(gather, schema).select(F.col("key").alias("a"), F.col("node").alias("b")).distinct()


class FrequentItems:
    """A Misra-Gries summary: the most frequent values with lower bounds of their counts, in bounded memory.

    Of ``n`` values counted, also by summaries merged into this one, a value that
    occurs ``c`` times is held with a count of at least ``c - n / counters``.
    """

    def __init__(self, counters: int):
        self.counters = counters
        self.values, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, values: np.ndarray, counts: np.ndarray) -> None:
        self.values, place = np.unique(np.concatenate([self.values, values]), return_inverse=True)
        self.counts = np.bincount(place, np.concatenate([self.counts, counts]), len(self.values)).astype(np.int64)
        if len(self.values) > self.counters:
            self.counts -= -np.partition(-self.counts, self.counters)[self.counters]
            kept = self.counts > 0
            self.values, self.counts = self.values[kept], self.counts[kept]

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.values), pa.array(self.counts)], ["gram", "texts"])


def common_shingles(texts: DataFrame, text: str, size: int) -> np.ndarray:
    """Hashes of n-grams that very many texts contain, in order; at most ``COUNTERS``.

    Every one of them is in ``COMMON_TEXTS`` texts at least. One that is in so many
    texts, and besides in more than 1 / ``COUNTERS`` of all n-grams' places, is
    always found. They only steer which fragments are used; any choice gives the same links.
    """
    counters = COUNTERS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, held, rows = FrequentItems(counters), [], 0
        for batch in batches:
            for block in blocks(batch, text):
                held.append(shingles(block, size)[1].view(np.int64))
                rows += len(held[-1])
                if rows >= COMBINED_ROWS:
                    summary.add(np.concatenate(held), np.ones(rows, np.int64))
                    held, rows = [], 0
        if held:
            summary.add(np.concatenate(held), np.ones(rows, np.int64))
        yield summary.rows()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = FrequentItems(counters)
        for batch in batches:
            summary.add(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield summary.rows()

    counted = texts.select(text).mapInArrow(count, "gram long, texts long")
    # Merged in two steps, so that no task reads the summaries of all others.
    for parts in (MERGING_TASKS, 1):
        counted = counted.repartition(parts, F.spark_partition_id()).mapInArrow(merge, "gram long, texts long")
    often = counted.where(F.col("texts") >= COMMON_TEXTS).select("gram").toArrow()
    return np.sort(often["gram"].to_numpy().astype(np.int64).view(np.uint64))


def count_overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Common n-grams of every two sets: counted in one fragment of the order after another, and summed."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # n-grams of a single set add to no overlap.
    shared = often > 1
    place = np.cumsum(shared) - 1
    kept = shared[column]
    owner, column = owner[kept], place[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.int64)
    for at in range(0, int(shared.sum()), FRAGMENT_COLUMNS):
        a, b = np.searchsorted(column, [at, at + FRAGMENT_COLUMNS])
        fragment = np.zeros((len(sets), FRAGMENT_COLUMNS), np.float32)
        fragment[owner[a:b], column[a:b] - at] = 1
        total += (fragment @ fragment.T).astype(np.int64)
    return total


def _compare(percent: int):
    """Compare one block of a family with another (or itself): each set's number of links, and one set it hangs with."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("set_id")
        ids, copies, side = (table[c].to_numpy() for c in ("set_id", "copies", "side"))
        sets = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
        sizes, both = np.array([len(s) for s in sets]), count_overlaps(sets)
        linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
        if (side != side[0]).any():
            linked &= side[:, None] != side
        np.fill_diagonal(linked, False)
        root = np.arange(len(ids))
        while True:
            near = np.minimum(root, np.where(linked, root, len(ids)).min(1))
            if (near == root).all():
                break
            root = near
        found = linked.any(1)
        return pa.table({"a": ids[found], "b": ids[root[found]], "links": (linked @ copies)[found]})

    return compare


def link_texts(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per text: its key, ``row_hash``, ``n_shingles``, ``n_links``, ``component_id`` and ``is_first``.

    Texts link if their sets of ``size``-word n-grams have a Jaccard similarity
    of at least ``percent`` / 100. Words are split at white space, A-Z lower-cased.
    A text with fewer words is one n-gram; null texts and texts without words
    are empty and linked with nothing. ``component_id`` is the smallest key
    reachable by links, itself included. Repeated rows link with each other; rows
    without a key link like others, but lend no id. Sets are told apart by 64-bit hashes.
    ``row_hash`` tells rows of one key but different texts apart. ``is_first`` marks the
    row of the smallest key in each group of linked texts (and its exact repeats), and
    every text without words.
    """
    spark = df.sparkSession
    share_code(spark)
    checkpoint_root(spark)
    texts = df.select(F.col(key).alias("_key"), F.col(text).alias("_text")).withColumn("row_hash", F.xxhash64("_key", "_text"))

    def make():
        def compute(block: TextBlock) -> list:
            row, gram = shingles(block, size)
            return list(set_ids(row, gram, len(block.rows)))

        return compute

    profiles = with_columns_from_text(texts, "_text", "n_shingles long, set_id long", make, keep_text=False).checkpoint()
    families = connected_components(_families(texts, "_text", size, percent, common_shingles(texts, "_text", size)))
    # The smallest key comes first, rows without one last.
    first = F.struct(F.col("_key").isNull().alias("no_key"), "_key", "row_hash")
    sets = profiles.where("n_shingles > 0").groupBy("set_id").agg(F.count("*").alias("copies"), F.min(first).alias("_first"))
    # A family's sets are dealt over blocks of bounded size, and each block meets every other.
    members = families.join(families.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("parts")), "root")
    members = members.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).join(
        sets.select(F.col("set_id").alias("node"), "copies", "_first.row_hash"), "node")

    def make_grams():
        def compute(block: TextBlock) -> list:
            row, gram = shingles(block, size)
            return [[g.tobytes() for g in np.split(gram, np.searchsorted(row, np.arange(1, len(block.rows))))]]

        return compute

    with_texts = members.join(texts.select("row_hash", "_text"), "row_hash")
    grams = with_columns_from_text(with_texts, "_text", "grams binary", make_grams, keep_text=False).dropDuplicates(["node"])
    meetings = grams.select(
        "root", F.col("node").alias("set_id"), "copies", "grams", F.col("part").alias("side"),
        F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: F.struct(
            F.least("part", o).alias("low"), F.greatest("part", o).alias("high")))).alias("meeting"))
    links = meetings.groupBy("root", "meeting").applyInArrow(_compare(percent), "a long, b long, links long").checkpoint()
    roots = connected_components(links.select("a", "b"))
    degrees = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("_links"))
    joined = sets.join(degrees, "set_id", "left").join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id")).checkpoint()
    least = joined.groupBy("root").agg(F.min("_first").alias("_group_first"))
    found = joined.join(least, "root").select(
        "set_id", (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "_group_first")
    is_empty = F.col("n_shingles") == 0
    return profiles.join(found, "set_id", "left").select(
        F.col("_key").alias(key), "row_hash", "n_shingles", F.when(is_empty, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        F.when(is_empty, F.col("_key")).otherwise(F.col("_group_first._key")).alias("component_id"),
        (is_empty | (F.col("row_hash") == F.col("_group_first.row_hash"))).alias("is_first"))


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of linked texts, that of the smallest key. Texts without words all stay."""
    linked = link_texts(df, key, text, size, percent).where("n_shingles > 0").select(F.col(key).alias("_key"), "row_hash", "is_first").checkpoint()

    def among(marked: DataFrame) -> Column:
        return df[key].eqNullSafe(marked["_key"]) & (F.xxhash64(df[key], df[text]) == marked["row_hash"])

    others = linked.where("not is_first").distinct()
    kept = df.join(others, among(others), "left_anti")
    repeated = linked.where("is_first").groupBy("_key", "row_hash").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    # Only rows that occur several times have to be moved to find one of each.
    once = kept.join(repeated, among(repeated), "left_anti")
    return once.union(kept.join(repeated, among(repeated), "left_semi").dropDuplicates([key, text]))
