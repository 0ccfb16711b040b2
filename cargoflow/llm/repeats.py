"""Long repeated passages, found exactly by suffix arrays over shards of candidate text.

Every 400-byte string contains an anchor that depends on nothing but the string:
the place whose following bytes have the smallest hash. Equal strings have equal
anchors at the same place in them, so text around an anchor that occurs once is
unique and is set aside at once. The rest, cut into the pieces that the anchors
govern, is dealt to shards by anchor.

Pieces that agree as a whole count as one piece with several places. Where
pieces with one anchor differ, their shard's suffix array (Larsson-Sadakane
doubling) and common prefixes (Kasai) tell which strings they share. The pieces
of a very common anchor are spread over several shards, whose sorted strings are
then merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoflow.llm.texts import TextBlock, blocks, share_code, span_hashes
from cargoflow.sources.storage import checkpoint_root

LENGTH = 400
#: Places among which an anchor is chosen; a power of two.
REACH = 256
#: Different pieces of one anchor that a single shard takes, and bytes whose suffixes are sorted at a time.
SHARD_PIECES, SHARD_BYTES = 64, 1 << 20
#: A kind of piece that more than one in so many pieces belong to is joined by a broadcast.
HOT_KINDS = 100_000
#: Least number of ranges of string hashes in which shards are merged, and shards for which one more is made.
MERGE_RANGES, SHARDS_PER_RANGE = 64, 64


def anchored_pieces(block: TextBlock, length: int = LENGTH, reach: int = REACH) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, row, start and end of each piece: the text of all strings with one anchor."""
    data, offsets = block.data, block.offsets
    n, width = len(data), length - reach + 1
    count = n - length + 1
    empty = np.zeros(0, np.int64)
    if count <= 0:
        return empty.astype(np.uint64), empty.astype(np.uint64), empty, empty, empty
    at = np.arange(n - width + 1)
    grams = span_hashes(data, at, at + width)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    step = 1
    while step < reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    anchor = (least[:count] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Strings end within their own text.
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    valid = np.arange(count) + length <= offsets[row + 1]
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    starts = np.flatnonzero(new)
    last = valid.copy()
    last[:-1] &= ~valid[1:] | new[1:]
    ends = np.flatnonzero(last) + length
    return grams[anchor[starts]], span_hashes(data, starts, ends), row[starts], starts - offsets[row[starts]], ends - offsets[row[starts]]


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions sorted by their next ``depth`` bytes at least, and each position's rank (equal if still tied)."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:n + i]
    order = np.argsort(key, kind="stable")
    rank = np.zeros(n + 1, np.int64)  # the last entry stands for the end of the text

    def number(positions: np.ndarray, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Rank each group by its first place; tell which positions still share one."""
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        rank[positions] = places[first][group] + 1
        return np.diff(np.append(first, len(keys)))[group] > 1

    open_places = np.arange(n)
    open_places = open_places[number(order, key[order], open_places)]
    done = 8
    while done < depth and len(open_places):
        positions = order[open_places]
        ahead = rank[np.minimum(positions + done, n)]
        keys = rank[positions] << 32 | ahead
        by = np.argsort(keys, kind="stable")
        positions = positions[by]
        order[open_places] = positions
        open_places = open_places[number(positions, keys[by], open_places)]
        done *= 2
    return order, rank[:n]


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each place in the suffix array the bytes shared with the suffix before it, up to ``limit`` or more.

    Going through the text, a suffix shares at least one byte less with its
    neighbour than the suffix before did with its own, and exactly one less if
    the bytes before both are equal. So only the other places are compared.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    follows = (before > 0) & (at > 0)
    follows[follows] = (data[at[follows] - 1] == data[before[follows] - 1]) & (before[at[follows] - 1] == before[follows] - 1)
    compared = np.flatnonzero(~follows)
    shared = np.zeros(n, np.int64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    live = compared[before[compared] >= 0]
    # A run of suffixes loses one byte at each step, so its first one is compared that much further.
    run = np.diff(np.append(compared, n))
    furthest = np.zeros(n, np.int64)
    furthest[compared] = limit + run
    while len(live):
        a, b = live + shared[live], before[live] + shared[live]
        inside = np.maximum(a, b) < n
        live, a, b = live[inside], a[inside], b[inside]
        equal = words[a] == words[b]
        size = np.where(equal.all(1), 8, equal.argmin(1))
        size = np.minimum(size, n - np.maximum(a, b))
        shared[live] += size
        live = live[(size == 8) & (shared[live] < furthest[live])]
    first = compared[np.searchsorted(compared, at, side="right") - 1]
    return np.maximum(shared[first] - (at - first), 0)[order]


def repeated_strings(pieces: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, start and class of each string of ``length`` bytes in the pieces; equal strings have equal classes."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(pieces)), sizes)
    start = np.arange(len(data)) - begins[piece]
    order, _ = suffix_array(data, length)
    classes = np.cumsum(common_prefixes(data, order, length) < length)
    # Suffixes too near the end of their piece are no strings of it.
    real = start[order] + length <= sizes[piece[order]]
    return piece[order][real], start[order][real], classes[real]


def _runs(piece: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join strings that start at neighbouring bytes of a piece: piece, start and end."""
    by = np.lexsort((start, piece))
    piece, start = piece[by], start[by]
    new = np.ones(len(piece), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    return piece[first], start[first], start[np.append(first[1:], len(piece)) - 1] + length if len(first) else start


_SPAN = "text_id long, start long, stop long"


def _search_shards(length: int, ranges: int):
    """Sort the suffixes of a shard's pieces; report repeated spans, and the strings that other shards must see."""

    def search(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        piece, start, group = repeated_strings([r["content"] for r in rows], length)
        ids, begins = np.array([r["text_id"] for r in rows]), np.array([r["start"] for r in rows])
        often = np.bincount(group, minlength=1)[group] > 1
        p, a, b = _runs(piece[often], start[often], length)
        none = pa.nulls(len(p), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(ids[p]), pa.array(begins[p] + a), pa.array(begins[p] + b), pa.nulls(len(p), pa.int32()), none, none], _FOUND)
        spread = np.array([r["shards"] > 1 for r in rows])
        if spread.any():
            kept = spread[piece]
            piece, start, group, often = piece[kept], start[kept], group[kept], often[kept]
            # One string of each class; those found already are only there to be found by others.
            _, one = np.unique(group, return_index=True)
            piece, start, often = piece[one], start[one], often[one]
            data = np.frombuffer(b"".join(r["content"] for r in rows), np.uint8)
            sizes = np.array([len(r["content"]) for r in rows])
            at = (np.cumsum(sizes) - sizes)[piece] + start
            hashes = span_hashes(data, at, at + length)
            order = np.argsort(hashes)
            hashes, piece, start, often = hashes[order], piece[order], start[order], often[order]
            place = np.stack([ids[piece], np.where(often, -1, begins[piece] + start)], 1)
            cuts = np.searchsorted(hashes, (np.arange(ranges + 1, dtype=np.float64) * 2.0**64 / ranges).clip(0, 2.0**64 - 2048).astype(np.uint64))
            cuts[-1] = len(hashes)
            part = [(i, hashes[x:y].tobytes(), place[x:y].tobytes()) for i, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if x < y]
            gone = pa.nulls(len(part), pa.int64())
            yield pa.RecordBatch.from_arrays([gone, gone, gone, pa.array([x[0] for x in part], pa.int32()), pa.array([x[1] for x in part], pa.binary()), pa.array([x[2] for x in part], pa.binary())], _FOUND)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, last = [], 0, None
        for batch in batches:
            for r in batch.to_pylist():
                # Rows come in order of their shard, which is never cut.
                if held > SHARD_BYTES and (r["anchor"], r["shard"]) != last:
                    yield from search(rows)
                    rows, held = [], 0
                rows.append(r)
                held += len(r["content"])
                last = r["anchor"], r["shard"]
        if rows:
            yield from search(rows)

    return run


_FOUND = ["text_id", "start", "stop", "merge_range", "hashes", "places"]


def _merge_shards(length: int):
    """Look up each shard's sorted strings in those of the others."""

    def merge(table: pa.Table) -> pa.Table:
        shards = [(np.frombuffer(h, np.uint64), np.frombuffer(p, np.int64).reshape(-1, 2))
                  for h, p in zip(table["hashes"].to_pylist(), table["places"].to_pylist(), strict=True)]
        merged = np.sort(np.concatenate([h for h, _ in shards]))
        found = []
        for hashes, places in shards:
            # A string of this shard that others have too takes more than one place in the merged order.
            often = np.searchsorted(merged, hashes, side="right") - np.searchsorted(merged, hashes, side="left") > 1
            found.append(places[often & (places[:, 1] >= 0)])
        text_id, start = np.concatenate(found).T
        a, b, c = _runs(text_id, start, length)
        return pa.table({"text_id": a, "start": b, "stop": c})

    return merge


def find_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, reach: int = REACH) -> DataFrame:
    """One row per text: key, ``n_bytes``, ``removed`` (start and end in UTF-8 bytes, in order) and ``kept_sha256``.

    A byte is removed if a string of ``length`` bytes that covers it also starts
    anywhere else, in another text or the same one. ``kept_sha256`` is the digest
    of the remaining bytes. Null texts are empty. A repeated row is a copy, so all
    of both goes if it is long enough. Texts and strings are told apart by 64-bit hashes.
    """
    share_code(df.sparkSession)
    checkpoint_root(df.sparkSession)
    texts = df.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text")).withColumn("text_id", F.xxhash64("_text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in blocks(batch, "_text"):
                ids = block.rows.column("text_id").to_numpy()
                anchor, content, row, start, stop = anchored_pieces(block, length, reach)
                # A copy within the task has the same pieces; that it is one is seen from the texts' ids.
                fresh = np.zeros(len(ids), bool)
                for i, text_id in enumerate(ids.tolist()):
                    if text_id not in seen:
                        seen.add(text_id)
                        fresh[i] = True
                use = fresh[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c[use]) for c in (anchor.view(np.int64), content.view(np.int64), ids[row], start, stop)],
                    ["anchor", "content_id", "text_id", "start", "stop"])

    pieces = texts.select("text_id", "_text").mapInArrow(scan, f"anchor long, content_id long, {_SPAN}").checkpoint()
    # Stored before the joins, so that a very common anchor's rows can be split there.
    anchors = pieces.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("content_id").alias("low"), F.max("content_id").alias("high")).where("n > 1").checkpoint()
    repeated = pieces.join(anchors.select("anchor", (F.col("low") == F.col("high")).alias("all_equal")), "anchor").checkpoint()

    # Pieces that agree as a whole: each is repeated if it has more than one place.
    mixed = repeated.where("not all_equal")
    kinds = mixed.groupBy("anchor", "content_id").agg(
        F.count("*").alias("places"), F.min(F.struct("text_id", "start", "stop")).alias("place")).checkpoint()
    # Fewer than HOT_KINDS of them can each hold more than that part of all pieces, so these are broadcast: their pieces stay where they are.
    often = F.col("places") * HOT_KINDS > F.lit(mixed.count())
    same = ["anchor", "content_id"]
    marked = mixed.join(F.broadcast(kinds.where(often & (F.col("places") > 1)).select(*same, F.lit(True).alias("_hot"))), same, "left")
    others = marked.where("_hot is null").join(kinds.where(~often & (F.col("places") > 1)).select(*same), same)
    whole = repeated.where("all_equal").select("text_id", "start", "stop").union(
        marked.where("_hot").select("text_id", "start", "stop")).union(others.select("text_id", "start", "stop"))

    # The texts in question, once each, for the suffix arrays and for cutting.
    stored = texts.select("text_id", "_text").join(repeated.select("text_id").distinct(), "text_id", "left_semi").dropDuplicates(["text_id"]).checkpoint()
    shards = kinds.groupBy("anchor").agg(F.ceil(F.count("*") / SHARD_PIECES).cast("int").alias("shards")).checkpoint()
    # A range's strings fit in a task, however many shards there are.
    spread = shards.where("shards > 1").agg(F.sum("shards")).first()[0] or 0
    ranges = max(MERGE_RANGES, -(-spread // SHARDS_PER_RANGE))
    contents = (
        kinds.join(shards, "anchor").select("anchor", "shards", F.pmod("content_id", "shards").cast("int").alias("shard"), "place.*")
        .join(stored, "text_id")
        .select("anchor", "shard", "shards", "text_id", "start",
                F.expr("substring(cast(_text as binary), cast(start + 1 as int), cast(stop - start as int))").alias("content")))
    found = contents.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard").mapInArrow(
        _search_shards(length, ranges), f"{_SPAN}, merge_range int, hashes binary, places binary").checkpoint()
    across = found.where("merge_range is not null").groupBy("merge_range").applyInArrow(_merge_shards(length), _SPAN)
    spans = whole.union(found.where("merge_range is null").select("text_id", "start", "stop")).union(across)

    joined = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", F.col("stop").alias("end")))),
        F.array().cast("array<struct<start:bigint,end:bigint>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s.start <= F.element_at(done, -1).end),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1).start.alias("start"), F.greatest(F.element_at(done, -1).end, s.end).alias("end"))))
        ).otherwise(F.concat(done, F.array(s))))
    cut = spans.groupBy("text_id").agg(joined.alias("removed")).join(stored, "text_id")
    binary = F.col("_text").cast("binary")
    gaps = F.transform(
        F.sequence(F.lit(0), F.size("removed")),
        lambda i: F.struct(
            F.when(i == 0, F.lit(0)).otherwise(F.get("removed", i - 1).end).alias("start"),
            F.coalesce(F.get("removed", i).start, F.octet_length("_text").cast("long")).alias("end")))
    cut = cut.withColumn("_gaps", gaps).select("text_id", "removed", F.sha2(F.aggregate(
        "_gaps", F.lit(b"").cast("binary"),
        lambda done, g: F.concat(done, F.substring(binary, (g.start + 1).cast("int"), (g.end - g.start).cast("int")))), 256).alias("_cut_sha256"))

    rows = texts.select("_key", "text_id", F.octet_length("_text").cast("long").alias("n_bytes"), F.sha2("_text", 256).alias("_sha256"))
    copies = rows.groupBy("text_id").agg(F.count("*").alias("_copies")).where("_copies > 1")
    gone = F.col("_copies").isNotNull() & (F.col("n_bytes") >= length)
    all_of_it = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    return rows.join(copies, "text_id", "left").join(cut, "text_id", "left").select(
        F.col("_key").alias(key), "n_bytes",
        F.when(gone, all_of_it).otherwise(F.coalesce("removed", F.array().cast("array<struct<start:bigint,end:bigint>>"))).alias("removed"),
        F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("_cut_sha256", "_sha256")).alias("kept_sha256"))
