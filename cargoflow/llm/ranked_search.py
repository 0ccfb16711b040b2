"""Ranked lexical search, exact, by ball trees over sparse document vectors.

A document is a vector with one entry for each searched term it holds: the
term's weight times its saturated frequency, a whole number. An item asks for the
highest sums over its own terms. Each task arranges its documents in balls, cut
in two again and again. From a ball's centre and its radii, one for each group of
equally rare terms, follows a score that no document in it exceeds. So balls are
opened best first, until none can hold a better document than those found. Bounds
are rounded up; scores are added up in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoflow.llm.texts import share_code
from cargoflow.sources.storage import checkpoint_root

#: Documents in one tree and in one of its smallest balls.
TREE_ROWS, BALL_ROWS = 4_096, 8
#: Smallest balls whose documents are scored together.
OPENED = 32
#: Groups of terms in which a ball's radius is measured.
TERM_GROUPS = 32
#: Coordinates by which documents are divided into balls.
MIXED = 64
#: Items and different terms searched for in one pass over the documents; a longer item has a pass of its own.
PASS_ITEMS, PASS_TERMS = 1_024, 20_000
#: Bytes of one text that are split into terms at a time.
PIECE_BYTES = 1 << 20
#: How much a document's length counts, in percent.
LENGTH_PERCENT = 90
#: Letters, digits and all bytes beyond ASCII belong to terms; A-Z become lower-case.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 0x20 for b in range(256)).lower()


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, some at a time."""
    at = 0
    while at < len(text):
        piece = text[at:at + PIECE_BYTES].translate(_TERM_BYTES)
        at += len(piece)
        while at < len(text) and piece[-1] != 0x20:  # go on to the end of the term
            more = text[at:at + 64].translate(_TERM_BYTES)
            stop = more.find(b" ") + 1 or len(more)
            piece, at = piece + more[:stop], at + stop
        yield piece.split()


class BallTree:
    """Sparse vectors (entries in order of their rows, none empty) in balls of halved size.

    ``group`` numbers each term's group from 0 on; radii are measured within groups.
    """

    def __init__(self, row: np.ndarray, term: np.ndarray, value: np.ndarray, ids: np.ndarray, group: np.ndarray):
        n, width, groups = len(ids), len(group), int(group.max()) + 1
        self.depth = max(0, math.ceil(math.log2(max(1, n / BALL_ROWS))))
        # Rows are divided by a few mixed coordinates; any division gives right results.
        spread = term * 0x9E3779B1 % (1 << 32)
        mixed = np.bincount(row * MIXED + (spread >> 8) % MIXED, value * np.where(spread >> 31, 1.0, -1.0), n * MIXED).reshape(n, MIXED)
        order, cuts = np.arange(n), [np.array([0, n])]
        for _ in range(self.depth):
            middle = (cuts[-1][:-1] + cuts[-1][1:]) // 2
            for low, cut, high in zip(cuts[-1][:-1], middle, cuts[-1][1:], strict=True):
                own = mixed[order[low:high]]
                far = own[((own - own[0]) ** 2).sum(1).argmax()]
                across = own @ (far - own[((own - far) ** 2).sum(1).argmax()])
                order[low:high] = order[low:high][np.argpartition(across, cut - low)]
            cuts.append(np.sort(np.concatenate([cuts[-1], middle])))
        place = np.empty(n, np.int64)
        place[order] = np.arange(n)
        by = np.argsort(place[row], kind="stable")
        self.ids, self.row, self.term, self.value = ids[order], place[row][by], term[by], value[by]
        self.begin = np.append(np.searchsorted(self.row, np.arange(n)), len(self.row))
        # Ball i has the halves 2i and 2i + 1.
        self.first = np.concatenate([[0], *(c[:-1] for c in cuts)])
        self.last = np.concatenate([[0], *(c[1:] for c in cuts)])
        self.group, self.size = group, np.diff(self.begin)
        self.centre, self.radius = np.zeros((width, len(self.first))), np.zeros((groups, len(self.first)))
        smallest = 1 << self.depth
        ball = np.searchsorted(cuts[-1], np.arange(n), side="right") - 1
        cell, squares = self.row * groups + group[self.term], self.value.astype(float) ** 2
        norms = np.bincount(cell, squares, n * groups).reshape(n, groups)
        total = np.bincount(self.term * smallest + ball[self.row], self.value, width * smallest).reshape(width, smallest)
        for level in range(self.depth, -1, -1):
            own = slice(1 << level, 2 << level)
            self.centre[:, own] = total / np.diff(cuts[level])
            number = ball >> (self.depth - level)
            inside = self.centre[self.term, (1 << level) + number[self.row]]
            middle = np.zeros((groups, 1 << level))
            np.add.at(middle, group, self.centre[:, own] ** 2)
            far = norms - 2 * np.bincount(cell, self.value * inside, n * groups).reshape(n, groups) + middle.T[number]
            # The rounding error of a difference is relative to what was subtracted.
            far = np.maximum(far, 0) + 1e-9 * (norms + middle.T[number])
            self.radius[:, own] = np.sqrt(np.maximum.reduceat(far, cuts[level][:-1], axis=0)).T
            total = total[:, ::2] + total[:, 1::2] if level else total

    def search(self, wanted: np.ndarray, k: int, best: list[tuple[int, int]]) -> int:
        """Merge the ``k`` best rows into ``best``, (-score, id) in order; returns how many rows were scored.

        Rows tied with the last of the best are looked at too, since a smaller id wins.
        """
        own = self.centre[wanted]
        # A term that no row of the ball has adds nothing to any distance.
        by = np.argsort(self.group[wanted], kind="stable")
        group = self.group[wanted][by]
        begin = np.flatnonzero(np.diff(group, prepend=-1))
        held = np.add.reduceat((own > 0)[by], begin, axis=0, dtype=np.int64)
        bound = own.sum(0) + (np.sqrt(held) * self.radius[group[begin]]).sum(0)
        bound = (bound * (1 + 1e-9) + 1).tolist()
        asked = np.zeros(len(self.centre), bool)
        asked[wanted] = True
        heap, opened, scored = [(-bound[1], 1)], [], 0
        while heap:
            least, ball = heappop(heap)
            if len(best) == k and least > best[-1][0]:
                break
            if ball < 1 << self.depth:
                for half in (2 * ball, 2 * ball + 1):
                    heappush(heap, (max(least, -bound[half]), half))
                continue
            opened.append(ball)
            if len(opened) == OPENED:
                scored += self._score(opened, asked, k, best)
                opened = []
        return scored + (self._score(opened, asked, k, best) if opened else 0)

    def _score(self, balls: list[int], asked: np.ndarray, k: int, best: list[tuple[int, int]]) -> int:
        rows = [slice(self.first[b], self.last[b]) for b in balls]
        entries = [slice(self.begin[r.start], self.begin[r.stop]) for r in rows]
        term, value, size, ids = (np.concatenate([a[s] for s in parts]) for a, parts in (
            (self.term, entries), (self.value, entries), (self.size, rows), (self.ids, rows)))
        score = np.add.reduceat(np.where(asked[term], value, 0), np.cumsum(size) - size)
        useful = score > 0 if len(best) < k else score >= max(1, -best[-1][0])
        best[:] = sorted([*best, *zip((-score[useful]).tolist(), ids[useful].tolist(), strict=True)])[:k]
        return len(ids)


def _count_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``n_terms`` of each document, and number and frequency of the terms that are searched for."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                sizes, found, often = [], [], []
                for text in part.column(1).cast(pa.large_binary()):
                    size, counts = 0, np.zeros(0, np.int64)
                    for piece in terms(text.as_py() or b""):
                        size += len(piece)
                        counts = np.concatenate([counts, [i for i in map(number, piece) if i is not None]])
                    term, n = np.unique(counts.astype(np.int64), return_counts=True)
                    sizes.append(size)
                    found.append(term.tobytes())
                    often.append(n.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.binary()), pa.array(often, pa.binary())],
                    ["id", "n_terms", "terms", "often"])

    return documents.mapInArrow(run, "id long, n_terms long, terms binary, often binary")


def _holders(counted: DataFrame, width: int) -> np.ndarray:
    """The number of documents that hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            for found in batch.column(0).to_pylist():
                total[np.frombuffer(found, np.int64)] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["term", "n"])

    out = np.zeros(width, np.int64)
    for r in counted.select("terms").mapInArrow(run, "term long, n long").where("n > 0").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[r.term] = r.n
    return out


def _search(counted: DataFrame, items: list[np.ndarray], weight: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each item."""
    shared = counted.sparkSession.sparkContext.broadcast((items, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        group = np.empty(len(weights), np.int64)
        group[np.argsort(-weights, kind="stable")] = np.arange(len(weights)) * TERM_GROUPS // len(weights)
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(at, TREE_ROWS)
                found = [np.frombuffer(t, np.int64) for t in part.column(2).to_pylist()]
                row, term = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found)
                often = np.frombuffer(b"".join(part.column(3).to_pylist()), np.int64)
                norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * part.column(1).to_numpy() * documents // length
                value = weights[term] * (1_000_000_000 * often // (1_000 * often + 8 * norm[row]))
                tree = BallTree(row, term, value, part.column(0).to_numpy(), group)
                for own, wanted in zip(best, asked, strict=True):
                    tree.search(wanted, k, own)
        rows = [(i, d, -s) for i, own in enumerate(best) for s, d in own]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["number", "id", "score"])

    return counted.where("id is not null and length(terms) > 0").mapInArrow(run, "number long, id long, score long")


def _passes(items: DataFrame) -> Iterator[tuple[list, list[np.ndarray], dict[bytes, int]]]:
    """Items in blocks of bounded size: their ids, the numbers of their terms, and the terms."""
    ids, numbers, vocabulary = [], [], {}
    for item, text in items.toLocalIterator():
        own = {t for piece in terms((text or "").encode()) for t in piece}
        if ids and (len(ids) >= PASS_ITEMS or len(vocabulary) + len(own) > PASS_TERMS):
            yield ids, numbers, vocabulary
            ids, numbers, vocabulary = [], [], {}
        if own:
            ids.append(item)
            numbers.append(np.array(sorted(vocabulary.setdefault(t, len(vocabulary)) for t in own)))
    if ids:
        yield ids, numbers, vocabulary


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: the item's key, ``rank``, the document's key and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z
    lower-cased. A rare term weighs more; a term's frequency counts less and less,
    and less in long documents. Documents score above 0; ties go to the smaller
    key. Null and empty texts have no terms: such documents are found by nothing
    and don't count in the statistics, such items find nothing. Documents without a
    key count, but aren't returned. Repeated rows are documents or items of
    their own. Keys of documents are whole numbers. Items are searched for in blocks
    of bounded size, each in one pass over the documents.
    """
    spark = documents.sparkSession
    share_code(spark)
    checkpoint_root(spark)
    kind = items.schema[item].dataType
    source = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    results = []
    for ids, numbers, vocabulary in _passes(items.select(item, item_text)):
        counted = _count_terms(source, vocabulary).checkpoint()
        n, length = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        if not n:
            break
        weight = np.array([math.floor(1_000 * math.log((2 * n + 2) / (2 * int(h) + 1))) for h in _holders(counted, len(vocabulary))])
        best = _search(counted, numbers, weight, n, length, k)
        places = Window.partitionBy("number").orderBy(F.desc("score"), "id")
        named = F.broadcast(spark.createDataFrame(list(enumerate(ids)), f"number long, item {kind.simpleString()}"))
        results.append(best.withColumn("rank", F.row_number().over(places)).where(F.col("rank") <= k).join(named, "number")
                       .select(F.col("item").alias(item), "rank", F.col("id").alias(key), "score"))
    if not results:
        return spark.createDataFrame([], f"{item} {kind.simpleString()}, rank int, {key} long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out
