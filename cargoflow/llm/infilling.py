"""Fill-in-the-middle training texts: prefix, suffix and middle in another order, between marks.

Cuts are given in characters, but texts are stored as UTF-8 bytes. A rolling
hash divides each text into chunks that depend on nothing but the bytes around
their ends, so texts that share a passage share its chunks too. What is known of
a chunk, its number of characters, marks inside and the bytes at its ends, is
kept by content and used again. Adding up the chunks' counts finds the chunk that
a cut falls into, and only that one is looked at in detail.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoflow.llm.texts import TextBlock, with_columns_from_text

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Bytes that decide whether a chunk ends after them (a power of two), and the mean size of a chunk.
ROLLING, CHUNK_BYTES = 32, 1 << 10
#: Most bytes of chunks a task remembers.
CACHE_BYTES = 32 << 20
_GEAR = np.random.default_rng(3).integers(0, 1 << 32, 256, dtype=np.uint32)
_CONTINUED = bytes(range(0x80, 0xC0))


def chunk_ends(block: TextBlock) -> np.ndarray:
    """Ends of the chunks of all texts in the block, in order. A text's end is one."""
    h = _GEAR[block.data]
    step = 1
    while step < ROLLING:
        h = np.concatenate([h[:step], h[step:] + (h[:-step] << np.uint32(step))])
        step *= 2
    ends = np.flatnonzero(h < (1 << 32) // CHUNK_BYTES) + 1
    # What precedes a text in the block must not count.
    ends = ends[ends - block.offsets[block.owner(ends - 1)] >= ROLLING]
    return np.union1d(ends, block.offsets[1:])


class ChunkSummaries:
    """Number of characters, whether a mark is inside, and the first and last bytes of chunks, kept by content."""

    def __init__(self, marks: tuple[bytes, ...]):
        self.marks = marks
        self.edge = max(map(len, marks)) - 1
        self.known: dict[bytes, tuple[int, bool, bytes, bytes]] = {}
        self.bytes = self.reused = 0

    def of(self, chunk: bytes) -> tuple[int, bool, bytes, bytes]:
        # The dictionary compares whole contents, so equal hashes alone never match.
        found = self.known.get(chunk)
        if found is not None:
            self.reused += 1
            return found
        found = (len(chunk.translate(None, _CONTINUED)), any(m in chunk for m in self.marks),
                 chunk[:self.edge], chunk[-self.edge:])
        if self.bytes + len(chunk) > CACHE_BYTES:
            self.known.clear()
            self.bytes = 0
        self.known[chunk] = found
        self.bytes += len(chunk)
        return found

    def has_mark(self, parts: list[tuple[int, bool, bytes, bytes]]) -> bool:
        """Whether a text of these chunks contains a mark, also across their ends."""
        tail = b""
        for _, inside, first, last in parts:
            if inside or any(m in tail + first for m in self.marks):
                return True
            tail = (tail + last)[-self.edge:]
        return False


def byte_place(chunks: list[bytes], counts: list[int], character: int) -> int:
    """The byte at which a character starts; ``counts`` are the characters up to the end of each chunk."""
    at = bisect_right(counts, character)
    before = sum(map(len, chunks[:at]))
    if at == len(chunks):
        return before
    inside = character - (counts[at - 1] if at else 0)
    starts = np.flatnonzero((np.frombuffer(chunks[at], np.uint8) & 0xC0) != 0x80)
    return before + int(starts[inside])


def draws(key: Column, seed: int = 1) -> Column:
    """Four numbers below 2**32 that only depend on the row's key and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)))


def rearrange(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 90, suffix_first: int = 20,
              marks: tuple[str, str, str] = MARKS, seed: int = 1, keep_text: bool = True) -> DataFrame:
    """Add ``n_characters``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to each row.

    ``percent`` of the texts are cut at two places, each as likely as any other.
    ``suffix_first`` percent of these have the form ``spm`` (suffix, prefix,
    middle), the others ``psm``. The rest is ``plain``, and so are null and empty
    texts and texts that contain a mark: their output is the text itself and their
    counts are null. The draws depend on the key, so repeated rows get equal
    results; rows without a key share the draws of an empty one. Columns of
    ``df`` with the names of new ones are replaced.
    """
    before_prefix, before_suffix, before_middle = (m.encode() for m in marks)

    def make():
        summaries = ChunkSummaries(tuple(m.encode() for m in marks))

        def compute(block: TextBlock) -> list:
            data, offsets = block.data.tobytes(), block.offsets
            ends = chunk_ends(block)
            last = np.searchsorted(ends, offsets, side="right")
            ends = ends.tolist()
            rows = []
            for i, numbers in enumerate(block.rows.column("_draws").to_pylist()):
                start, stop = int(offsets[i]), int(offsets[i + 1])
                if start == stop:
                    rows.append((0, "plain", None, None, b""))
                    continue
                own = [start, *ends[last[i]:last[i + 1]]]
                chunks = [data[a:b] for a, b in zip(own[:-1], own[1:], strict=True)]
                parts = [summaries.of(c) for c in chunks]
                counts = list(accumulate(p[0] for p in parts))
                n, whole = counts[-1], data[start:stop]
                if numbers[2] % 100 >= percent or summaries.has_mark(parts):
                    rows.append((n, "plain", None, None, whole))
                    continue
                low, high = sorted(x % (n + 1) for x in numbers[:2])
                a, b = byte_place(chunks, counts, low), byte_place(chunks, counts, high)
                prefix, suffix = before_prefix + whole[:a], before_suffix + whole[b:]
                form, ahead = ("spm", suffix + prefix) if numbers[3] % 100 < suffix_first else ("psm", prefix + suffix)
                rows.append((n, form, low, high - low, ahead + before_middle + whole[a:b]))
            return list(zip(*rows, strict=True)) if rows else [[]] * 5

        return compute

    fields = "n_characters long, form string, prefix_chars long, middle_chars long, output string"
    return with_columns_from_text(df.withColumn("_draws", draws(F.col(key), seed)), text, fields, make, keep_text).drop("_draws")


def restore(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "|".join(map(re.escape, marks)))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
