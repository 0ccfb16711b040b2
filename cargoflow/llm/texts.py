"""Text columns as NumPy byte blocks inside Spark tasks.

Operators that need byte-level work run under ``mapInArrow``. The UTF-8 bytes
of a string column are viewed without copying, in blocks of bounded size, so a
task's memory depends on the block size (or the longest single text), never on
the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 19
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def share_code(spark: SparkSession) -> None:
    """Let Python workers import this package when it runs from a source folder instead of an installation."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


@dataclass
class TextBlock:
    """Some consecutive rows of a string column. Null texts are empty."""

    rows: pa.RecordBatch
    column: str

    @cached_property
    def strings(self) -> pa.Array:
        a = self.rows.column(self.column)
        if pa.types.is_binary(a.type) or pa.types.is_large_binary(a.type):
            return a.cast(pa.large_binary()).fill_null(b"")
        return a.cast(pa.large_string()).fill_null("")

    @cached_property
    def offsets(self) -> np.ndarray:
        """Byte offsets of the texts in ``data``, one more than there are rows."""
        a = self.strings
        own = np.frombuffer(a.buffers()[1], np.int64, len(a) + 1, a.offset * 8) if len(a) else np.zeros(1, np.int64)
        return own - own[0]

    @cached_property
    def data(self) -> np.ndarray:
        a = self.strings
        if not len(a) or a.buffers()[2] is None:
            return np.zeros(0, np.uint8)
        first = int(np.frombuffer(a.buffers()[1], np.int64, 1, a.offset * 8)[0])
        return np.frombuffer(a.buffers()[2], np.uint8, int(self.offsets[-1]), first)

    def texts(self) -> list[str]:
        return self.strings.to_pylist()

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The row that each byte position belongs to."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of maximal runs of True in ``inside``, never crossing a row boundary."""
        return runs(inside, self.offsets)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(inside)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[first] = inside[first]
    ends[first[1:] - 1] = inside[first[1:] - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a batch into blocks of at most ``size`` bytes of text, or one text if it is longer."""
    ends = TextBlock(batch, column).offsets[1:]
    at = 0
    while at < batch.num_rows:
        base = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, base + size, side="right")))
        yield TextBlock(batch.slice(at, stop - at), column)
        at = stop


def with_columns_from_text(
    df: DataFrame, column: str, fields: str, make: Callable[[], Callable[[TextBlock], list]], keep_text: bool = True,
) -> DataFrame:
    """Append columns that ``make()`` computes from each block of ``df[column]``.

    ``fields`` is their schema as DDL. ``make`` runs once per task and returns
    the function from a block to one sequence per new column. A column of
    ``df`` that has the name of a new one is replaced. ``keep_text`` False
    drops the text itself, so it does not travel back to the JVM.
    """
    share_code(df.sparkSession)
    new = StructType.fromDDL(fields)
    kept = [f for f in df.schema if f.name not in new.names and (keep_text or f.name != column)]
    source = df.select(*dict.fromkeys([*(f.name for f in kept), column]))
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(f.dataType) for f in new]
        compute = make()
        for batch in batches:
            for block in blocks(batch, column):
                made = [pa.array(v, k) for v, k in zip(compute(block), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*(block.rows.column(n) for n in names), *made], [*names, *new.names])

    return source.mapInArrow(run, StructType([*kept, *new]))


def free_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` doesn't have yet, beginning with ``name``."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def lower_latin(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII and Latin-1 letters of UTF-8 bytes."""
    out = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    if len(out) > 1:
        second = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        out[1:] += second.astype(np.uint8) * np.uint8(32)
    return out


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (in place)."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h ^= h >> np.uint64(shift)
        h *= np.uint64(factor)
    h ^= h >> np.uint64(33)
    return h


_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, (n - 1).bit_length())
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(have)
    return have[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings ``data[start:end]``, equal for equal strings wherever they stand."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, n), out=total[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), n + 1)
    return mix((total[ends] - total[starts]) * back[starts])


def letters(data: np.ndarray) -> np.ndarray:
    """Where ``data`` holds ASCII letters or parts of other characters."""
    return _LETTER[data]
