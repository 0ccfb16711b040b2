"""Marked stretches of text: kind, start and end in characters, end exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def listed(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s.kind.isin(*kinds))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, kind)).cast("long")


def in_order(found: list[tuple], kinds: tuple[str, ...]) -> list[tuple]:
    """Spans (kind, start, end, ...) by start, then in the order of ``kinds``."""
    return sorted(found, key=lambda s: (s[1], kinds.index(s[0])))
