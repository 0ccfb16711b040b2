"""Secrets in text, told from widely copied examples by who owns the places they occur in.

Patterns find candidates in every text. A credential that works belongs to one
owner, while sample keys from manuals turn up everywhere. So the candidates'
hashes are counted over the whole corpus by the distinct owners that have them,
however many places of one owner repeat them. Known
forms are always reported; other random-looking strings are reported only if
few owners share them.
"""

from __future__ import annotations

import re
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoflow.llm import spans as sp
from cargoflow.llm.texts import TextBlock, with_columns_from_text
from cargoflow.sources.storage import checkpoint_root

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
OTHER = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KNOWN, KINDS = ("assign", "access", "hex"), ("assign", "access", "hex", "random")
#: A candidate that this many owners have is an example, not a live secret.
EXAMPLE_OWNERS = 5


def candidates(text: str) -> list[tuple[str, int, int, int]]:
    """Kind, start, end and hash of each candidate, in order."""
    found = []
    lowered = text.lower()
    if any(k in lowered for k in KEYWORDS):
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    known = [(a, b) for _, a, b, _ in found]
    for m in OTHER.finditer(text):
        s = m[0]
        if (any(c.isdigit() for c in s) and any(c.isupper() for c in s) and any(c.islower() for c in s)
                and not any(a < m.end() and m.start() < b for a, b in known)):
            found.append(("random", *m.span(), s))
    return sp.in_order([(k, a, b, int.from_bytes(blake2b(v.encode(), digest_size=8).digest(), "big", signed=True))
                        for k, a, b, v in found], KINDS)


def find_secrets(df: DataFrame, owner: str, text: str = "text", key: str = "doc_id",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Add ``secrets`` (kind, start, end, hash, example) to each row and drop the text.

    ``example`` is true for values that at least ``example_owners`` distinct
    owners have; random-looking strings of no known form are left out then.
    Rows without an owner count as one owner. Null and empty texts have no
    secrets. Repeated rows get the same answer.
    """

    def make():
        return lambda block: [[[dict(zip(("kind", "start", "end", "hash"), c, strict=True)) for c in candidates(t)]
                               for t in block.texts()]]

    checkpoint_root(df.sparkSession)
    fields = "candidates array<struct<kind string, start int, end int, hash bigint>>"
    scanned = with_columns_from_text(df, text, fields, make, keep_text=False).checkpoint()
    each = scanned.select(key, F.col(owner).alias("_owner"), F.explode("candidates.hash").alias("_hash"))
    # One row per value and owner first, so that a value copied everywhere is combined before it is moved.
    examples = (
        each.select("_hash", "_owner").distinct()
        .groupBy("_hash").agg(F.count("*").alias("_owners"))
        .where(F.col("_owners") >= example_owners)
    )
    shared = each.join(examples, "_hash").groupBy(F.col(key).alias("_key")).agg(F.collect_set("_hash").alias("_shared"))
    judged = F.filter(
        F.transform("candidates", lambda c: F.struct(
            c.kind.alias("kind"), c.start.alias("start"), c.end.alias("end"), c.hash.alias("hash"),
            F.coalesce(F.array_contains("_shared", c.hash), F.lit(False)).alias("example"))),
        lambda c: c.kind.isin(*KNOWN) | ~c.example)
    return scanned.join(shared, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn("secrets", judged).drop(
        "candidates", "_key", "_shared")
