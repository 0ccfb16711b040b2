"""URL filters: many wildcard rules tested at once by a bit-parallel automaton.

Every rule is a glob over the canonical URL (a dot, the lower-cased host, then
the path): ``*`` stands for any characters but ``/``, ``**`` for any
characters at all. The rules' states are packed into 64-bit words, and one
Shift-And step per character moves all rules of all URLs of a batch together.
The work per URL is its length times the number of words, however many rules
match.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoflow.llm.blocked_urls import BLOCKED_GLOBS
from cargoflow.llm.texts import TextBlock, with_columns_from_text

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host, all its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


class GlobAutomaton:
    """All globs as one nondeterministic automaton whose states are bits."""

    def __init__(self, globs: list[str]):
        parts = [re.findall(rb"\*+|[^*]", g.encode(), re.S) for g in globs]
        states = sum(1 + sum(p[:1] != b"*" for p in ps) for ps in parts)
        words = max(1, -(-states // 64))
        self.step = np.zeros((256, words), np.uint64)  # states entered by reading a byte
        self.stay = np.zeros((256, words), np.uint64)  # states kept by a wildcard
        self.first = np.zeros(words, np.uint64)
        self.final: list[tuple[int, np.uint64]] = []
        at = 0
        for ps in parts:
            self.first[at // 64] |= np.uint64(1 << at % 64)
            for p in ps:
                if p[:1] == b"*":
                    row = self.stay[:, at // 64]
                    others = np.arange(256) != ord("/") if p == b"*" else np.ones(256, bool)
                    row[others] |= np.uint64(1 << at % 64)
                else:
                    at += 1
                    self.step[p[0], at // 64] |= np.uint64(1 << at % 64)
            self.final.append((at // 64, np.uint64(1 << at % 64)))
            at += 1

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A row per text and a column per glob: whether the glob fits the whole text."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        begin, sizes = offsets[:-1][order], lengths[order]
        state = np.repeat(self.first[None], len(order), 0)
        live = len(order)
        for i in range(int(sizes[0]) if live else 0):
            while sizes[live - 1] <= i:
                live -= 1
            c, now = data[begin[:live] + i], state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[c]) | (now & self.stay[c])
        out = np.zeros((len(order), len(self.final)), bool)
        for k, (word, bit) in enumerate(self.final):
            out[order, k] = state[:, word] & bit != 0
        return out


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame, url: str = "url", rules: tuple[SiteRule, ...] = SITE_RULES,
    blocked: tuple[str, ...] = BLOCKED_GLOBS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each row.

    The longest fitting site rule decides (the first given, if several are
    equally long). Where none fits, ``rule`` is null, and the URL is blocked if
    one of the ``blocked`` globs fits, else allowed. A null or malformed URL has
    an empty host and path and is allowed. Repeated rows are judged alike;
    columns with the names of the new ones are replaced.
    """
    rules = tuple(sorted(rules, key=lambda r: -len(r.name)))
    host, path = url_parts(F.col(url))
    canonical = "_canonical_url"
    parsed = pages.withColumns({"host": host, "path": path}).withColumn(canonical, F.concat(F.lit("."), "host", "path"))

    def make():
        automaton = GlobAutomaton([*(r.glob for r in rules), *blocked])

        def judge(block: TextBlock) -> list:
            fits = automaton.matches(block.data, block.offsets)
            named, spam = fits[:, :len(rules)], fits[:, len(rules):].any(1)
            best = [int(row.argmax()) if row.any() else None for row in named] if rules else [None] * len(fits)
            return [
                [None if k is None else rules[k].name for k in best],
                [("block" if bad else "allow") if k is None else rules[k].verdict
                 for k, bad in zip(best, spam, strict=True)],
            ]

        return judge

    return with_columns_from_text(parsed, canonical, "rule string, verdict string", make, keep_text=False)
