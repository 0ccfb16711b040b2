"""Byte-level BPE encoding and decoding without replaying merges.

Every prefix of a piece has exactly one last token. It is the longest token
that ends there, starts where another prefix ends, and can stand beside that
prefix's own last token. An Aho-Corasick automaton of the vocabulary lists the
tokens that are suffixes of each prefix, longest first; a pair test decides
whether merging would ever join the two neighbours. Following the stored last
tokens backwards gives the ids that merging would give.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from cargoflow.llm.texts import TextBlock, with_columns_from_text

#: How byte-level BPE splits text into pieces before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A space inside or at the end of a longer run of white space, which a split at spaces would cut.
_SPACE_RUN = re.compile(r"\s (?:\s|\Z)")
#: Entries kept in each table of finished words; it starts anew beyond.
CACHED_WORDS = 400_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if printable, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class _Words(dict):
    """Encoded words, each computed when it is first asked for."""

    def __init__(self, encode, prefix: str):
        self.encode, self.prefix = encode, prefix

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.encode(self.prefix + word)
        return ids


class Vocabulary:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, spec: bytes):
        config = json.loads(spec)
        ids = config["model"]["vocab"]
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.content = {i: bytes(byte_of[c] for c in t) for t, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.content |= {i: t.encode() for t, i in self.special.items()}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.never = len(config["model"]["merges"])
        self.rank: dict[int, int] = {}  # of the pair left << 32 | right
        self.parts: dict[int, tuple[int, int, int]] = {}  # left, right and rank of the merge that makes a token
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b = ids[left], ids[right]
            self.rank[a << 32 | b] = rank
            self.parts.setdefault(ids[left + right], (a, b, rank))
        self.suffixes = ahocorasick.Automaton()
        self.edges: tuple[dict, dict] = ({}, {})
        self.beside: dict[int, bool] = {}
        self.alone: dict[int, bool] = {}
        self.sizes = {i: len(t) for i, t in self.content.items()}
        for i in filter(self.is_whole, ids.values()):
            self.suffixes.add_word(self.content[i].decode("latin-1"), (i, self.sizes[i]))
        self.suffixes.make_automaton()
        self.pieces = _Words(self.encode_piece, "")
        self.first, self.spaced = _Words(self.encode_word, ""), _Words(self.encode_word, " ")

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one edge of ``token`` while it is built, oldest first, each with the merge that ends it."""
        edge = self.edges[side].get(token)
        if edge is None:
            edge, part, until = [], token, self.never
            while True:
                edge.append((part, until))
                if part not in self.parts:
                    break
                until, part = self.parts[part][2], self.parts[part][side]
            self.edges[side][token] = edge = edge[::-1]
        return edge

    def stay_apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge before number ``until`` joins the end of ``left`` with the start of ``right``."""
        lefts, rights, rank, never = iter(self._edge(left, 1)), iter(self._edge(right, 0)), self.rank, self.never
        (a, a_ends), (b, b_ends) = next(lefts), next(rights)
        while True:
            joined = rank.get(a << 32 | b, never)
            if joined < until and joined < a_ends and joined <= b_ends:
                return False
            if a_ends <= b_ends:
                if a_ends == never:
                    return True
                a, a_ends = next(lefts)
            else:
                b, b_ends = next(rights)

    def is_whole(self, token: int) -> bool:
        """Whether merging the bytes of ``token`` gives that token."""
        known = self.alone.get(token)
        if known is None:
            a, b, rank = self.parts.get(token, (token, token, -1))
            known = rank < 0 or self.is_whole(a) and self.is_whole(b) and self.stay_apart(a, b, rank)
            self.alone[token] = known
        return known

    def encode_piece(self, piece: str) -> bytes:
        raw = piece.encode()
        last = [0] * (len(raw) + 1)  # the last token of the prefix of each length
        known, solved = self.beside.get, 0
        for at, (token, size) in self.suffixes.iter(raw.decode("latin-1")):
            if at < solved:
                continue
            if size <= at:
                key = last[at + 1 - size] << 32 | token
                fits = known(key)
                if fits is None:
                    fits = self._test_pair(key)
                if not fits:
                    continue
            last[at + 1] = token
            solved = at + 1
        ids, at = [], len(raw)
        while at:
            ids.append(last[at])
            at -= self.sizes[last[at]]
        return pack(f"<{len(ids)}I", *reversed(ids))

    def _test_pair(self, key: int) -> bool:
        if len(self.beside) >= 4 * CACHED_WORDS:
            self.beside.clear()
        fits = self.beside[key] = self.stay_apart(key >> 32, key & 0xFFFFFFFF, self.never)
        return fits

    def encode_word(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def encode(self, text: str) -> bytes:
        """The token ids of a text as little-endian unsigned 32-bit integers."""
        if self.specials and any(s in text for s in self.special):
            parts = self.specials.split(text)
            return b"".join(
                self.special[p].to_bytes(4, "little") if k % 2 else self._encode_plain(p) for k, p in enumerate(parts)
            )
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        if not text:
            return b""
        if _SPACE_RUN.search(text):
            return self.encode_word(text)
        first, *rest = text.split(" ")
        return self.first[first] + b"".join(map(self.spaced.__getitem__, rest))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.content.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(spec: bytes) -> Vocabulary:
    """The parsed vocabulary, kept in a Python worker from task to task."""
    return Vocabulary(spec)


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_texts(
    df: DataFrame, spec: bytes, text: str = "text", ids: str = "token_ids", keep_text: bool = True,
) -> DataFrame:
    """Add the token ids of each text as binary: little-endian unsigned 32-bit integers.

    ``spec`` is the content of a vocabulary file (a few MB, broadcast). Special
    tokens written in a text become their ids. Null and empty texts have no
    ids. A column named like ``ids`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(spec)

    def make():
        encode = vocabulary(shared.value).encode
        return lambda block: [[encode(t) for t in block.texts()]]

    return with_columns_from_text(df, text, f"{ids} binary", make, keep_text)


def decode_tokens(df: DataFrame, spec: bytes, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that each row's token ids stand for; null ids give an empty text.

    Ids cut inside a character give the replacement character there.
    """
    shared = df.sparkSession.sparkContext.broadcast(spec)

    def make():
        decode = vocabulary(shared.value).decode

        def texts(block: TextBlock) -> list:
            return [[decode(i or b"") for i in block.rows.column(ids).to_pylist()]]

        return texts

    return with_columns_from_text(df, ids, f"{text} string", make)
