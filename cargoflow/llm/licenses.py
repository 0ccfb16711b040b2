"""License notices and full texts, found by compression with each license's wording and confirmed word by word.

Candidates are blocks of text that name a license or repeat much of a known
wording. Each block is compressed with every license's wording as dictionary. It
shrinks most with that of its own license, so licenses are tried in the order of what they
save, and the first one whose words agree is taken. A notice has to hold the license's
name and version exactly; in a full text some words may differ. Words are compared
without line breaks and punctuation, so notices may span lines and stand in comments.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cache
from itertools import islice, takewhile
from pathlib import Path

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from cargoflow.llm.license_names import license_names
from cargoflow.llm.texts import TextBlock, with_columns_from_text

#: Lower-case texts with none of these hold no notice. Short names count only after "under".
CUES = ("licens", "licenc", "permission", "redistribution", "commons", "gpl", "apache", "mozilla", "cc0", "cc by", "cc-by", "software is provided")
SHORT_NAMES = re.compile(
    r"under[^.]{1,60}?\b(?:mit|isc|[0-9]?bsd|mpl|epl|eupl|cddl|cpl|bsl|busl|sspl|ofl|osl|afl|ecl|gfdl|odbl|zpl|psf|zlib|ncsa|wtfpl|"
    r"ms-[pr]l|boost|artistic|postgresql|openssl|odc|cc)(?:\b|v?[0-9])")
WORD = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W\d_]+?(?=[vV][0-9])|[^\W\d_]+")
#: Words that notices use or leave out freely.
FILLER = frozenset(("a", "an", "the", "v", "version"))
#: What stands before the name of a license that applies.
LEADS = tuple(tuple(s.split()) for s in (
    "under terms and conditions of", "under terms of", "under conditions of", "under either of", "under either", "under both", "under",
    "subject to terms and conditions of", "subject to terms of", "subject to", "governed by terms of", "governed by", "covered by",
    "in accordance with", "license identifier", "license is", "license", "licensed as", "licensed"))
#: Words before those that belong to the notice.
GRANTS = frozenset(
    "this work software program library file code project package document text content source form is are be been may can made "
    "dual licensed released distributed published available provided offered shared redistributed used spdx".split())
#: Words after a name that belong to it, and words that make it another license.
TAILS = frozenset(("license", "international", "unported", "universal", "generic", "only"))
OTHERS = frozenset(("style", "like", "compatible", "incompatible"))
TAIL_BREAK, SENTENCE_END = re.compile(r"[.;:(\[]"), re.compile(r"[.!?]\s")
#: A version that follows a name, and what may stand beside a name that is a heading.
VERSION_GAP = re.compile(r"[\s,(-]*(?:version|v\.?)?\s*", re.IGNORECASE)
HEADING_REST = re.compile(r"\W*(?:\(\w+\)\W*)?(?:(?:[0-9]{1,2} )?[A-Za-z]+ (?:19|20)[0-9]{2})?\W*")
#: Words of a full text that are looked up together.
GRAM = 4
#: Largest share of a full text's words that may be missing or changed. As many may be added, and a few for names of owners.
MAX_DIFFERENCE, OWNER_WORDS = 0.1, 20
LEVEL = 3


def split_words(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Words in one spelling, without fillers, and their places."""
    words, places = [], []
    for m in WORD.finditer(text):
        word = m[0].lower()
        if word not in FILLER:
            if word[0].isdigit():
                word = re.sub(r"(?:\.0)+$", "", word)
            words.append(word.replace("licence", "license"))
            places.append(m.span())
    return words, places


def may_hold_notice(text: str) -> bool:
    lowered = text.lower()
    return any(c in lowered for c in CUES) or SHORT_NAMES.search(lowered) is not None


def full_texts() -> dict[str, str]:
    """The wording of each license that is kept in full, by SPDX identifier."""
    return {p.name.removesuffix(".txt"): p.read_text(encoding="utf-8")
            for p in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))}


class LicenseMatcher:
    def __init__(self, names: dict[str, list[str]], texts: dict[str, str]):
        #: Licenses by the words of their names. Some short names stand for several licenses.
        self.names: dict[str, dict[tuple[str, ...], list[str]]] = {}
        for license_id, forms in names.items():
            for words in dict.fromkeys(tuple(split_words(form)[0]) for form in forms):
                self.names.setdefault(words[0], {}).setdefault(words, []).append(license_id)
        self.lengths = {k: sorted({len(n) for n in v}, reverse=True) for k, v in self.names.items()}
        self.texts = {k: split_words(t)[0] for k, t in texts.items()}
        self.grams: dict[tuple[str, ...], list[tuple[str, int]]] = defaultdict(list)
        for license_id, words in self.texts.items():
            for i, gram in enumerate(zip(*(words[j:] for j in range(GRAM)), strict=False)):
                self.grams[gram].append((license_id, i))
        self.wordings = {k: "\n".join([*(f"licensed under the {n}." for n in names.get(k, ())), texts.get(k, "")]) for k in {**names, **texts}}
        self.dictionary = cache(self._dictionary)

    def _dictionary(self, license_id: str) -> zstandard.ZstdCompressionDict:
        wording = " ".join(self.wordings[license_id].lower().split()).encode()
        made = zstandard.ZstdCompressionDict(wording, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        made.precompute_compress(level=LEVEL)
        return made

    def ranked(self, block: str, licenses) -> list[tuple[float, str]]:
        """Licenses by the share of the block's compressed size that their wording saves, the highest first."""
        raw = " ".join(block.lower().split()).encode()
        plain = len(zstandard.ZstdCompressor(level=LEVEL).compress(raw))
        sizes = ((len(zstandard.ZstdCompressor(level=LEVEL, dict_data=self.dictionary(k)).compress(raw)), k) for k in licenses)
        return [(1 - size / plain, k) for size, k in sorted(sizes)]

    def copies(self, license_id: str, at: np.ndarray, of: np.ndarray) -> list[tuple[int, int, float]]:
        """Where the license's full text stands, as first word, word after the last and share of changed words.

        ``at`` are places in the text whose words also stand at places ``of`` in the
        wording. Within one copy, their distances differ by no more than the words added or left out.
        """
        length, found, i = len(self.texts[license_id]), [], 0
        shift = at - of
        order = np.argsort(shift, kind="stable")
        at, of, shift = at[order], of[order], shift[order]
        slack = int(length * MAX_DIFFERENCE) + OWNER_WORDS
        until = np.searchsorted(shift, shift + slack, "right")
        held = until - np.arange(len(shift))
        enough = np.flatnonzero(held * GRAM >= length * (1 - MAX_DIFFERENCE))
        while (k := np.searchsorted(enough, i)) < len(enough):
            i = enough[k]
            i += int(held[i:until[i]].argmax())
            covered = np.zeros(length, bool)
            for j in range(GRAM):
                covered[of[i:until[i]] + j] = True
            if (changed := 1 - covered.mean()) <= MAX_DIFFERENCE:
                found.append((int(at[i:until[i]].min()), int(at[i:until[i]].max()) + GRAM, float(changed)))
                i = until[i]
            else:
                i += 1
        return found

    def full_texts(self, text: str, words: list[str], places: list[tuple[int, int]]) -> list[tuple[int, int, dict]]:
        """Full texts in order, each with its first word and the word after its last."""
        shared = defaultdict(list)
        for i, gram in enumerate(zip(*(words[j:] for j in range(GRAM)), strict=False)):
            for license_id, place in self.grams.get(gram, ()):
                shared[license_id].append((i, place))
        fits = sorted((*copy, k) for k, pairs in shared.items() if len(pairs) * GRAM >= len(self.texts[k]) * (1 - MAX_DIFFERENCE)
                      for copy in self.copies(k, *np.array(pairs).T))
        found, i = [], 0
        while i < len(fits):
            # Wordings that fit the same words make up one block.
            low, high = fits[i][:2]
            middle = (low + high) // 2
            block = list(takewhile(lambda f, middle=middle: f[0] < middle, islice(fits, i, None)))
            end = max(f[1] for f in block)
            differences = {k: (start, stop, changed) for start, stop, changed, k in reversed(block)}
            saved, license_id = next(r for r in self.ranked(text[places[low][0]:places[end - 1][1]], self.texts) if r[1] in differences)
            start, stop, changed = differences[license_id]
            found.append((start, stop, {"license": license_id, "start": places[start][0], "end": places[stop - 1][1], "saved": saved, "changed": changed}))
            i += len(block)
            while i < len(fits) and fits[i][0] < stop - GRAM:
                i += 1
        return found

    def named(self, words: list[str], at: int) -> tuple[int, list[str]] | None:
        """The longest license name at a word: the word after its end, and the licenses with exactly this name."""
        for n in self.lengths.get(words[at], ()):
            if at + n <= len(words) and (licenses := self.names[words[at]].get(tuple(words[at:at + n]))):
                return at + n, licenses
        return None

    def find(self, text: str) -> list[dict]:
        """All notices and full texts, in order."""
        words, places = split_words(text)
        found, at, last = [], 0, -1
        whole = self.full_texts(text, words, places)[::-1]
        while at < len(words):
            if whole and at >= whole[-1][0]:
                _, stop, hit = whole.pop()
                at = max(at, stop)
                found.append(hit)
                continue
            name = self.named(words, at)
            if not name:
                at += 1
                continue
            stop, exact = name
            after = words[stop] if stop < len(words) else ""
            other = after in OTHERS or (after[:1].isdigit() and len(after) < 4 and not words[stop - 1][0].isdigit()
                                        and VERSION_GAP.fullmatch(text[places[stop - 1][1]:places[stop][0]]))
            bare = stop == at + 1 and words[at] != "unlicense"
            while stop < len(words) and words[stop] in TAILS and not TAIL_BREAK.search(text[places[stop - 1][1]:places[stop][0]]):
                stop, bare = stop + 1, False
            lead = next((len(s) for s in LEADS if tuple(words[max(0, at - len(s)):at]) == s), 0)
            joined = last >= 0 and (at == last or (at == last + 1 and words[last] in ("or", "and", "with")))
            if lead and (SENTENCE_END.search(text[places[at - 1][1]:places[at][0]])
                         or (bare and words[at - lead] == "under" and (at == lead or words[at - lead - 1] not in GRANTS))):
                lead = 0
            if other or not (lead or joined or self.is_heading(text, words[at:stop], places[at][0], places[stop - 1][1])):
                at += 1
                continue
            start = at - lead
            while lead and start > max(last, 0) and words[start - 1] in GRANTS:
                start -= 1
            end = places[stop - 1][1]
            while end < len(text) and text[end] in ".)\"'":
                end += 1
            begin = places[start][0]
            saved, license_id = next(r for r in self.ranked(text[begin:end], self.wordings) if r[1] in exact)
            found.append({"license": license_id, "start": begin, "end": end, "saved": saved, "changed": 0.0})
            at = last = stop
        return found

    @staticmethod
    def is_heading(text: str, name: list[str], start: int, end: int) -> bool:
        """Whether the name of a license stands alone on its lines."""
        before = text[text.rfind("\n", 0, start) + 1:start]
        line_end = text.find("\n", end)
        after = text[end:line_end if line_end >= 0 else len(text)]
        return "license" in name and all(w.lower() in FILLER for w in WORD.findall(before)) and bool(HEADING_REST.fullmatch(after))


def find_licenses(df: DataFrame, text: str = "text", names: dict[str, list[str]] | None = None,
                  texts: dict[str, str] | None = None, keep_text: bool = True) -> DataFrame:
    """Add ``licenses``: for each notice and full text its id, place in characters, saving and difference.

    ``names`` are the names of each license and ``texts`` the full wordings; both
    default to the common licenses. A name without the version that would tell
    which license is meant gets the id of all versions. Null and empty texts have
    no licenses.
    """
    names = license_names() if names is None else names
    texts = full_texts() if texts is None else texts

    def make():
        matcher = LicenseMatcher(names, texts)

        def compute(block: TextBlock) -> list:
            return [[matcher.find(t) if may_hold_notice(t) else [] for t in block.texts()]]

        return compute

    fields = "licenses array<struct<license string, start int, end int, saved double, changed double>>"
    return with_columns_from_text(df, text, fields, make, keep_text)
