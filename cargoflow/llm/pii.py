"""Personal data: exact patterns, plus a conditional random field over word shapes.

The patterns find well-formed addresses and numbers. The random field learns
word shapes, and the words around them, from a small fixed table, in which near
misses are labelled as personal data and look-alikes as other. It finds what is
written nearly like them, such as a phone number without its country code or a
card number with a mistyped digit. It is trained and decoded in NumPy, a batch of
word sequences at a time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoflow.llm import spans as sp
from cargoflow.llm.texts import TextBlock, free_name, with_columns_from_text

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOTABLE = re.compile(r"[0-9@]")
#: A word with a digit or an at sign; only such words can be personal data.
NOTABLE_WORD = re.compile(r"[^\s0-9@]*[0-9@]\S*")
KINDS = ("email", "ip", "card", "phone")
#: Kinds of the spans that only the random field finds.
LIKE = {k: f"{k}_like" for k in KINDS}
LABELS = ("other", *KINDS)
SHAPE_FEATURES = 1 << 12
#: Digits that a number found by the random field has at least and at most.
DIGITS = {"ip": (4, 12), "card": (13, 19), "phone": (7, 15)}
YEAR = re.compile("(?:19|20)[0-9][0-9]")
#: Made-up examples that the random field learns from: well-formed ones, near misses, and look-alikes as other.
EXAMPLES = {
    "email": (
        "jane.doe@example.org", "jane@example.org", "jane.92@mail6.example.com", "j_doe-7@example.co.uk", "jane.doe@example", "jane@example",
        "jane@@example.org", "jane.doe@@example.org", "jane@example,org", "jane.doe@example,com", "jos\u00e9@example.org", "jane.92@mail6"),
    "ip": (
        "10.0.0.1", "192.168.10.25", "203.0.113.77", "98.51.100.7", "10.20.30.40", "10.0.0.300", "192.168.1.999", "256.100.50.25",
        "192.168.300.12", "999.10.10.10", "300.1.1.1", "10.400.0.12"),
    "card": (
        "4111111111111111", "4111111111111112", "378282246310006", "36227206271668", "4111 1111 1111 1112", "4111-1111-1111-1112",
        "3782 822463 10006", "3782-822463-10006", "6304000000000000018", "5500 0000 0000 0005", "5500-0000-0000-0005", "411111111111111112"),
    "phone": (
        "+1 (212) 555-0142", "+1 212 555 0142", "+49 30 1234567", "+442079460958", "(212) 555-0142", "(212)555-0142", "212-555-0142", "212.555.0142",
        "212 555-0142", "212 555 0142", "1-212-555-0142", "1 (212) 555-0142", "555-0142", "6465550123", "02079460958", "020 7946 0958",
        "(020) 7946 0958", "0171 4960123", "0171-4960123", "0171/4960123", "(030) 123456", "030/1234567", "01.23.45.67.89", "01-23-45-67-89"),
    "other": (
        "7", "12", "350", "4711", "12345", "123456", "1234567", "12345678", "1715950000000", "2024", "1987", "2019 2020 2021 2022", "1999 2003",
        "3.5", "3.14", "0.123", "12.75", "4.0", "2.0.1", "v1.2.3", "10.15.7", "3.14159265358979", "0.123456789", "1,299.00", "$1,299.00", "$35",
        "1.299,00", "1,000,000", "1.000.000", "12,500", "1 234 567", "12 500", "50%", "12.5%", "#12", "(12)", "(2019)", "[3]", "10-20", "123-145",
        "1990-1995", "90210-1234", "2024-05-17", "17-05-2024", "17.05.2024", "7.5.2024", "05/17/2024", "5/7/24", "3/4", "2024-05-17T12:30:45",
        "2024-05-17 12:30:45", "12:30", "12:30:45", "9:05", "1st", "22nd", "90s", "5km", "16GB", "A4", "B12", "H2O", "x86_64", "utf-8", "INV-2024-00123",
        "978-3-16-148410-0", "00:1a:2b:3c:4d:5e", "@user", "@user_7", "@media", "@", "5 10 15 20", "120 340 560", "120 340 1200 50", "234-267 1914-1918", "12 7 350 4", "3x4", "1080p", "file2.txt",
        "b44e15e09fd311c3cf3163b66d5a9875b883d8ce", "token9c8b45435718dcc7", "0a1b2c3d4e5f60718293a4b5c6d7e8f9", "54ca002228af484f240146ffd26ba441",
        "123e4567-e89b-12d3-a456-426614174000", "https://example.org/2024/05/17", "page-12.html"),
}

#: Numbers whose shape says too little, and words before and after them that tell what they are.
UNCLEAR = ("6465550123", "02079460958", "555-0142", "1234567")
CUES_BEFORE = {
    "phone": ("call", "phone", "tel", "telephone", "mobile", "cell", "fax", "dial", "text", "whatsapp", "ring", "sms", "number", "contact"),
    "other": ("time", "timestamp", "ts", "epoch", "since", "until", "id", "order", "ticket", "invoice", "ref", "job", "pid", "offset", "size", "version"),
}
CUES_AFTER = {"phone": (), "other": ("info", "warn", "warning", "error", "debug", "trace", "fatal", "get", "post", "ms", "seconds", "bytes", "rows", "items")}
#: Characters in which the words around a sequence are looked for.
AROUND = 64
NO_WORDS = ("p", "p", "n")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> list[tuple[str, int, int]]:
    """Matches of ``EMAIL``, looked for only around at signs."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        m = EMAIL.match(text, start) if start < at else None
        if m:
            found.append(("email", *m.span()))
            done = m.end()
        at = text.find("@", max(at + 1, done))
    return found


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Well-formed email and IP addresses, card and phone numbers, in order."""
    found = emails(text)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sp.in_order(found, KINDS)


def shape(word: str) -> str:
    """A word with letters as ``a`` or ``A`` (runs as one) and digits as ``0``, without punctuation around it; years are ``Y``."""
    word = re.sub(r"^[^\w+(@#$\[]+|[^\w)%\]@]+$", "", word)
    if YEAR.fullmatch(word):
        return "Y"
    return re.sub("[0-9]", "0", re.sub(r"[^\W\d_]+", lambda m: "A" if m[0][0].isupper() else "a", word))[:40]


def shape_features(word_shape: str) -> list[int]:
    """Hashed features of a shape: itself, its outline, its ends and its number of digits."""
    outline = re.sub(r"(.)\1+", r"\1", word_shape)
    parts = (word_shape, "o" + outline, "f" + word_shape[:2], "l" + word_shape[-2:], f"d{word_shape.count('0')}")
    return [crc32(p.encode()) % SHAPE_FEATURES for p in parts]


def _word_feature(word: str) -> int:
    return crc32(word.encode()) % SHAPE_FEATURES


def sequences(text: str) -> list[list[tuple[int, int]]]:
    """Notable words as (start, end), those with one space between them together."""
    found: list[list[tuple[int, int]]] = []
    for m in NOTABLE_WORD.finditer(text):
        if found and m.start() == found[-1][-1][1] + 1:
            found[-1].append(m.span())
        else:
            found.append([m.span()])
    return found


def around(text: str, start: int, end: int) -> tuple[str, str, str]:
    """Features of the two words before a sequence and the one after it; words hold letters only."""
    before = re.findall(r"[^\W\d_]+", text[max(0, start - AROUND):start])[-2:]
    after = re.search(r"[^\W\d_]+", text[end:end + AROUND])
    return (*("p" + w.lower() for w in before), *NO_WORDS[len(before):2], "n" + after[0].lower() if after else "n")


@dataclass(frozen=True)
class ShapeField:
    """Weights of a linear-chain conditional random field over ``LABELS``."""

    emission: np.ndarray  # feature, label
    transition: np.ndarray  # label, next label
    first: np.ndarray


def _scores(shapes: list[list[str]], near: list[tuple[str, str, str]], emission: np.ndarray, known: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Label scores of every word, padded to the longest sequence, and the lengths."""
    lengths = np.array([len(s) for s in shapes])
    out = np.zeros((len(shapes), lengths.max(initial=1), len(LABELS)))
    for i, s in enumerate(shapes):
        for j, w in enumerate(s):
            if w not in known:
                if len(known) > 50_000:
                    known.clear()
                known[w] = emission[shape_features(w)].sum(0)
            out[i, j] = known[w]
        out[i, :len(s)] += emission[[_word_feature(w) for w in near[i]]].sum(0)
    return out, lengths


def viterbi(scores: np.ndarray, lengths: np.ndarray, field: ShapeField) -> np.ndarray:
    """The best labels of each sequence of a batch; places past its length are 0."""
    n, longest, _ = scores.shape
    best = scores[:, 0] + field.first
    back = np.zeros((longest, n, len(LABELS)), np.int8)
    for t in range(1, longest):
        step = best[:, :, None] + field.transition
        back[t] = step.argmax(1)
        live = (lengths > t)[:, None]
        best = np.where(live, step.max(1) + scores[:, t], best)
    labels = np.zeros((n, longest), np.int8)
    now = best.argmax(1)
    for t in range(longest - 1, -1, -1):
        live = lengths > t
        labels[live, t] = now[live]
        if t:
            now = np.where(live, back[t, np.arange(n), now], now)
    return labels


def fit_shape_field(table: list[tuple[list[str], list[int], int, tuple[str, str, str]]], steps: int = 150, rate: float = 0.1,
                    decay: float = 1e-3) -> ShapeField:
    """Maximise the likelihood of labelled shape sequences (shapes, labels, count, words around) by Adam."""
    k = len(LABELS)
    if not table:
        certain = np.zeros((SHAPE_FEATURES, k))
        return ShapeField(certain, np.zeros((k, k)), np.eye(k)[0])
    n, longest = len(table), max(len(s) for s, *_ in table)
    features = np.zeros((n, longest, 8), np.int64)
    truth, mask = np.zeros((n, longest, k)), np.zeros((n, longest), bool)
    for i, (shapes, labels, _, near) in enumerate(table):
        features[i, :len(shapes)] = [[*shape_features(s), *map(_word_feature, near)] for s in shapes]
        truth[i, np.arange(len(labels)), labels] = 1
        mask[i, :len(shapes)] = True
    weight = np.sqrt([c for _, _, c, _ in table])
    weight /= weight.sum()
    pairs = np.einsum("n,nta,ntb->ab", weight, truth[:, :-1], truth[:, 1:])
    size = SHAPE_FEATURES * k
    w = np.zeros(size + k * k + k)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        emission, transition, first = w[:size].reshape(-1, k), w[size:-k].reshape(k, k), w[-k:]
        scores = emission[features].sum(2)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0] + first
        for t in range(1, longest):
            into = np.logaddexp.reduce(forward[:, t - 1, :, None] + transition, 1) + scores[:, t]
            forward[:, t] = np.where(mask[:, t, None], into, forward[:, t - 1])
        total = np.logaddexp.reduce(forward[:, -1], 1)
        for t in range(longest - 2, -1, -1):
            onward = np.logaddexp.reduce(transition + (scores[:, t + 1] + backward[:, t + 1])[:, None], 2)
            backward[:, t] = np.where(mask[:, t + 1, None], onward, 0)
        share = np.exp(forward + backward - total[:, None, None]) * mask[:, :, None]
        wrong = (share - truth) * weight[:, None, None]
        joint = np.exp(forward[:, :-1, :, None] + transition + (scores + backward)[:, 1:, None] - total[:, None, None, None])
        grad = np.concatenate([
            np.stack([np.bincount(features.ravel(), np.repeat(wrong[:, :, c].ravel(), 8), SHAPE_FEATURES)
                      for c in range(k)], 1).ravel(),
            (np.einsum("ntab,nt,n->ab", joint, mask[:, 1:], weight) - pairs).ravel(),
            wrong[:, 0].sum(0),
        ]) + decay * w
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ShapeField(w[:size].reshape(-1, k), w[size:-k].reshape(k, k), w[-k:])


def labelled_shapes() -> list[tuple[list[str], list[int], int, tuple[str, str, str]]]:
    """Shapes and labels of the examples: each alone, personal data beside other numbers, and unclear numbers by the words around them."""
    rows = []
    for kind, examples in EXAMPLES.items():
        for example in examples:
            shapes = [shape(w) for w in example.split()]
            labels = [LABELS.index(kind)] * len(shapes)
            rows.append((shapes, labels, 4, NO_WORDS))
            if kind != "other":
                rows += [([*shapes, shape(w)], [*labels, 0], 1, NO_WORDS) for w in ("12", "2024")]
                rows += [([shape(w), *shapes], [0, *labels], 1, NO_WORDS) for w in ("7.", "2024")]
    for kind in CUES_BEFORE:
        cues = [("p" + w, "p", "n") for w in CUES_BEFORE[kind]] + [("p", "p", "n" + w) for w in CUES_AFTER[kind]]
        rows += [([shape(number)], [LABELS.index(kind)], 4, near) for number in UNCLEAR for near in cues]
    return rows


def train() -> ShapeField:
    return fit_shape_field(labelled_shapes())


def _field_spans(text: str, words: list[tuple[int, int]], labels: np.ndarray) -> list[tuple[str, int, int]]:
    """Neighbouring words with one label as a span, without punctuation at its ends."""
    found: list[tuple[str, int, int]] = []
    previous = 0
    for (start, end), label in zip(words, labels, strict=False):
        if label:
            # A word that is a whole card number starts a span of its own.
            if label == previous and sum(map(str.isdigit, text[start:end])) < DIGITS["card"][0]:
                start = found.pop()[1]
            found.append((LIKE[LABELS[label]], start, end))
        previous = label
    out = []
    for kind, start, end in found:
        while start < end and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        while start < end and not text[end - 1].isalnum():
            end -= 1
        least, most = DIGITS.get(kind.removesuffix("_like"), (0, end))
        if least <= sum(map(str.isdigit, text[start:end])) <= most:
            out.append((kind, start, end))
    return out


def personal_data(texts: list[str], field: ShapeField, known: dict[str, np.ndarray]) -> list[list[tuple[str, int, int]]]:
    """Spans of each text: exact ones, and those of the random field that overlap none of them."""
    out: list[list] = [[] for _ in texts]
    where, shapes, near = [], [], []
    for i, t in enumerate(texts):
        if NOTABLE.search(t):
            out[i] = exact_spans(t)
            for words in sequences(t):
                where.append((i, words))
                shapes.append([shape(t[a:b]) for a, b in words])
                near.append(around(t, words[0][0], words[-1][1]))
    exact = [list(s) for s in out]
    # Sequences of like length together, so that little of a batch is padding.
    order = sorted(range(len(where)), key=lambda k: len(shapes[k]))
    at = 0
    while at < len(order):
        stop = at + 1
        while stop < len(order) and (stop + 1 - at) * len(shapes[order[stop]]) <= 50_000:
            stop += 1
        part = order[at:stop]
        scores, lengths = _scores([shapes[k] for k in part], [near[k] for k in part], field.emission, known)
        for k, labels in zip(part, viterbi(scores, lengths, field), strict=True):
            i, words = where[k]
            if labels.any():
                # Words of exact spans are settled; a near miss beside one stands alone.
                labels = [0 if any(a < end and start < b for _, a, b in exact[i]) else n for (start, end), n in zip(words, labels, strict=False)]
                out[i] += [s for s in _field_spans(texts[i], words, labels)
                           if s[1] < s[2]]
        at = stop
    return [sp.in_order(s, (*KINDS, *LIKE.values())) if s else s for s in out]


def _each_block(df: DataFrame, field: ShapeField, text: str, fields: str, result, keep_text: bool) -> DataFrame:
    def make():
        known: dict[str, np.ndarray] = {}

        def compute(block: TextBlock) -> list:
            texts = block.texts()
            return [[result(t, s) for t, s in zip(texts, personal_data(texts, field, known), strict=True)]]

        return compute

    return with_columns_from_text(df, text, fields, make, keep_text)


def find_personal_data(df: DataFrame, field: ShapeField, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``personal_data`` (kind, start, end). Null and empty texts have none; repeated rows get the same answer."""
    names = ("kind", "start", "end")
    return _each_block(df, field, text, "personal_data array<struct<kind string, start int, end int>>",
                       lambda t, found: [dict(zip(names, s, strict=True)) for s in found], keep_text)


def mask(text: str, found: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names all."""
    out, done = [], 0
    for kind, start, end in found:
        if start >= done:
            out += [text[done:start], f"[{kind.removesuffix('_like')}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(df: DataFrame, field: ShapeField, text: str = "text") -> DataFrame:
    """Replace personal data in the texts. Null texts stay null; columns keep their order."""
    masked = free_name(df, "masked")
    done = _each_block(df, field, text, f"{masked} string", mask, keep_text=True)
    return done.withColumn(text, F.when(F.col(text).isNotNull(), F.col(masked))).select(*df.columns)
