"""Fill-in-the-middle texts, fingerprints and ranked search against brute force."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cargoflow.llm import fingerprints, infilling, ranked_search

ODD = ["", None, "é", "a", "<P>", "x" * 1023 + "<S>" + "y" * 50, "<", "ß€😀" * 700, " \t\n", "one two", "ONE two"]


def documents(spark, texts, **more):
    """Rows with a column that has the name of one in the result."""
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, form string").repartition(4)


def test_infilling_equals_its_definition(spark):
    draw = random.Random(1)
    shared = "".join(draw.choices("abcdé <>PSM€\n", k=30_000))
    texts = [*ODD, *(shared[draw.randrange(200):draw.randrange(30_000)] for _ in range(40)), *(f"text {i}" for i in range(200))]
    texts.append(texts[-1])
    made = infilling.rearrange(documents(spark, texts)).withColumn("back", infilling.restore(F.col("output"), F.col("form")))
    seen = Counter()
    for r in made.collect():
        text = texts[r.doc_id] or ""
        h = sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h = [int(h[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        form, output, sizes = "plain", text, (None, None)
        if text and not re.search("<[PSM]>", text) and h[2] % 100 < 90:
            sizes = a, b - a
            form = "spm" if h[3] % 100 < 20 else "psm"
            first, second = "<P>" + text[:a], "<S>" + text[b:]
            output = (second + first if form == "spm" else first + second) + "<M>" + text[a:b]
        assert (r.n_characters, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) == (len(text), form, *sizes, output, text)
        seen[form] += 1
    assert min(seen.values()) > 10 and len(seen) == 3
    assert infilling.rearrange(documents(spark, texts).where("false")).count() == 0


def test_chunks_of_shared_text_are_counted_once():
    import pyarrow as pa

    from cargoflow.llm.texts import TextBlock

    draw = random.Random(2)
    shared = "".join(draw.choices("abcdefgh ", k=50_000))
    block = TextBlock(pa.RecordBatch.from_pydict({"text": ["start " + shared, "another start " + shared]}), "text")
    ends, data = infilling.chunk_ends(block), block.data.tobytes()
    summaries = infilling.ChunkSummaries((b"<P>",))
    for a, b in zip([0, *ends[:-1]], ends):
        summaries.of(data[a:b])
    assert len(ends) > 50 and summaries.reused > 0.4 * len(ends)


def fingerprint(text, size=3):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, near):
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if root[i] != root[j] and near(values[i], values[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_fingerprints_and_groups_equal_brute_force(spark):
    draw = random.Random(3)
    base = [draw.choices([f"W{i}é" for i in range(200)], k=400) for _ in range(6)]
    texts = ["  ".join(w if draw.random() > 0.004 else "new" for w in b) for b in base for _ in range(40)]
    texts += [*ODD, texts[0], texts[0] + "\n"]
    prints = [fingerprint(t) for t in texts]
    root = components(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    found = fingerprints.link_fingerprints(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == dict(enumerate(zip(prints, root)))
    assert len(set(root)) < len(set(prints))
    assert fingerprints.link_fingerprints(documents(spark, texts).where("false")).count() == 0


@pytest.mark.parametrize("allowed", [[0, 0, 0], [1, 0, -1], [-1, 1, 0]])
@pytest.mark.parametrize("crowd", [2, 64])
def test_close_pairs_connect_whatever_the_thresholds(spark, monkeypatch, allowed, crowd):
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    draw = random.Random(4)
    centres = [draw.getrandbits(64) for _ in range(12)]
    values = list({c ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(4))) for c in centres for _ in range(12)})
    groups = [list(range(0, 21)), list(range(21, 42)), list(range(42, 64))]
    df = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "print long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in fingerprints.close_pairs(df, groups, allowed).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    linked = set(links) | {(b, a) for a, b in links}
    assert components(values, lambda a, b: (a, b) in linked) == components(values, lambda a, b: (a ^ b).bit_count() <= 2)


def test_thresholds_follow_the_estimates(spark):
    # The first part's bits hardly vary, so every value there brings very many candidates.
    draw = np.random.default_rng(5)
    values = draw.integers(0, 1 << 42, 20_000, dtype=np.uint64) << np.uint64(22) | draw.integers(0, 4, 20_000, dtype=np.uint64)
    df = spark.createDataFrame([(v,) for v in values.view(np.int64).tolist()], "print long").distinct()
    groups = [list(range(22)), list(range(22, 43)), list(range(43, 64))]
    n = df.count()
    work = fingerprints.estimated_work(df, n, groups)
    exact = sum(c * c for c in Counter((values & np.uint64((1 << 22) - 1)).tolist()).values())
    assert abs(work[0, 0] - exact) < 0.2 * exact
    chosen = fingerprints.thresholds(work)
    assert chosen[0] == -1 and sorted(chosen) == [-1, 0, 1]


def test_correlated_bits_share_a_part(spark):
    draw = np.random.default_rng(6)
    values = draw.integers(0, 1 << 63, 5_000, dtype=np.uint64)
    odd = np.uint64(0x5555555555555555 & ((1 << 42) - 1))
    values = np.where(values & np.uint64(1 << 63 - 1), values | odd, values & ~odd)
    df = spark.createDataFrame([(v,) for v in values.view(np.int64).tolist()], "print long")
    groups = fingerprints.correlated_parts(df, 5_000)
    assert sorted(b for g in groups for b in g) == list(range(64))
    assert max(len(set(range(0, 42, 2)) & set(g)) for g in groups) >= 20


def ranking(texts, items, k=10):
    def terms(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))

    docs = [Counter(terms(t)) for t in texts]
    n, length = sum(1 for d in docs if d), sum(sum(d.values()) for d in docs)
    out = set()
    for item, text in items:
        scores = []
        for i, d in enumerate(docs):
            m = 10 + 90 * sum(d.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in o for o in docs) + 1))) * (10**9 * d[t] // (1000 * d[t] + 8 * m))
                        for t in set(terms(text)) if t in d)
            scores.append((-score, i))
        out |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]) if s < 0}
    return out


def test_ranked_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BALL_ROWS", 4)
    monkeypatch.setattr(ranked_search, "TREE_ROWS", 64)
    monkeypatch.setattr(ranked_search, "PIECE_BYTES", 7)
    monkeypatch.setattr(ranked_search, "PASS_ITEMS", 3)
    draw = random.Random(7)
    words = [f"w{i}" for i in range(60)] + ["Ä1", "ä1", "THE", "the"] * 8
    texts = [*ODD, *(" ".join(draw.choices(words, k=draw.randrange(1, 40))) for _ in range(300))]
    texts += [texts[20]] * 12
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(6)] + [(6, None), (7, "nowhere"), (8, "the, the_w1"), (9, texts[20])]
    asked = spark.createDataFrame(items, "item_id int, text string")
    found = ranked_search.rank_documents(documents(spark, texts), asked).collect()
    assert {tuple(r) for r in found} == ranking(texts, items)
    assert ranked_search.rank_documents(documents(spark, texts), asked.where("false")).count() == 0
    assert ranked_search.rank_documents(documents(spark, texts).where("false"), asked).count() == 0


def test_far_balls_are_not_opened():
    draw = np.random.default_rng(8)
    # Texts on twenty subjects, each with terms of its own.
    subject = np.repeat(np.arange(20), 100)
    term = subject[:, None] * 30 + np.stack([draw.permutation(30)[:12] for _ in subject])
    tree = ranked_search.BallTree(np.repeat(np.arange(2_000), 12), term.ravel(), draw.integers(900, 1_000, term.size), np.arange(2_000), np.arange(600) // 30)
    assert tree.search(np.arange(30, 42), 10, []) < 400
