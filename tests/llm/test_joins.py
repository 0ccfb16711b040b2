"""Near-equal texts, repeated passages and nearest vectors against brute force, on small skewed rows."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargoflow.llm import jaccard_join, nearest, repeats


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, set_id int").repartition(5)


def changed(draw, words, share):
    return [draw.choice(words) + "x" if draw.random() < share else w for w in words]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_links_equal_brute_force(spark, monkeypatch, size, percent):
    # Low enough for these few texts to have common n-grams.
    monkeypatch.setattr(jaccard_join, "COMMON_TEXTS", 8)
    draw = random.Random(size)
    base = [draw.choices([f"w{i}" for i in range(300)], k=n) for n in (400, 120, 60, 25, 12)]
    made = [" ".join(changed(draw, b, draw.choice([0, 0.003, 0.01, 0.02, 0.05]))) for b in base for _ in range(60)]
    made += ["", None, "one", "ONE", "one two", " \t\n", *(" ".join(draw.choices("abcdefgh", k=15)) for _ in range(60))]
    made += [made[0]] * 5

    def grams(text):
        w = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()

    sets, root = [grams(t) for t in made], list(range(len(made)))
    links = Counter()
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                links.update((i, j))
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = jaccard_join.link_texts(documents(spark, made), size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in found} == {
        i: (len(s), links[i], root[i]) for i, s in enumerate(sets)}


def test_a_rare_passage_in_many_texts_is_common(spark):
    passage = F.when(F.col("id") % 350 == 0, " all rights to this passage are kept").otherwise("")
    texts = spark.range(100_000).select(F.concat(F.lit("text "), "id", F.lit(" has number "), "id", passage).alias("text"))
    assert len(jaccard_join.common_shingles(texts, "text", 5)) == 3


def test_merged_summaries_keep_frequent_values():
    draw = np.random.default_rng(3)
    values = np.minimum(draw.zipf(1.3, 60_000), 5_000)
    merged = jaccard_join.FrequentItems(100)
    for part in np.split(values, 6):
        own = jaccard_join.FrequentItems(100)
        for some in np.split(part, 10):
            own.add(some, np.ones(len(some), np.int64))
        merged.add(own.values, own.counts)
    found, true = dict(zip(merged.values.tolist(), merged.counts.tolist())), Counter(values.tolist())
    assert len(found) <= 100
    assert all(true[v] - 600 <= found.get(v, 0) <= true[v] for v in true)


def test_family_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 8)
    draw = random.Random(9)
    base = [f"w{draw.randrange(500)}" for _ in range(300)]
    made = [" ".join([*base[:i], "new", *base[i + 1:]]) for i in range(0, 300, 6)]
    found = jaccard_join.link_texts(documents(spark, made), size=3, percent=90).collect()
    assert {(r.component_id, r.n_links) for r in found} == {(0, len(made) - 1)}


def test_one_row_of_each_group_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (1, a), (2, a + " end"), (3, b), (3, c), (4, c), (None, b), (None, "x y z"), (None, "x y z"), (5, ""), (6, None)]
    df = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, row_hash string").repartition(3)
    left = jaccard_join.drop_near_duplicates(df)
    assert left.columns == df.columns
    assert sorted(map(str, ((r.doc_id, r.text) for r in left.collect()))) == sorted(
        map(str, [(1, a), (3, b), (3, c), (None, "x y z"), (5, ""), (6, None)]))


def test_rows_without_a_key_link_with_each_other(spark):
    words = [f"w{i}" for i in range(200)]
    df = spark.createDataFrame([(None, " ".join(words)), (None, " ".join(words[1:])), (7, "other words here")], "doc_id long, text string")
    found = jaccard_join.link_texts(df).collect()
    assert sorted((r.n_shingles, r.n_links, r.component_id) for r in found) == [(1, 0, 7), (195, 1, None), (196, 1, None)]


@pytest.mark.parametrize("shard_pieces", [64, 2])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, shard_pieces):
    monkeypatch.setattr(repeats, "SHARD_PIECES", shard_pieces)
    monkeypatch.setattr(repeats, "SHARDS_PER_RANGE", 1 if shard_pieces == 2 else 64)
    monkeypatch.setattr(repeats, "MERGE_RANGES", 3)
    length, reach = 40, 16
    draw = random.Random(6)

    def noise(n):
        return "".join(draw.choices("abcdefgé ", k=n))

    common, other = noise(70), noise(45)
    made = [noise(draw.randrange(90)) + draw.choice([common, common[5:], other, ""]) + noise(draw.randrange(90)) for _ in range(120)]
    made += ["", None, "a" * 100, "ab" * 60, common[:39], made[0], made[0], common[:38]]
    raw = [(t or "").encode() for t in made]
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    wanted = {}
    for k, t in enumerate(raw):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(int))).reshape(-1, 2).tolist()
        wanted[k] = (len(t), spans, sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest())
    found = repeats.find_repeats(documents(spark, made), length=length, reach=reach).collect()
    assert {r.doc_id: (r.n_bytes, [[s.start, s.end] for s in r.removed], r.kept_sha256) for r in found} == wanted


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "DATA_PART", 100)
    monkeypatch.setattr(nearest, "QUERIES_PER_GROUP", 4)
    draw = np.random.default_rng(8)
    vectors = [*draw.normal(size=(300, 6)).round(1).tolist(), *[[0.5] * 6] * 150, None, [1.0, None], [float("nan")] * 6]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in enumerate(vectors[:450])}
    wanted = set()
    for q in range(0, 450, 25):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        wanted |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    found = nearest.top_inner_products(df, F.col("vec_id") % 25 == 0)
    assert {tuple(r) for r in found.collect()} == wanted
    assert nearest.top_inner_products(df.where("vec_id = 0"), F.lit(True)).count() == 0
    assert nearest.top_inner_products(df.where("false"), F.lit(True)).count() == 0


def test_vectors_go_only_to_groups_that_may_need_them(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERIES_PER_GROUP", 8)
    draw = np.random.default_rng(4)
    middles = draw.normal(size=(12, 24))
    vectors = (middles[draw.integers(0, 12, 3_000)] + draw.normal(size=(3_000, 24)) * 0.03).tolist()
    df = spark.createDataFrame([(i, v, i % 10 == 0) for i, v in enumerate(vectors)], "id long, vector array<double>, is_query boolean")
    asked, data = nearest.replicate(df, 5, 3_000, 300, 24)
    groups = asked.select("home").distinct().count()
    sent = data.agg(F.sum(F.size("homes"))).first()[0]
    assert groups > 8 and 3_000 / 2 < sent < 0.25 * groups * 3_000
    whole = np.floor(256 * np.array(vectors))
    found = {}
    for r in nearest.top_inner_products(df, F.col("is_query"), key="id", vector="vector").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert found == {q: sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5] for q in range(0, 3_000, 10)}


def test_passages_of_fifty_to_eighty_words_are_removed_where_they_reach_the_length(spark):
    """What goes is decided by bytes alone, so a passage of 50 words stays if it is shorter than 400 bytes."""
    draw = random.Random(12)

    def prose(n):
        return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randrange(2, 9))) for _ in range(n))

    passages = [prose(n) for n in range(50, 81, 2)]
    made = [f"{prose(40)} {p} {prose(40)}" for p in passages for _ in range(3)] + [prose(200) for _ in range(20)]
    found = {r.doc_id: sum(s.end - s.start for s in r.removed) for r in repeats.find_repeats(documents(spark, made)).collect()}
    for i, removed in found.items():
        # The spaces around a passage, and chance, may be shared too.
        size = len(passages[i // 3]) if i < 3 * len(passages) else 0
        assert (removed == 0) if size + 2 < 400 else (size <= removed <= size + 8), (i, size, removed)
    assert 0 < sum(len(p) < 398 for p in passages) < len(passages)
