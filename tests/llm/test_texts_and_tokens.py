"""Byte views of text columns, BPE against the tokenizers library, and URL rules against plain matching."""

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from cargoflow.llm import bpe, url_filters

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", None, " ", "a", "É\n", "x" * 5_000, "  two  spaces ", "漢字🙂", "<|endoftext|>end", "don't\t \t1²", "a", "a"]


def rows(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")


def test_token_ids_equal_the_librarys():
    own, library = bpe.Vocabulary(bpe.read_vocabulary(VOCABULARY)), Tokenizer.from_file(VOCABULARY)
    parts = ["a", "th", " ", "  ", "\n", "\x85", "'s", "12", "²", "?!", "é", "漢", "<|endoftext|>", "ing", "---"]
    draw = random.Random(3)
    for _ in range(3_000):
        text = "".join(draw.choices(parts, k=draw.randrange(15)))
        ids = np.frombuffer(own.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_trip_of_odd_texts(spark):
    spec = bpe.read_vocabulary(VOCABULARY)
    found = bpe.decode_tokens(bpe.encode_texts(rows(spark, ODD), spec), spec)
    assert {r.doc_id: r.decoded for r in found.collect()} == {i: t or "" for i, t in enumerate(ODD)}
    assert bpe.encode_texts(rows(spark, []), spec).count() == 0


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    (None, "", "", None, "allow"),
    ("no-scheme.net/", "", "", None, "allow"),
    ("http://NET/", "net", "/", "net/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://b.example.NET/en/x?q#f", "b.example.net", "/en/x", "example.net/en/", "allow"),
    ("http://b.example.net/EN/x", "b.example.net", "/EN/x", "net/", "block"),
    ("http://foo.com/x.net/", "foo.com", "/x.net/", None, "allow"),
    ("http://the-casino.com/a", "the-casino.com", "/a", None, "block"),
])
def test_url_verdicts(spark, url, host, path, rule, verdict):
    row = url_filters.judge_urls(spark.createDataFrame([(url, "old")], "url string, host string")).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_unwanted_pages_of_every_category(spark):
    # Made-up pages, except for a few well-known sites.
    bad = ["http://www.spam-farm.io/a", "http://poker-club.com", "https://live.sportsbook.example/x", "http://free-porn.com/1", "https://xhamster.com",
           "http://videos.site.xxx/", "http://buy-viagra-now.com/", "http://x.com/buy-cialis-online", "https://stats.g.doubleclick.net/r", "http://ads.site.com/b",
           "http://site.com/adserver/1", "http://adult-dating.com:8080/"]
    good = ["http://essex.ac.uk/", "http://specialist.com/", "http://anti-spam-filter.com/", "http://adult-education.com/", "http://alphabet.com/",
            "http://issue-tracker.com/", "http://news.com/ads", "http://uploads.com/", "http://doubleclick.net.com/", None]
    pages = spark.createDataFrame([(u, i < len(bad)) for i, u in enumerate([*bad, *good])], "url string, bad boolean")
    found = url_filters.judge_urls(pages).collect()
    assert [r.url for r in found if (r.verdict == "block") != r.bad] == []


def test_globs_of_several_words_match_as_patterns_do():
    draw = random.Random(5)
    globs = ["".join(draw.choices(["a", "b", "/", "*", "**", "é"], k=draw.randrange(1, 9))) for _ in range(60)]
    texts = ["".join(draw.choices("ab/é", k=draw.randrange(9))) for _ in range(200)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    found = url_filters.GlobAutomaton(globs).matches(data, offsets)
    for k, glob in enumerate(globs):
        pattern = re.compile("".join(".*" if p.startswith("**") else "[^/]*" if p == "*" else re.escape(p)
                                     for p in re.findall(r"\*+|[^*]", glob)), re.S)
        assert found[:, k].tolist() == [bool(pattern.fullmatch(t)) for t in texts], glob
