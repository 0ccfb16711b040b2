"""Toxicity, secrets, licenses, personal data and benchmark text on rows made up for these tests."""

import random
import re

from pyspark.sql import functions as F

from cargoflow.llm import credentials, decontamination, licenses, pii, toxicity


def texts(spark, values, extra="source"):
    return spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(values)], f"doc_id long, text string, {extra} string")


def test_toxicity_of_held_out_texts(spark):
    draw = random.Random(1)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]
    made = []
    for i in range(1_200):
        body = draw.choices(words, k=40)
        if i % 8 == 0:
            body[::10] = draw.choices(["vileword", "nastyterm", "foulname"], k=4)
        made.append(" ".join(body))
    documents = texts(spark, [*made, "", None])
    labels = documents.select("doc_id", (F.col("doc_id") % 8 == 0).cast("int").alias("toxic")).where("doc_id % 2 = 0")
    model = toxicity.fit_from_labels(documents, labels)
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, model).where(toxicity.is_held_out()).collect()}
    right = sum((s >= toxicity.THRESHOLD) == (i % 8 == 0 and i < 1_200) for i, s in scored.items())
    assert right >= 0.97 * len(scored)


def test_toxicity_without_examples_is_the_prior(spark):
    nothing = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_from_labels(texts(spark, ["a b", None]), nothing)
    assert all(r.score < 0.01 for r in toxicity.score_toxicity(texts(spark, ["a b", None]), model).collect())


def test_secrets_and_widely_copied_examples(spark):
    # Made-up credentials.
    live, example = "Zq8Lm2Xw9Rt4Vb7Nc1Ks", "Aa1Bb2Cc3Dd4Ee5Ff6Gg"
    values = [f"use {example} here"] * 6 + [f"key {live} é", "PassWord = 'hunter22' AKIA" + "A1" * 8, "token:abc " + "0f" * 12, None, ""]
    found = credentials.find_secrets(texts(spark, values), owner="source")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in found.collect()}
    assert all(spans[i] == [] for i in (*range(6), 9, 10))
    assert spans[6] == [("random", 4, 24)]
    assert spans[7] == [("assign", 0, 20), ("access", 22, 42)]
    assert spans[8] == [("hex", 10, 34)]


def test_licenses_by_wording(spark):
    values = ["x\nReleased under the MIT License.\ny", "Licensed under the apache license, version 2.0.", "a driving license", None, ""]
    found = licenses.find_licenses(texts(spark, values)).orderBy("doc_id").collect()
    assert [[n.license for n in r.licenses] for r in found] == [["MIT"], ["Apache-2.0"], [], [], []]
    assert (found[0].licenses[0].start, found[0].licenses[0].end) == (2, 33)


def test_license_names_and_versions_agree_exactly(spark):
    # Notices made up for this test.
    values = ["Licensed under the MIT License.", "code\n# Released under\n# the MIT License.\ncode",
              "This work is licensed under the GNU General Public License, version 2.", "Licensed under the GNU GPL, version 7.",
              "Licensed under the MIT License. Its texts are released under CC BY-NC 4.0.", "They studied under MIT professors."]
    found = licenses.find_licenses(texts(spark, values)).orderBy("doc_id").collect()
    assert [[n.license for n in r.licenses] for r in found] == [["MIT"], ["MIT"], ["GPL-2.0"], [], ["MIT", "CC-BY-NC-4.0"], []]


def test_full_texts_with_another_beginning_and_several_in_one_text(spark):
    mit, bsd, gpl = (licenses.full_texts()[k] for k in ("MIT", "BSD-3-Clause", "GPL-2.0"))
    other_start = mit.replace("Permission is", "Consent is", 1)
    half = " ".join(gpl.split()[:1_500])
    values = [other_start, f"{mit}\n\n{bsd}\n{other_start}", "words before it " * 300 + mit.replace("without restriction", "freely"), half,
              "\n".join([mit] * 40)]
    found = licenses.find_licenses(texts(spark, values)).orderBy("doc_id").collect()
    full = [[n.license for n in r.licenses if n.end - n.start > 500] for r in found]
    assert full == [["MIT"], ["MIT", "BSD-3-Clause", "MIT"], ["MIT"], [], ["MIT"] * 40]
    assert found[0].licenses[0].changed > 0


def test_every_license_is_ranked_by_what_its_wording_saves():
    matcher = licenses.LicenseMatcher(licenses.license_names(), licenses.full_texts())
    for license_id, wording in licenses.full_texts().items():
        ranking = matcher.ranked(wording, matcher.wordings)
        assert len(ranking) == len(matcher.wordings) and ranking[0][1] == license_id


def test_common_licenses_by_notice_header_and_full_text(spark):
    wordings = licenses.full_texts()
    notices = {
        "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause", "Distributed under the ISC license": "ISC",
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.": "MPL-2.0",
        "modify it under the terms of the GNU Lesser General Public License as published by\n# the Free Software Foundation; "
        "either version 2.1 of the License, or": "LGPL-2.1",
        "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007": "AGPL-3.0",
        "available under the Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
    }
    values = [*notices, *(f"Some code.\n\n{t}\nMore code." for t in wordings.values()), wordings["MIT"].replace("free of charge", "free of charge,\n *")]
    found = licenses.find_licenses(texts(spark, values)).orderBy("doc_id").collect()
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0"} <= set(wordings)
    assert [[n.license for n in r.licenses] for r in found] == [[k] for k in (*notices.values(), *wordings, "MIT")]


def test_personal_data_beyond_the_exact_patterns(spark):
    # Made-up numbers and addresses.
    field = pii.train()
    asked = ["call (212) 555-1234 or room 12", "me@site.example.org, 10.0.0.300 10.0.0.30", "card 4111 1111 1111 1111", None, ""]
    found = pii.find_personal_data(texts(spark, asked), field).orderBy("doc_id").collect()
    spans = [[(s.kind, s.start, s.end) for s in r.personal_data] for r in found]
    assert ("phone_like", 5, 19) in spans[0]
    assert ("email", 0, 19) in spans[1] and ("ip", 32, 41) in spans[1] and not any(s[:2] == ("ip", 21) for s in spans[1])
    assert ("card", 5, 24) in spans[2] and spans[3:] == [[], []]
    masked = pii.mask_personal_data(texts(spark, asked), field).orderBy("doc_id").collect()
    assert masked[2].text == "card [card]" and masked[3].text is None and masked[4].text == ""


def test_near_misses_are_personal_data_and_look_alikes_are_not():
    # Made-up numbers and addresses; the card numbers have a wrong digit.
    near = ["4111111111111112", "4929 1234 5678 9013", "415-555-0199", "(415) 555-0199", "10.0.0.300", "bob.ray@company"]
    other = ["in 2019, 2020 and 1,250 people", "2016 2017 2018 2019 2020", "version 4.0.", "on 2024-11-30 at 10:20", "pages 234-267, 1914-1918",
             "ISBN 978-0-306-40615-7", "@alice said 100%", "code 0a1b2c3d4e5f60718293a4b5c6d7e8f9"]
    beside = ["4111111111111112 4111111111111113", "10.0.0.300 10.0.0.30"]
    found = pii.personal_data([*(f"see {n}, please" for n in near), *other, *beside], pii.train(), {})
    assert [[(a, b) for _, a, b in spans] for spans in found[:-2]] == [*([(4, 4 + len(n))] for n in near), *([] for _ in other)]
    assert found[-2:] == [[("card_like", 0, 16), ("card_like", 17, 33)], [("ip_like", 0, 10), ("ip", 11, 20)]]


def test_words_around_a_number_tell_what_it_is():
    # Numbers made up for the test.
    phones = ["call 2125550142", "Please call us: 2125550142 today", "my mobile is 2125550199."]
    others = ["1715950123 INFO request done", "request at time 1715950123 ended", "order 2125550142 has shipped", "ts 1715950123"]
    examples = {e for group in pii.EXAMPLES.values() for e in group} | {*pii.UNCLEAR}
    assert not examples & {"2125550142", "1715950123", "2125550199"}
    found = pii.personal_data([*phones, *others], pii.train(), {})
    assert [[k for k, *_ in f] for f in found] == [["phone_like"]] * len(phones) + [[]] * len(others)


def test_benchmark_text_against_plain_search(spark):
    draw = random.Random(4)
    words = ["The", "cat", "sat", "on", "É", "mat9", "x"]
    items = [" ".join(draw.choices(words, k=n)) for n in (16, 14, 13, 3, 13)] + ["", None]
    docs = [" ".join(draw.choices(words, k=30)) for _ in range(20)]
    docs += [f"{docs[0]}, {items[0].upper() if i % 2 else items[i % 3]}! {docs[i]}" for i in range(12)] + ["", None, items[3]]

    def split(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    wanted = {}
    for i, doc in enumerate(docs):
        own, hit, which = split(doc), set(), set()
        for k, item in enumerate(items):
            w = split(item)
            for at in range(max(0, len(w) - 13) + 1 if w else 0):
                part = w[at:at + 13]
                for p in range(len(own) - len(part) + 1):
                    if own[p:p + len(part)] == part:
                        hit |= {*range(p, p + len(part))}
                        which.add(k)
        wanted[i] = (len(own), len(hit), sorted(which))
    benchmark = texts(spark, items).withColumnRenamed("doc_id", "item_id")
    found = decontamination.find_benchmark_text(texts(spark, docs), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == wanted
    kept = {r.doc_id for r in decontamination.drop_contaminated(texts(spark, docs), benchmark).collect()}
    assert kept == {i for i, (n, hit, _) in wanted.items() if not (hit and 20 * hit >= n)}
