"""The corpus pipeline on small tables made up for the test: what each stage decides, odd rows, and going on after a stop."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    draw = random.Random(21)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=draw.randrange(2, 9))) for _ in range(800)]

    def prose(n):
        return " ".join(draw.choices(vocabulary, k=n))

    item, copied = prose(40), prose(120)
    rude = ["you stupid idiot " + prose(12) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate([*rude, *(prose(60) for _ in range(240))])]
    rows += [(300, copied), (301, copied + " end"), (302, copied), (302, copied), (303, prose(50) + " " + item), (304, f"{prose(30)} mail jane.doe@example.org now"),
             (305, None), (306, ""), (307, "short"), (None, prose(30))]
    folder = str(tmp_path_factory.mktemp("corpus"))
    # Columns named like those that the stages make for themselves.
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns({
        "toxicity": F.lit("own"), "masked": F.lit(1), "row_hash": F.lit(2), "n_chars": F.length("text").cast("long")})
    documents.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(300) if i % 3], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def stages(spark, folder, docs):
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = stage(spark, docs, folder).checkpoint()
        yield name, before, docs


def test_each_stage_decides_and_keeps_the_rest(spark, corpus):
    kept = {None}
    for name, before, docs in stages(spark, corpus, spark.read.parquet(f"{corpus}/documents.parquet")):
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "token_ids":
            assert docs.columns == before
        if name == "toxicity":
            assert len(left & {*range(60)}) < 12 and len(left & {*range(60, 300)}) > 230
            assert {300, 301, 302, 303, 304, 305, 306, None} <= left
        elif name == "near_duplicates":
            assert kept - left == {301, 302} and docs.where("doc_id = 300").count() == 1
        elif name == "benchmark_text":
            assert kept - left == {303}
        elif name == "personal_data":
            assert left == kept
            row = docs.where("doc_id = 304").first()
            assert "[email]" in row.text and row.n_chars == len(row.text) and (row.toxicity, row.masked) == ("own", 1)
            assert docs.where("doc_id = 305").first().text is None
        else:
            assert left == kept and docs.where("doc_id in (305, 306)").agg(F.sum("n_tokens")).first()[0] == 0
        kept = left


def test_tables_without_rows_pass_all_stages(spark, corpus):
    for _, _, docs in stages(spark, corpus, spark.read.parquet(f"{corpus}/documents.parquet").where("false")):
        assert docs.count() == 0


def test_a_stopped_run_goes_on_after_its_last_stage(spark, corpus, monkeypatch):
    calls = []

    def counted(name, stage, fail=False):
        def run(*args):
            calls.append(name)
            return 1 / 0 if fail else stage(*args)

        return name, run

    own = corpus_pipeline.STAGES
    with monkeypatch.context() as stop:
        stop.setattr(corpus_pipeline, "STAGES", [counted(n, s, n == "personal_data") for n, s in own])
        with pytest.raises(ZeroDivisionError):
            corpus_pipeline.run(spark, corpus)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, s) for n, s in own])
    assert corpus_pipeline.run(spark, corpus).count() > 200
    assert calls == [*(n for n, _ in own[:4]), *(n for n, _ in own[3:])]
