"""Ready-to-run corpus jobs: each reads the tables it needs under ``data_dir`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoflow.llm import (
    bpe, credentials, decontamination, fingerprints, infilling, jaccard_join, licenses, nearest, pii, ranked_search, repeats, spans,
    toxicity, url_filters,
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the URL of every crawled page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return url_filters.judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return token counts with digests of the ids and the decoded text."""
    spec = bpe.read_vocabulary(vocabulary or default_vocabulary())
    encoded = bpe.encode_texts(read(spark, data_dir, "documents").select("doc_id", "text"), spec, keep_text=False)
    return bpe.decode_tokens(encoded, spec).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained outside the held-out quarter."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_from_labels(documents, read(spark, data_dir, "labels"))
    return toxicity.score_toxicity(documents, model, keep_text=False).select(
        "doc_id", toxicity.is_held_out().alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of every document."""
    found = licenses.find_licenses(read(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False)
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"),
                        F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",").alias("license_ids"),
                        "licenses")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document; sources are taken as owners."""
    found = credentials.find_secrets(read(spark, data_dir, "documents").select("doc_id", "source", "text"), owner="source")
    all_spans = F.col("secrets")
    return found.select(
        "doc_id", *(spans.count_of(all_spans, k).alias(f"n_{k}") for k in credentials.KNOWN),
        F.sha2(spans.listed(spans.of_kinds(all_spans, *credentials.KNOWN)), 256).alias("base_sha256"),
        spans.listed(all_spans).alias("spans"),
        F.size(F.filter(all_spans, lambda s: ~s.example)).cast("long").alias("n_live"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(documents, pii.train(), keep_text=False)
    all_spans = F.col("personal_data")
    return found.select(
        "doc_id", *(spans.count_of(all_spans, k).alias(f"n_{k}") for k in pii.KINDS),
        F.sha2(spans.listed(spans.of_kinds(all_spans, *pii.KINDS)), 256).alias("base_sha256"),
        spans.listed(all_spans).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    found = decontamination.find_benchmark_text(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    items = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"),
    )


def near_equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 percent alike."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard_join.link_texts(documents, size=3, percent=90).select("doc_id", "n_shingles", "component_id", "n_links")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector the five others with the highest inner products."""
    return nearest.top_inner_products(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 400 bytes that occur elsewhere too."""
    found = repeats.find_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document in fill-in-the-middle order, and of the text restored from it."""
    made = infilling.rearrange(read(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False)
    return made.select(
        "doc_id", F.col("n_characters").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and groups of those that differ in at most two bits."""
    found = fingerprints.link_fingerprints(read(spark, data_dir, "documents"), size=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return ranked_search.rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
