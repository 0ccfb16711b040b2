"""From raw documents to token ids: the order in which a training corpus is prepared.

Each stage takes the session, the documents that the stage before kept and the
folder of the raw tables. What it returns is stored as Parquet before the next
stage reads it, so a stage that fails or loses executors never repeats the work
of the others. A run that stopped goes on after its last finished stage.

Rows with a null or empty text pass all stages, and so do rows without a key. Of
repeated rows one stays. Columns that a table has besides are kept up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoflow.llm import bpe, decontamination, jaccard_join, pii, toxicity
from cargoflow.llm.queries import default_vocabulary, read
from cargoflow.llm.texts import free_name
from cargoflow.sources import storage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity.fit_from_labels(docs, read(spark, sf_dir, "labels"))
    score = free_name(docs, "toxicity")
    scored = toxicity.score_toxicity(docs, model, score=score)
    return scored.where(F.col(score) < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.drop_near_duplicates(docs, size=5, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable part of benchmark text."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data replaced by its kind; lengths are counted anew."""
    masked = pii.mask_personal_data(docs, pii.train())
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    encoded = bpe.encode_texts(docs, bpe.read_vocabulary(default_vocabulary()), keep_text=False)
    return encoded.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_text", drop_benchmark_text),
    ("personal_data", mask_personal_data),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents under ``sf_dir``.

    Each stage's result is kept in the shared folder, under a name made from the
    input's files and the version of the code. Stages that are finished there are read, not repeated.
    """
    version = storage.input_version(spark, sf_dir, "documents", "labels", "benchmark")
    folder = storage.job_folder(spark, "corpus", sf_dir, version, *(name for name, _ in STAGES))
    docs = read(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        if not storage.path_exists(spark, f"{path}/_SUCCESS"):
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
