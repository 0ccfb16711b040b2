"""Upsert batches of records into a stored current-state table.

Plain Parquet has no MERGE, so the state is kept as numbered versions with
a commit marker per version. Merging a batch writes version N+1 (the last
record per key across the current state and the batch) and then commits it
by creating its marker; readers only see committed versions. A batch is
named, and a name already committed is not merged again, so replaying a
batch changes nothing. A stop between the write and the commit leaves an
uncommitted folder that the retry overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoflow.operators.dedup import last_per_key
from cargoflow.sources import storage
from cargoflow.sources.tables import ORDER_COLUMNS, SOURCE_ORDER, drop_order


def _commits(spark: SparkSession, state_dir: str) -> dict[int, str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{state_dir}/_commits")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    out = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.isdigit():
            stream = fs.open(status.getPath())
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            out[int(name)] = reader.readLine() or ""
            reader.close()
    return out


def current_state(spark: SparkSession, state_dir: str) -> DataFrame | None:
    commits = _commits(spark, state_dir)
    if not commits:
        return None
    return spark.read.parquet(f"{state_dir}/versions/v={max(commits):06d}")


def merge_into_state(batch: DataFrame, state_dir: str, key: str, batch_name: str) -> DataFrame:
    """Merge ``batch`` (in table order) into the state at ``state_dir``; return the new state.

    Later records replace earlier ones whole: the last row per key wins, no
    values are merged from older versions.
    """
    spark = batch.sparkSession
    commits = _commits(spark, state_dir)
    if batch_name in commits.values():
        return current_state(spark, state_dir)
    version = max(commits, default=0) + 1
    columns = [c for c in batch.columns if c not in ORDER_COLUMNS]
    incoming = batch.withColumn("_version", F.lit(version))
    previous = current_state(spark, state_dir)
    if previous is not None:
        old = previous.select(*columns).withColumns({
            "_version": F.lit(version - 1), SOURCE_ORDER: F.lit(None).cast(batch.schema[SOURCE_ORDER].dataType),
        })
        incoming = old.unionByName(incoming.select(*columns, "_version", *ORDER_COLUMNS))
    order = F.struct("_version", SOURCE_ORDER)
    merged = drop_order(last_per_key(incoming, key, order=order)).drop("_version")
    merged.select(*columns).write.mode("overwrite").parquet(f"{state_dir}/versions/v={version:06d}")
    storage.write_marker(spark, f"{state_dir}/_commits/{version}", batch_name)
    return current_state(spark, state_dir)
