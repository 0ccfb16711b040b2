"""Stored jobs: reruns overwrite or resume as designed, and reported counts match the data."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cargoflow import queries as q
from cargoflow.operators import dedup
from cargoflow.plans import cleaning, loading, runs
from cargoflow.plans.upsert import merge_into_state
from cargoflow.sources.tables import read_csv, read_table, write_csv


def _modified_times(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(folder) for f in fs}


def test_analysis_suite_resumes_and_keeps_finished_results(spark, sf0001):
    out = tempfile.mkdtemp(prefix="suite-")
    tables = q.loaded_tables(spark, sf0001)
    first = {r["analysis"]: r["rows_written"] for r in runs.analysis_suite_run(tables, out).collect()}
    assert len(first) == 10 and first["payment_performance"] == 2
    before = _modified_times(os.path.join(out, "monthly_volume"))
    # A stop before the last analysis finished: its success marker never appeared.
    os.remove(os.path.join(out, "payment_performance", "_SUCCESS"))
    again = {r["analysis"]: r["rows_written"] for r in runs.analysis_suite_run(tables, out).collect()}
    assert again == first
    assert _modified_times(os.path.join(out, "monthly_volume")) == before
    assert os.path.exists(os.path.join(out, "payment_performance", "_SUCCESS"))


def test_load_raw_tables_is_repeatable_and_partitions_shipments(spark, sf0001):
    out = tempfile.mkdtemp(prefix="load-")
    raw = q.raw_tables(spark, sf0001)
    a = {r["table_name"]: tuple(r)[1:] for r in loading.load_raw_tables(raw, out).collect()}
    b = {r["table_name"]: tuple(r)[1:] for r in loading.load_raw_tables(raw, out).collect()}
    assert a == b and len(a) == 7
    assert any(name.startswith("shipment_month=") for name in os.listdir(os.path.join(out, "shipments")))
    read, kept, rejected = a["shipments"]
    assert read == raw["shipments"].count() and rejected == read - kept
    assert kept == loading.loaded(raw["shipments"], "shipments").count()


def test_clean_all_tables_writes_headed_csv_and_counts(spark, sf0001):
    out = tempfile.mkdtemp(prefix="clean-")
    raw = q.raw_tables(spark, sf0001)
    counts = {r["table_name"]: r["rows"] for r in runs.clean_all_tables(raw, out).collect()}
    assert counts["exceptions_clean"] == raw["delivery_exceptions"].count()
    assert counts["shipments_clean"] == q.clean_shipments(spark, sf0001).count()
    header = spark.read.text(os.path.join(out, "shipments_clean")).first()[0]
    assert header.startswith("shipment_id,warehouse_id")
    counts_again = {r["table_name"]: r["rows"] for r in runs.clean_all_tables(raw, out).collect()}
    assert counts_again == counts


def test_current_state_merge_is_idempotent(spark, sf0001):
    state = tempfile.mkdtemp(prefix="state-")
    batch = read_table(spark, sf0001, "shipments").where(F.col("shipment_id").isNotNull())
    first = merge_into_state(batch, state, "shipment_id", "export-1")
    snapshot = sorted(map(tuple, first.collect()))
    again = merge_into_state(batch, state, "shipment_id", "export-1")
    assert sorted(map(tuple, again.collect())) == snapshot
    assert first.count() == batch.select("shipment_id").distinct().count()
    # A later export with a changed status replaces the whole record.
    newer = batch.where(F.col("shipment_id") == "SHP000000000000").withColumn("status", F.lit("Lost"))
    merged = merge_into_state(newer, state, "shipment_id", "export-2")
    assert merged.where(F.col("shipment_id") == "SHP000000000000").first()["status"] == "Lost"
    assert merged.count() == first.count()


def test_defaults_fill_only_missing_columns(spark):
    df = spark.createDataFrame([("S1", None)], "shipment_id string, is_cod boolean")
    out = loading.apply_defaults(df, "shipments").first()
    assert out["is_cod"] is None and out["is_fragile"] is False and out["attempt_count"] == 1


def test_registered_views_answer_sql(spark, sf0001):
    loading.register_views(spark, q.loaded_tables(spark, sf0001))
    n = spark.sql("SELECT count(*) FROM carrier_scorecard").first()[0]
    assert n == q.carrier_scorecard(spark, sf0001).count()
    assert spark.sql("SELECT count(*) FROM shipment_summary").first()[0] == q.shipment_summary(spark, sf0001).count()


def test_assign_ids_numbers_in_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    got = [(r["k"], r["id"]) for r in loading.assign_ids(df, "id", [F.col("k")]).orderBy("id").collect()]
    assert got == [("a", 1), ("b", 2), ("c", 3)]


def test_csv_round_trip_keeps_text_exactly(spark):
    # Awkward text made up for the test: spaces, separators, quotes, a newline, escapes, emoji.
    texts = [" lead", "trail ", "a,b", 'say "hi"', "two\nlines", "back\\slash", "", None, "Zürich 🚚", "\\\""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema, with_order=False)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == [(i, t) for i, t in enumerate(texts)]


def test_load_table_coerces_types_and_applies_the_load_rule(spark):
    out = tempfile.mkdtemp(prefix="load-one-") + "/carriers"
    # Text-typed carrier rows made up for the test, one repeated key and one without a name.
    rows = [("C1", "First", "4.5", "0"), ("C1", "Second", "4.0", "1"), ("C2", None, "3.9", "2")]
    df = spark.createDataFrame(rows, "carrier_id string, carrier_name string, rating string, _src_seq string")
    df = df.withColumn("_src_seq", F.col("_src_seq").cast("long"))
    loading.load_table(df, "carriers", out)
    stored = spark.read.parquet(out).collect()
    assert len(stored) == 1 and stored[0]["carrier_name"] == "First" and stored[0]["is_active"] is True
    assert str(spark.read.parquet(out).schema["rating"].dataType) == "DecimalType(3,1)"


def test_cleaning_new_exports_equals_a_full_run(spark, sf0001, tmp_path):
    data, root = str(tmp_path / "data"), str(tmp_path / "state")
    schemas = {n: df.schema for n, df in cleaning.clean_tables(q.raw_tables(spark, sf0001)).items()}
    for part, (low, high) in enumerate([(0, 0.4), (0.4, 0.45), (0.45, 1)]):
        for table in runs.CLEANED:
            rows = pq.read_table(f"{sf0001}/{table}.parquet")
            a, b = int(low * rows.num_rows), int(high * rows.num_rows)
            os.makedirs(f"{data}/{table}.parquet", exist_ok=True)
            pq.write_table(rows.slice(a, b - a), f"{data}/{table}.parquet/part-{part}.parquet")
        counts = {r.table_name: r.rows for r in runs.clean_new_exports(spark, root, data).collect()}
    full = str(tmp_path / "full")
    assert counts == {r.table_name: r.rows for r in runs.clean_all_tables({t: read_table(spark, data, t) for t in runs.CLEANED}, full).collect()}
    for name, schema in schemas.items():
        found, wanted = (sorted(map(str, df.collect())) for df in (
            runs.read_clean_exports(spark, root, name, schema), read_csv(spark, f"{full}/{name}", schema, with_order=False)))
        assert found == wanted, name
    # The last run's report covers all exports.
    report = "/cleaning_report"
    assert spark.read.csv(f"{root}/000000-000002{report}", header=True).collect() == spark.read.csv(full + report, header=True).collect()


def test_reported_counts_of_empty_tables(spark, sf0001):
    out = tempfile.mkdtemp(prefix="clean-none-")
    none = {t: df.where("false") for t, df in q.raw_tables(spark, sf0001).items()}
    assert {r.rows for r in runs.clean_all_tables(none, out).collect()} == {0}
    assert spark.read.csv(f"{out}/cleaning_report", header=True).first().shipment_rows == "0"


def test_large_text_files_without_breaks_in_fields_are_split(spark, tmp_path):
    numbers = spark.range(60_000).select("id", F.concat(F.lit("text "), "id").alias("t"))
    write_csv(numbers.coalesce(1), str(tmp_path / "out"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        whole, split = (read_csv(spark, str(tmp_path / "out"), numbers.schema, breaks_in_fields=b) for b in (True, False))
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 4
        assert split.orderBy("_src_seq").select("id").limit(50_000).agg(F.max("id")).first()[0] == 49_999
        assert split.count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_more_shipments_are_loaded_in_more_tasks_not_larger_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dedup, "SORTED_ROWS", 100)
    spark.range(3000).select(F.format_string("S%06d", "id").alias("shipment_id"), F.lit("2025-01-01").cast("date").alias("shipment_date")) \
        .write.parquet(str(tmp_path / "raw" / "shipments.parquet"))
    loading.load_table(read_table(spark, str(tmp_path / "raw"), "shipments"), "shipments", str(tmp_path / "out"))
    files = [r["count"] for r in spark.read.parquet(str(tmp_path / "out")).groupBy(F.input_file_name()).count().collect()]
    assert sum(files) == 3000 and max(files) <= 200


def test_stored_shipments_are_clustered_by_day_city_and_carrier(spark, tmp_path):
    """A value of any of the three columns lies in less than half of a month's files, already with 64 of them, and ids have Bloom filters."""
    n = 40_000
    shipments = spark.range(n).select(
        F.format_string("S%06d", "id").alias("shipment_id"), F.date_add(F.lit("2025-01-01"), (F.rand(1) * 31).cast("int")).alias("shipment_date"),
        F.format_string("city %02d", (F.rand(2) * 60).cast("int")).alias("destination_city"),
        F.format_string("C%03d", (F.rand(3) * 90).cast("int")).alias("carrier_id"))
    shipments.write.parquet(str(tmp_path / "raw" / "shipments.parquet"))
    shipments = read_table(spark, str(tmp_path / "raw"), "shipments")
    path, setting = str(tmp_path / "shipments"), "spark.sql.adaptive.coalescePartitions.enabled"
    before = {c: spark.conf.get(c) for c in (setting, "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set(setting, "false")
        spark.conf.set("spark.sql.shuffle.partitions", "64")
        loading.load_table(shipments, "shipments", path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    stored = spark.read.parquet(path)
    assert stored.count() == n
    files = stored.groupBy(F.input_file_name()).agg(*(f(c).alias(f"{f.__name__}_{c}") for c in (
        "shipment_date", "destination_city", "carrier_id") for f in (F.min, F.max))).collect()
    assert len(files) > 50
    for column, value in (("shipment_date", dt.date(2025, 1, 10)), ("destination_city", "city 33"), ("carrier_id", "C040")):
        hit = sum(r[f"min_{column}"] <= value <= r[f"max_{column}"] for r in files)
        assert hit < len(files) / 2, column
    jvm = spark._jvm.org.apache
    file = jvm.hadoop.fs.Path(stored.inputFiles()[0])
    reader = jvm.parquet.hadoop.ParquetFileReader.open(jvm.parquet.hadoop.util.HadoopInputFile.fromPath(file, spark._jsc.hadoopConfiguration()))
    columns = {c.getPath().toDotString(): c.getBloomFilterOffset() for c in reader.getFooter().getBlocks()[0].getColumns()}
    reader.close()
    assert columns["shipment_id"] > 0 and columns["carrier_id"] < 0
