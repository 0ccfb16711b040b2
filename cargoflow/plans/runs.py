"""Batch jobs: cleaning, the analysis suite and the dashboard refresh.

Each job writes under an output folder. The cleaning job overwrites its
output on every run; the analysis and dashboard jobs are resumable: a
result whose folder holds a success marker is kept as is, and a missing or
partial one is (re)written with overwrite. Cleaned rows are counted as they
are written; other row counts are read back from the stored results.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargoflow.plans import analyses, dashboards
from cargoflow.plans.cleaning import clean_tables, report_of_counts
from cargoflow.plans.model import date_dimension
from cargoflow.sources import exports, storage
from cargoflow.sources.schemas import KEYS, SCHEMAS
from cargoflow.sources.tables import read_csv, write_csv

CLEAN_TABLES = (
    "warehouses_clean", "shipments_clean", "inventory_clean", "carriers_clean", "vehicles_clean",
    "exceptions_clean",
)


def run_concurrently(tasks: dict, workers: int = 8) -> dict:
    """Run independent Spark actions from several threads so their jobs overlap.

    Each task is a callable without arguments; results are returned by name.
    Small jobs are latency-bound, so overlapping them keeps all cores busy.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _count_rows(df: DataFrame, name_col: str, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("_n")).select(F.lit(name).alias(name_col), F.col("_n"))


#: What the cleaning report counts besides rows, per cleaned table.
REPORTED = {"shipments_clean": "is_on_time", "inventory_clean": "is_slow_moving"}


def _write_counted(df: DataFrame, path: str, flag: str | None) -> tuple[int, int]:
    """Write headed text and return the rows written, and those with ``flag``.

    They are counted as they are written. Spark adds up what each part of the
    output was made from once, also when a task had to be repeated.
    """
    seen = Observation()
    flagged = F.count_if(F.col(flag) if flag else F.lit(False))
    write_csv(df.observe(seen, F.count(F.lit(1)).alias("rows"), flagged.alias("flagged")), path)
    return seen.get["rows"], seen.get["flagged"]


def _write_clean(clean: dict[str, DataFrame], out_dir: str) -> dict[str, tuple[int, int]]:
    return run_concurrently({
        n: (lambda n=n: _write_counted(clean[n], f"{out_dir}/{n}", REPORTED.get(n))) for n in CLEAN_TABLES})


def _report(spark: SparkSession, counts: dict[str, tuple[int, int]]) -> DataFrame:
    row = (*counts["shipments_clean"], *counts["inventory_clean"])
    return report_of_counts(spark.createDataFrame(
        [row], "shipment_rows long, on_time_rows long, inventory_rows long, slow_moving_rows long"))


def clean_all_tables(raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Clean five tables, pass exceptions through, write six headed CSV tables and the report.

    Returns one row per written table with its row count.
    """
    return write_clean_tables(clean_tables(raw), out_dir)


def write_clean_tables(clean: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write tables that are cleaned already, as ``clean_all_tables`` does."""
    spark = next(iter(clean.values())).sparkSession
    counts = _write_clean(clean, out_dir)
    write_csv(_report(spark, counts), f"{out_dir}/cleaning_report")
    return spark.createDataFrame([(n, counts[n][0]) for n in CLEAN_TABLES], "table_name string, rows long")


#: Raw tables of the cleaning job.
CLEANED = ("warehouses", "shipments", "inventory", "carriers", "vehicles", "delivery_exceptions")
_COUNTS = "table_name string, rows long, flagged long"


def clean_new_exports(spark: SparkSession, root: str, data_dir: str) -> DataFrame:
    """Clean only the files that have arrived since the last run, and add the result to the cleaned tables.

    A row whose key an earlier export brought is a repeat, so the cleaned tables
    (``read_clean_exports``) equal those of a full run over all files. Of earlier
    exports only the keys are read. Returns the row counts of the whole tables;
    the report over all of them is stored with each run.
    """
    intake = exports.begin(spark, root, data_dir, *CLEANED)
    done = intake.stored("counts", _COUNTS)
    if intake.new_files:
        fresh = {"delivery_exceptions": intake.table("delivery_exceptions")}
        keys = {}
        for table in CLEANED[:-1]:
            key = KEYS[table]
            fresh[table] = intake.unseen(table, f"keys/{table}", f"{key} {SCHEMAS[table][key].dataType.simpleString()}", key)
            keys[table] = fresh[table].select(key).distinct()
        counts = _write_clean(clean_tables(fresh), f"{intake.folder}/clean")
        run_concurrently({t: (lambda t=t: keys[t].write.mode("overwrite").parquet(f"{intake.folder}/keys/{t}")) for t in keys})
        added = spark.createDataFrame([(n, *c) for n, c in counts.items()], _COUNTS)
        added.coalesce(1).write.mode("overwrite").parquet(f"{intake.folder}/counts")
        done = intake.stored("counts", _COUNTS, own=True)
        totals = {r.table_name: (r.rows, r.flagged) for r in _total(done).collect()}
        write_csv(_report(spark, totals), f"{intake.folder}/cleaning_report")
        exports.finish(intake)
    return _total(done).select("table_name", "rows")


def _total(counts: DataFrame) -> DataFrame:
    return counts.groupBy("table_name").agg(F.sum("rows").alias("rows"), F.sum("flagged").alias("flagged"))


def read_clean_exports(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """One cleaned table, from all exports taken in."""
    return read_csv(spark, [f"{root}/{n}/clean/{table}" for n in exports.finished(spark, root)], schema, with_order=False)


def read_clean_tables(spark: SparkSession, out_dir: str, schemas: dict) -> dict[str, DataFrame]:
    """Read the cleaned CSV tables back with their declared schemas."""
    return {n: read_csv(spark, f"{out_dir}/{n}", schemas[n], with_order=False) for n in CLEAN_TABLES}


def _store_resumable(results: dict[str, DataFrame], out_dir: str, name_col: str) -> DataFrame:
    spark = next(iter(results.values())).sparkSession
    pending = {
        name: (lambda df=df, path=f"{out_dir}/{name}": df.write.mode("overwrite").parquet(path))
        for name, df in results.items()
        if not storage.path_exists(spark, f"{out_dir}/{name}/_SUCCESS")
    }
    run_concurrently(pending)
    counts = [_count_rows(spark.read.parquet(f"{out_dir}/{n}"), name_col, n) for n in results]
    return reduce(DataFrame.unionByName, counts).withColumnRenamed("_n", "rows_written")


def analysis_suite_run(loaded_tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Run the ten analyses on loaded tables and store each under its name."""
    return _store_resumable(analyses.run_analyses(loaded_tables), out_dir, "analysis")


def dashboard_refresh_run(raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Clean the raw tables, then build and store the fourteen dashboard datasets."""
    spark = next(iter(raw.values())).sparkSession
    # Tables are cleaned once, into typed files; the text and the datasets are made from these.
    run_concurrently({
        n: (lambda df=df, path=f"{out_dir}/typed/{n}": df.write.mode("overwrite").parquet(path))
        for n, df in clean_tables(raw).items() if not storage.path_exists(spark, f"{out_dir}/typed/{n}/_SUCCESS")
    })
    clean = {n: spark.read.parquet(f"{out_dir}/typed/{n}") for n in CLEAN_TABLES}
    if not storage.path_exists(spark, f"{out_dir}/clean/cleaning_report/_SUCCESS"):
        write_clean_tables(clean, f"{out_dir}/clean")
    return _store_resumable(dashboards.build_datasets(clean), f"{out_dir}/datasets", "dataset")


#: Tables of the reporting model, and the cleaned tables they hold.
STAR_TABLES = {
    "dim_warehouses": "warehouses_clean", "dim_carriers": "carriers_clean", "dim_vehicles": "vehicles_clean",
    "fact_shipments": "shipments_clean", "fact_exceptions": "exceptions_clean",
}
#: Links of the reporting model: fact, its column, the table it leads to and the column there.
STAR_LINKS = (
    ("fact_shipments", "warehouse_id", "dim_warehouses", "warehouse_id"),
    ("fact_shipments", "carrier_id", "dim_carriers", "carrier_id"),
    ("fact_shipments", "vehicle_id", "dim_vehicles", "vehicle_id"),
    ("fact_shipments", "shipment_date", "dim_date", "date"),
    ("fact_exceptions", "shipment_id", "fact_shipments", "shipment_id"),
    ("fact_exceptions", "reported_date", "dim_date", "date"),
)
CALENDAR = (dt.date(2022, 1, 1), dt.date(2025, 12, 31))


def star_schema_build(raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Store the reporting model's six tables and count, for each link, the facts that it reaches.

    Facts are counted per linking value before the lookup, so a value that very
    many facts share is one row there.
    """
    spark = next(iter(raw.values())).sparkSession
    clean = clean_tables(raw)
    tables = {name: clean[source] for name, source in STAR_TABLES.items()} | {"dim_date": date_dimension(spark, *CALENDAR)}
    run_concurrently({n: (lambda df=df, path=f"{out_dir}/{n}": df.write.mode("overwrite").parquet(path)) for n, df in tables.items()})
    stored = {n: spark.read.parquet(f"{out_dir}/{n}") for n in tables}
    links = []
    for fact, column, target, key in STAR_LINKS:
        facts = stored[fact].groupBy(F.col(column).alias("_value")).agg(F.count("*").alias("_n"))
        reached = stored[target].select(F.col(key).alias("_value"), F.lit(True).alias("_linked"))
        n, missing = F.col("_n"), F.col("_value").isNull()
        counts = {"from_rows": F.lit(True), "linked_rows": F.col("_linked"), "null_rows": missing,
                  "unmatched_rows": ~missing & F.col("_linked").isNull()}
        links.append(facts.join(reached, "_value", "left").agg(
            *(F.coalesce(F.sum(F.when(c, n)), F.lit(0)).alias(name) for name, c in counts.items())
        ).select(F.lit(fact).alias("from_table"), F.lit(target).alias("to_table"), *counts))
    sizes = reduce(DataFrame.union, [_count_rows(stored[t], "to_table", t) for t in {link[2]: None for link in STAR_LINKS}])
    return reduce(DataFrame.union, links).join(sizes, "to_table").select(
        "from_table", "to_table", "from_rows", F.col("_n").alias("to_rows"), "linked_rows", "null_rows", "unmatched_rows")
