"""Loading the raw tables the way the operational database accepts them.

The database rejects rows with a NULL key or NULL required column and keeps
one row per primary key. ``loaded`` reproduces that acceptance rule; the
analyses and views read loaded tables. ``constraint_violations`` and
``orphan_references`` report what the database would have rejected or
flagged, instead of failing the load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoflow.functions.dates import month_label
from cargoflow.operators.dedup import count_keys, first_per_key, first_whole_row_per_key, parts_to_sort
from cargoflow.operators.ranking import global_index
from cargoflow.sources import storage
from cargoflow.sources.schemas import FOREIGN_KEYS, KEYS, MAX_LENGTHS, REQUIRED
from cargoflow.sources.tables import drop_order

TABLES = tuple(KEYS)


def loaded(df: DataFrame, table: str) -> DataFrame:
    """Rows the database load keeps: key and required columns present, first row per key."""
    return first_per_key(df.where(all_present([KEYS[table], *REQUIRED[table]])), KEYS[table])


def all_present(columns) -> F.Column:
    """All columns non-NULL, as plain predicates the Parquet reader can take."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def load_table(df: DataFrame, table: str, path: str) -> None:
    """Coerce ``df`` to the table's declared types, apply the load rule and store it at ``path``.

    Columns the input omits get their declared defaults, or NULL; rows with a NULL
    key or required column are rejected and one row per key is kept, the
    first in table order. Shipments are partitioned by shipment month and clustered
    by day, city and carrier, so that reports on any of these skip much of a large
    month. Bloom filters let lookups of single ids skip the rest. The output is overwritten, so a
    rerun replaces partial output.
    """
    from cargoflow.sources.schemas import SCHEMAS
    from cargoflow.sources.tables import ORDER_COLUMNS

    typed = apply_defaults(df, table)
    typed = typed.select(
        *[(F.col(f.name) if f.name in typed.columns else F.lit(None)).cast(f.dataType).alias(f.name)
          for f in SCHEMAS[table].fields],
        *[c for c in ORDER_COLUMNS if c in typed.columns],
    )
    accepted = typed.where(all_present([KEYS[table], *REQUIRED[table]]))
    counted = count_keys(accepted, KEYS[table])
    kept = first_whole_row_per_key(accepted, KEYS[table], counted)
    if table == "shipments":
        # Range-partition on the month first: each task then writes a
        # contiguous slice, so files number about tasks + months instead of
        # tasks x months, and a busy month still spreads over many tasks.
        kept = kept.withColumns({"shipment_month": month_label(F.col("shipment_date")), "_cell": cluster_cell(typed)})
        order = ["shipment_month", "_cell", "shipment_id"]
        kept = kept.repartitionByRange(*parts_to_sort(accepted, counted.rows), *order).sortWithinPartitions(*order).drop("_cell")
    writer = kept.write.mode("overwrite").option("parquet.bloom.filter.adaptive.enabled", "true")
    for column in LOOKED_UP.get(table, ()):
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    (writer.partitionBy("shipment_month") if table == "shipments" else writer).parquet(path)


#: Ids by which single rows are looked up, and which the order of rows doesn't bring together.
LOOKED_UP = {"shipments": ("shipment_id",), "shipment_events": ("shipment_id",), "delivery_exceptions": ("shipment_id",)}
#: Each clustering column is cut into 2 ** CELL_BITS ranges.
CELL_BITS = 4


def range_starts(df: DataFrame, column: str, ranges: int) -> list:
    """Least values of up to ``ranges`` ranges that hold about equally many different values; NULL is in none."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct().repartitionByRange(ranges, column)
    return sorted(r[0] for r in values.groupBy(F.spark_partition_id()).agg(F.min(column).alias("start")).select("start").collect())


def cluster_cell(shipments: DataFrame) -> F.Column:
    """A shipment's place on a space-filling curve over day of month, destination city and carrier.

    The bits of the three ranges take turns and are read as a Gray code: from one cell to the
    next only one bit changes. So rows that lie near each other on the curve agree
    roughly in all three.
    """
    ranges = [F.floor((F.dayofmonth("shipment_date") - 1) / 2).cast("int")]
    for column in ("destination_city", "carrier_id"):
        starts = range_starts(shipments, column, 1 << CELL_BITS)
        reached = [F.when(F.col(column) >= F.lit(s), 1).otherwise(0) for s in starts[1:]]
        ranges.append(reduce(lambda a, b: a + b, reached, F.lit(0)))
    bits = [F.shiftleft(F.shiftright(r, bit).bitwiseAND(F.lit(1)), bit * len(ranges) + i)
            for i, r in enumerate(ranges) for bit in range(CELL_BITS)]
    place, shift = reduce(lambda a, b: a + b, bits), 1
    while shift < CELL_BITS * len(ranges):
        place, shift = place.bitwiseXOR(F.shiftright(place, shift)), 2 * shift
    return place


def write_loaded_tables(raw: dict[str, DataFrame], out_dir: str) -> None:
    """Store each loaded table under ``out_dir``/<table>; the seven writes run concurrently."""
    from cargoflow.plans.runs import run_concurrently

    run_concurrently({t: (lambda t=t: load_table(raw[t], t, f"{out_dir}/{t}")) for t in TABLES},
                     workers=len(TABLES))


def load_raw_tables(raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Store the loaded tables under ``out_dir`` and report rows read, loaded and rejected.

    Each table is written with overwrite, so a rerun after a stop replaces
    partial output. Loaded counts are read back from the stored output.
    """
    spark = next(iter(raw.values())).sparkSession
    write_loaded_tables(raw, out_dir)
    def counted(frames: dict[str, DataFrame], name: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(t).alias("table_name"), name)
            for t, df in frames.items()
        ])

    read = counted({t: raw[t] for t in TABLES}, "rows_read")
    stored = counted({t: spark.read.parquet(f"{out_dir}/{t}") for t in TABLES}, "rows_loaded")
    return read.join(stored, "table_name").withColumn("rows_rejected", F.col("rows_read") - F.col("rows_loaded"))


def check_constraints(df: DataFrame, table: str) -> DataFrame:
    """Violations of one table's key, NOT NULL and length rules, one row per (rule, column) found."""
    key = KEYS[table]
    df = drop_order(df)
    checks: list[tuple[str, str, F.Column]] = [("null_key", key, F.count_if(F.col(key).isNull()))]
    checks += [("not_null", c, F.count_if(F.col(c).isNull())) for c in REQUIRED[table]]
    checks += [
        ("too_long", c, F.count_if(F.char_length(F.col(c)) > F.lit(n)))
        for c, n in MAX_LENGTHS[table].items()
    ]
    counts = df.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"c{i}").alias("violations"))
        for i, (rule, col, _) in enumerate(checks)
    ])).alias("v")).select("v.*")
    repeated = (
        df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("violations"))
        .select(F.lit("repeated_key").alias("rule"), F.lit(key).alias("column_name"), "violations")
    )
    return (
        stacked.unionByName(repeated)
        .where(F.col("violations") > 0)
        .select(F.lit(table).alias("table_name"), "rule", "column_name", "violations")
    )


def constraint_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking keys, NOT NULL columns and declared string lengths, per table, rule and column.

    A key seen k times adds k-1 repeated_key violations; lengths count
    Unicode characters.
    """
    return reduce(DataFrame.unionByName, [check_constraints(raw[t], t) for t in TABLES])


def orphan_references(raw: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row exactly.

    One output row per failing child row, repeats included. The parents stay
    undeduplicated, so that adaptive execution can split a hot child key.
    """
    parts = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        parents = raw[parent].select(F.col(parent_column).alias("_ref")).where(F.col("_ref").isNotNull())
        rows = raw[child].where(F.col(column).isNotNull())
        orphans = rows.join(parents, rows[column] == parents["_ref"], "left_anti")
        parts.append(orphans.select(
            F.lit(child).alias("child_table"),
            F.lit(column).alias("column_name"),
            F.col(KEYS[child]).cast("string").alias("child_key"),
            F.col(column).alias("ref_value"),
        ))
    return reduce(DataFrame.unionByName, parts)


def number_exceptions(exceptions: DataFrame) -> DataFrame:
    """Gap-free serial numbers from 1 in reporting order.

    Order: reported_date (NULL last), shipment_id (binary order, NULL last),
    exception_id. Repeated rows share an exception_id and count once.
    """
    # Copies of an incident are identical, so distinct over the ordering
    # columns keeps one row per exception_id (a hash aggregate).
    distinct = drop_order(exceptions).select("reported_date", "shipment_id", "exception_id").distinct()
    order = [
        F.col("reported_date").asc_nulls_last(),
        F.col("shipment_id").asc_nulls_last(),
        F.col("exception_id").asc(),
    ]
    numbered = global_index(distinct, order, name="exception_seq")
    return numbered.select("exception_seq", "exception_id")


def store_loaded_tables(spark: SparkSession, raw: dict[str, DataFrame], data_dir: str) -> DataFrame:
    """Load ``raw`` into this input's stable folder under the shared checkpoint root."""
    return load_raw_tables(raw, storage.job_folder(spark, "load_raw_tables", data_dir))


def read_loaded_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The stored loaded tables, as ``load_raw_tables`` wrote them."""
    tables = {t: spark.read.parquet(f"{out_dir}/{t}") for t in TABLES}
    tables["shipments"] = tables["shipments"].drop("shipment_month")
    return tables


def ensure_loaded(raw: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Load once: reuse stored loaded tables when a finished load is present."""
    spark = next(iter(raw.values())).sparkSession
    if not storage.path_exists(spark, f"{out_dir}/_LOADED"):
        write_loaded_tables(raw, out_dir)
        storage.write_marker(spark, f"{out_dir}/_LOADED")
    return read_loaded_tables(spark, out_dir)


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add the columns a load may omit, with the database defaults.

    Only missing columns are added (flags default to active, available, not
    cash on delivery and not fragile; one delivery attempt). A column that is
    present keeps its NULLs.
    """
    from cargoflow.sources.schemas import DEFAULTS, SCHEMAS

    types = {f.name: f.dataType for f in SCHEMAS[table].fields}
    missing = {c: F.lit(v).cast(types[c]) for c, v in DEFAULTS.get(table, {}).items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def assign_ids(df: DataFrame, column: str, order_by: list) -> DataFrame:
    """Number rows 1..N in ``order_by`` (a total order) into ``column``, without gaps."""
    return global_index(df, order_by, name=column)


def register_views(spark: SparkSession, tables: dict[str, DataFrame], as_of=None) -> None:
    """Make the loaded tables and the three reporting views queryable by name in SQL.

    Views: shipment_summary, carrier_scorecard, warehouse_health (as of
    ``as_of``, by default the views' own as-of date).
    """
    from cargoflow.plans import views

    for name, df in tables.items():
        drop_order(df).createOrReplaceTempView(name)
    t = {n: drop_order(df) for n, df in tables.items()}
    views.shipment_summary(t["shipments"], t["carriers"], t["vehicles"], t["warehouses"]) \
        .createOrReplaceTempView("shipment_summary")
    views.carrier_scorecard(t["carriers"], t["shipments"]).createOrReplaceTempView("carrier_scorecard")
    health = views.warehouse_health(t["warehouses"], t["inventory"], t["shipments"],
                                    **({"as_of": as_of} if as_of else {}))
    health.createOrReplaceTempView("warehouse_health")
