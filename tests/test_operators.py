"""Distributed operators against brute-force versions on small, deliberately skewed rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cargoflow.operators import dedup, ranking
from cargoflow.operators.dedup import first_per_key, first_whole_row_per_key, frequent_keys, last_per_key
from cargoflow.operators.ranking import global_index, tile_of
from cargoflow.operators.sampling import stratified_sample
from cargoflow.operators.sequences import consecutive_pairs, running_max_before


def _with_order(df):
    return df.withColumnRenamed("pos", "_src_seq")


def test_first_and_last_per_key_follow_table_order_and_group_nulls(spark):
    rows = [(0, "a", 1), (1, None, 2), (2, "a", 3), (3, "b", 4), (4, None, 5), (5, "b", 6)]
    df = _with_order(spark.createDataFrame(rows, "pos long, k string, v int")).repartition(3)
    first = {r["k"]: r["v"] for r in first_per_key(df, "k").collect()}
    last = {r["k"]: r["v"] for r in last_per_key(df, "k").collect()}
    assert first == {"a": 1, None: 2, "b": 4}
    assert last == {"a": 3, None: 5, "b": 6}
    assert first_per_key(df, "k").columns == ["k", "v"]


@pytest.mark.parametrize("hot", [False, True])
def test_whole_rows_are_dealt_by_key_before_they_are_sorted(spark, hot):
    rows = [(i, None if i % 50 == 7 else "hot" if hot and i % 3 == 1 else f"k{i // 2}", i) for i in range(3000)]
    df = _with_order(spark.createDataFrame(rows, "pos long, k string, v int")).repartition(5)
    assert frequent_keys(df, "k") == (["hot"] if hot else [])
    expected = {}
    for _, k, v in rows:
        if k is not None:
            expected.setdefault(k, v)
    first = first_whole_row_per_key(df, "k")
    assert sorted(tuple(r) for r in first.collect()) == sorted(expected.items())
    # Plans are written from the result down to the input.
    plan = first._jdf.queryExecution().executedPlan().toString()
    for side in plan.split("+- Window ")[1:]:
        assert "Sort" not in side[side.rindex("REPARTITION_BY_COL"):]


def test_rows_are_read_once_to_plan_how_they_are_dealt(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(k):
        read.add(1)
        return k

    rows = [(i, f"k{i}", i) for i in range(5000)]
    df = _with_order(spark.createDataFrame(rows, "pos long, k string, v int"))
    first = first_whole_row_per_key(df.withColumn("k", seen("k")), "k")
    assert read.value == 5000
    assert first.count() == 5000


def test_frequent_keys_among_missing_keys_and_in_no_rows(spark):
    # Of 101,000 rows only 1,000 have a key: 70 of these have the same one, 64 another one.
    keys = F.when(F.col("id") < 70, "hot").when(F.col("id") < 134, "warm").when(F.col("id") < 1000, F.col("id").cast("string"))
    df = spark.range(101_000).select(keys.alias("k"))
    assert frequent_keys(df, "k") == ["hot"]
    assert frequent_keys(df.where("k is null"), "k") == frequent_keys(df.where("false"), "k") == []
    empty = df.where("false").withColumn("_src_seq", F.lit(1))
    assert first_whole_row_per_key(empty, "k").collect() == []


@pytest.mark.parametrize("hot", [False, True])
def test_larger_tables_are_sorted_in_more_tasks(spark, monkeypatch, hot):
    monkeypatch.setattr(dedup, "SORTED_ROWS", 50)
    rows = [(i, "hot" if hot and i % 2 else f"k{i}", i) for i in range(6000)]
    df = _with_order(spark.createDataFrame(rows, "pos long, k string, v int"))
    assert dedup.parts_to_sort(df) == (120,) and dedup.parts_to_sort(df.limit(400)) == ()
    first = first_whole_row_per_key(df, "k")
    sizes = [r["count"] for r in first.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) <= 100 and sum(sizes) == (3001 if hot else 6000)
    # The frequent key's rows are dealt to as many tasks as well.
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 120), REPARTITION_BY_NUM") == (2 if hot else 1)


def test_global_index_is_gap_free_in_order(spark):
    random.seed(7)
    rows = [(random.choice(["hot"] * 8 + ["x", "y"]), random.randint(0, 5), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(7)
    got = global_index(df, [F.col("g"), F.col("v"), F.col("id")], partitions=5).orderBy("_idx").collect()
    expected = sorted(rows)
    assert [r["_idx"] for r in got] == list(range(1, 501))
    assert [(r["g"], r["v"], r["id"]) for r in got] == expected


def test_tile_of_equals_ntile(spark):
    for n in range(1, 61):
        df = spark.range(1, n + 1).withColumn("total", F.lit(n))
        mine = df.select(tile_of(F.col("id"), F.col("total"), 4).alias("t")).orderBy("id")
        ref = df.select(F.ntile(4).over(Window.orderBy("id")).alias("t"))
        assert [r[0] for r in mine.collect()] == [r[0] for r in ref.collect()]


@pytest.mark.parametrize("characters", [1, 3, 10])
def test_tile_sums_equal_ntile_with_many_ties(spark, monkeypatch, characters):
    monkeypatch.setattr(ranking, "CELL_CHARACTERS", characters)
    draw = random.Random(characters)
    for n in (0, 1, 3, 57, 400):
        keys = draw.sample([f"{a}{i:02d}" for a in ("A", "Ab", "é", "Z9", "") for i in range(100)], n)
        df = spark.createDataFrame([(k, min(4, draw.randrange(9)), i) for i, k in enumerate(keys)], "k string, v int, x long")
        wanted = df.withColumn("tile", F.ntile(4).over(Window.orderBy("v", "k"))).groupBy("tile").agg(
            F.min("v"), F.max("v"), F.count("*"), F.sum("x"))
        found = ranking.tile_sums(df, "v", "k", 4, {"x": F.col("x")})
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect()))


def test_consecutive_pairs_match_sorted_neighbours_with_a_hot_entity(spark):
    random.seed(3)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(600):
        ent = "HOT" if i % 3 else f"S{i % 17}"
        rows.append((i, ent, base + dt.timedelta(minutes=random.randint(0, 500)), f"t{i % 4}"))
    df = spark.createDataFrame(rows, "event_id long, shipment_id string, event_time timestamp_ntz, event_type string")
    got = consecutive_pairs(df, "shipment_id", ["event_time", "event_id"], ["event_id"])
    got_pairs = sorted((r["event_id"], r["next_event_id"]) for r in got.collect())
    by_ent = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_ent.setdefault(r[1], []).append(r[0])
    expected = sorted((a, b) for ids in by_ent.values() for a, b in zip(ids, ids[1:]))
    assert got_pairs == expected


def test_running_max_before_across_chunks(spark):
    random.seed(11)
    rows = [(i, "HOT" if i % 4 else "S", random.randint(0, 1000)) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, e string, v int")
    got = {r["seq"]: r["prior_max"] for r in running_max_before(df, "e", "seq", "v", chunk=16).collect()}
    best = {}
    for seq, e, v in rows:
        assert got[seq] == best.get(e)
        best[e] = max(best.get(e, v), v)


def test_stratified_sample_is_exact_and_split_invariant(spark):
    rows = [(f"id{i:04d}", "a" if i % 3 else "b") for i in range(1000)]
    df = spark.createDataFrame(rows, "k string, s string")
    fractions = {"a": 0.13, "b": 0.024}
    one = stratified_sample(df.repartition(1), F.col("s"), fractions, "k", seed=5)
    many = stratified_sample(df.repartition(9), F.col("s"), fractions, "k", seed=5)
    sizes = {r["stratum"]: r["count"] for r in one.groupBy("stratum").count().collect()}
    n_a, n_b = sum(1 for r in rows if r[1] == "a"), sum(1 for r in rows if r[1] == "b")
    assert sizes == {"a": round(n_a * 0.13), "b": round(n_b * 0.024)}
    assert sorted(r["k"] for r in one.collect()) == sorted(r["k"] for r in many.collect())


def test_table_order_spans_several_files(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from cargoflow.operators.dedup import first_per_key as first
    from cargoflow.sources.tables import read_table

    # A carriers table split into three files; the same id appears in several of them.
    folder = tmp_path / "carriers.parquet"
    folder.mkdir()
    schema = pa.schema([("carrier_id", pa.string()), ("carrier_name", pa.string())])
    parts = [[("C1", "from file 0"), ("C2", "from file 0")], [("C1", "from file 1")], [("C3", "from file 2"),
                                                                                      ("C2", "from file 2")]]
    for i, rows in enumerate(parts):
        table = pa.table({"carrier_id": [r[0] for r in rows], "carrier_name": [r[1] for r in rows]}, schema=schema)
        pq.write_table(table, str(folder / f"part-{i:05d}.parquet"))
    df = read_table(spark, str(tmp_path), "carriers")
    got = {r["carrier_id"]: r["carrier_name"] for r in first(df, "carrier_id").collect()}
    assert got == {"C1": "from file 0", "C2": "from file 0", "C3": "from file 2"}
    last = {r["carrier_id"]: r["carrier_name"] for r in last_per_key(df, "carrier_id").collect()}
    assert last == {"C1": "from file 1", "C2": "from file 2", "C3": "from file 2"}
