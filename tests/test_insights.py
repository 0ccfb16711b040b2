"""Jobs without exact expected-result SQL, checked against brute force or their error bounds."""

import math

import numpy as np
from pyspark.sql import functions as F

from cargoflow import queries as q
from cargoflow.plans.insights import delay_factor_regression


def test_transit_percentiles_within_rank_error(spark, sf001):
    got = {r["carrier_id"]: r for r in q.approx_transit_percentiles(spark, sf001).collect()}
    clean = q.clean_shipments(spark, sf001).where(
        (F.col("status") == "Delivered") & F.col("actual_transit_days").isNotNull())
    groups = {}
    for r in clean.select("carrier_id", "actual_transit_days").collect():
        groups.setdefault(r[0], []).append(r[1])
    assert set(got) == set(groups)
    for cid, values in groups.items():
        values.sort()
        n = len(values)
        assert got[cid]["delivered"] == n
        for qn, col in ((0.5, "p50_transit_days"), (0.9, "p90_transit_days")):
            v = got[cid][col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - math.ceil(qn * n)) for p in positions) <= 0.01 * n + 1


def test_distinct_skus_within_five_percent(spark, sf001):
    got = {r["warehouse_id"]: r for r in q.approx_distinct_skus_by_warehouse(spark, sf001).collect()}
    exact = q.clean_inventory(spark, sf001).where(F.col("warehouse_id").isNotNull()).groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("sku_id").alias("k")).collect()
    for r in exact:
        assert got[r["warehouse_id"]]["stock_lines"] == r["n"]
        assert abs(got[r["warehouse_id"]]["approx_distinct_skus"] - r["k"]) <= 0.05 * r["k"]


def test_regression_matches_least_squares(spark, sf001):
    got = q.delay_factor_regression(spark, sf001).collect()[0]
    rows = q.clean_shipments(spark, sf001).where(
        F.col("status").isin("Delivered", "Delayed") & F.col("delay_days").isNotNull()
        & F.col("distance_km").isNotNull() & F.col("weight_kg").isNotNull()
    ).select("delay_days", "distance_km", "weight_kg").collect()
    y = np.array([float(r[0]) for r in rows])
    x = np.array([[1.0, float(r[1]), float(r[2])] for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ coef
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert got["rows"] == len(rows)
    for a, b in zip((got["intercept"], got["coef_distance"], got["coef_weight"], got["r_squared"]), (*coef, r2)):
        assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)


def test_regression_is_null_when_not_unique(spark):
    rows = [("Delivered", 1, 10.0, 2.0), ("Delayed", 2, 20.0, 4.0), ("Delivered", 3, 30.0, 6.0)]
    df = spark.createDataFrame(rows, "status string, delay_days int, distance_km double, weight_kg double")
    r = delay_factor_regression(df).collect()[0]
    assert r["coef_distance"] is None and r["coef_weight"] is None and r["intercept"] is None and r["rows"] == 3
    assert math.isclose(r["r_squared"], 1.0)


def test_output_schemas_of_jobs_without_expected_sql(spark, sf0001):
    expected = {
        "approx_transit_percentiles":
            "struct<carrier_id:string,delivered:bigint,p50_transit_days:int,p90_transit_days:int>",
        "approx_distinct_skus_by_warehouse":
            "struct<warehouse_id:string,stock_lines:bigint,approx_distinct_skus:bigint>",
        "delay_factor_regression":
            "struct<intercept:double,coef_distance:double,coef_weight:double,r_squared:double,rows:bigint>",
        "stratified_exception_sample": "struct<shipment_id:string,stratum:string>",
    }
    for name, schema in expected.items():
        assert getattr(q, name)(spark, sf0001).schema.simpleString() == schema, name


def test_stratified_sample_sizes_on_the_tables(spark, sf001):
    sample = q.stratified_exception_sample(spark, sf001)
    loaded = q.loaded_tables(spark, sf001)["shipments"]
    troubled = loaded.where(F.col("status").isin("Delayed", "Lost", "RTO")).count()
    delivered = loaded.where(F.col("status") == "Delivered").count()
    from decimal import ROUND_HALF_EVEN, Decimal

    def size(n, f):
        return int((Decimal(n) * Decimal(f)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))

    got = {r["stratum"]: r["count"] for r in sample.groupBy("stratum").count().collect()}
    assert got == {"troubled": size(troubled, "0.13"), "delivered": size(delivered, "0.024")}
    assert sample.select("shipment_id").distinct().count() == sample.count()
