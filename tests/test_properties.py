"""Properties that must hold whatever the data: idempotence, split invariance, totals."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cargoflow import queries as q
from cargoflow.plans import analyses, cleaning, dashboards
from cargoflow.sources.tables import SOURCE_ORDER, read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cleaning_is_idempotent(spark, sf001):
    once = cleaning.clean_shipments(read_table(spark, sf001, "shipments"))
    base = [c for c in read_table(spark, sf001, "shipments", with_order=False).columns]
    again = cleaning.clean_shipments(once.select(*base).withColumn(SOURCE_ORDER, F.monotonically_increasing_id()))
    assert _rows(again) == _rows(once)
    inv = cleaning.clean_inventory(read_table(spark, sf001, "inventory"))
    inv_base = read_table(spark, sf001, "inventory", with_order=False).columns
    inv_again = cleaning.clean_inventory(inv.select(*inv_base).withColumn(SOURCE_ORDER, F.lit(0).cast("long")))
    assert _rows(inv_again) == _rows(inv)


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=1, max_value=13))
def test_results_survive_repartitioning(spark, sf0001, parts):
    raw = read_table(spark, sf0001, "shipments")
    loaded = q.loaded_tables(spark, sf0001)
    split = raw.repartition(parts)
    from cargoflow.plans.loading import loaded as load

    assert _rows(analyses.city_performance(load(split, "shipments"))) == \
        _rows(analyses.city_performance(loaded["shipments"]))
    assert _rows(analyses.delay_quartiles(load(split, "shipments"))) == \
        _rows(analyses.delay_quartiles(loaded["shipments"]))


def test_status_counts_add_up(spark, sf001):
    clean = q.clean_shipments(spark, sf001)
    rows = dashboards.status_breakdown(clean).collect()
    assert sum(r["shipments"] for r in rows) == clean.count()
    assert math.isclose(sum(r["share_pct"] for r in rows), 100.0, rel_tol=1e-12)
    city = q.city_performance(spark, sf001).collect()
    loaded_count = q.loaded_tables(spark, sf001)["shipments"].count()
    assert sum(r["total_shipments"] for r in city) == loaded_count
    assert all(r["delivered"] + r["rto"] + r["delayed"] <= r["total_shipments"] for r in city)


def test_quartile_sizes_differ_by_at_most_one(spark, sf001):
    sizes = [r["shipments"] for r in q.delay_quartiles(spark, sf001).orderBy("delay_quartile").collect()]
    assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
