"""Stored daily figures: measures merged from them, exports taken in one after another, stops and repeats."""

import datetime as dt
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cargoflow import queries as q
from cargoflow.plans import aggregates, cleaning, measures, model
from cargoflow.sources import exports


def rows(df):
    return sorted(map(str, df.collect()))


def cut(source, target, shares, part):
    """Put the part of each table that one export brings into the folder."""
    for table in aggregates.TABLES:
        data = pq.read_table(f"{source}/{table}.parquet")
        low, high = (int(data.num_rows * s) for s in shares[table][part:part + 2])
        os.makedirs(f"{target}/{table}.parquet", exist_ok=True)
        pq.write_table(data.slice(low, high - low), f"{target}/{table}.parquet/part-{part}.parquet")


#: Losses come before and after their shipments, and most vehicles after the first shipments.
SHARES = {"shipments": [0, 0.3, 0.35, 1], "vehicles": [0, 0.1, 0.9, 1], "delivery_exceptions": [0, 0.6, 0.6, 1]}


@pytest.mark.parametrize("fold", [16, 2])
def test_exports_taken_in_one_by_one_equal_one_run(spark, sf0001, tmp_path, monkeypatch, fold):
    monkeypatch.setattr(aggregates, "FOLD", fold)
    data, root = str(tmp_path / "data"), str(tmp_path / "state")
    for part in range(3):
        cut(sf0001, data, SHARES, part)
        stepwise = aggregates.refresh(spark, root, data)
    at_once = aggregates.refresh(spark, str(tmp_path / "other"), data)
    assert rows(stepwise) == rows(at_once)
    assert rows(aggregates.refresh(spark, root, data)) == rows(at_once)
    assert len(exports.storage.file_names(spark, f"{root}/_finished")) == 3


def test_a_stopped_run_is_repeated_and_a_replaced_file_starts_anew(spark, sf0001, tmp_path, monkeypatch):
    data, root = str(tmp_path / "data"), str(tmp_path / "state")
    cut(sf0001, data, SHARES, 0)
    aggregates.refresh(spark, root, data)
    cut(sf0001, data, SHARES, 1)
    with monkeypatch.context() as stop:
        stop.setattr(exports, "finish", lambda intake: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            aggregates.refresh(spark, root, data)
    again = aggregates.refresh(spark, root, data)
    assert rows(again) == rows(aggregates.refresh(spark, str(tmp_path / "other"), data))
    kept = pq.read_table(f"{data}/delivery_exceptions.parquet/part-0.parquet")
    pq.write_table(kept.slice(5), f"{data}/delivery_exceptions.parquet/part-0.parquet")
    assert rows(aggregates.refresh(spark, root, data)) == rows(aggregates.refresh(spark, str(tmp_path / "third"), data))


def test_only_new_files_are_read(spark, sf0001, tmp_path):
    data, root = str(tmp_path / "data"), str(tmp_path / "state")
    cut(sf0001, data, SHARES, 0)
    aggregates.refresh(spark, root, data)
    cut(sf0001, data, SHARES, 1)
    intake = exports.begin(spark, root, data, *aggregates.TABLES)
    assert {f[1].rsplit("/", 1)[1] for f in intake.new_files} == {"part-1.parquet"}
    assert {f.rsplit("/", 1)[1] for f in intake.table("shipments").inputFiles()} == {"part-1.parquet"}


GROUPINGS = [(), ("month",), ("destination_city",), ("month", "carrier_type"), ("vehicle_type", "month"), ("week", "day_name"), ("warehouse_state", "month")]
SLICERS = [model.Slicers(), model.Slicers(date_from=dt.date(2025, 1, 20), date_to=dt.date(2025, 5, 11), vehicle_types=("Bike", "Auto")),
           model.Slicers(carrier_types=("Third Party",), date_to=dt.date(2024, 9, 30))]


@pytest.mark.parametrize("slicers", SLICERS)
def test_measures_merge_to_the_same_answers(spark, sf0001, tmp_path, slicers):
    star = model.star_model({n: df.persist() for n, df in cleaning.clean_tables(q.raw_tables(spark, sf0001)).items()})
    figures = aggregates.refresh(spark, str(tmp_path), sf0001).persist()
    for by in GROUPINGS:
        asked = [m for m in measures.ALL_MEASURES if m not in measures.TIME_MEASURES or "month" in by]
        found, wanted = (sorted((tuple(r) for r in df.collect()), key=lambda r: str(r[:len(by)])) for df in (
            aggregates.evaluate(figures, star, asked, by, slicers), model.evaluate(star, asked, by, slicers)))
        assert len(found) == len(wanted)
        for a, b in zip(found, wanted):
            assert all(x == y or math.isclose(x, y, rel_tol=1e-12) for x, y in zip(a, b)), (by, a, b)


def test_tables_without_rows_give_no_figures(spark, sf0001, tmp_path):
    for table in aggregates.TABLES:
        empty = pq.read_schema(f"{sf0001}/{table}.parquet").empty_table()
        pq.write_table(pa.table(empty), f"{tmp_path}/{table}.parquet")
    assert aggregates.refresh(spark, f"{tmp_path}/state", str(tmp_path)).count() == 0
