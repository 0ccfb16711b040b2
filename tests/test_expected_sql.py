"""Every exactly-defined job agrees with its expected-result SQL, on clean and on dirty data."""

import os

import pytest

from cargoflow import queries as q
from cargoflow.plans.expected_sql import EXPECTED_SQL
from tests.compare import compare
from tests.conftest import data_root

DATASETS = [d for d in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), d))]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_expected_sql(spark, name, dataset):
    data_dir = os.path.join(data_root(), dataset)
    result = getattr(q, name)(spark, data_dir)
    assert compare(result, data_dir, EXPECTED_SQL[name]) == []
