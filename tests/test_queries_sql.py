"""Each query with a DuckDB statement of its result, on sf0.01 and on the odd tables."""

import os

import pytest

from compare import duck, rows_of_duck, rows_of_spark, same_rows
from data_folder import data_root
from ordermart import jobs
from ordermart.plans.checks_sql import STATEMENTS

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), f))]
ORDERED = {"daily_revenue"}


@pytest.fixture(scope="module")
def connections():
    return {f: duck(os.path.join(data_root(), f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, connections, folder, name):
    data_dir = os.path.join(data_root(), folder)
    expected = rows_of_duck(connections[folder], STATEMENTS[name])
    actual = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    problem = same_rows(actual, expected, ordered=name in ORDERED)
    assert problem is None, problem
