"""Every plan that ships a DuckDB statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from conftest import data_dir
from matchday import jobs
from matchday.plans import duckdb_statement, duckdb_statement_names


@pytest.fixture(scope="module")
def folders():
    return {name: (data_dir(name), duck(data_dir(name))) for name in ["sf0.001", "odd"]}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", duckdb_statement_names())
def test_matches_duckdb_statement(spark, folders, name, scale):
    folder, con = folders[scale]
    job = getattr(jobs, name)
    assert_same(job(spark, folder), con, duckdb_statement(name))
