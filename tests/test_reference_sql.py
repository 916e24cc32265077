"""Every query that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from shelterlake import jobs
from shelterlake.operators.sql import reference_sql
from tests.compare import diff, duckdb_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, sf_small, name):
    result = getattr(jobs, name)(spark, sf_small)
    names, expected = duckdb_rows(sf_small, SQL[name])
    assert [c.lower() for c in result.columns] == [n.lower() for n in names]
    only_spark, only_duck = diff([tuple(r) for r in result.collect()], expected)
    assert not only_spark and not only_duck, f"spark only: {only_spark}\nduckdb only: {only_duck}"


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    result = getattr(jobs, name)(spark, odd_dir)
    names, expected = duckdb_rows(odd_dir, SQL[name])
    only_spark, only_duck = diff([tuple(r) for r in result.collect()], expected)
    assert not only_spark and not only_duck, f"spark only: {only_spark}\nduckdb only: {only_duck}"
