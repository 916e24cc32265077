"""Physical plans: no Python row evaluation, broadcast dimension joins, parallel numbering."""

from __future__ import annotations

import pytest

from shelterlake import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "staging_plan", "training", "repeat_intake_history",
    "daily_shelter_population", "export_dropdown_options", "notebook_value_counts", "validate_requests",
])
def test_no_python_evaluation(spark, sf_small, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_fact_joins_dimensions_by_broadcast(spark, sf_small):
    df = jobs.star_plan(spark, sf_small)["fact_pet_outcomes"]
    df.collect()
    plan = plan_of(df)
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan


def test_staging_numbering_is_partitioned(spark, sf_small):
    plan = plan_of(jobs.staging_plan(spark, sf_small))
    assert "shufflepartitionidpassthrough(direct_shuffle_partition_id(_bucket" in plan
    window_parts = [line for line in plan.splitlines() if "Window [row_number()" in line]
    assert window_parts and all("_bucket" in line for line in window_parts)


def test_later_jobs_read_only_their_columns_of_stored_staging(spark, sf_small):
    plan = plan_of(jobs.repeated_id_stats(spark, sf_small))
    assert "ReadSchema: struct<animal_id:string>" in plan
