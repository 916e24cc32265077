"""Layer tables: each job stores its own, and tables that belong together change together."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from shelterlake import jobs
from shelterlake.operators.staging import add_source_row_ids
from shelterlake.plans.warehouse_build import BUILD_TABLES, build_warehouse
from shelterlake.session import COMPILED_BYTES, METHOD_LIMIT
from shelterlake.sources.layers import drop_table, replace_table, repoint, write_versioned
from shelterlake.sources.together import TableGroup


@pytest.mark.parametrize("job, table", [
    ("ingest_raw_export", "raw.raw_intakes_outcomes"),
    ("stage_pet_features", "staging.pet_features"),
    ("merge_outcome_updates", "staging.pet_features"),
    ("dim_animal", "mart.dim_animal"),
    ("dim_breed", "mart.dim_breed"),
    ("dim_time", "mart.dim_time"),
    ("fact_pet_outcomes", "mart.fact_pet_outcomes"),
    ("build_outcome_summary", "mart.pet_outcome_summary"),
    ("build_breed_adoption_summary", "mart.breed_adoption_summary"),
    ("build_training_dataset", "ml.adoption_training_data"),
])
def test_job_stores_the_rows_it_returns(spark, sf_small, job, table):
    drop_table(spark, *table.split("."))
    result = getattr(jobs, job)(spark, sf_small)
    stored = spark.table(table)
    assert stored.columns == result.columns
    assert stored.count() == result.count() > 0
    assert stored.exceptAll(result).isEmpty()


def test_failed_publishing_keeps_all_old_tables(spark):
    for name in ("first", "second"):
        replace_table(spark.range(3), "together", name)
    paths = write_versioned({"first": spark.range(5)}, "together", spark.conf.get("spark.sql.warehouse.dir") + "/new")
    with pytest.raises(PySparkException):
        repoint(spark, "together", paths | {"second": paths["first"] + "-missing"})
    assert [spark.table(f"together.{name}").count() for name in ("first", "second")] == [3, 3]


def test_build_writes_every_table_again_and_again(spark, sf_small):
    reversed_times = jobs.staging_plan(spark, sf_small).where("outcome_datetime < intake_datetime").select("source_row_id")
    lines = add_source_row_ids(jobs.raw_stays(spark, sf_small), "row_order")
    raw = lines.join(reversed_times, "source_row_id", "left_anti").drop("source_row_id")
    location = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "built")
    counts = [build_warehouse(spark, raw, location).row_counts for _ in range(2)]
    assert counts[0] == counts[1]
    assert set(counts[0]) == {name for _, name in BUILD_TABLES}
    assert spark.table("mart.fact_pet_outcomes").count() == counts[0]["fact_pet_outcomes"]


def test_tables_of_a_group_change_in_one_step(spark, monkeypatch):
    group = TableGroup(spark, "grouped", "both", spark.conf.get("spark.sql.warehouse.dir") + "/group")
    seen = lambda: (spark.table("grouped.first").columns, spark.table("grouped.first").count(), spark.table("grouped.second").count())
    versions = []
    for n in (3, 5, 7):
        folder = group.begin()
        versions.append((folder, group.write(folder, {"first": spark.range(n), "second": spark.range(2 * n).selectExpr("id", "'x' as text")})))
        if n > 3:
            assert seen() == (["id"], before, 2 * before)  # written, but not published
        group.publish(*versions[-1])
        group.keep_latest(2)
        before = n
        assert seen() == (["id"], n, 2 * n)
    assert group.made == [v[0] for v in versions[1:]] and not os.path.exists(versions[0][0].removeprefix("file:"))

    def stop(*_):
        raise KeyboardInterrupt

    # Everything after the one change in the catalog may fail without mixing versions.
    monkeypatch.setattr(TableGroup, "_shows", stop)
    with pytest.raises(KeyboardInterrupt):
        group.publish(*versions[1])
    assert seen() == (["id"], 5, 10)


def test_restored_star_schema_is_the_one_before_the_mistake(spark, sf_small):
    out = {(r["version"], r["table_name"]): (r["state"], r["row_count"]) for r in jobs.restore_warehouse(spark, sf_small).collect()}
    assert len(out) == 12 and [out[v, "dim_time"][0] for v in (1, 2, 3)] == ["removed", "current", "kept"]
    merged = jobs.merge_outcome_updates(spark, sf_small)
    assert out[2, "fact_pet_outcomes"][1] == spark.table("mart.fact_pet_outcomes").count() == merged.count()
    assert out[2, "dim_breed"][1] == spark.table("mart.dim_breed").count() and out[1, "dim_breed"][1] is None


def test_tables_are_written_with_methods_that_the_jvm_compiles(spark, monkeypatch):
    limits, write = [], DataFrameWriter.parquet

    def noted(self, *args, **options):
        limits.append(spark.conf.get(METHOD_LIMIT))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get(METHOD_LIMIT)
    assert replace_table(spark.range(3), "staging", "numbers").count() == 3
    assert limits == [str(COMPILED_BYTES)] and spark.conf.get(METHOD_LIMIT) == before
    drop_table(spark, "staging", "numbers")


def test_star_schemas_are_built_without_staging_an_export_again(spark, sf_small, monkeypatch):
    read = []
    monkeypatch.setattr(jobs, "restore_earlier_version", lambda spark, versions, location: read.extend(f for v in versions for f in v.inputFiles()))
    jobs.restore_warehouse(spark, sf_small)
    assert read and not [f for f in read if sf_small in f]
