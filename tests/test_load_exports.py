"""Loading several exports past rows that fail a quality check."""

from __future__ import annotations

import os

import pytest

from shelterlake import jobs
from shelterlake.operators import marts, quality
from shelterlake.plans.warehouse_build import build_warehouse


def test_failed_checks_by_hand(spark):
    rows = [
        ("Dog", "Adoption", True, False, False, 3, "2020-01-01", "2020-01-04"), ("Dog", "Adoption", True, False, False, None, "2020-01-04", "2020-01-01"),
        (None, "Died", False, False, False, -1, None, None), ("Bird", None, False, True, False, None, None, None),
    ]
    df = spark.createDataFrame(rows, "animal_type string, outcome_type string, is_adopted boolean, is_transferred boolean, is_died_or_euthanized boolean, length_of_stay_days int, i string, o string")
    df = df.selectExpr("*", "cast(i as timestamp_ntz) as intake_datetime", "cast(o as timestamp_ntz) as outcome_datetime")
    assert [r[0] for r in df.select(quality.failed_checks()).collect()] == [
        [], ["outcome_datetime is not earlier than intake_datetime"],
        ["animal_type is not null", "length_of_stay_days is not negative", "is_died_or_euthanized matches outcome_type"],
        ["animal_type contains only expected values"],
    ]


def test_bad_stays_are_set_aside_and_all_others_loaded(spark, sf_small):
    first = jobs.load_all_exports(spark, sf_small).collect()
    every, aside = spark.table("staging.all_stays"), spark.table("staging.set_aside_stays")
    fact, training = spark.table("mart.fact_pet_outcomes"), spark.table("ml.adoption_training_data")
    reversed_times = every.where("outcome_datetime < intake_datetime")
    assert aside.count() == reversed_times.count() > 0 and aside.exceptAll(reversed_times).isEmpty()
    assert {r["source"] for r in every.select("source").distinct().collect()} == {"current", "legacy"}
    key = ["source", "source_row_id"]
    assert fact.count() == every.count() - aside.count() == fact.select(*key).distinct().count()
    assert training.join(fact, key, "left_anti").isEmpty() and training.select("source").distinct().count() == 2
    loaded = every.join(aside.select(*key), key, "left_anti")
    assert sorted(map(tuple, marts.outcome_summary(loaded).collect()), key=str) == sorted(map(tuple, first), key=str)
    assert jobs.load_all_exports(spark, sf_small).collect() == first


def test_build_ends_with_an_error_after_a_failed_gate(spark, sf_small):
    location = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "failing")
    with pytest.raises(quality.QualityGateError):
        build_warehouse(spark, jobs.raw_stays(spark, sf_small), location)
