"""Properties of the distributed operators on small tables built here, odd rows included."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelterlake import jobs
from shelterlake.modeling.splits import assign_split, holdout_quotas
from shelterlake.operators import dedup, history, quality, staging
from shelterlake.operators.numbering import dense_positions


def same_rows(a, b) -> bool:
    """Equal as multisets of rows."""
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_dense_positions_match_a_global_row_number(spark):
    rows = [(k % 37 * 11 + (k // 37),) for k in range(500)] + [(5,), (5,), (None,)]
    df = spark.createDataFrame(rows, "k long").repartition(7)
    got = dense_positions(df, "k", "pos", rows_per_bucket=13).select("k", "pos")
    expected = df.select("k", F.row_number().over(Window.orderBy(F.col("k").asc_nulls_last())).alias("pos"))
    assert same_rows(got, expected)


def test_one_far_key_does_not_crowd_the_others_into_one_task(spark):
    df = spark.range(20_000).union(spark.range(10**12, 10**12 + 1)).withColumnRenamed("id", "k")
    sizes = dense_positions(df, "k", "pos").groupBy(F.spark_partition_id()).count()
    assert sizes.agg(F.max("count")).first()[0] < 2_000


def test_source_row_ids_are_dense_whatever_the_partitioning(spark, sf_small):
    raw = jobs.raw_stays(spark, sf_small)
    for parts in (1, 5):
        ids = staging.add_source_row_ids(raw.repartition(parts), "row_order", rows_per_bucket=97)
        stats = ids.agg(F.min("source_row_id"), F.max("source_row_id"), F.count_distinct("source_row_id"), F.count("*"))
        lo, hi, distinct, n = stats.first()
        assert (lo, hi, distinct) == (1, n, n)


def _history_rows():
    # Made-up stays for the test: one hot id with repeated and missing intake
    # times, and a few ordinary ids.
    base = dt.datetime(2015, 1, 1)
    rows = []
    for i in range(60):
        rows.append((i + 1, "A000000000", None if i % 9 == 0 else base + dt.timedelta(days=i // 3),
                     base + dt.timedelta(days=i // 3 + 2), "Adoption" if i % 2 else "Transfer"))
    for i in range(10):
        rows.append((100 + i, f"A{i % 3}", base + dt.timedelta(days=i), None if i % 4 == 0 else base + dt.timedelta(days=i + 1),
                     "Adoption"))
    return rows


def test_hot_id_history_matches_the_plain_window(spark):
    df = spark.createDataFrame(
        _history_rows(),
        "source_row_id long, animal_id string, intake_datetime timestamp_ntz, outcome_datetime timestamp_ntz, outcome_type string",
    )
    split = history.repeat_intake_history(df, hot_rows=7)
    plain = history.repeat_intake_history(df, hot_rows=10_000)
    assert same_rows(split, plain)
    typed = df.withColumn("animal_type", F.lit("Dog"))
    assert same_rows(
        history.repeat_intake_history(typed, hot_rows=7, extra=("animal_type",)),
        history.repeat_intake_history(typed, hot_rows=10_000, extra=("animal_type",)),
    )
    first = [r for r in plain.collect() if r["stay_number"] == 1]
    assert all(r["previous_outcome_type"] is None and not r["returned_after_adoption"] for r in first)


def test_quality_gate_fails_on_reversed_times(spark):
    schema = ("source_row_id long, animal_type string, outcome_type string, intake_datetime timestamp_ntz, "
              "outcome_datetime timestamp_ntz, length_of_stay_days int, is_adopted boolean, is_transferred boolean, "
              "is_died_or_euthanized boolean")
    t = dt.datetime(2016, 3, 1, 12)
    ok = [(1, "Dog", "Adoption", t, t + dt.timedelta(days=3), 3, True, False, False)]
    bad = ok + [(2, "Cat", None, t, t - dt.timedelta(hours=2), None, None, False, False)]
    report = quality.validate_staging(spark.createDataFrame(ok, schema)).collect()
    assert quality.enforce(report)["errors"] == 0
    report = quality.validate_staging(spark.createDataFrame(bad, schema)).collect()
    statuses = {r["check_name"]: r["status"] for r in report}
    assert statuses["outcome_datetime is not earlier than intake_datetime"] == "FAIL"
    assert statuses["outcome_type is not null"] == "PASS"
    with pytest.raises(quality.QualityGateError):
        quality.enforce(report)


def test_empty_staging_fails_only_the_row_check(spark):
    schema = ("source_row_id long, animal_type string, outcome_type string, intake_datetime timestamp_ntz, "
              "outcome_datetime timestamp_ntz, length_of_stay_days int, is_adopted boolean, is_transferred boolean, "
              "is_died_or_euthanized boolean")
    report = quality.validate_staging(spark.createDataFrame([], schema)).collect()
    failed = [r["check_name"] for r in report if r["status"] != "PASS"]
    assert failed == ["staging.pet_features has rows"]


def test_dedupe_is_idempotent_and_removes_counted_copies(spark, odd_dir):
    staged = jobs.staged(spark, odd_dir)
    once = dedup.dedupe_keep_first(staged)
    twice = dedup.dedupe_keep_first(once)
    removed = staged.count() - once.count()
    assert removed == dedup.duplicate_count(staged).first()["duplicate_rows"]
    assert same_rows(once, twice)


def test_repeated_ids_example(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "animal_id string")
    assert tuple(dedup.repeated_id_stats(df).first()) == (2, 1)
    allnull = spark.createDataFrame([(None,), (None,)], "animal_id string")
    assert tuple(dedup.repeated_id_stats(allnull).first()) == (None, None)


def test_quotas_use_largest_remainder():
    assert holdout_quotas({0: 6, 1: 4}) == {0: 1, 1: 1}
    assert sum(holdout_quotas({0: 33, 1: 67, 2: 1}).values()) == 21
    assert holdout_quotas({None: 10}) == {None: 2}


def test_split_is_exact_and_independent_of_partitioning(spark):
    rows = [(i, int(i % 7 == 0)) for i in range(1, 501)]
    df = spark.createDataFrame(rows, "id long, label int")
    a = assign_split(df, "id", "label").where("split = 'test'")
    b = assign_split(df.repartition(9), "id", "label").where("split = 'test'")
    assert sorted(r["id"] for r in a.collect()) == sorted(r["id"] for r in b.collect())
    per_label = {r["label"]: r["count"] for r in a.groupBy("label").count().collect()}
    assert per_label == holdout_quotas({0: 428, 1: 72})
    assert a.count() == 100


def test_outcome_updates_replace_fields_and_are_idempotent(spark, sf_small):
    raw = jobs.raw_stays(spark, sf_small)
    updates = spark.read.parquet(f"{sf_small}/outcome_updates.parquet")
    once = staging.apply_outcome_updates(raw, updates)
    twice = staging.apply_outcome_updates(once, updates)
    assert once.count() == raw.count()
    assert same_rows(once, twice)


def test_union_keeps_every_row(spark, sf_small):
    both = jobs.union_exports(spark, sf_small)
    counts = {r["source"]: r["count"] for r in both.groupBy("source").count().collect()}
    assert counts == {"current": jobs.staged(spark, sf_small).count(), "legacy": jobs.staged_legacy(spark, sf_small).count()}
    assert both.select("source", "source_row_id").distinct().count() == both.count()


def test_warehouse_build_reports_and_stops_at_the_gate(spark, sf_small):
    from shelterlake.plans.warehouse_build import build_warehouse, merge_outcome_updates

    location = spark.conf.get("spark.sql.warehouse.dir") + "/v"
    report = build_warehouse(spark, jobs.raw_stays(spark, sf_small), location, raise_on_failed_gate=False)
    written = {name for _, name, done, _ in report.rows() if done}
    failed = [c["check_name"] for c in report.checks if c["status"] == "FAIL"]
    if failed:
        assert written == {"raw_intakes_outcomes", "pet_features"} and report.error is not None
    else:
        assert len(written) == 9
    assert report.duplicates["staged_rows"] == report.row_counts["pet_features"]
    updates = spark.read.parquet(f"{sf_small}/outcome_updates.parquet")
    merge_outcome_updates(spark, updates)
    first = spark.table("staging.pet_features").collect()
    merge_outcome_updates(spark, updates)
    assert Counter(map(tuple, spark.table("staging.pet_features").collect())) == Counter(map(tuple, first))
