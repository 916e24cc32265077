"""Round trips (JDBC, JSON catalogue, saved models), model sanity and stream restarts."""

from __future__ import annotations

import os
import tempfile
import time
from collections import Counter

from pyspark.sql import functions as F

from shelterlake import jobs
from shelterlake.modeling import train
from shelterlake.modeling.features import CATEGORICAL, NUMERIC
from shelterlake.operators import options
from shelterlake.operators.marts import outcome_summary
from shelterlake.sources.layers import jdbc_round_trip

QUICK = train.BoostingParams(max_iter=8)


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_jdbc_round_trip_keeps_rows_intact(spark, odd_dir):
    raw = jobs.raw_stays(spark, odd_dir)
    back = jdbc_round_trip(raw)
    assert back.columns == raw.columns
    assert [f.dataType for f in back.schema] == [f.dataType for f in raw.schema]
    assert _rows(back) == _rows(raw)


def test_catalogue_json_round_trip(spark, sf_small):
    catalogue = options.option_catalogue(jobs.training(spark, sf_small))
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "options")
    options.write_catalogue(catalogue, path)
    back = options.read_catalogue(spark, path).first().asDict()
    first = catalogue.first().asDict()
    assert back == first
    assert first["animal_types"] == ["Dog", "Cat"] and set(first["breeds"]) == {"Dog", "Cat"}
    assert "Unknown" not in first["breeds"]["Dog"]


def test_classifier_beats_chance_and_reloads(spark, sf_mid):
    training = jobs.training_stored(spark, sf_mid)
    model_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    results, models = train.train_adoption_classifiers(training, model_dir, train.BoostingParams(max_iter=20), windows=(30,))
    row = results.first()
    assert row["test_rows"] == -(-training.count() // 5)
    assert 0.5 < row["roc_auc"] <= 1.0
    for m in ("accuracy", "precision", "recall", "f1_score"):
        assert 0.0 <= row[m] <= 1.0
    reloaded = train.load_classifiers(model_dir, windows=(30,))
    a = models[30].transform(training).select("source_row_id", "probability")
    b = reloaded[30].transform(training).select("source_row_id", "probability")
    assert _rows(a) == _rows(b)


def test_horizons_are_planned_one_at_a_time(spark, monkeypatch):
    """Their plans together would fill the memory of Spark's driver; nor may a later plan repeat that of the split."""
    days = F.col("id") % 70
    rows = spark.range(60).select(
        F.col("id").alias("source_row_id"), *[F.lit("a").alias(c) for c in CATEGORICAL], *[F.lit(1).alias(c) for c in NUMERIC],
        *[(days <= w).cast("int").alias(f"target_adopted_within_{w}_days") for w in (7, 14)],
    )
    active, most, plans = [], [], []
    split, stages = train.assign_split, train.feature_stages

    def watched_split(*args, **kwargs):
        active.append(1)
        most.append(len(active))
        time.sleep(0.5)
        try:
            return split(*args, **kwargs)
        finally:
            active.pop()

    def watched_stages(df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return stages(df)

    monkeypatch.setattr(train, "assign_split", watched_split)
    monkeypatch.setattr(train, "feature_stages", watched_stages)
    results, _ = train.train_adoption_classifiers(rows, None, train.BoostingParams(max_iter=1), windows=(7, 14))
    assert [(r["train_rows"], r["test_rows"]) for r in results.collect()] == [(48, 12)] * 2
    assert max(most) == 1 and not any("Window" in p for p in plans)


def test_regressor_metrics_are_consistent(spark, sf_small):
    metrics, model = train.train_days_regressor(jobs.training_stored(spark, sf_small), None, QUICK)
    m = metrics.first()
    assert 0 <= m["mae"] <= m["rmse"] and m["r2"] <= 1
    predicted = train.predict_days(model, jobs.training(spark, sf_small))
    assert predicted.where(F.col("predicted_days") < 0).count() == 0


def _split_export(spark, data_dir: str, parts: int) -> tuple[str, list[str]]:
    """Write the export as several Parquet files in a new folder; returns the folder and file names."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging_area = os.path.join(folder, "parts")
    spark.read.parquet(f"{data_dir}/shelter_stays.parquet").repartition(parts).write.parquet(staging_area)
    return folder, sorted(f for f in os.listdir(staging_area) if f.endswith(".parquet"))


def test_csv_export_ingests_like_parquet(spark, odd_dir):
    from shelterlake.sources.exports import load_raw_export

    parquet = jobs.raw_stays(spark, odd_dir)
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export_csv")
    # Write text with an explicit empty marker so NULL and empty text stay apart.
    spark.read.parquet(f"{odd_dir}/shelter_stays.parquet").write.option("header", True).option(
        "escape", '"').option("nullValue", None).option("emptyValue", "").csv(folder)
    csv = load_raw_export(spark, folder, "csv", types=parquet.schema)
    assert csv.columns == parquet.columns
    assert csv.count() == parquet.count()
    numeric = [f.name for f in parquet.schema.fields if f.dataType.simpleString() in ("bigint", "int")]
    assert _rows(csv.select(*numeric)) == _rows(parquet.select(*numeric))


def test_missing_export_fails(spark):
    import pytest

    from shelterlake.sources.exports import read_export

    with pytest.raises(FileNotFoundError):
        read_export(spark, "/tmp/run-does-not-exist/shelter_stays.parquet")
