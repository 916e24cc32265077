"""Quantiles by rank against numpy, and streams that go on where they stopped."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest

from shelterlake import jobs
from shelterlake.operators.quantiles import exact_quantiles


def test_quantiles_equal_numpy(spark):
    rng = random.Random(2)
    groups = {"many": [rng.random() for _ in range(3000)], "ties": [rng.randrange(4) / 2 for _ in range(501)], None: [1.5], "two": [1.0, 4.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("two", None), ("none", None)]
    shares = [0.0, 0.25, 0.5, 0.9, 1.0]
    out = exact_quantiles(spark.createDataFrame(rows, "g string, v double").repartition(5), "g", "v", shares).collect()
    assert {r["g"] for r in out} == set(groups)
    for r in out:
        assert r["quantiles"] == pytest.approx(np.quantile(groups[r["g"]], shares).tolist())


def test_a_stream_reads_only_new_part_files(spark, sf_small):
    data_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = os.path.join(data_dir, "shelter_stays.parquet")
    lines = spark.read.parquet(f"{sf_small}/shelter_stays.parquet")
    late = lines["row_order"] % 3 == 0
    lines.where(~late).coalesce(1).write.parquet(parts)
    first = jobs.stream_ingest_stays(spark, data_dir)
    n_first, old_files = first.count(), set(first.inputFiles())
    jobs.stream_outcome_summary(spark, data_dir)

    lines.where(late).coalesce(1).write.mode("append").parquet(parts)
    second = jobs.stream_ingest_stays(spark, data_dir)
    new_files = set(second.inputFiles()) - old_files
    assert old_files < set(second.inputFiles())
    assert spark.read.parquet(*new_files).where("row_order % 3 != 0").isEmpty()
    assert second.count() == jobs.staging_plan(spark, sf_small).count() > n_first
    assert jobs.stream_outcome_summary(spark, data_dir).collect() == jobs.build_outcome_summary(spark, sf_small).collect()
