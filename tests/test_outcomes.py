"""Chances, coverage, registry and drift against plain-Python versions over the stored tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from statistics import median

import pytest
from pyspark.sql import functions as F

from shelterlake import jobs
from shelterlake.modeling.features import CATEGORICAL, NUMERIC
from shelterlake.operators.dedup import dedupe_keep_first
from shelterlake.operators.outcomes import adoption_chance, update_coverage
from shelterlake.operators.registry import animal_registry

STAGED = "animal_type string, intake_datetime timestamp_ntz, outcome_datetime timestamp_ntz, outcome_type string, length_of_stay_days int, is_adopted boolean"


def test_chances_by_hand(spark):
    day = lambda d: datetime(2020, 1, d)
    rows = [
        ("Dog", day(1), day(1), "Adoption", 0, True), ("Dog", day(1), day(3), "Transfer", 2, False),
        ("Dog", day(10), None, None, None, False), ("Dog", day(1), day(11), "Adoption", 10, True),
        ("Dog", None, None, None, None, False), ("Dog", day(5), day(4), "Adoption", None, True), ("Dog", day(5), None, "Adoption", None, True),
    ]
    out = {r["window_days"]: r for r in adoption_chance(spark.createDataFrame(rows, STAGED)).collect()}
    # Of four stays one is adopted on day 0. One can only be followed for a day. Then one of two leaves on day 2, and the last is adopted on day 10.
    assert out[7][2:] == (4, 0.25, 0.375, 0.375) and out[14][2:] == (4, 0.625, 0.375, 0.0)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_chances_match_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = [r for r in dedupe_keep_first(jobs.staged(spark, data_dir)).collect() if r["intake_datetime"]]
    latest = max(t for r in rows for t in (r["intake_datetime"], r["outcome_datetime"]) if t)
    ends = defaultdict(list)
    for r in rows:
        if r["length_of_stay_days"] is not None:
            ends[r["animal_type"]].append((r["length_of_stay_days"], "adopted" if r["is_adopted"] else "other"))
        elif r["outcome_datetime"] is None and r["outcome_type"] is None:
            ends[r["animal_type"]].append(((latest - r["intake_datetime"]).days, "care"))
    out = {(r["animal_type"], r["window_days"]): r for r in jobs.adoption_chance(spark, data_dir).collect()}
    assert len(out) == 4 * len(ends)
    for (species, window), r in out.items():
        chance = {"care": 1.0, "adopted": 0.0, "other": 0.0}
        for d in range(window + 1):
            at_risk, before = sum(e >= d for e, _ in ends[species]), chance["care"]
            for way in ("adopted", "other"):
                moved = before * sum(e == d and w == way for e, w in ends[species]) / max(at_risk, 1)
                chance[way], chance["care"] = chance[way] + moved, chance["care"] - moved
        assert r["stays"] == len(ends[species])
        assert r[3:] == pytest.approx((chance["adopted"], chance["other"], chance["care"]), abs=1e-9)


def test_first_readable_update_closes_a_stay(spark):
    stays = [("A1", "i", " dog", None), ("A1", "i", "Dog", "junk"), ("A2", "i", "Cat", None), ("A3", "i", "Cat", "2020-01-01 00:00:00"), ("A4", "i", "Bird", None), (None, "i", "Dog", None), ("A5", "i", "dog", None)]
    at = lambda month: datetime(2020, month, 1)
    done = "2020-01-05 10:00:00"
    updates = [("A1", "i", None, at(1)), ("A1", "i", done, at(3)), ("A1", "i", done, at(3)), ("A1", "i", done, at(4)), ("A3", "i", done, at(4)), ("A4", "i", done, at(5)), ("A2", "i", done, at(5))]
    out = update_coverage(
        spark.createDataFrame(stays, "animal_id string, intake_datetime string, animal_type string, outcome_datetime string"),
        spark.createDataFrame(updates, "animal_id string, intake_datetime string, outcome_datetime string, exported_at timestamp_ntz"),
    )
    assert [tuple(r) for r in out.orderBy("month").collect()] == [
        (2020, 1, 3, 0, 0.0, 0.0), (2020, 3, 3, 1, 0.3333, 0.3333), (2020, 4, 3, 0, 0.0, 0.3333), (2020, 5, 3, 1, 0.3333, 0.6667),
    ]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_registry_and_lags_match_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stays = jobs.union_exports(spark, data_dir)
    rows, animals, groups = stays.collect(), defaultdict(list), defaultdict(list)
    for r in rows:
        groups[r["source"], r["animal_type"]].append(r["length_of_stay_days"])
        if r["animal_id"] not in (None, "A000000000"):
            animals[r["animal_id"]].append(r)
    out = {r["animal_id"]: r for r in animal_registry(stays).collect()}
    assert out.keys() == animals.keys()
    for animal, lines in animals.items():
        lines.sort(key=lambda r: (r["intake_datetime"] or datetime.min, r["source"] == "current", r["source_row_id"]), reverse=True)
        first = lambda c: next((r[c] for r in lines if r[c] is not None), None)
        intakes = {r["intake_datetime"] for r in lines} - {None}
        adopted = {r["intake_datetime"] for r in lines if r["is_adopted"]} - {None}
        sources = {r["source"] for r in lines}
        assert tuple(out[animal]) == (
            animal, *map(first, ("name", "animal_type", "breed", "color", "sex_upon_intake")), lines[0]["outcome_datetime"] is None,
            len(intakes), len(adopted), min(intakes, default=None), max(intakes, default=None), "current" in sources, "legacy" in sources,
        )
    for r in jobs.outcome_lag_by_source(spark, data_dir).collect():
        lags = [x for x in groups.pop((r["source"], r["animal_type"])) if x is not None]
        assert r["stays_with_lag"] == len(lags) and r["median_lag_days"] == median(lags) and r["mean_lag_days"] == pytest.approx(sum(lags) / len(lags))
    assert not groups


def test_drift_matches_python(spark, sf_small):
    accepted = jobs.scoring.validate_requests(spark.read.parquet(f"{sf_small}/adoption_requests.parquet")).where("is_valid")
    requests = accepted.collect()
    training = jobs.training_stored(spark, sf_small).withColumn("intake_condition", F.lit(None).cast("string"))
    rows = training.collect()
    out = {r["feature"]: r for r in jobs.measure_drift(accepted, training).collect()}
    assert out.keys() == {*CATEGORICAL, *NUMERIC}
    for feature, r in out.items():
        a, b = Counter(q[feature] for q in requests), Counter(t[feature] for t in rows if t[feature] is not None)
        assert (r["requests"], r["unseen_requests"]) == (len(requests), sum(n for v, n in a.items() if v not in b))
        if not b:
            assert r["drift"] is None
            continue
        share = lambda counts, wanted: sum(n for v, n in counts.items() if wanted(v)) / counts.total()
        if feature in CATEGORICAL:
            expected = sum(abs(share(a, v.__eq__) - share(b, v.__eq__)) for v in {*a, *b}) / 2
        else:
            expected = max(abs(share(a, v.__ge__) - share(b, v.__ge__)) for v in {*a, *b})
        assert r["drift"] == pytest.approx(expected)
