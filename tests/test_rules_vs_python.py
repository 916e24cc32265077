"""Spark rules against plain-Python versions of the same rules, over every distinct value in the tables."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from shelterlake import jobs


def canon(value):
    if value is None or not value.strip():
        return "unknown"
    return re.sub(r"\s+", " ", value.strip().lower().replace("&", "/"))


def py_display(breed_clean):
    if breed_clean is None or not breed_clean.strip() or breed_clean.strip().lower() == "unknown":
        return "Unknown"
    text = breed_clean.strip()
    if "/" in text:
        first = text.split("/")[0].strip()
        return first if "mix" in first.lower() else f"{first} Mix"
    return text


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def training(spark, request):
    import os

    from tests.conftest import data_root

    return jobs.training(spark, os.path.join(data_root(), request.param))


def test_display_breeds_match_python(spark, sf_mid):
    df = jobs.display_breed(spark, sf_mid)
    for r in df.collect():
        assert r["display_breed"] == py_display(r["breed_clean"]), r["breed_clean"]


def test_form_options_are_sorted_distinct_display_breeds(spark, sf_mid):
    training = jobs.training(spark, sf_mid)
    expected = {}
    for r in training.select("animal_type", "breed_clean").distinct().collect():
        expected.setdefault(r["animal_type"], set()).add(py_display(r["breed_clean"]))
    got = {r["animal_type"]: r for r in jobs.form_breed_options(spark, sf_mid).collect()}
    assert set(got) == {"Dog", "Cat"}
    for species in ("Dog", "Cat"):
        want = sorted(expected.get(species, set()), key=lambda s: s.encode())
        assert got[species]["breeds"] == want and got[species]["breed_count"] == len(want)


def test_approximate_queries_respect_their_bounds(spark, sf_mid):
    staged = jobs.staged(spark, sf_mid)
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in staged.where("animal_id is not null and outcome_year is not null and animal_type is not null")
        .groupBy("outcome_year", "outcome_month", "animal_type").agg(F.count_distinct("animal_id")).collect()
    }
    for r in jobs.approx_distinct_animals_by_month(spark, sf_mid).collect():
        n = exact[(r[0], r[1], r[2])]
        est = r["distinct_animals_estimate"]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n

    stays = {}
    for r in staged.where("length_of_stay_days is not null").select("animal_type", "length_of_stay_days").collect():
        stays.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_stay_quantiles(spark, sf_mid).collect():
        values = sorted(stays[r["animal_type"]])
        n = len(values)
        assert r["n"] == n
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            v = r[name]
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            assert first - 0.01 * n <= q * n <= last + 0.01 * n, (name, v)

    adopted = {}
    for r in staged.where("is_adopted and breed is not null").select("breed").collect():
        adopted[r[0]] = adopted.get(r[0], 0) + 1
    total = sum(adopted.values())
    got = {r["breed"]: r["adoption_estimate"] for r in jobs.approx_top_breeds(spark, sf_mid).collect()}
    for breed, count in adopted.items():
        if count >= 0.01 * total:
            assert breed in got
        if count < 0.005 * total:
            assert breed not in got
    for breed, est in got.items():
        assert abs(est - adopted[breed]) <= 0.001 * total


def test_top_breeds_counts(spark, sf_mid):
    staged = jobs.staged(spark, sf_mid)
    counts = sorted(
        (r[1] for r in staged.where("outcome_type = 'Adoption' and breed is not null").groupBy("breed").count().collect()),
        reverse=True,
    )
    got = [r["adoption_count"] for r in jobs.top_breeds(spark, sf_mid).collect()]
    assert got == counts[:10]


def test_request_features_match_python(spark, sf_mid):
    forms = spark.read.parquet(f"{sf_mid}/intake_forms.parquet").collect()
    feats = {r["form_id"]: r for r in jobs.request_features(spark, sf_mid).collect()}
    factor = {"days": 1, "weeks": 7, "months": 30, "years": 365}
    for f in forms:
        r = feats[f["form_id"]]
        days = None if f["age_value"] is None else f["age_value"] * factor.get(f["age_unit"], 1)
        assert r["age_in_days"] == days
        if f["intake_date"] is not None:
            d = f["intake_date"]
            assert (r["intake_year"], r["intake_month"], r["intake_day"], r["intake_dayofweek"]) == (
                d.year, d.month, d.day, d.weekday())
            assert r["intake_is_weekend"] == int(d.weekday() >= 5)
        if f["breed"] is not None:
            assert r["is_mix"] == int("mix" in f["breed"].lower())
        assert math.isfinite(r["days_window"]) if r["days_window"] is not None else True
