"""Encoding, metrics and returns on small tables built here."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array

from shelterlake.modeling.features import encoder_stages
from shelterlake.modeling.train import regression_metrics
from shelterlake.operators.history import adoption_returns
from shelterlake.operators.profiling import dummy_encode
from shelterlake.sources.layers import replace_table


def test_one_slot_per_level_and_zeros_for_unseen(spark):
    known = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "kind string, n double")
    model = Pipeline(stages=encoder_stages(["kind"], ["n"])).fit(known)
    rows = model.transform(spark.createDataFrame([("b", 5.0), ("new", 6.0)], "kind string, n double"))
    assert [r[0] for r in rows.select(vector_to_array("features")).collect()] == [[0.0, 1.0, 0.0, 5.0], [0.0, 0.0, 0.0, 6.0]]


def test_dummies_keep_levels_that_differ_in_case(spark):
    df = spark.createDataFrame([("Red",), ("red",), ("Blue",), (None,)], "color string")
    assert [r["d"] for r in dummy_encode(df, ["color"], "d").collect()] == [["color=Red"], ["color=red"], [], []]


def test_metrics_of_equal_values(spark):
    row = regression_metrics(spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "actual double, predicted double")).first()
    assert (row["mae"], row["rmse"], row["r2"]) == (1.0, 1.0, None)


def test_copies_of_a_stay_are_no_returns(spark):
    at = lambda day: datetime(2015, 1, day)
    stays = [(1, "A1", "Dog", at(1), at(2), "Adoption"), (2, "A1", "Dog", at(5), at(6), "Transfer"), (3, "A2", "Dog", at(1), at(3), "Adoption")]
    schema = "source_row_id long, animal_id string, animal_type string, intake_datetime timestamp, outcome_datetime timestamp, outcome_type string"
    copies = [(9, *stays[2][1:]), (10, *stays[0][1:])]
    for rows in (stays, stays + copies):
        out = adoption_returns(spark.createDataFrame(rows, schema)).collect()
        assert [(r["adoptions"], r["returned"], r["return_rate"]) for r in out] == [(2, 1, 0.5)]


def test_table_is_replaced_from_itself(spark):
    replace_table(spark.range(3), "scratch", "numbers")
    assert replace_table(spark.table("scratch.numbers").where("id > 0"), "scratch", "numbers").count() == 2
