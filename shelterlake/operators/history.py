"""Per-animal stay history: stay numbers and the stay before, with hot ids split.

A window partitioned by ``animal_id`` sends every stay of one id to one task.
The bulk-intake placeholder id can hold a large share of all rows, so ids
with more than ``hot_rows`` stays are cut into ordered ranges of their sort
key. Each range is numbered by its own window; a small table with one row per
range (bounded by rows / hot_rows) supplies the count of earlier stays and the
last stay of the range before, which fixes the first row of every range.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelterlake.functions.datetime import wall_clock_micros, whole_days_between
from shelterlake.functions.numeric import ratio_half_up

HOT_KEY_ROWS = 1_000_000
_NULL_KEY = 2**62  # sorts NULL intake times after every real time


def _prepare(staging: DataFrame, extra=()) -> DataFrame:
    return staging.where(F.col("animal_id").isNotNull()).select(
        "source_row_id",
        "animal_id",
        "intake_datetime",
        "outcome_datetime",
        "outcome_type",
        *extra,
        F.coalesce(wall_clock_micros(F.col("intake_datetime")), F.lit(_NULL_KEY)).alias("_key"),
    )


def _finish(df: DataFrame, stay: str, prev_type: str, prev_out: str, extra=()) -> DataFrame:
    more = [F.col(prev_out).alias("previous_outcome_datetime"), *extra] if extra else []
    return df.select(
        "source_row_id",
        "animal_id",
        F.col(stay).cast("int").alias("stay_number"),
        F.col(prev_type).alias("previous_outcome_type"),
        whole_days_between(F.col(prev_out), F.col("intake_datetime")).alias("days_since_previous_outcome"),
        F.coalesce(F.col(prev_type) == "Adoption", F.lit(False)).alias("returned_after_adoption"),
        *more,
    )


def _plain(rows: DataFrame, part_cols) -> DataFrame:
    w = Window.partitionBy(*part_cols).orderBy("_key", "source_row_id")
    return rows.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.lag("outcome_type").over(w).alias("_prev_type"),
        F.lag("outcome_datetime").over(w).alias("_prev_out"),
        F.lag(F.lit(True)).over(w).alias("_has_prev"),
    )


def _range_ids(rows: DataFrame, hot: list, hot_rows: int) -> DataFrame:
    """Tag rows of hot ids with an ordered range number ``_sub``."""
    spark = rows.sparkSession
    stats = (
        rows.where(F.col("animal_id").isin(hot))
        .groupBy("animal_id")
        .agg(
            F.count_if(F.col("_key") < _NULL_KEY).alias("n_real"),
            F.count_if(F.col("_key") == _NULL_KEY).alias("n_null"),
            F.min(F.when(F.col("_key") == _NULL_KEY, F.col("source_row_id"))).alias("lo_null"),
            F.max(F.when(F.col("_key") == _NULL_KEY, F.col("source_row_id"))).alias("hi_null"),
        )
        .collect()
    )
    # One set of cut probabilities for all hot ids, fine enough for the largest.
    k = max(1, max(math.ceil(r["n_real"] / hot_rows) for r in stats))
    probs = [i / k for i in range(1, k)] or [1.0]
    bounds_rows = [
        (r["animal_id"], k, max(1, math.ceil(r["n_null"] / hot_rows)), r["lo_null"] or 0, r["hi_null"] or 0)
        for r in stats
    ]
    plan = spark.createDataFrame(bounds_rows, "animal_id string, k int, k_null int, lo_null long, hi_null long")
    # Cut points of the real intake times per hot id (approximate quantiles).
    cuts = (
        rows.where((F.col("_key") < _NULL_KEY) & F.col("animal_id").isin(hot))
        .groupBy("animal_id")
        .agg(F.percentile_approx("_key", probs, 10_000).alias("cuts"))
    )
    plan = plan.join(cuts, "animal_id", "left")
    real_sub = F.size(F.filter(F.coalesce(F.col("cuts"), F.array().cast("array<long>")), lambda b: b <= F.col("_key")))
    null_span = (F.col("hi_null") - F.col("lo_null") + 1).cast("double")
    null_sub = F.col("k") + F.least(
        F.floor((F.col("source_row_id") - F.col("lo_null")).cast("double") / null_span * F.col("k_null")),
        F.col("k_null") - 1,
    )
    # ``plan`` has one row per hot id, at most rows / hot_rows of them.
    return rows.join(F.broadcast(plan), "animal_id").withColumn(
        "_sub", F.when(F.col("_key") == _NULL_KEY, null_sub).otherwise(real_sub).cast("int")
    ).drop("k", "k_null", "lo_null", "hi_null", "cuts")


def repeat_intake_history(staging: DataFrame, hot_rows: int = HOT_KEY_ROWS, extra=()) -> DataFrame:
    """Stay number per animal in intake order (NULL last, ties by row id) and the previous stay.

    ``extra`` names staging columns to carry along; when given, the previous
    stay's outcome time is returned too.
    """
    extra = tuple(extra)
    rows = _prepare(staging, extra)
    hot = [r["animal_id"] for r in rows.groupBy("animal_id").count().where(F.col("count") > hot_rows).collect()]
    if not hot:
        return _finish(_plain(rows, ["animal_id"]), "_rn", "_prev_type", "_prev_out", extra)

    normal = _finish(
        _plain(rows.where(~F.col("animal_id").isin(hot)), ["animal_id"]), "_rn", "_prev_type", "_prev_out", extra
    )

    tagged = _range_ids(rows, hot, hot_rows)
    local = _plain(tagged, ["animal_id", "_sub"])
    order = F.struct("_key", "source_row_id")
    ranges = tagged.groupBy("animal_id", "_sub").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct("outcome_type", "outcome_datetime"), order).alias("_last"),
    )
    w = Window.partitionBy("animal_id").orderBy("_sub")
    carry = ranges.select(
        "animal_id",
        "_sub",
        (F.sum("_n").over(w) - F.col("_n")).alias("_before"),
        F.lag("_last").over(w).alias("_prev_last"),
    )
    # ``carry`` has one row per range of a hot id.
    fixed = local.join(F.broadcast(carry), ["animal_id", "_sub"]).select(
        "*",
        (F.col("_before") + F.col("_rn")).alias("_stay"),
        F.when(F.col("_rn") == 1, F.col("_prev_last.outcome_type")).otherwise(F.col("_prev_type")).alias("_ptype"),
        F.when(F.col("_rn") == 1, F.col("_prev_last.outcome_datetime")).otherwise(F.col("_prev_out")).alias("_pout"),
    )
    return normal.unionByName(_finish(fixed, "_stay", "_ptype", "_pout", extra))


# Ids that stand for many animals (bulk intakes) rather than one animal.
PLACEHOLDER_IDS = ("A000000000",)


def adoption_returns(staging: DataFrame, placeholder_ids=PLACEHOLDER_IDS, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per species and adoption year: adoptions, adoptions followed by a later stay of the
    same animal, and that return rate (4 dp). Placeholder ids are left out, and
    re-exported lines of one stay (same animal and intake time) count once."""
    real = staging.where(F.col("animal_id").isNotNull() & ~F.col("animal_id").isin(*placeholder_ids))
    copies = Window.partitionBy("animal_id", "intake_datetime").orderBy("source_row_id")
    real = real.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")
    adoptions = (
        real.where((F.col("outcome_type") == "Adoption") & F.col("outcome_datetime").isNotNull())
        .groupBy("animal_type", F.year("outcome_datetime").alias("adoption_year"))
        .agg(F.count(F.lit(1)).alias("adoptions"))
    )
    returns = (
        repeat_intake_history(real, hot_rows, extra=("animal_type",))
        .where(F.col("returned_after_adoption") & F.col("previous_outcome_datetime").isNotNull())
        .groupBy("animal_type", F.year("previous_outcome_datetime").alias("adoption_year"))
        .agg(F.count(F.lit(1)).alias("returned"))
    )
    return (
        adoptions.join(returns, ["animal_type", "adoption_year"], "left")
        .select(
            "animal_type",
            F.col("adoption_year").cast("int"),
            F.col("adoptions").cast("bigint"),
            F.coalesce(F.col("returned"), F.lit(0)).cast("bigint").alias("returned"),
        )
        .withColumn("return_rate", ratio_half_up(F.col("returned"), F.col("adoptions"), 4))
        .orderBy("animal_type", "adoption_year")
    )
