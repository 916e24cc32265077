"""Star schema over the staging table: three dimensions and the outcome fact.

Dimensions are distinct values of staging columns, so their size is bounded by
the vocabulary (species x sex x bucket, calendar dates, breed spellings), not
by the number of stays. Their surrogate keys come from a window ordered over
the whole dimension, which is one task over that bounded set. The animal and date
dimensions are bounded by construction (species x sex spellings x five
buckets; one row per calendar day) and are broadcast. The breed dimension
follows free text, so it is broadcast only after its row count is checked;
beyond the limit the join shuffles, and adaptive execution splits partitions
of a hot breed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _byte_order(name: str):
    # Strings compare by UTF-8 bytes in Spark by default; NULL sorts last.
    return F.col(name).asc_nulls_last()


def dim_animal(staging: DataFrame) -> DataFrame:
    """Distinct (species, sex, age bucket) with species flags, NULL members included."""
    distinct = staging.select("animal_type", "sex_upon_intake", "age_bucket", "is_dog", "is_cat").distinct()
    key = F.row_number().over(
        Window.orderBy(_byte_order("animal_type"), _byte_order("sex_upon_intake"), _byte_order("age_bucket"))
    )
    return distinct.select(
        key.cast("bigint").alias("animal_key"), "animal_type", "sex_upon_intake", "age_bucket", "is_dog", "is_cat"
    )


def dim_breed(staging: DataFrame) -> DataFrame:
    """Distinct non-NULL staged breed texts, keyed in byte order."""
    distinct = staging.where(F.col("breed").isNotNull()).select("breed").distinct()
    key = F.row_number().over(Window.orderBy(_byte_order("breed")))
    return distinct.select(key.cast("bigint").alias("breed_key"), "breed")


def dim_time(staging: DataFrame) -> DataFrame:
    """Distinct observed outcome dates with calendar parts, keyed in date order."""
    distinct = (
        staging.where(
            F.col("outcome_year").isNotNull() & F.col("outcome_month").isNotNull() & F.col("outcome_day").isNotNull()
        )
        .select("outcome_year", "outcome_month", "outcome_day")
        .distinct()
        .withColumn("full_date", F.make_date("outcome_year", "outcome_month", "outcome_day"))
    )
    dow = F.weekday("full_date")
    key = F.row_number().over(Window.orderBy("full_date"))
    return distinct.select(
        key.cast("bigint").alias("time_key"),
        "outcome_year",
        "outcome_month",
        "outcome_day",
        dow.alias("outcome_dayofweek"),
        (dow >= 5).alias("outcome_is_weekend"),
        "full_date",
    )


FACT_COLUMNS = (
    "source_row_id",
    "animal_key",
    "breed_key",
    "time_key",
    "intake_datetime",
    "outcome_datetime",
    "intake_type",
    "intake_condition",
    "outcome_type",
    "outcome_subtype",
    "length_of_stay_days",
    "is_adopted",
    "is_transferred",
    "is_died_or_euthanized",
)


# The breed dimension is broadcast up to this many rows.
BROADCAST_BREED_ROWS = 1_000_000


def fact_pet_outcomes(
    staging: DataFrame, animal: DataFrame, breed: DataFrame, time: DataFrame, max_breed_rows: int = BROADCAST_BREED_ROWS
) -> DataFrame:
    """One row per staged row with surrogate keys from null-safe left joins; a ``source`` column is kept in front."""
    a = F.broadcast(animal.select(
        "animal_key",
        F.col("animal_type").alias("_a_type"),
        F.col("sex_upon_intake").alias("_a_sex"),
        F.col("age_bucket").alias("_a_bucket"),
    ))
    b = breed.select("breed_key", F.col("breed").alias("_b_breed"))
    if breed.count() <= max_breed_rows:
        b = F.broadcast(b)
    t = F.broadcast(time.select(
        "time_key",
        F.col("outcome_year").alias("_t_y"),
        F.col("outcome_month").alias("_t_m"),
        F.col("outcome_day").alias("_t_d"),
    ))
    s = staging
    joined = (
        s.join(
            a,
            s["animal_type"].eqNullSafe(a["_a_type"])
            & s["sex_upon_intake"].eqNullSafe(a["_a_sex"])
            & s["age_bucket"].eqNullSafe(a["_a_bucket"]),
            "left",
        )
        .join(b, s["breed"] == b["_b_breed"], "left")
        .join(t, (s["outcome_year"] == t["_t_y"]) & (s["outcome_month"] == t["_t_m"]) & (s["outcome_day"] == t["_t_d"]), "left")
    )
    return joined.select(*[c for c in ("source",) if c in staging.columns], *FACT_COLUMNS)
