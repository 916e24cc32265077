"""Summary marts and analytical queries over staging and the star schema.

Every aggregate here is a ``groupBy`` with partial (map-side) aggregation, so a
hot key such as the bulk-intake placeholder id or the most common breed is
combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelterlake.functions.numeric import mean_half_up, ratio_half_up

BREED_SUMMARY_MIN_ROWS = 20


def outcome_summary_sums(staging: DataFrame) -> DataFrame:
    """Per outcome year, month and species: counts plus the sum and count of known stays.

    Sums merge across partitions and across stream batches, so the same
    aggregate serves the batch mart and its streaming version.
    """
    keyed = staging.where(
        F.col("outcome_year").isNotNull() & F.col("outcome_month").isNotNull() & F.col("animal_type").isNotNull()
    )
    return keyed.groupBy("outcome_year", "outcome_month", "animal_type").agg(
        F.count(F.lit(1)).alias("total_pets"),
        F.count_if("is_adopted").alias("adopted_count"),
        F.count_if("is_transferred").alias("transferred_count"),
        F.count_if("is_died_or_euthanized").alias("died_or_euthanized_count"),
        F.sum(F.col("length_of_stay_days").cast("long")).alias("stay_sum"),
        F.count("length_of_stay_days").alias("stay_count"),
    )


def finish_outcome_summary(sums: DataFrame) -> DataFrame:
    """Mean stay (2 dp) and outcome rates (4 dp) from the sums, typed and sorted by the keys."""
    return sums.select(
        F.col("outcome_year").cast("int"),
        F.col("outcome_month").cast("int"),
        "animal_type",
        F.col("total_pets").cast("bigint"),
        F.col("adopted_count").cast("bigint"),
        F.col("transferred_count").cast("bigint"),
        F.col("died_or_euthanized_count").cast("bigint"),
        ratio_half_up(F.col("stay_sum"), F.col("stay_count"), 2).alias("avg_length_of_stay_days"),
        ratio_half_up(F.col("adopted_count"), F.col("total_pets"), 4).alias("adoption_rate"),
        ratio_half_up(F.col("transferred_count"), F.col("total_pets"), 4).alias("transfer_rate"),
        ratio_half_up(F.col("died_or_euthanized_count"), F.col("total_pets"), 4).alias("died_or_euthanized_rate"),
    ).orderBy("outcome_year", "outcome_month", "animal_type")


def outcome_summary(staging: DataFrame) -> DataFrame:
    """Per outcome year, month and species: counts, mean stay (2 dp) and outcome rates (4 dp)."""
    return finish_outcome_summary(outcome_summary_sums(staging))


def breed_adoption_summary(staging: DataFrame, min_rows: int = BREED_SUMMARY_MIN_ROWS) -> DataFrame:
    """Per species and staged breed with at least ``min_rows`` stays: adoptions, rate and mean stay."""
    return (
        staging.where(F.col("breed").isNotNull())
        .groupBy("animal_type", "breed")
        .agg(
            F.count(F.lit(1)).alias("total_pets"),
            F.count_if("is_adopted").alias("adopted_count"),
            mean_half_up(F.col("length_of_stay_days"), 2).alias("avg_length_of_stay_days"),
        )
        .where(F.col("total_pets") >= min_rows)
        .select(
            "animal_type",
            "breed",
            F.col("total_pets").cast("bigint"),
            F.col("adopted_count").cast("bigint"),
            ratio_half_up(F.col("adopted_count"), F.col("total_pets"), 4).alias("adoption_rate"),
            "avg_length_of_stay_days",
        )
        .orderBy(F.col("adoption_rate").desc(), "animal_type", "breed")
    )


def adoptions_by_month(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Adoptions per outcome year and month, via the date dimension."""
    return (
        fact.where(F.col("outcome_type") == "Adoption")
        .join(F.broadcast(time.select("time_key", "outcome_year", "outcome_month")), "time_key")
        .groupBy("outcome_year", "outcome_month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_adoptions"))
        .orderBy("outcome_year", "outcome_month")
    )


def outcomes_by_animal(fact: DataFrame, animal: DataFrame) -> DataFrame:
    """Stays per species and outcome type, largest first."""
    return (
        fact.join(F.broadcast(animal.select("animal_key", "animal_type")), "animal_key")
        .groupBy("animal_type", "outcome_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("total"))
        .orderBy(F.col("total").desc(), "animal_type", "outcome_type")
    )


def top_breeds(fact: DataFrame, breed: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` breeds with most adoptions; the aggregate is per breed key, joined afterwards."""
    counts = (
        fact.where((F.col("outcome_type") == "Adoption") & F.col("breed_key").isNotNull())
        .groupBy("breed_key")
        .agg(F.count(F.lit(1)).cast("bigint").alias("adoption_count"))
    )
    return (
        counts.join(breed, "breed_key")
        .select("breed", "adoption_count")
        .orderBy(F.col("adoption_count").desc(), F.col("breed"))
        .limit(limit)
    )


def avg_stay_by_animal(fact: DataFrame, animal: DataFrame) -> DataFrame:
    """Mean stay per species (2 dp), longest first with NULL first."""
    return (
        fact.join(F.broadcast(animal.select("animal_key", "animal_type")), "animal_key")
        .groupBy("animal_type")
        .agg(mean_half_up(F.col("length_of_stay_days"), 2).alias("avg_stay_days"))
        .orderBy(F.col("avg_stay_days").desc_nulls_first(), "animal_type")
    )


def adoption_rate_rollup(staging: DataFrame) -> DataFrame:
    """Adoption counts and rates per (species, bucket), per species and in total."""
    agg = staging.rollup("animal_type", "age_bucket").agg(
        F.count(F.lit(1)).alias("total_pets"),
        F.count_if("is_adopted").alias("adopted_count"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "bucket").when(F.col("_gid") == 1, "species").otherwise("total")
    return agg.select(
        level.alias("level"),
        "animal_type",
        "age_bucket",
        F.col("total_pets").cast("bigint"),
        F.col("adopted_count").cast("bigint"),
        ratio_half_up(F.col("adopted_count"), F.col("total_pets"), 4).alias("adoption_rate"),
    ).orderBy("level", "animal_type", "age_bucket")


def monthly_net_flow(staging: DataFrame) -> DataFrame:
    """Intakes, outcomes and their difference per calendar month and species."""
    events = staging.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("intake_year").alias("year"), F.col("intake_month").alias("month"),
                    F.lit(1).alias("i"), F.lit(0).alias("o"),
                ),
                F.struct(
                    F.col("outcome_year").alias("year"), F.col("outcome_month").alias("month"),
                    F.lit(0).alias("i"), F.lit(1).alias("o"),
                ),
            )
        ).alias("e"),
        "animal_type",
    ).select("e.*", "animal_type")
    return (
        events.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month", "animal_type")
        .agg(F.sum("i").cast("bigint").alias("intakes"), F.sum("o").cast("bigint").alias("outcomes"))
        .withColumn("net", F.col("intakes") - F.col("outcomes"))
        .orderBy("year", "month", "animal_type")
    )


def daily_shelter_population(staging: DataFrame, species=("Dog", "Cat")) -> DataFrame:
    """Per day and species from the first to the last intake date: intakes, outcomes and animals in care.

    In-care counts are a running sum of daily changes (+1 on the intake date,
    -1 on a later outcome date), so no stay is ever expanded into its days.
    The calendar has one row per date and species, bounded by the date range.
    """
    rows = staging.where(F.col("intake_datetime").isNotNull()).select(
        "animal_type",
        F.to_date("intake_datetime").alias("in_d"),
        F.to_date("outcome_datetime").alias("out_d"),
    )
    ev = rows.select(
        "animal_type",
        F.explode(
            F.array(
                F.struct(F.col("in_d").alias("date"), F.lit(1).alias("intake"), F.lit(0).alias("outcome"),
                         F.lit(1).alias("delta")),
                F.struct(F.col("out_d").alias("date"), F.lit(0).alias("intake"), F.lit(1).alias("outcome"),
                         F.when(F.col("out_d") > F.col("in_d"), -1).otherwise(0).alias("delta")),
                F.struct(F.col("in_d").alias("date"), F.lit(0).alias("intake"), F.lit(0).alias("outcome"),
                         F.when(F.col("out_d") <= F.col("in_d"), -1).otherwise(0).alias("delta")),
            )
        ).alias("e"),
    ).select("animal_type", "e.*").where(F.col("date").isNotNull())
    daily = ev.groupBy("date", "animal_type").agg(
        F.sum("intake").alias("intakes"), F.sum("outcome").alias("outcomes"), F.sum("delta").alias("delta")
    )
    bounds = rows.agg(F.min("in_d").alias("lo"), F.max("in_d").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date")).select(
        "date", F.explode(F.array(*[F.lit(s) for s in species])).alias("animal_type")
    )
    joined = calendar.join(daily, ["date", "animal_type"], "left").na.fill(0, ["intakes", "outcomes", "delta"])
    # Every +1 falls on an intake date and every -1 on a later outcome date, so
    # nothing before the first intake date carries into the running sum.
    running = F.sum("delta").over(
        Window.partitionBy("animal_type").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        joined.select(
            "date",
            "animal_type",
            F.col("intakes").cast("bigint"),
            F.col("outcomes").cast("bigint"),
            running.cast("bigint").alias("in_care"),
        )
        .orderBy("date", "animal_type")
    )
