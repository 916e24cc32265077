"""How stays end, and how late their outcomes become known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelterlake.functions.datetime import length_of_stay, parse_timestamp
from shelterlake.functions.numeric import ratio_half_up
from shelterlake.functions.text import clean_text, title_case
from shelterlake.operators.staging import ALLOWED_ANIMAL_TYPES
from shelterlake.operators.training_data import HORIZONS


def adoption_chance(staged: DataFrame, windows: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Per species and window, the chances that an animal has been adopted, has left otherwise, or is still in care.

    Adoption competes with all other outcomes, and animals still in care count
    for as long as they could be followed. Each day the share of those at risk
    that is adopted, or leaves otherwise, is taken from what is still in care.

    Rows without an intake time or with an outcome but no usable stay are left
    out. Stays are counted per day first, so a species' days, not its stays, meet in one row.
    """
    known = staged.where("intake_datetime is not null")
    latest = known.agg(F.greatest(F.max("intake_datetime"), F.max("outcome_datetime"))).first()[0]
    in_care = F.col("outcome_datetime").isNull() & F.col("outcome_type").isNull()
    ended = F.col("length_of_stay_days").isNotNull()
    followed = F.when(in_care, length_of_stay(F.col("intake_datetime"), F.lit(latest).cast("timestamp_ntz")))
    days = known.select("animal_type", F.coalesce("length_of_stay_days", followed).alias("day"), ended.alias("ended"), "is_adopted").where("day is not null")
    counted = days.groupBy("animal_type", "day").agg(
        F.count("*").alias("n"), F.count_if(F.col("ended") & F.col("is_adopted")).alias("adopted"), F.count_if(F.col("ended") & ~F.col("is_adopted")).alias("other")
    )
    species = counted.groupBy("animal_type").agg(F.sum("n").alias("stays"), F.sort_array(F.collect_list(F.struct("day", "n", "adopted", "other"))).alias("days"))

    def after_day(state, day):
        moved = lambda n: state["in_care"] * n / state["at_risk"]
        return F.struct(
            (state["at_risk"] - day["n"]).alias("at_risk"), (state["in_care"] - moved(day["adopted"] + day["other"])).alias("in_care"),
            (state["adopted"] + moved(day["adopted"])).alias("adopted"), (state["other"] + moved(day["other"])).alias("other"),
        )

    start = F.struct(F.col("stays").alias("at_risk"), F.lit(1.0).alias("in_care"), F.lit(0.0).alias("adopted"), F.lit(0.0).alias("other"))
    each = species.select("*", F.explode(F.array(*map(F.lit, windows))).alias("window_days"))
    each = each.withColumn("end", F.aggregate(F.filter("days", lambda d: d["day"] <= F.col("window_days")), start, after_day))
    return each.select(
        "animal_type", "window_days", "stays", F.col("end.adopted").alias("adopted_probability"),
        F.col("end.other").alias("other_outcome_probability"), F.col("end.in_care").alias("in_care_probability"),
    )


def update_coverage(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Per month in which updates were exported, how many of the export's open stays they closed first.

    A stay is a pair of animal_id and intake text of dogs and cats, open if no
    line of it has a readable outcome time. Its earliest update with one closes it.
    """
    outcome = parse_timestamp(clean_text(F.col("outcome_datetime")))
    key = ["animal_id", "intake_datetime"]
    lines = raw.where(title_case(clean_text(F.col("animal_type"))).isin(*ALLOWED_ANIMAL_TYPES)).dropna(subset=key)
    open_stays = lines.groupBy(*key).agg(F.count(outcome).alias("outcomes")).where("outcomes = 0").select(*key)
    closing = updates.where(outcome.isNotNull()).groupBy(*key).agg(F.min("exported_at").alias("exported_at"))
    month = [F.year("exported_at").alias("year"), F.month("exported_at").alias("month")]
    # One pass over the stays gives the closed ones per month and, without a month, those never closed.
    stays = open_stays.join(closing, key, "left").groupBy(*month).agg(F.count("*").alias("closed_stays"))
    months = updates.select(*month, F.lit(0).cast("long").alias("closed_stays")).distinct()
    counted = stays.unionByName(months).groupBy("year", "month").agg(F.sum("closed_stays").alias("closed_stays"))
    # From here on there is one row a calendar month.
    everything, so_far = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy(F.col("year").asc_nulls_last(), "month")
    totals = counted.withColumn("open_stays", F.sum(F.coalesce("closed_stays", F.lit(0))).over(everything)).withColumn("to_date", F.sum("closed_stays").over(so_far))
    return totals.where("year is not null").select(
        "year", "month", "open_stays", "closed_stays", ratio_half_up(F.col("closed_stays"), F.col("open_stays"), 4).alias("closed_share"),
        ratio_half_up(F.col("to_date"), F.col("open_stays"), 4).alias("closed_share_to_date"),
    )


def outcome_lag_by_source(stays: DataFrame) -> DataFrame:
    """Per export and species, the mean and exact median of the whole days from intake to outcome.

    The median's state is a count for each number of days, so it stays small however many stays there are.
    """
    lag = F.col("length_of_stay_days")
    return stays.groupBy("source", "animal_type").agg(
        F.count("*").alias("stays"), F.count(lag).alias("stays_with_lag"), F.avg(lag).alias("mean_lag_days"), F.median(lag).alias("median_lag_days")
    )
