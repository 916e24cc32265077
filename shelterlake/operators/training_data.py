"""The model table of adopted dogs and cats, and its label base rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterlake.functions.age import PUPPY_KITTEN_DAYS, SENIOR_DAYS
from shelterlake.functions.numeric import ratio_half_up
from shelterlake.functions.taxonomy import add_breed_group, add_color_family, is_mix, normalize_breed
from shelterlake.operators.lookup import with_lookup

HORIZONS = (7, 14, 30, 60)

FILLED_CATEGORIES = (
    "animal_type",
    "breed",
    "color",
    "sex_upon_intake",
    "age_bucket",
    "intake_type",
    "intake_condition",
)

TRAINING_COLUMNS = (
    "source_row_id",
    "animal_type",
    "breed",
    "breed_clean",
    "breed_group",
    "is_mix",
    "color",
    "color_primary",
    "sex_upon_intake",
    "age_upon_intake",
    "age_in_days",
    "age_bucket",
    "has_name",
    "intake_type",
    "intake_condition",
    "intake_year",
    "intake_month",
    "intake_day",
    "intake_dayofweek",
    "intake_is_weekend",
    "is_puppy_kitten",
    "is_senior",
    "is_summer",
    "is_holiday_season",
    "target_days_to_adoption",
) + tuple(f"target_adopted_within_{w}_days" for w in HORIZONS)


class EmptyCohortError(ValueError):
    """Raised when no adopted dog or cat has a usable stay."""


def label_name(window: int) -> str:
    return f"target_adopted_within_{window}_days"


def training_cohort(staging: DataFrame) -> DataFrame:
    """Adopted dogs and cats with a non-NULL, non-negative stay."""
    return staging.where(
        F.col("animal_type").isin("Dog", "Cat")
        & (F.col("outcome_type") == "Adoption")
        & F.col("length_of_stay_days").isNotNull()
        & (F.col("length_of_stay_days") >= 0)
    )


def breed_rules(pairs: DataFrame) -> DataFrame:
    """Standard breed and training breed group of distinct (breed, animal_type) pairs.

    The standard breed gets its own projection so the group rules read it by name.
    """
    with_breed = pairs.withColumn("breed_clean", normalize_breed(F.col("breed")))
    return add_breed_group(with_breed, "breed_clean", "animal_type")


def model_features(rows: DataFrame) -> DataFrame:
    """Filled categories, standard breed, breed group, colour family and 0/1 flags.

    Works on any staged rows; labels are not added here. The breed and colour
    rules run once per distinct value (see ``with_lookup``).
    """
    filled = rows.withColumns({c: F.coalesce(F.col(c), F.lit("Unknown")) for c in FILLED_CATEGORIES})
    grouped = with_lookup(filled, ["breed", "animal_type"], breed_rules, ["breed_clean", "breed_group"])
    grouped = with_lookup(grouped, ["color"], lambda d: add_color_family(d, "color"), ["color_primary"])
    month = F.col("intake_month")
    return grouped.withColumns(
        {
            "is_mix": is_mix(F.col("breed")),
            "has_name": F.coalesce(F.col("has_name"), F.lit(False)).cast("int"),
            "intake_is_weekend": F.coalesce(F.col("intake_is_weekend"), F.lit(False)).cast("int"),
            "is_puppy_kitten": F.coalesce(F.col("age_in_days") < PUPPY_KITTEN_DAYS, F.lit(False)).cast("int"),
            "is_senior": F.coalesce(F.col("age_in_days") >= SENIOR_DAYS, F.lit(False)).cast("int"),
            "is_summer": F.coalesce(month.isin(6, 7, 8), F.lit(False)).cast("int"),
            "is_holiday_season": F.coalesce(month.isin(11, 12), F.lit(False)).cast("int"),
        }
    )


def training_dataset(staging: DataFrame) -> DataFrame:
    """The 29-column training table: features plus the stay and four horizon labels; a ``source`` column is kept in front."""
    feats = model_features(training_cohort(staging)).withColumn(
        "target_days_to_adoption", F.col("length_of_stay_days")
    )
    feats = feats.withColumns(
        {label_name(w): (F.col("target_days_to_adoption") <= w).cast("int") for w in HORIZONS}
    )
    return feats.select(*[c for c in ("source",) if c in staging.columns], *TRAINING_COLUMNS)


def require_rows(df: DataFrame, what: str = "training cohort") -> DataFrame:
    """Raise ``EmptyCohortError`` when ``df`` has no rows."""
    if df.isEmpty():
        raise EmptyCohortError(f"no rows in the {what}")
    return df


def horizon_label_rates(training: DataFrame) -> DataFrame:
    """Per species and horizon: rows, positive labels and their rate (4 dp)."""
    agg = training.groupBy("animal_type").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(label_name(w)).alias(f"p{w}") for w in HORIZONS]
    )
    per_window = F.explode(
        F.array(*[F.struct(F.lit(w).alias("window_days"), F.col(f"p{w}").alias("positives")) for w in HORIZONS])
    )
    return (
        agg.select("animal_type", "rows", per_window.alias("h"))
        .select(
            "animal_type",
            F.col("h.window_days").cast("int").alias("window_days"),
            F.col("rows").cast("bigint"),
            F.col("h.positives").cast("bigint").alias("positives"),
        )
        .withColumn("positive_rate", ratio_half_up(F.col("positives"), F.col("rows"), 4))
        .orderBy("animal_type", "window_days")
    )
