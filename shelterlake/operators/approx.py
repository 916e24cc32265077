"""Approximate summaries with fixed-size, mergeable state per group.

Sketch aggregates combine partial states inside each task, so neither the
shuffle nor any task grows with the number of distinct animals or stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog with 2^14 buckets: about 0.8% relative standard error, and
# exact (list and set modes) for small groups.
HLL_LG_K = 14
# Rank error of the quantile summaries is 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1_000
QUANTILES = (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9))


def approx_distinct_animals_by_month(staging: DataFrame) -> DataFrame:
    """Estimated distinct animal ids per outcome year, month and species."""
    keyed = staging.where(
        F.col("outcome_year").isNotNull()
        & F.col("outcome_month").isNotNull()
        & F.col("animal_type").isNotNull()
        & F.col("animal_id").isNotNull()
    )
    return (
        keyed.groupBy("outcome_year", "outcome_month", "animal_type")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("animal_id", HLL_LG_K)).cast("double").alias("distinct_animals_estimate"))
        .orderBy("outcome_year", "outcome_month", "animal_type")
    )


def approx_stay_quantiles(staging: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quartiles and 90th percentile of stay per species."""
    stays = staging.where(F.col("length_of_stay_days").isNotNull())
    q = F.percentile_approx("length_of_stay_days", [p for _, p in QUANTILES], accuracy)
    return (
        stays.groupBy("animal_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
        .select("animal_type", "n", *[F.col("q")[i].cast("int").alias(name) for i, (name, _) in enumerate(QUANTILES)])
        .orderBy("animal_type")
    )


def approx_top_breeds(staging: DataFrame, share: float = 0.01) -> DataFrame:
    """Breeds holding at least ``share`` of adoptions, with their adoption counts.

    Counts are exact: the per-breed partial aggregate is already bounded by the
    breed vocabulary, so no sketch is needed to keep the shuffle small.
    """
    adopted = staging.where(F.col("is_adopted") & F.col("breed").isNotNull())
    counts = adopted.groupBy("breed").agg(F.count(F.lit(1)).alias("c"))
    total = counts.agg(F.sum("c")).first()[0] or 0
    return (
        counts.where(F.col("c") >= F.lit(share * total))
        .select("breed", F.col("c").cast("double").alias("adoption_estimate"))
        .orderBy(F.col("adoption_estimate").desc(), "breed")
    )
