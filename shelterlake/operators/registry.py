"""One master record for each animal, merged field by field from all its stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BULK_PLACEHOLDER = "A000000000"
DESCRIPTION = ("name", "animal_type", "breed", "color", "sex_upon_intake")


def animal_registry(stays: DataFrame) -> DataFrame:
    """One row for each ``animal_id`` of both exports' staged stays.

    Each part of the description is the latest one known. Later intakes win, then the
    current export, then the larger row id; a missing intake time counts as earliest. An intake counts
    once however many lines tell of it. Rows without an id, or with that of
    bulk intakes, are left out.
    All figures combine inside tasks before the shuffle.
    """
    known = stays.where(F.col("animal_id") != BULK_PLACEHOLDER)
    current = F.col("source") == "current"
    rank = F.struct("intake_datetime", current.alias("current"), "source_row_id")  # NULL comes before all times
    # Lines of one intake are merged first, which leaves one row an intake to count.
    intakes = known.groupBy("animal_id", "intake_datetime").agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(rank.alias("rank"), c))).alias(c) for c in DESCRIPTION],
        F.max(F.struct(rank.alias("rank"), F.col("outcome_datetime").isNull().alias("in_care"))).alias("in_care"),
        F.max("is_adopted").alias("adopted"), F.max(current).alias("in_current"), F.max(~current).alias("in_legacy"),
    )
    return intakes.groupBy("animal_id").agg(
        *[F.max(c)[c].alias(c) for c in DESCRIPTION],
        F.max("in_care")["in_care"].alias("in_care"),
        F.count("intake_datetime").alias("stays"),
        F.count_if(F.col("adopted") & F.col("intake_datetime").isNotNull()).alias("adoptions"),
        F.min("intake_datetime").alias("first_intake"), F.max("intake_datetime").alias("last_intake"),
        F.max("in_current").alias("in_current"), F.max("in_legacy").alias("in_legacy"),
    )
