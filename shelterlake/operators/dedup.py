"""Duplicate and repeated-id statistics over staging, and keep-first de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterlake.operators.staging import STAGING_NAMES

CONTENT_COLUMNS = tuple(c for c in STAGING_NAMES if c != "source_row_id")


def duplicate_count(staging: DataFrame) -> DataFrame:
    """Staged rows, distinct rows over the 32 content columns (NULL equal to NULL) and surplus copies."""
    groups = staging.groupBy(*CONTENT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("staged_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def dedupe_keep_first(staging: DataFrame) -> DataFrame:
    """Exact duplicates over the 32 content columns removed, keeping the smallest row id."""
    return (
        staging.groupBy(*CONTENT_COLUMNS)
        .agg(F.min("source_row_id").alias("source_row_id"))
        .select(*STAGING_NAMES)
    )


def repeated_id_stats(staging: DataFrame) -> DataFrame:
    """Rows whose id occurs more than once (NULL ids as one value) and distinct non-NULL ids."""
    per_id = staging.groupBy("animal_id").agg(F.count(F.lit(1)).alias("_n"))
    any_id = F.count("animal_id") > 0
    return per_id.agg(
        F.when(any_id, F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))).cast("bigint").alias("rows_with_shared_id"),
        F.when(any_id, F.count("animal_id")).cast("bigint").alias("distinct_ids"),
    )
