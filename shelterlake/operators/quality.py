"""Data-quality checks on staging and key checks on the star schema.

All nine staging checks are evaluated in a single aggregation over one scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """Raised when an error-severity check fails."""


@dataclass(frozen=True)
class Check:
    name: str
    bad_rows: Column  # aggregate expression counting bad rows
    severity: str = "error"
    max_bad_rows: int = 0


def _flag_mismatch(flag: str, values) -> Column:
    outcome = F.col("outcome_type")
    return outcome.isNotNull() & (outcome.isin(*values) != F.coalesce(F.col(flag), F.lit(False)))


def _row_checks() -> dict[str, Column]:
    """The conditions of severity error that a single staged row can meet, by check name."""
    return {
        "animal_type is not null": F.col("animal_type").isNull(),
        "animal_type contains only expected values": F.col("animal_type").isNotNull() & ~F.col("animal_type").isin("Dog", "Cat"),
        "length_of_stay_days is not negative": F.col("length_of_stay_days") < 0,
        "outcome_datetime is not earlier than intake_datetime": F.col("outcome_datetime") < F.col("intake_datetime"),
        "is_adopted matches outcome_type": _flag_mismatch("is_adopted", ("Adoption",)),
        "is_transferred matches outcome_type": _flag_mismatch("is_transferred", ("Transfer",)),
        "is_died_or_euthanized matches outcome_type": _flag_mismatch("is_died_or_euthanized", ("Died", "Euthanasia")),
    }


def failed_checks() -> Column:
    """The names of the error checks that a staged row fails, as an array."""
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in _row_checks().items()]))


def staging_checks() -> list[Check]:
    """The nine staging checks, in report order."""
    by_row = [Check(name, F.count_if(bad)) for name, bad in _row_checks().items()]
    return [
        Check("staging.pet_features has rows", F.when(F.count(F.lit(1)) > 0, 0).otherwise(1)),
        by_row[0],
        Check("outcome_type is not null", F.count_if(F.col("outcome_type").isNull()), "warning", 25),
        *by_row[1:],
    ]


def run_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """One row per check: check_name, bad_rows, severity, passed, status; a single pass over ``df``."""
    counts = df.agg(*[c.bad_rows.cast("bigint").alias(f"c{i}") for i, c in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("check_name"),
                F.col(f"c{i}").alias("bad_rows"),
                F.lit(c.severity).alias("severity"),
                F.lit(c.max_bad_rows).cast("bigint").alias("max_bad_rows"),
            )
            for i, c in enumerate(checks)
        ]
    )
    passed = F.col("bad_rows") <= F.col("max_bad_rows")
    return (
        counts.select(F.inline(rows))
        .withColumn("passed", passed)
        .withColumn(
            "status",
            F.when(F.col("passed"), "PASS").when(F.col("severity") == "warning", "WARN").otherwise("FAIL"),
        )
        .select("check_name", "bad_rows", "severity", "passed", "status")
    )


def validate_staging(staging: DataFrame) -> DataFrame:
    """The nine staging checks with status."""
    return run_checks(staging, staging_checks())


def enforce(report_rows) -> dict:
    """Totals of passed and failed checks; raise ``QualityGateError`` when any check is ``FAIL``."""
    rows = list(report_rows)
    failed = [r["check_name"] for r in rows if r["status"] == "FAIL"]
    totals = {
        "passed": sum(1 for r in rows if r["passed"]),
        "failed": sum(1 for r in rows if not r["passed"]),
        "errors": len(failed),
    }
    if failed:
        raise QualityGateError(f"quality gate failed: {', '.join(failed)}")
    return totals


PRIMARY_KEYS = (
    ("dim_animal", "animal_key"),
    ("dim_breed", "breed_key"),
    ("dim_time", "time_key"),
    ("fact_pet_outcomes", "source_row_id"),
)

FOREIGN_KEYS = (
    ("animal_key", "dim_animal"),
    ("breed_key", "dim_breed"),
    ("time_key", "dim_time"),
)


def check_primary_keys(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows minus distinct non-NULL keys, per star-schema table; a fact with a ``source`` is keyed by that as well."""
    parts = [
        tables[name].agg(
            F.lit(name).alias("table_name"),
            F.lit(key).alias("key_column"),
            (F.count(F.lit(1)) - F.count_distinct(key, *[c for c in ("source",) if c in tables[name].columns])).cast("bigint").alias("violations"),
        )
        for name, key in PRIMARY_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL key is missing from its dimension, per key."""
    fact = tables["fact_pet_outcomes"]
    parts = []
    for key, dim in FOREIGN_KEYS:
        orphans = fact.select(key).where(F.col(key).isNotNull()).join(tables[dim].select(key), key, "left_anti")
        parts.append(
            orphans.agg(
                F.lit(key).alias("key_column"),
                F.lit(dim).alias("dimension"),
                F.count(F.lit(1)).cast("bigint").alias("violations"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
