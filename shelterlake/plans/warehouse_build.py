"""The whole warehouse build as one Spark application.

Order: ingest, stage, quality gate, star schema, both marts, training table.
Staging is written once and every later step reads the stored copy, so the
export is parsed a single time. A failed error check stops the build before
anything downstream is written; the star schema is written to new folders,
checked, and only then registered, so a failed key check leaves the previous
version in place. Rerunning replaces every table with identical rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.operators import dedup, marts, quality, staging, training_data, warehouse
from shelterlake.session import checkpoint_root
from shelterlake.sources.layers import replace_table
from shelterlake.sources.together import TableGroup

log = logging.getLogger("shelterlake.build")

BUILD_TABLES = (
    ("raw", "raw_intakes_outcomes"),
    ("staging", "pet_features"),
    ("mart", "dim_animal"),
    ("mart", "dim_breed"),
    ("mart", "dim_time"),
    ("mart", "fact_pet_outcomes"),
    ("mart", "pet_outcome_summary"),
    ("mart", "breed_adoption_summary"),
    ("ml", "adoption_training_data"),
)


class StarSchemaKeyError(RuntimeError):
    """Raised when a star-schema key check finds violations."""


@dataclass
class BuildReport:
    row_counts: dict = field(default_factory=dict)
    checks: list = field(default_factory=list)
    audit: list = field(default_factory=list)
    duplicates: dict = field(default_factory=dict)
    error: Exception | None = None

    def rows(self):
        return [
            (layer, name, name in self.row_counts, self.row_counts.get(name))
            for layer, name in BUILD_TABLES
        ]


def star_schema(spark: SparkSession, location: str) -> TableGroup:
    """The four star-schema tables, which are only ever published together."""
    return TableGroup(spark, "mart", "star_schema", location)


def build_star_schema(spark: SparkSession, staged: DataFrame, location: str, group: TableGroup | None = None) -> dict[str, DataFrame]:
    """Write the dimensions and fact as a new version, check all keys, then publish the four in one step."""
    group = group or star_schema(spark, location)
    folder = group.begin()
    dims = {"dim_animal": warehouse.dim_animal(staged), "dim_breed": warehouse.dim_breed(staged), "dim_time": warehouse.dim_time(staged)}
    written = group.write(folder, dims)
    written |= group.write(folder, {"fact_pet_outcomes": warehouse.fact_pet_outcomes(staged, *written.values())})
    pk = quality.check_primary_keys(spark, written).collect()
    fk = quality.check_foreign_keys(spark, written).collect()
    bad = [r for r in pk + fk if r["violations"]]
    if bad:
        raise StarSchemaKeyError(f"star schema key violations: {bad}")
    group.publish(folder, written)
    return written


def restore_earlier_version(spark: SparkSession, versions: list[DataFrame], location: str, keep: int = 2) -> DataFrame:
    """Publish a star schema over each of the staged ``versions`` in turn, then return to the last but one.

    After each publication the ``keep`` latest versions stay stored and older ones are removed.
    Returns ``(version, table_name, state, row_count)``: ``current`` is what readers
    see, ``kept`` is stored, ``removed`` isn't any more.
    """
    group, published = star_schema(spark, location), []
    for staged in versions:
        tables = build_star_schema(spark, staged, location, group)
        published.append((group.made[-1], tables))
        group.keep_latest(keep)
    restored, tables = published[-2]
    group.publish(restored, tables)
    rows = []
    for number, (folder, tables) in enumerate(published, 1):
        state = "current" if folder == restored else "kept" if folder in group.made else "removed"
        rows += [(number, name, state, None if state == "removed" else df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, "version int, table_name string, state string, row_count long")


def log_staging(raw: DataFrame, staged: DataFrame) -> tuple[list, dict]:
    """Log and return the lines per species before and after the filter, and the duplicates in staging."""
    audit = staging.scope_filter_audit(raw).collect()
    for r in audit:
        log.info("species %s: %s lines, %s kept", r["animal_type"], r["rows_before"], r["rows_after"])
    duplicates = dedup.duplicate_count(staged).first().asDict()
    log.info("staged rows %(staged_rows)s, surplus duplicate rows %(duplicate_rows)s", duplicates)
    return audit, duplicates


def stage_into_layer(raw_t: DataFrame, report: BuildReport, dedupe: bool = False) -> DataFrame:
    """Replace the staging table and the table of out-of-scope lines; with ``dedupe``,
    the rows before de-duplication are kept as ``pet_features_all``."""
    quarantined = staging.quarantine_reasons(raw_t, "row_order").where("quarantined")
    replace_table(quarantined, "staging", "quarantined_lines")
    staged = replace_table(staging.stage_pet_features(raw_t), "staging", "pet_features_all" if dedupe else "pet_features")
    report.audit, report.duplicates = log_staging(raw_t, staged)
    if dedupe:
        log.info("de-duplication removed %s rows", report.duplicates["duplicate_rows"])
        staged = replace_table(dedup.dedupe_keep_first(staged), "staging", "pet_features")
    return staged


def build_warehouse(
    spark: SparkSession, raw: DataFrame, location: str, dedupe: bool = False, raise_on_failed_gate: bool = True
) -> BuildReport:
    """Run every build step in order, stopping at the first failure; returns what was written.

    De-duplication of staging is off by default so repeated events are kept. A
    failed quality gate raises ``QualityGateError``, so that a scheduled build
    ends with an error. Without ``raise_on_failed_gate`` the report holds it instead.
    """
    report = BuildReport()
    try:
        raw_t = replace_table(raw, "raw", "raw_intakes_outcomes")
        report.row_counts["raw_intakes_outcomes"] = raw_t.count()
        log.info("raw export: %s rows, %s columns", report.row_counts["raw_intakes_outcomes"], len(raw_t.columns))

        staged = stage_into_layer(raw_t, report, dedupe)
        report.row_counts["pet_features"] = staged.count()

        checks = quality.validate_staging(staged).collect()
        report.checks = checks
        totals = {"passed": sum(1 for c in checks if c["passed"]), "failed": sum(1 for c in checks if not c["passed"])}
        log.info("quality checks: %(passed)s passed, %(failed)s failed", totals)
        quality.enforce(checks)

        star = build_star_schema(spark, staged, location)
        for name, df in star.items():
            report.row_counts[name] = df.count()

        summary = replace_table(marts.outcome_summary(staged), "mart", "pet_outcome_summary")
        report.row_counts["pet_outcome_summary"] = summary.count()
        breeds = replace_table(marts.breed_adoption_summary(staged), "mart", "breed_adoption_summary")
        report.row_counts["breed_adoption_summary"] = breeds.count()

        training = training_data.training_dataset(staged)
        training_data.require_rows(training)
        trained = replace_table(training, "ml", "adoption_training_data")
        report.row_counts["adoption_training_data"] = trained.count()
    except quality.QualityGateError as exc:
        if raise_on_failed_gate:
            raise
        report.error = exc  # the report says what was written until then
    return report


def load_exports(spark: SparkSession, stays: DataFrame, location: str) -> DataFrame:
    """Build the whole warehouse from staged ``stays`` of several sources, leaving out rows that fail a quality check.

    ``staging.all_stays`` gets every row with its source and the error checks that it fails,
    ``staging.set_aside_stays`` those that fail any. All others are loaded: into the star
    schema, published together after its keys were checked, both marts and the training table.
    There ``source`` and ``source_row_id`` together identify a row. Every table is replaced, so a
    rerun, also after a stop, gives the same rows. Returns the monthly outcome mart.
    """
    every = replace_table(stays.withColumn("failed_checks", quality.failed_checks()), "staging", "all_stays")
    good = F.size("failed_checks") == 0
    replace_table(every.where(~good), "staging", "set_aside_stays")
    for r in every.groupBy("source").agg(F.count_if(good).alias("loaded"), F.count_if(~good).alias("set_aside")).collect():
        log.info("source %s: %s rows loaded, %s set aside", r["source"], r["loaded"], r["set_aside"])
    loaded = every.where(good).drop("failed_checks")
    build_star_schema(spark, loaded, location)
    replace_table(marts.breed_adoption_summary(loaded), "mart", "breed_adoption_summary")
    replace_table(training_data.require_rows(training_data.training_dataset(loaded)), "ml", "adoption_training_data")
    return replace_table(marts.outcome_summary(loaded), "mart", "pet_outcome_summary")


def merge_outcome_updates(spark: SparkSession, updates: DataFrame) -> DataFrame:
    """Fold outcome updates into the stored warehouse: keep every update seen so far,
    re-stage the raw export with the latest update per stay, and replace staging.

    Running it again with the same updates gives the same staging table. Returns
    the updates that match no stay.
    """
    spark.sql("CREATE DATABASE IF NOT EXISTS `raw`")
    raw_t = spark.table("`raw`.`raw_intakes_outcomes`")
    if spark.catalog.tableExists("raw.outcome_updates"):
        known = spark.table("`raw`.`outcome_updates`")
        updates = known.unionByName(updates).dropDuplicates(["update_id"])
        # Materialise before replacing the table the union reads from.
        checkpoint_root(spark)
        updates = updates.checkpoint(eager=True)
    stored = replace_table(updates, "raw", "outcome_updates")
    merged = staging.apply_outcome_updates(raw_t, stored)
    replace_table(staging.stage_pet_features(merged), "staging", "pet_features")
    unmatched = staging.unmatched_updates(raw_t, stored)
    log.info("outcome updates matching no stay: %s", unmatched.count())
    return unmatched
