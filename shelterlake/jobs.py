"""Runnable jobs: each takes a session and the folder holding the shelter tables.

A data folder holds one Parquet table per name: ``shelter_stays`` (current
export), ``legacy_stays`` (older export), ``outcome_updates``,
``adoption_requests`` and ``intake_forms``. Every job reads its tables from
there, runs the library's operators and returns a DataFrame. Jobs that make a
layer table (raw, staging, mart, ml) replace it in the catalog and return the
stored rows; models and streams are written below the shared checkpoint folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import logging
import os
import uuid

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.modeling import features as feat
from shelterlake.modeling import scoring, splits, train
from shelterlake.modeling.drift import request_drift as measure_drift
from shelterlake.operators import approx, dedup, history, marts, options, outcomes, profiling, quality, registry, staging
from shelterlake.operators import training_data, warehouse
from shelterlake.plans.warehouse_build import build_star_schema as publish_star_schema
from shelterlake.plans.warehouse_build import build_warehouse as run_build
from shelterlake.plans.warehouse_build import load_exports, log_staging, restore_earlier_version
from shelterlake.session import checkpoint_path, compiled_methods, table_path
from shelterlake.sources.exports import load_csv_export, load_raw_export, read_export
from shelterlake.sources.layers import jdbc_round_trip, replace_table
from shelterlake.streaming import jobs as streams

# Bump when model training changes, so saved models are not reused.
MODEL_VERSION = "2"

log = logging.getLogger("shelterlake.jobs")


# ---------------------------------------------------------------- inputs


def raw_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raw_export(spark, table_path(data_dir, "shelter_stays"))


def raw_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raw_export(spark, table_path(data_dir, "legacy_stays"))


def staging_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging computation over the current export, not materialised."""
    return staging.stage_pet_features(raw_stays(spark, data_dir), "row_order")


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging of the current export, computed once per application and data folder."""
    return staged_stored(spark, data_dir)


def staged_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_pet_features(raw_legacy(spark, data_dir), "line_no")


def training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table's computation over stored staging, not materialised."""
    return training_data.training_dataset(staged_stored(spark, data_dir))


# Tables and models derived once per application and data folder. A stored
# copy serves as long as the export's files stay the same.
_STORED: dict[tuple, object] = {}


def _once(spark: SparkSession, data_dir: str, name: str, build, anew: bool = False):
    key = (spark.sparkContext.applicationId, _data_key(spark, data_dir), name)
    if anew or key not in _STORED:
        _STORED[key] = build()
    return _STORED[key]


def staged_stored(spark: SparkSession, data_dir: str, anew: bool = False) -> DataFrame:
    """The rows of ``staging.pet_features``, written at the first use or ``anew``; later jobs read only the columns they need."""
    build = lambda: replace_table(staging_plan(spark, data_dir), "staging", "pet_features")
    return _once(spark, data_dir, "staging", build, anew)


def training_stored(spark: SparkSession, data_dir: str, anew: bool = False) -> DataFrame:
    """The rows of ``ml.adoption_training_data``, written at the first use or ``anew``; fails if no animal was adopted."""
    build = lambda: replace_table(training_data.require_rows(training(spark, data_dir)), "ml", "adoption_training_data")
    return _once(spark, data_dir, "training", build, anew)


def _digest(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def _folder(data_dir: str) -> str:
    return os.path.abspath(data_dir) if "://" not in data_dir else data_dir


def _data_key(spark: SparkSession, data_dir: str, table: str = "shelter_stays") -> str:
    """Changes with the folder and with the files of a table, by default the current export: their names, sizes and times."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(place, True)
    files = []
    while found.hasNext():
        f = found.next()
        files.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return _digest(_folder(data_dir), *sorted(files))


def star_plan(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The computation of the dimensions and the fact over stored staging, not materialised."""
    s = staged_stored(spark, data_dir)
    animal, breed, time = warehouse.dim_animal(s), warehouse.dim_breed(s), warehouse.dim_time(s)
    fact = warehouse.fact_pet_outcomes(s, animal, breed, time)
    return {"dim_animal": animal, "dim_breed": breed, "dim_time": time, "fact_pet_outcomes": fact}


# ---------------------------------------------------------------- ingest and staging


def ingest_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current export with its missing-value tokens as NULL, stored as ``raw.raw_intakes_outcomes``."""
    stored = replace_table(raw_stays(spark, data_dir), "raw", "raw_intakes_outcomes")
    log.info("raw export: %s rows, %s columns", stored.count(), len(stored.columns))
    return stored


def stage_pet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``staging.pet_features``; lines per species before and after the filter, and duplicates, are logged."""
    stored = staged_stored(spark, data_dir, anew=True)
    log_staging(raw_stays(spark, data_dir), stored)
    return stored


def stage_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Stage a plain CSV export at ``path``, numbered in file order; replaces the raw table and ``staging.pet_features``."""
    raw = replace_table(load_csv_export(spark, path), "raw", "raw_intakes_outcomes")
    log.info("raw export: %s rows, %s columns", raw.count(), len(raw.columns) - 1)
    stored = replace_table(staging.stage_rows(raw), "staging", "pet_features")
    log_staging(raw, stored)
    return stored


def source_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_stays(spark, data_dir).select("row_order")
    return staging.add_source_row_ids(raw, "row_order").select("row_order", "source_row_id")


def scope_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.scope_filter_audit(raw_stays(spark, data_dir))


def quarantine_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons per export line; the quarantined lines are also written to their own table folder."""
    reasons = staging.quarantine_reasons(raw_stays(spark, data_dir), "row_order")
    path = checkpoint_path(spark, "quarantine", _data_key(spark, data_dir))
    reasons.where("quarantined").write.mode("overwrite").parquet(path)
    return reasons


def parse_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelterlake.functions.age import age_bucket, age_in_days
    from shelterlake.functions.text import clean_text

    ages = raw_stays(spark, data_dir).select(clean_text(F.col("age_upon_intake")).alias("age_upon_intake")).distinct()
    days = age_in_days(F.col("age_upon_intake"))
    return ages.select("age_upon_intake", days.alias("age_in_days"), age_bucket(days).alias("age_bucket"))


def header_binding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = {
        "current": raw_stays(spark, data_dir).columns,
        "legacy": raw_legacy(spark, data_dir).columns,
    }
    return spark.createDataFrame(
        staging.header_binding_report(exports), "export string, field string, bound_header string"
    )


def stage_legacy_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging of the older export; the headers bound to its fields are logged."""
    log.info("headers of the older export: %s", staging.bind_headers(raw_legacy(spark, data_dir).columns))
    return staged_legacy(spark, data_dir)


def union_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.union_exports(staged(spark, data_dir), staged_legacy(spark, data_dir))


def merge_outcome_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``staging.pet_features`` by staging with each stay's latest outcome update; unmatched updates are logged.

    Always starts from the export, so the same updates give the same table again.
    """
    updates = read_export(spark, table_path(data_dir, "outcome_updates"))
    raw = raw_stays(spark, data_dir)
    log.info("outcome updates matching no stay: %s", staging.unmatched_updates(raw, updates).count())
    merged = staging.stage_pet_features(staging.apply_outcome_updates(raw, updates), "row_order")
    return replace_table(merged, "staging", "pet_features")


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplicate_count(staged(spark, data_dir))


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging without exact duplicates; the number of rows removed is logged."""
    rows = staged(spark, data_dir)
    log.info("de-duplication removed %s rows", dedup.duplicate_count(rows).first()["duplicate_rows"])
    return dedup.dedupe_keep_first(rows)


def repeated_id_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.repeated_id_stats(staged(spark, data_dir))


def jdbc_transfer_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return jdbc_round_trip(raw_stays(spark, data_dir))


# ---------------------------------------------------------------- quality and star schema


def validate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of the nine checks; how many passed and failed is logged."""
    report = quality.validate_staging(staged(spark, data_dir))
    log.info("quality checks: %s", report.agg(F.count_if("passed").alias("passed"), F.count_if(~F.col("passed")).alias("failed")).first().asDict())
    return report


def dim_animal(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace_table(warehouse.dim_animal(staged(spark, data_dir)), "mart", "dim_animal")


def dim_breed(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace_table(warehouse.dim_breed(staged(spark, data_dir)), "mart", "dim_breed")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace_table(warehouse.dim_time(staged(spark, data_dir)), "mart", "dim_time")


def fact_pet_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace_table(star_plan(spark, data_dir)["fact_pet_outcomes"], "mart", "fact_pet_outcomes")


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_primary_keys(spark, star_plan(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_keys(spark, star_plan(spark, data_dir))


def _warehouse_location(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/versions"


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_star_schema(spark, staged_stored(spark, data_dir), _warehouse_location(spark))["fact_pet_outcomes"]


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the build; the returned table says what was written, the failure if any is in the log."""
    report = run_build(spark, raw_stays(spark, data_dir), _warehouse_location(spark), raise_on_failed_gate=False)
    if report.error is not None:
        spark.sparkContext._jvm.org.apache.log4j.LogManager.getLogger("shelterlake").error(
            f"warehouse build stopped: {report.error}"
        )
    return spark.createDataFrame(report.rows(), "layer string, table_name string, written boolean, row_count bigint")


def _staged_with_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    updates = read_export(spark, table_path(data_dir, "outcome_updates"))
    return staging.stage_pet_features(staging.apply_outcome_updates(raw_stays(spark, data_dir), updates), "row_order")


def _stored_apart(stays: DataFrame) -> DataFrame:
    """``stays`` written below the shared checkpoint folder, so that several tables can be built without staging them again."""
    spark = stays.sparkSession
    path = checkpoint_path(spark, "staged", uuid.uuid4().hex)
    with compiled_methods(spark):
        stays.write.parquet(path)
    return spark.read.parquet(path)


def restore_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema of the export, then with late outcomes, then of the older export by mistake, and return to the second."""
    later = [_stored_apart(stays) for stays in (_staged_with_updates(spark, data_dir), staged_legacy(spark, data_dir))]
    versions = [staged_stored(spark, data_dir), *later]
    return restore_earlier_version(spark, versions, _warehouse_location(spark))


def load_all_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both exports and the late outcomes into one warehouse, with unusable stays set aside; returns the monthly mart."""
    stays = staging.union_exports(_staged_with_updates(spark, data_dir), staged_legacy(spark, data_dir))
    return load_exports(spark, stays, _warehouse_location(spark)).orderBy("outcome_year", "outcome_month", "animal_type")


# ---------------------------------------------------------------- marts and analytics


def build_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly outcomes per species, stored as ``mart.pet_outcome_summary``."""
    stored = replace_table(marts.outcome_summary(staged(spark, data_dir)), "mart", "pet_outcome_summary")
    return stored.orderBy("outcome_year", "outcome_month", "animal_type")


def build_breed_adoption_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adoption figures per breed, stored as ``mart.breed_adoption_summary``."""
    stored = replace_table(marts.breed_adoption_summary(staged(spark, data_dir)), "mart", "breed_adoption_summary")
    return stored.orderBy(F.col("adoption_rate").desc(), "animal_type", "breed")


def adoptions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    star = star_plan(spark, data_dir)
    return marts.adoptions_by_month(star["fact_pet_outcomes"], star["dim_time"])


def outcomes_by_animal(spark: SparkSession, data_dir: str) -> DataFrame:
    star = star_plan(spark, data_dir)
    return marts.outcomes_by_animal(star["fact_pet_outcomes"], star["dim_animal"])


def top_breeds(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    star = star_plan(spark, data_dir)
    return marts.top_breeds(star["fact_pet_outcomes"], star["dim_breed"], limit)


def avg_stay_by_animal(spark: SparkSession, data_dir: str) -> DataFrame:
    star = star_plan(spark, data_dir)
    return marts.avg_stay_by_animal(star["fact_pet_outcomes"], star["dim_animal"])


def adoption_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.adoption_rate_rollup(staged(spark, data_dir))


def monthly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.monthly_net_flow(staged(spark, data_dir))


def daily_shelter_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_shelter_population(staged(spark, data_dir))


def repeat_intake_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.repeat_intake_history(staged(spark, data_dir))


def adoption_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adopted animals that came back, per species and adoption year."""
    return history.adoption_returns(staged(spark, data_dir))


def adoption_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of adoption within each horizon, with other outcomes and animals still in care taken into account."""
    return outcomes.adoption_chance(dedup.dedupe_keep_first(staged(spark, data_dir)))


def update_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many open stays the late outcome updates closed, month by month."""
    return outcomes.update_coverage(raw_stays(spark, data_dir), read_export(spark, table_path(data_dir, "outcome_updates")))


def outcome_lag_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between intake and outcome in the current and the older export."""
    return outcomes.outcome_lag_by_source(union_exports(spark, data_dir))


def animal_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest description, stays and adoptions of every animal in either export."""
    return registry.animal_registry(union_exports(spark, data_dir))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far valid scoring requests differ from the training table, for each model input."""
    checked = scoring.validate_requests(read_export(spark, table_path(data_dir, "adoption_requests")))
    return measure_drift(checked.where("is_valid"), training_stored(spark, data_dir))


def approx_distinct_animals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_animals_by_month(staged(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_stay_quantiles(staged(spark, data_dir))


def approx_top_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_breeds(staged(spark, data_dir))


# ---------------------------------------------------------------- training table and options


def build_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_stored(spark, data_dir, anew=True)


def horizon_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_data.horizon_label_rates(training(spark, data_dir))


def normalize_breed(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelterlake.functions.taxonomy import normalize_breed as rule

    breeds = training_data.training_cohort(staged(spark, data_dir)).select(
        F.coalesce(F.col("breed"), F.lit("Unknown")).alias("breed")
    ).distinct()
    return breeds.select("breed", rule(F.col("breed")).alias("breed_clean"))


def breed_group(spark: SparkSession, data_dir: str) -> DataFrame:
    t = training(spark, data_dir)
    return t.groupBy("animal_type", "breed_clean", "breed_group").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def normalize_color(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelterlake.functions.taxonomy import add_color_family

    colors = training_data.training_cohort(staged(spark, data_dir)).select("color").distinct()
    return add_color_family(colors, "color", "color_primary")


def display_breed(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelterlake.functions.taxonomy import display_breed as rule

    return training(spark, data_dir).select("breed_clean").distinct().select(
        "breed_clean", rule(F.col("breed_clean")).alias("display_breed")
    )


def form_breed_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return options.form_breed_options(training(spark, data_dir))


def export_dropdown_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue, write it as JSON below the checkpoint folder and read it back."""
    catalogue = options.option_catalogue(training(spark, data_dir))
    path = checkpoint_path(spark, "exports", _data_key(spark, data_dir), "dropdown_options")
    options.write_catalogue(catalogue, path)
    back = options.read_catalogue(spark, path)
    log.info("option list sizes: %s", options.catalogue_sizes(back).first().asDict())
    return back


# ---------------------------------------------------------------- exploration


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the raw export; the first five lines are logged."""
    raw = raw_stays(spark, data_dir)
    for row in profiling.first_rows(raw).collect():
        log.info("first lines: %s", row.asDict())
    return profiling.table_profile(raw)


def describe_adopted_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_adopted_stay(raw_stays(spark, data_dir))


def adopted_stay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.adopted_stay_histogram(raw_stays(spark, data_dir))


def notebook_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.notebook_value_counts(raw_stays(spark, data_dir))


def median_stay_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.median_stay_by_type(raw_stays(spark, data_dir))


def stay_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.stay_box_stats(raw_stays(spark, data_dir))


def exploration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.exploration_features(raw_stays(spark, data_dir))


def dummy_encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dummy_encode_features(raw_stays(spark, data_dir))


# ---------------------------------------------------------------- models


def model_dir(spark: SparkSession, data_dir: str) -> str:
    return checkpoint_path(spark, "models", _digest(_data_key(spark, data_dir), MODEL_VERSION))


def classifiers(spark: SparkSession, data_dir: str, params: train.BoostingParams = train.BoostingParams()):
    """The four horizon classifiers and their results, trained once per data folder and reused."""
    mdir = model_dir(spark, data_dir)
    names = [f"adoption_within_{w}_days" for w in training_data.HORIZONS]
    results_path = os.path.join(mdir, "adoption_classifier_results")
    if not train.models_exist(spark, mdir, names + ["adoption_classifier_results"]):
        t = training_stored(spark, data_dir)
        results, _ = train.train_adoption_classifiers(t, mdir, params)
        train.write_metrics_csv(results, results_path)
        spark.createDataFrame([("done",)], "state string").write.mode("overwrite").json(
            os.path.join(mdir, "adoption_classifier_results", "metadata")
        )
    results = spark.read.schema(train.CLASSIFIER_RESULTS_SCHEMA).option("header", True).csv(
        os.path.join(results_path, "*.csv")
    )
    return results, _once(spark, data_dir, f"classifiers:{mdir}", lambda: train.load_classifiers(mdir))


def regressor(spark: SparkSession, data_dir: str, params: train.BoostingParams = train.BoostingParams()):
    """The days regressor and its metrics, trained once per data folder and reused."""
    mdir = model_dir(spark, data_dir)
    metrics_path = os.path.join(mdir, "days_regressor_metrics")
    if not train.models_exist(spark, mdir, ["days_to_adoption", "days_regressor_metrics"]):
        metrics, _ = train.train_days_regressor(training_stored(spark, data_dir), mdir, params)
        metrics.coalesce(1).write.mode("overwrite").parquet(os.path.join(metrics_path, "data"))
        spark.createDataFrame([("done",)], "state string").write.mode("overwrite").json(
            os.path.join(metrics_path, "metadata")
        )
    return spark.read.parquet(os.path.join(metrics_path, "data")), _once(
        spark, data_dir, f"regressor:{mdir}", lambda: train.load_regressor(mdir)
    )


def train_adoption_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifiers(spark, data_dir)[0]


def train_days_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return regressor(spark, data_dir)[0]


def predict_days(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = regressor(spark, data_dir)
    return train.predict_days(model, training(spark, data_dir)).select("source_row_id", "predicted_days")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    t = training_stored(spark, data_dir)
    parts = []
    for w in training_data.HORIZONS:
        label = training_data.label_name(w)
        s = splits.assign_split(t.select("source_row_id", F.col(label).alias("label")), "source_row_id", "label")
        parts.append(s.select(F.lit(w).alias("window_days"), "source_row_id", F.col("label").cast("int"), "split"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    cohort = train.regression_cohort(training(spark, data_dir))
    return splits.assign_split(cohort.select("source_row_id"), "source_row_id", None)


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.impute_features(training(spark, data_dir))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.encode_features(feat.impute_features(training(spark, data_dir)))


def _horizon_test_scores(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    """Test part of each horizon, scored by that horizon's saved classifier (models loaded once)."""
    t = training_stored(spark, data_dir)
    _, models = classifiers(spark, data_dir)
    scored = {}
    for window in training_data.HORIZONS:
        label = training_data.label_name(window)
        s = splits.assign_split(t.select("source_row_id", label), "source_row_id", label)
        test = t.join(s.where(F.col("split") == "test").select("source_row_id"), "source_row_id")
        scored[window] = models[window].transform(test).withColumn("label", F.col(label).cast("double"))
    return scored


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        train.classification_metrics(df).select(F.lit(w).alias("window_days"), "*")
        for w, df in _horizon_test_scores(spark, data_dir).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = [(w, train.roc_auc(df)) for w, df in _horizon_test_scores(spark, data_dir).items()]
    return spark.createDataFrame(rows, "window_days int, roc_auc double")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = regressor(spark, data_dir)
    cohort = train.regression_cohort(training(spark, data_dir))
    s = splits.assign_split(cohort.select("source_row_id"), "source_row_id", None)
    test = cohort.join(s.where(F.col("split") == "test").select("source_row_id"), "source_row_id")
    scored = train.predict_days(model, test).select(
        F.col("target_days_to_adoption").cast("double").alias("actual"), F.col("predicted_days").alias("predicted")
    )
    return train.regression_metrics(scored)


# ---------------------------------------------------------------- requests and scoring


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its errors; rejected requests and their reasons are written aside."""
    checked = scoring.validate_requests(read_export(spark, table_path(data_dir, "adoption_requests")))
    _write_rejected(spark, checked, "request_id", "adoption_requests", data_dir)
    return checked.select("request_id", "errors", "is_valid")


def _write_rejected(spark: SparkSession, checked: DataFrame, id_col: str, name: str, data_dir: str) -> None:
    path = checkpoint_path(spark, "rejected", _data_key(spark, data_dir), name)
    checked.where(~F.col("is_valid")).select(id_col, "errors").write.mode("overwrite").parquet(path)


def score_adoption_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of valid requests; rejected requests and their reasons are written aside."""
    requests = read_export(spark, table_path(data_dir, "adoption_requests"))
    _write_rejected(spark, scoring.validate_requests(requests), "request_id", "adoption_requests", data_dir)
    _, models = classifiers(spark, data_dir)
    return scoring.score_requests(requests, models)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.request_features(read_export(spark, table_path(data_dir, "intake_forms")))


def score_intake_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of accepted forms; rejected forms and their reasons are written aside."""
    requests = request_features(spark, data_dir)
    _write_rejected(spark, scoring.validate_requests(requests, "form_id", dedupe=False), "form_id", "intake_forms", data_dir)
    _, models = classifiers(spark, data_dir)
    return scoring.score_requests(requests, models, id_col="form_id", dedupe=False)


def score_animals_in_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dog and cat without an outcome, scored for each horizon."""
    in_care = staged_stored(spark, data_dir).where(F.col("outcome_datetime").isNull())
    rows = training_data.model_features(in_care.where(F.col("animal_type").isin("Dog", "Cat"))).checkpoint(eager=True)
    _, models = classifiers(spark, data_dir)
    parts = []
    for w, model in sorted(models.items()):
        scored = model.transform(rows).select(
            "source_row_id", F.lit(w).alias("window_days"), vector_to_array("probability")[1].alias("_p")
        )
        parts.append(
            scored.select(
                "source_row_id",
                "window_days",
                (F.col("_p") > 0.5).cast("int").alias("prediction_adopted_within_window"),
                F.round("_p", 4).alias("probability_adopted_within_window"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- streams


def _stream_paths(spark: SparkSession, name: str, data_dir: str, table: str, version: str = "") -> tuple[str, str]:
    """Output and checkpoint of a stream over ``table``.

    A folder of part files keeps them while it grows, so that the next run reads only new files. A
    table of one file can only change by being replaced, which starts anew.
    """
    key = _folder(data_dir) if streams.is_folder(spark, data_dir, table) else _data_key(spark, data_dir, table)
    base = checkpoint_path(spark, "streams", name, _digest(key, version))
    return f"{base}/output", f"{base}/checkpoint"


def _stream_schema(spark: SparkSession, data_dir: str, table: str):
    return read_export(spark, table_path(data_dir, table)).schema


def stream_ingest_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _stream_paths(spark, "ingest_stays", data_dir, "shelter_stays")
    lines = streams.read_table_stream(spark, data_dir, "shelter_stays", _stream_schema(spark, data_dir, "shelter_stays"))
    streams.start_ingest_stays(lines, sink, ckpt).awaitTermination()
    return spark.read.parquet(sink)


def stream_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _stream_paths(spark, "outcome_summary", data_dir, "shelter_stays")
    lines = streams.read_table_stream(spark, data_dir, "shelter_stays", _stream_schema(spark, data_dir, "shelter_stays"))
    streams.start_outcome_summary(lines, sink, ckpt).awaitTermination()
    return spark.read.parquet(sink).orderBy("outcome_year", "outcome_month", "animal_type")


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _stream_paths(spark, "score_requests", data_dir, "adoption_requests", MODEL_VERSION)
    _, models = classifiers(spark, data_dir)
    requests = streams.read_table_stream(spark, data_dir, "adoption_requests", _stream_schema(spark, data_dir, "adoption_requests"))
    streams.start_score_requests(requests, models, sink, ckpt).awaitTermination()
    return streams.read_scores(spark, sink)


def breed_group_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving-side breed group of each distinct (species, breed) among form submissions."""
    from shelterlake.functions.taxonomy import add_breed_group_serving

    forms = read_export(spark, table_path(data_dir, "intake_forms"))
    pairs = forms.groupBy("animal_type", "breed").agg(F.count(F.lit(1)).cast("bigint").alias("forms"))
    return add_breed_group_serving(pairs).select("animal_type", "breed", "breed_group", "forms")
