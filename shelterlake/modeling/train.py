"""Boosted-tree models of adoption timing, their hold-out metrics and persistence.

One classifier per horizon answers "adopted within W days, given an
adoption"; one regressor predicts days to adoption on the log scale. The four
horizons are boosted two at a time, which keeps the cluster busy while the
tree levels of one fit wait on one another.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.modeling.features import NUMERIC, REGRESSOR_CATEGORICAL, feature_stages
from shelterlake.modeling.splits import assign_split
from shelterlake.operators.training_data import HORIZONS, label_name, require_rows
from shelterlake.session import checkpoint_root


@dataclass(frozen=True)
class BoostingParams:
    """Boosting settings shared by the classifiers and the regressor."""

    max_iter: int = 300
    step_size: float = 0.05
    max_depth: int = 6
    min_rows_per_leaf: int = 20
    max_bins: int = 255
    seed: int = 42


# Rows per partition of a cached training set; boosting runs one job per tree
# level, so tiny partitions cost more in scheduling than they save.
ROWS_PER_TRAINING_PARTITION = 200_000


def _sized(df: DataFrame, rows: int) -> DataFrame:
    """Repartition to a count that follows the row count."""
    return df.repartition(max(1, -(-rows // ROWS_PER_TRAINING_PARTITION)))


def classification_metrics(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Accuracy and positive-class precision, recall and F1 in one pass; 0 when a ratio is undefined."""
    y = F.col(label_col).cast("int")
    p = F.col(prediction_col).cast("int")
    counts = scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == p).alias("correct"),
    )
    zero = F.lit(0.0)
    precision = F.coalesce(F.try_divide("tp", F.col("tp") + F.col("fp")), zero)
    recall = F.coalesce(F.try_divide("tp", F.col("tp") + F.col("fn")), zero)
    f1 = F.coalesce(F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), zero)
    return counts.select(
        F.coalesce(F.try_divide("correct", "n"), zero).cast("double").alias("accuracy"),
        precision.cast("double").alias("precision"),
        recall.cast("double").alias("recall"),
        f1.cast("double").alias("f1_score"),
    )


def roc_auc(scored: DataFrame, label_col: str = "label", probability_col: str = "probability") -> float:
    """Exact, tie-aware area under the ROC curve of the positive-class probability."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=probability_col, labelCol=label_col, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored.withColumn(label_col, F.col(label_col).cast("double"))))


def regression_metrics(scored: DataFrame, actual_col: str = "actual", predicted_col: str = "predicted") -> DataFrame:
    """MAE, RMSE and R squared of predictions against actual values."""
    err = F.col(predicted_col) - F.col(actual_col)
    return scored.agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.var_pop(actual_col) * F.count(F.lit(1)))).alias("r2"),
    )


def _classifier(params: BoostingParams, label: str) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features",
        labelCol=label,
        maxIter=params.max_iter,
        stepSize=params.step_size,
        maxDepth=params.max_depth,
        minInstancesPerNode=params.min_rows_per_leaf,
        maxBins=params.max_bins,
        seed=params.seed,
        checkpointInterval=10,
    )


@dataclass(frozen=True)
class HorizonRows:
    """The persisted features and labels of one horizon's training part, its test part, and the fitted feature stages."""

    window: int
    train: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int
    features: PipelineModel


def split_horizon(training: DataFrame, window: int, params: BoostingParams) -> HorizonRows:
    """Split the training table for one horizon, fit the features and encode the training part."""
    label = label_name(window)
    split = assign_split(training.select("source_row_id", label), "source_row_id", label, seed=params.seed)
    # Stored, as the plan of the split would be part of every later one.
    checkpoint_root(training.sparkSession)
    data = training.join(split.select("source_row_id", "split").checkpoint(), "source_row_id")
    data = data.withColumn("label", F.col(label).cast("double"))
    sizes = {r["split"]: r["count"] for r in data.groupBy("split").count().collect()}
    train_rows, test_rows = sizes.get("train", 0), sizes.get("test", 0)
    train = _sized(data.where(F.col("split") == "train"), train_rows).persist()
    try:
        features = Pipeline(stages=feature_stages(train)).fit(train)
        encoded = features.transform(train).select("features", "label").persist()
        encoded.count()
    finally:
        train.unpersist()
    return HorizonRows(window, encoded, data.where(F.col("split") == "test"), train_rows, test_rows, features)


def boost_horizon(rows: HorizonRows, params: BoostingParams) -> PipelineModel:
    """Fit the classifier of one horizon; the model includes the feature stages."""
    return PipelineModel([*rows.features.stages, _classifier(params, "label").fit(rows.train)])


def evaluate_horizon(rows: HorizonRows, model: PipelineModel, model_dir: str | None) -> tuple:
    """The metrics row of one horizon's classifier, which is saved below ``model_dir``."""
    scored = model.transform(rows.test)
    m = classification_metrics(scored).first()
    auc = roc_auc(scored)
    path = None
    if model_dir:
        path = os.path.join(model_dir, f"adoption_within_{rows.window}_days")
        model.write().overwrite().save(path)
    return (label_name(rows.window), rows.window, round(m["accuracy"], 4), round(m["precision"], 4), round(m["recall"], 4),
            round(m["f1_score"], 4), round(auc, 4), rows.train_rows, rows.test_rows, path)


CLASSIFIER_RESULTS_SCHEMA = (
    "target string, window_days int, accuracy double, precision double, recall double, f1_score double, "
    "roc_auc double, train_rows bigint, test_rows bigint, model_path string"
)


def train_adoption_classifiers(
    training: DataFrame,
    model_dir: str | None = None,
    params: BoostingParams = BoostingParams(),
    windows=HORIZONS,
    parallelism: int = 2,
):
    """Fit one classifier per horizon; returns (results DataFrame, {window: model}).

    Only boosting runs for ``parallelism`` horizons at once. Splitting, fitting
    the features and evaluating have large plans, which would fill the memory
    of Spark's driver if all horizons were planned together.
    """
    require_rows(training, "training table")
    missing = [label_name(w) for w in windows if label_name(w) not in training.columns]
    if missing:
        raise ValueError(f"labels absent from the training table: {missing}")
    horizons = []
    try:
        for w in windows:
            horizons.append(split_horizon(training, w, params))
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(windows)))) as pool:
            models = list(pool.map(lambda rows: boost_horizon(rows, params), horizons))
    finally:
        for rows in horizons:
            rows.train.unpersist()
    results = [evaluate_horizon(rows, model, model_dir) for rows, model in zip(horizons, models)]
    spark = training.sparkSession
    return spark.createDataFrame(results, CLASSIFIER_RESULTS_SCHEMA), dict(zip(windows, models))


def write_metrics_csv(results: DataFrame, path: str) -> None:
    """Write the per-horizon results as one CSV file with a header."""
    results.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def load_classifiers(model_dir: str, windows=HORIZONS) -> dict:
    """Load each horizon's saved pipeline once."""
    return {w: PipelineModel.load(os.path.join(model_dir, f"adoption_within_{w}_days")) for w in windows}


def regression_cohort(training: DataFrame) -> DataFrame:
    """Training rows with a non-NULL, non-negative target; fails when none remain."""
    t = F.col("target_days_to_adoption")
    return require_rows(training.where(t.isNotNull() & (t >= 0)), "regression cohort")


def train_days_regressor(training: DataFrame, model_dir: str | None = None, params: BoostingParams = BoostingParams()):
    """Fit the log-scale days regressor on a seeded 80/20 split; returns (metrics DataFrame, model)."""
    cohort = regression_cohort(training)
    split = assign_split(cohort.select("source_row_id"), "source_row_id", None, seed=params.seed)
    data = cohort.join(split, "source_row_id").withColumn("log_days", F.log1p(F.col("target_days_to_adoption")))
    sizes = {r["split"]: r["count"] for r in data.groupBy("split").count().collect()}
    train_rows, test_rows = sizes.get("train", 0), sizes.get("test", 0)
    train = _sized(data.where(F.col("split") == "train"), train_rows).persist()
    try:
        test = data.where(F.col("split") == "test")
        regressor = GBTRegressor(
            featuresCol="features",
            labelCol="log_days",
            lossType="squared",
            maxIter=params.max_iter,
            stepSize=params.step_size,
            maxDepth=params.max_depth,
            minInstancesPerNode=params.min_rows_per_leaf,
            maxBins=params.max_bins,
            seed=params.seed,
            checkpointInterval=10,
        )
        model = Pipeline(stages=[*feature_stages(train, REGRESSOR_CATEGORICAL, NUMERIC), regressor]).fit(train)
        scored = predict_days(model, test).select(
            F.col("target_days_to_adoption").cast("double").alias("actual"), F.col("predicted_days").alias("predicted")
        )
        m = regression_metrics(scored).first()
    finally:
        train.unpersist()
    if model_dir:
        model.write().overwrite().save(os.path.join(model_dir, "days_to_adoption"))
    spark = training.sparkSession
    metrics = spark.createDataFrame(
        [(train_rows, test_rows, float(m["mae"]), float(m["rmse"]), None if m["r2"] is None else float(m["r2"]))],
        "train_rows bigint, test_rows bigint, mae double, rmse double, r2 double",
    )
    return metrics, model


def load_regressor(model_dir: str) -> PipelineModel:
    return PipelineModel.load(os.path.join(model_dir, "days_to_adoption"))


def predict_days(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_days``: exp(p) - 1 of the log-scale prediction, clipped at 0."""
    return model.transform(rows).withColumn(
        "predicted_days", F.greatest(F.expm1(F.col("prediction")), F.lit(0.0))
    )


def models_exist(spark: SparkSession, model_dir: str, names) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in names:
        p = jvm.org.apache.hadoop.fs.Path(os.path.join(model_dir, name, "metadata"))
        if not p.getFileSystem(conf).exists(p):
            return False
    return True
