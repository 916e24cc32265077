"""Exploration statistics of the raw export: profile, distribution summaries and encodings.

These are the numbers behind an exploratory notebook's tables and plots,
computed as distributed aggregates. Exact quantiles use Spark's exact
``percentile`` aggregate, whose state is a count per distinct value, so it is
bounded by the resolution of the measured column rather than by row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelterlake.functions.taxonomy import binary_sex, primary_breed
from shelterlake.operators.quantiles import exact_quantiles

HISTOGRAM_BINS = 50
TOP_K = 10


def adopted_rows(raw: DataFrame) -> DataFrame:
    """Raw lines whose outcome type is exactly ``Adoption``."""
    return raw.where(F.col("outcome_type") == "Adoption")


def model_rows(raw: DataFrame) -> DataFrame:
    """Adopted raw lines of exactly ``Dog`` or ``Cat``."""
    return adopted_rows(raw).where(F.col("animal_type").isin("Dog", "Cat"))


def table_profile(raw: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark SQL type, NULL count and the table's row count."""
    fields = raw.schema.fields
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").cast("bigint").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(entries), F.col("_rows").cast("bigint").alias("row_count"))


def first_rows(raw: DataFrame, n: int = 5, order_col: str = "row_order") -> DataFrame:
    """The first ``n`` lines in export order."""
    return raw.orderBy(order_col).limit(n)


def describe_adopted_stay(raw: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles (linear interpolation) and max of adopted stays."""
    v = F.col("time_in_shelter_days")
    stays = adopted_rows(raw).where(v.isNotNull()).select(F.lit(0).alias("all"), v.alias("time_in_shelter_days"))
    figures = stays.agg(
        F.count(v).cast("bigint").alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.lit(0).alias("all"),
    )
    quartiles = exact_quantiles(stays, "all", "time_in_shelter_days", (0.25, 0.5, 0.75)).withColumnRenamed("quantiles", "_q")
    # One row on either side.
    return figures.join(quartiles, "all", "left").select(
        "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max",
    )


def adopted_stay_histogram(raw: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """``bins`` equal-width bins over the observed range, the last bin closed, empty bins kept."""
    v = F.col("time_in_shelter_days")
    stays = adopted_rows(raw).where(v.isNotNull()).select(v.alias("v"))
    lo, hi = stays.agg(F.min("v"), F.max("v")).first()
    spark = raw.sparkSession
    schema = "bin int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    binned = stays.select(
        F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    edges = spark.createDataFrame(
        [(b, lo + b * width, lo + (b + 1) * width) for b in range(bins)], "bin int, lower double, upper double"
    )
    return (
        edges.join(counts, "bin", "left")
        .select("bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
        .orderBy("bin")
    )


def exploration_features(raw: DataFrame) -> DataFrame:
    """Notebook feature table of adopted dogs and cats with primary breed and binary sex."""
    return model_rows(raw).select(
        "row_order",
        "animal_type",
        "color",
        "intake_type",
        "intake_condition",
        F.col("age_upon_intake_years").alias("age_years"),
        "intake_month",
        "intake_weekday",
        "intake_hour",
        "time_in_shelter_days",
        primary_breed(F.col("breed")).alias("primary_breed"),
        binary_sex(F.col("sex_upon_intake")).alias("sex"),
    )


def _ranked_counts(df: DataFrame, column: str, label: str, top: int | None) -> DataFrame:
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    )
    # One task ranks the distinct values of one column, bounded by its vocabulary.
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(F.col("count").desc(), "value")))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select(F.lit(label).alias("column_name"), F.col("value").cast("string"), "count", F.col("rank").cast("int"))


def notebook_value_counts(raw: DataFrame, top: int = TOP_K) -> DataFrame:
    """Value frequencies behind the notebook's counts, with ranks (top lists cut at ``top``)."""
    adopted = adopted_rows(raw)
    models = model_rows(raw)
    feats = exploration_features(raw)
    parts = [
        _ranked_counts(adopted, "animal_type", "animal_type", None),
        _ranked_counts(models, "breed", "breed", top),
        _ranked_counts(feats, "primary_breed", "primary_breed", top),
        _ranked_counts(feats, "sex", "sex", None),
        _ranked_counts(models, "sex_upon_intake", "sex_upon_intake", None),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def median_stay_by_type(raw: DataFrame) -> DataFrame:
    """Exact median adopted stay for dogs and for cats."""
    rows = model_rows(raw)
    medians = exact_quantiles(rows, "animal_type", "time_in_shelter_days", [0.5])
    return (
        rows.select("animal_type").distinct().join(medians, "animal_type", "left")
        .select("animal_type", F.col("quantiles")[0].alias("median_days"))
        .orderBy("animal_type")
    )


def stay_box_stats(raw: DataFrame) -> DataFrame:
    """Per species: quartiles, whiskers within 1.5 IQR, outlier count and value count."""
    v = F.col("time_in_shelter_days")
    stays = model_rows(raw).where(v.isNotNull()).select("animal_type", v.alias("v"))
    quart = exact_quantiles(stays, "animal_type", "v", (0.25, 0.5, 0.75)).withColumnRenamed("quantiles", "q").select(
        "animal_type",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    # ``quart`` has one row per species. Values outside the whiskers are
    # exactly the values outside the fences, so one pass gives all figures.
    figures = stays.join(F.broadcast(quart), "animal_type").groupBy("animal_type").agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo_fence) | (F.col("v") > hi_fence)).cast("bigint").alias("outliers"),
        F.count(F.lit(1)).cast("bigint").alias("count"),
    )
    return (
        quart.join(figures, "animal_type")
        .select("animal_type", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers", "count")
        .orderBy("animal_type")
    )


def dummy_encode(df: DataFrame, columns, out: str) -> DataFrame:
    """Add ``out``: the names ``column=level`` of the dummy variables that are 1 in a row, all others being 0.

    The first level of each column in sorted order has no variable. Only that
    level is looked up, so neither the plan nor any process holds the
    vocabulary, and levels that differ in case stay apart. NULL has no variable.
    """
    text = {c: F.col(c).cast("string") for c in columns}
    first = df.agg(*[F.min(text[c]).alias(c) for c in columns]).first()
    names = [F.when(text[c] != first[c], F.concat(F.lit(f"{c}="), text[c])) if first[c] is not None else F.lit(None).cast("string") for c in columns]
    return df.withColumn(out, F.array_compact(F.array(*names)))


NOTEBOOK_CATEGORIES = ("animal_type", "color", "intake_type", "intake_condition", "intake_weekday", "primary_breed", "sex")


def dummy_encode_features(raw: DataFrame) -> DataFrame:
    """Notebook features with the active dummy variables of their categories, with colour and without."""
    encoded = dummy_encode(exploration_features(raw), NOTEBOOK_CATEGORIES, "dummies")
    without = F.filter("dummies", lambda name: ~name.startswith("color="))
    return encoded.withColumn("dummies_without_color", without).drop(*NOTEBOOK_CATEGORIES)
