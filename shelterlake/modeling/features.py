"""Model features: imputation with exact medians and one-hot encoding.

Fitting gathers only aggregates to Spark's driver (one median per number, one
vocabulary per category); applying them is a plain projection, saved with
the model as part of its ``PipelineModel``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = (
    "animal_type",
    "breed_group",
    "color_primary",
    "sex_upon_intake",
    "age_bucket",
    "intake_type",
    "intake_condition",
)
NUMERIC = (
    "age_in_days",
    "has_name",
    "is_mix",
    "is_puppy_kitten",
    "is_senior",
    "intake_year",
    "intake_month",
    "intake_day",
    "intake_dayofweek",
    "intake_is_weekend",
    "is_summer",
    "is_holiday_season",
)
# The regressor reads the colour text instead of its family.
REGRESSOR_CATEGORICAL = tuple("color" if c == "color_primary" else c for c in CATEGORICAL)


def exact_medians(df: DataFrame, columns) -> dict:
    """Exact median of each column's non-NULL values (mean of the middle two for an even count)."""
    row = df.agg(*[F.percentile(F.col(c).cast("double"), 0.5).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def _sql_literal(value) -> str:
    return "CAST(NULL AS DOUBLE)" if value is None else f"CAST({float(value)!r} AS DOUBLE)"


def filled_name(column: str) -> str:
    """Name of the imputed copy of ``column`` inside a fitted pipeline."""
    return f"{column}__filled"


def imputer_for(df: DataFrame, categorical=CATEGORICAL, numeric=NUMERIC) -> SQLTransformer:
    """A transformer adding filled copies: categories ``Unknown``, numbers the medians of ``df``.

    The medians are frozen into the statement, so the fitted pipeline carries
    them when saved and applies them to any later input.
    """
    medians = exact_medians(df, numeric)
    cols = [f"coalesce(CAST(`{c}` AS STRING), 'Unknown') AS `{filled_name(c)}`" for c in categorical]
    cols += [f"coalesce(CAST(`{c}` AS DOUBLE), {_sql_literal(medians[c])}) AS `{filled_name(c)}`" for c in numeric]
    return SQLTransformer(statement=f"SELECT *, {', '.join(cols)} FROM __THIS__")


def encoder_stages(categorical=CATEGORICAL, numeric=NUMERIC, output: str = "features") -> list:
    """Index categories in byte order, one-hot them with an all-zero slot for unseen values, append numbers."""
    idx = [f"{c}__idx" for c in categorical]
    vec = [f"{c}__vec" for c in categorical]
    return [
        StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True),
        VectorAssembler(inputCols=vec + list(numeric), outputCol=output, handleInvalid="keep"),
    ]


def feature_stages(df: DataFrame, categorical=CATEGORICAL, numeric=NUMERIC) -> list:
    """Imputation fitted on ``df`` followed by the encoding stages over the filled copies."""
    return [
        imputer_for(df, categorical, numeric),
        *encoder_stages([filled_name(c) for c in categorical], [filled_name(c) for c in numeric]),
    ]


def impute_features(training: DataFrame, id_col: str = "source_row_id") -> DataFrame:
    """Categories filled with ``Unknown``, numbers with their exact median over ``training``, as doubles."""
    filled = imputer_for(training).transform(training)
    return filled.select(id_col, *[F.col(filled_name(c)).alias(c) for c in CATEGORICAL + NUMERIC])


def encode_features(imputed: DataFrame, id_col: str = "source_row_id") -> DataFrame:
    """One-hot categories (vocabulary fitted on ``imputed``) followed by the numbers, as an array."""
    model = Pipeline(stages=encoder_stages()).fit(imputed)
    return model.transform(imputed).select(id_col, vector_to_array("features").alias("features"))
