"""How far scoring requests have moved away from the data the models learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterlake.modeling.features import CATEGORICAL, NUMERIC


def _values(df: DataFrame, side: str) -> DataFrame:
    """``(feature, text, number, n)`` with how often each value of each model input occurs, in one pass over ``df``."""

    def entry(name: str, text: Column, number: Column) -> Column:
        return F.struct(F.lit(name).alias("feature"), text.cast("string").alias("text"), number.cast("double").alias("number"))

    none = F.lit(None)
    inputs = [entry(c, F.col(c), none) for c in CATEGORICAL] + [entry(c, none, F.col(c)) for c in NUMERIC]
    return df.select(F.inline(F.array(*inputs))).groupBy("feature", "text", "number").agg(F.count("*").alias(side))


def request_drift(accepted: DataFrame, training: DataFrame) -> DataFrame:
    """Per model input, the distance between its values in ``accepted`` requests and in ``training`` rows, from 0 to 1.

    For a category it is half the sum of the differences between the shares of each value, for a number
    the largest difference between the shares of rows up to a value. Missing
    values are ignored, and the distance is NULL where a side has no value.
    ``unseen_requests`` counts the requests whose value occurs in no training row.
    """
    sides = ("requests", "rows")
    value = ["feature", "text", "number"]
    both = _values(accepted, "requests").withColumn("rows", F.lit(0)).unionByName(_values(training, "rows").withColumn("requests", F.lit(0)))
    counted = both.groupBy(*value).agg(*[F.sum(s).alias(s) for s in sides])
    # The windows run over distinct values, of which a number has few.
    present = F.col("text").isNotNull() | F.col("number").isNotNull()
    whole, up_to = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("number")
    filled = {s: F.when(present, F.col(s)).otherwise(0) for s in sides}
    shares = counted.withColumns(
        {f"{s}_share": filled[s] / F.nullif(F.sum(filled[s]).over(whole), F.lit(0)) for s in sides}
        | {f"{s}_up_to": F.sum(filled[s]).over(up_to) / F.nullif(F.sum(filled[s]).over(whole), F.lit(0)) for s in sides}
    )
    apart = F.sum(F.abs(F.col("requests_share") - F.col("rows_share"))) / 2
    gap = F.max(F.abs(F.col("requests_up_to") - F.col("rows_up_to")))
    return shares.groupBy("feature").agg(
        F.sum("requests").alias("requests"), F.sum(F.when(F.col("rows") == 0, F.col("requests")).otherwise(0)).alias("unseen_requests"),
        F.when(F.col("feature").isin(*CATEGORICAL), apart).otherwise(gap).alias("drift"),
    )
