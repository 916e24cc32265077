"""Exact quantiles by selection: values are counted, the counts numbered in ranges, and the wanted ranks picked.

No task holds all distinct values of a group, so it also suits measurements that hardly ever repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelterlake.session import checkpoint_root


def exact_quantiles(df: DataFrame, group: str, value: str, shares: Sequence[float]) -> DataFrame:
    """``(group, quantiles)`` for each group with a non-NULL ``value``: one quantile for each share, interpolated linearly."""
    checkpoint_root(df.sparkSession)
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).agg(F.count("*").alias("n"))
    # Stored, so that both uses below see the same ranges.
    ranges = counts.repartitionByRange("g", "v").withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = ranges.groupBy("g", "part").agg(F.sum("n").alias("size"))
    whole, up_to = Window.partitionBy("g"), Window.partitionBy("g").orderBy("part")
    offsets = sizes.select(
        F.col("g").alias("og"), F.col("part").alias("opart"), (F.sum("size").over(up_to) - F.col("size")).alias("offset"), F.sum("size").over(whole).alias("total")
    )
    placed = ranges.join(offsets, F.col("g").eqNullSafe(F.col("og")) & (F.col("part") == F.col("opart")))
    last = F.col("offset") + F.sum("n").over(Window.partitionBy("g", "part").orderBy("v")) - 1
    placed = placed.select("g", "v", "total", last.alias("last"), (last - F.col("n") + 1).alias("first"))

    def at(rank):
        return F.max(F.when(rank.between(F.col("first"), F.col("last")), F.col("v")))

    found = []
    for share in shares:
        place = F.lit(share) * (F.col("total") - 1)
        found += [at(F.floor(place)), at(F.ceil(place)), F.max(place)]
    picked = placed.groupBy("g").agg(*[f.alias(f"q{i}") for i, f in enumerate(found)])
    quantiles = []
    for i in range(0, len(found), 3):
        low, high, place = (F.col(f"q{i + j}") for j in range(3))
        between = (F.ceil(place) - place) * low + (place - F.floor(place)) * high
        quantiles.append(F.when(F.floor(place) == F.ceil(place), low).otherwise(between))
    return picked.select(F.col("g").alias(group), F.array(*quantiles).alias("quantiles"))
