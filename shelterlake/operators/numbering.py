"""Dense 1..N numbering of rows in the order of a numeric key, without a one-task window.

The rows are cut into buckets at measured quantiles of the key, so that a few
far keys don't crowd all others together. Each bucket is a partition of its
own and is numbered by a window; a small table of bucket sizes gives it its
offset. The cuts are constants of the plan, so a recomputed task after an
executor loss yields the same numbers.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterlake.session import checkpoint_root

ROWS_PER_BUCKET = 2_000_000


def _cuts(df: DataFrame, order_col: str, buckets: int) -> list[float]:
    """Distinct keys that cut ``df`` into about equal parts, each off by a tenth of a part at most."""
    shares = [i / buckets for i in range(1, buckets)]
    if not shares:
        return []
    found = df.agg(F.percentile_approx(order_col, shares, max(10_000, 10 * buckets))).first()[0]
    return sorted({float(key) for key in found or []})


def dense_positions(
    df: DataFrame,
    order_col: str,
    id_col: str = "source_row_id",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    tiebreak: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``id_col`` = 1-based position of each row when sorted by the integer ``order_col``.

    Rows with equal keys take consecutive positions, ordered by the
    ``tiebreak`` columns if given, else in an unspecified order. NULL keys
    sort last. Rows with equal keys share a task, so the key should be nearly
    unique.
    """
    n = df.count()
    if n == 0:
        return df.withColumn(id_col, F.lit(None).cast("long"))
    # Several buckets per core so the numbering window and the row-level work
    # evaluated after it run in parallel; beyond that, one per rows_per_bucket.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    cuts = _cuts(df, order_col, min(n, max(math.ceil(n / rows_per_bucket), 4 * parallelism)))
    # Bucketizer finds the bucket by binary search; it needs at least one cut.
    splits = [-math.inf, *(cuts or [0.0]), math.inf]
    nulls = len(splits) - 1
    tagged = Bucketizer(splits=splits, inputCol=order_col, outputCol="_bucket", handleInvalid="keep").transform(df)
    tagged = tagged.withColumn("_bucket", F.coalesce("_bucket", F.lit(nulls)).cast("int"))
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # Partitions by number keep adaptive execution from merging the buckets:
    # the rows are small but the work done on them after numbering is not.
    spread = tagged.repartitionById(nulls + 1, F.col("_bucket"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size")).alias("_offset"),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(F.col(order_col).asc_nulls_last(), *tiebreak))
    # ``offsets`` has one row per bucket, and their number is fixed above.
    return (
        spread.withColumn("_rn", within)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_bucket", "_rn", "_offset")
    )


def sorted_positions(df: DataFrame, *order: Column, id_col: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with ``id_col`` = 0-based position, for small rows of any sortable type.

    Spark's range-partitioned sort deals the rows out by measured quantiles.
    The sorted rows are checkpointed, so that every later use sees the same
    partitions, and each partition's offset comes from a table with one row
    per partition.
    """
    checkpoint_root(df.sparkSession)
    shift = 33  # monotonically_increasing_id keeps the partition above these bits
    placed = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    sizes = placed.groupBy(F.shiftright("_place", shift).alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    return (
        placed.join(F.broadcast(offsets), F.shiftright("_place", shift) == F.col("_part"))
        .withColumn(id_col, F.col("_offset") + F.col("_place").bitwiseAND(F.lit((1 << shift) - 1)))
        .drop("_place", "_part", "_offset")
    )
