"""Exact, seeded train/test splits that do not depend on partitioning.

Each row gets a 60-bit key from ``md5("<seed>:<id>")``. Within each stratum
the rows with the smallest keys, up to the stratum's quota, form the test
part. Positions come from ``dense_positions``, whose buckets are equal shares
of the rows in the order of that key, so every task gets as many and no
stratum is sorted in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterlake.operators.numbering import dense_positions

TEST_FRACTION = 0.2
SEED = 42


def split_key(id_col: Column, seed: int = SEED) -> Column:
    """Deterministic 60-bit hash of the seed and the row id."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def holdout_quotas(label_counts: dict, test_fraction: float = TEST_FRACTION) -> dict:
    """Test rows per label: ceil(fraction * n) shared by largest remainder, ties to the smaller label."""
    n = sum(label_counts.values())
    total = math.ceil(test_fraction * n - 1e-9)
    if n == 0:
        return {k: 0 for k in label_counts}
    shares = {k: total * c / n for k, c in label_counts.items()}
    quotas = {k: math.floor(s) for k, s in shares.items()}
    left = total - sum(quotas.values())
    order = sorted(label_counts, key=lambda k: (-(shares[k] - quotas[k]), k))
    for k in order[:left]:
        quotas[k] += 1
    return quotas


def assign_split(
    df: DataFrame,
    id_col: str,
    label_col: str | None = None,
    seed: int = SEED,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Add ``split`` (``train``/``test``): exactly ceil(fraction * n) test rows, shared across label values."""
    keyed = df.withColumn("_h", split_key(F.col(id_col), seed))
    if label_col is None:
        counts = {None: keyed.count()}
    else:
        counts = {r[0]: r[1] for r in keyed.groupBy(label_col).count().collect()}
    quotas = holdout_quotas(counts, test_fraction)
    parts = []
    for label, quota in quotas.items():
        if label_col is None:
            stratum = keyed
        elif label is None:
            stratum = keyed.where(F.col(label_col).isNull())
        else:
            stratum = keyed.where(F.col(label_col) == label)
        ranked = dense_positions(stratum, "_h", "_pos", tiebreak=(id_col,))
        parts.append(ranked.withColumn("split", F.when(F.col("_pos") <= quota, "test").otherwise("train")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("_h", "_pos")
