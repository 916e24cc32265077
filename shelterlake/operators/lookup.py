"""Evaluate expensive per-value rules once per distinct value and join the result back.

Free-text columns such as breed and colour have a vocabulary far smaller than
the number of rows, so the rules run over the distinct values only. The
mapping is broadcast when its measured row count is within ``max_rows``;
larger mappings fall back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def with_lookup(
    df: DataFrame,
    keys: list[str],
    build: Callable[[DataFrame], DataFrame],
    outputs: list[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``outputs`` computed by ``build`` over the distinct ``keys`` (NULL keys match NULL)."""
    distinct = df.select(*keys).distinct()
    mapping = build(distinct).select(*[F.col(k).alias(f"_lk_{k}") for k in keys], *outputs)
    if mapping.count() <= max_rows:
        mapping = F.broadcast(mapping)
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(mapping[f"_lk_{k}"])
        cond = term if cond is None else cond & term
    return df.join(mapping, cond, "left").drop(*[f"_lk_{k}" for k in keys])
