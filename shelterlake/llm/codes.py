"""Finding 64-bit codes that differ in few bits, with a pigeonring filter; DataFrame functions only.

The 64 bits form a ring of ``max_bits + 1`` segments. If two codes differ in at
most ``max_bits`` bits, then from some segment on every chain of consecutive
segments stays within its share of the budget: the first has no difference, the
first two at most one, the first three at most two. So the join key is a whole
first segment and one equal half of the second (one difference leaves one of
the halves equal), and the longer chains are tested before the full distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(code: Column, start: int, width: int) -> Column:
    """``width`` bits of a 64-bit code from bit ``start`` on, wrapping round at the end."""
    low = F.shiftrightunsigned(code, start)
    if start + width > 64:
        low = low.bitwiseOR(F.shiftleft(code, 64 - start))
    return low.bitwiseAND(F.lit((1 << width) - 1))


def with_probes(df: DataFrame, max_bits: int) -> DataFrame:
    """Each row of ``df`` once for each join key of its ``simhash``, as ``turn`` and ``key``; ``max_bits`` lies between 1 and 15."""
    if not 1 <= max_bits <= 15:
        raise ValueError("max_bits must lie between 1 and 15")
    parts = max_bits + 1
    width = 64 // parts
    half = width // 2
    keys = []
    for i in range(parts):
        first = _segment(F.col("simhash"), i * width, width)
        second = (i + 1) % parts * width
        for part, (start, bits) in enumerate(((second, half), (second + half, width - half))):
            key = F.shiftleft(first, bits).bitwiseOR(_segment(F.col("simhash"), start, bits))
            keys.append(F.struct(F.lit(2 * i + part).alias("turn"), key.alias("key")))
    return df.select("*", F.explode(F.array(*keys)).alias("_probe")).select("*", "_probe.turn", "_probe.key").drop("_probe")


def are_near(a: Column, b: Column, turn: Column, max_bits: int) -> Column:
    """Whether two codes that share a key of ``turn`` differ in at most ``max_bits`` bits, tested chain by chain."""
    parts = max_bits + 1
    width = 64 // parts
    differing = a.bitwiseXOR(b)
    in_budget = F.lit(False)
    for i in range(parts):
        within = turn.isin(2 * i, 2 * i + 1)
        for length in range(2, parts):
            within &= F.bit_count(_segment(differing, i * width, length * width)) <= length * max_bits // parts
        in_budget |= within
    return in_budget & (F.bit_count(differing) <= max_bits)


def similar_codes(codes: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``(a, b)``, a < b, of the distinct numbers in ``codes.simhash`` that differ in at most ``max_bits`` bits."""
    probes = with_probes(codes.select("simhash"), max_bits)
    left, right = probes.alias("l"), probes.alias("r")
    a, b = F.col("l.simhash"), F.col("r.simhash")
    same_key = (F.col("l.turn") == F.col("r.turn")) & (F.col("l.key") == F.col("r.key"))
    pairs = left.join(right, same_key & (a < b) & are_near(a, b, F.col("l.turn"), max_bits))
    return pairs.select(a.alias("a"), b.alias("b")).distinct()


def codes_with_neighbours(codes: DataFrame, max_bits: int) -> DataFrame:
    """The numbers in ``codes.simhash`` that have another one within ``max_bits`` bits, each once."""
    probes = with_probes(codes.select("simhash"), max_bits)
    left, right = probes.alias("l"), probes.alias("r")
    a, b = F.col("l.simhash"), F.col("r.simhash")
    same_key = (F.col("l.turn") == F.col("r.turn")) & (F.col("l.key") == F.col("r.key"))
    return left.join(right, same_key & (a != b) & are_near(a, b, F.col("l.turn"), max_bits), "left_semi").select("simhash").distinct()
