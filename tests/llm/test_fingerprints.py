"""Fingerprints of texts that repeat one line very often."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelterlake.llm.multiset import fingerprints, likeness


def test_many_equal_lines_stay_like_half_of_them(spark):
    rows = [(1, "\n".join(["One line."] * 40_000)), (2, "\n".join(["One line."] * 20_000))]
    prints = fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    a, b = (prints.where(F.col("doc_id") == i).select(F.col("fingerprint").alias(f"f{i}")) for i in (1, 2))
    assert a.crossJoin(b).select(likeness(F.col("f1"), F.col("f2"))).first()[0] > 0.99
