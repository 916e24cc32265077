"""Text quality: a regularised quadratic discriminant over statistics of whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.llm.storage import pinned, read_table

SHRINKAGE = 0.1
THRESHOLD = 0.3
FOLDS = 5
# Short texts are drawn towards a typical text, as if they had so many more words.
PRIOR_WORDS = 50

COUNTS = ("words", "bytes", "upper", "lower", "symbols", "marks", "shouts", "distinct", "echoes")


def _others(kept: str) -> bytes:
    return bytes(set(range(256)) - set(kept.encode()))


# For each count of characters, the bytes that don't belong to it.
NOT_COUNTED = {
    "upper": _others("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "lower": _others("abcdefghijklmnopqrstuvwxyz"),
    "symbols": _others("#$%&*<>[\\]^`{|}~"),
    "marks": _others(".,;:?"),
    "shouts": _others("!"),
}


def text_counts(text: str | None) -> list[int]:
    """The numbers named in ``COUNTS`` for a whole text; null counts as empty."""
    data = (text or "").encode()
    words = data.split()
    return [
        len(words), len(data), *(len(data.translate(None, rest)) for rest in NOT_COUNTED.values()),
        len(set(words)), sum(map(eq, words, words[1:])),
    ]


def statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``statistics``: seven transformed numbers that describe each whole text."""

    @F.pandas_udf("array<double>")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.array(text_counts(t), float) for t in texts], dtype=object)

    c = {name: F.col("_counts")[i] for i, name in enumerate(COUNTS)}
    a = PRIOR_WORDS
    share = lambda part, whole: F.log((part + 0.02 * a) / (whole + a))
    return docs.withColumn("_counts", counts("text")).withColumn("statistics", F.array(
        F.log((c["bytes"] + 6 * a) / (c["words"] + a)),
        share(c["upper"], c["upper"] + c["lower"]),
        share(c["symbols"], c["words"]),
        share(c["shouts"], c["words"]),
        share(c["marks"], c["words"]),
        F.log((c["distinct"] + a) / (c["words"] + a)),
        share(c["echoes"], c["words"]),
    )).drop("_counts")


N_STATISTICS = 7


@dataclass(frozen=True)
class QualityModel:
    """For class 0 and 1: share of the labelled rows, mean, inverse Cholesky factor, half log determinant.

    ``classes`` is empty where the labels name fewer than two classes; every
    score is then ``base_rate``.
    """

    base_rate: float
    classes: tuple[tuple[float, np.ndarray, np.ndarray, float], ...]

    def score(self, x: Column) -> Column:
        """How likely class 1 is, 0 to 1, from the difference of the two log densities."""
        if not self.classes:
            return F.lit(self.base_rate)
        density = []
        for share, mean, inverse, half_log_det in self.classes:
            centred = [x[i] - float(m) for i, m in enumerate(mean)]
            rows = [reduce(add, (centred[j] * float(v) for j, v in enumerate(row[: i + 1]))) for i, row in enumerate(inverse)]
            density.append(F.lit(float(np.log(share) - half_log_det)) - reduce(add, (z * z for z in rows)) / 2)
        return 1 / (1 + F.exp(F.greatest(F.least(density[0] - density[1], F.lit(700.0)), F.lit(-700.0))))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit on every row of ``labelled(statistics, quality)``; rows with another quality than 0 or 1 are left out.

    Each class's covariance is drawn towards its own diagonal by
    ``shrinkage``. One pass sums up counts and products, so only two rows
    reach this process at any number of labels.
    """
    x = F.col("statistics")
    sums = [F.sum(x[i]) for i in range(N_STATISTICS)]
    products = [F.sum(x[i] * x[j]) for i in range(N_STATISTICS) for j in range(N_STATISTICS)]
    rows = {r["quality"]: r for r in labelled.where("quality in (0, 1)").groupBy("quality").agg(
        F.count("*").alias("n"), F.array(*sums).alias("sums"), F.array(*products).alias("products")
    ).collect()}
    total = sum(r["n"] for r in rows.values())
    if len(rows) < 2:
        return QualityModel(float(1 in rows) if rows else 0.5, ())
    classes = []
    for label in (0, 1):
        n, mean = rows[label]["n"], np.array(rows[label]["sums"]) / rows[label]["n"]
        spread = np.array(rows[label]["products"]).reshape(N_STATISTICS, N_STATISTICS) / n - np.outer(mean, mean)
        spread = (1 - shrinkage) * spread + shrinkage * np.diag(np.diag(spread)) + 1e-3 * np.eye(N_STATISTICS)
        factor = np.linalg.cholesky(spread)
        classes.append((n / total, mean, np.linalg.inv(factor), float(np.log(np.diag(factor)).sum())))
    return QualityModel(rows[1]["n"] / total, tuple(classes))


def _held_out() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % FOLDS == 0


def _fit_on_training_fold(measured: DataFrame, labels: DataFrame) -> QualityModel:
    known = labels.select(F.col("doc_id").alias("labelled_id"), "quality")
    return fit(measured.where(~_held_out()).join(known, F.col("doc_id") == F.col("labelled_id")))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs(doc_id, text)``.

    The model learns from ``labels(doc_id, quality)`` of four fifths of the
    documents; ``held_out`` marks the other fifth, which serves to measure it.
    ``predicted`` is 1 where the score is at least 0.3. Null texts count as
    empty, and empty texts get a score as well. Repeated rows are scored each.
    Without labels every score is 0.5. An empty table gives an empty result.
    """
    measured = pinned(statistics(docs.select("doc_id", "text")).select("doc_id", "statistics"))
    score = _fit_on_training_fold(measured, labels).score(F.col("statistics"))
    return measured.select("doc_id", _held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def keep_good_text(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least 0.3, all their columns unchanged."""
    measured = statistics(docs.select("doc_id", "text")).select("doc_id", "statistics")
    score = _fit_on_training_fold(measured, labels).score(F.col("_measured.statistics"))
    whole = docs.select(F.struct("*").alias("_row"), "text")
    scored = statistics(whole).select("_row", F.struct("statistics").alias("_measured"))
    return scored.where(score >= THRESHOLD).select("_row.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and prediction for every document."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
