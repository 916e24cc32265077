"""Nearest neighbours of embeddings by multi-index hashing: learned binary codes, then exact distances."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.llm.storage import pinned, read_table

SAMPLE_ROWS = 20_000
COVERAGE = 0.97
ROUNDS = 30
ROWS_PER_BLOCK = 50_000
QUERIES_PER_BLOCK = 5_000
SEED = 5

# How many bits differ between two bytes.
BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


@dataclass(frozen=True)
class Codes:
    """Centre and rotation that turn a vector into bits, and the Hamming radius in which neighbours lie."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes for each vector."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, k: int, coverage: float = COVERAGE) -> Codes:
    """Rotate the sample's principal axes so that signs lose as little as possible, and measure the radius.

    The radius holds ``coverage`` of the true ``k`` nearest neighbours of some
    of the sample's vectors within the sample. In the larger table neighbours
    lie nearer, so there it holds more.
    """
    centre = sample.mean(0)
    width = sample.shape[1]
    bits = math.ceil(width / 8) * 8
    random = np.random.default_rng(SEED)
    _, axes = np.linalg.eigh(np.cov((sample - centre).T).reshape(width, width) if len(sample) > 1 else np.eye(width))
    axes = np.hstack([axes[:, ::-1], random.normal(size=(width, bits - width)) / math.sqrt(width)])
    projected = (sample - centre) @ axes
    rotation = np.linalg.qr(random.normal(size=(bits, bits)))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    codes = Codes(centre, axes @ rotation, bits)
    packed, distances = codes.encode(sample), []
    for i in range(0, len(sample), max(1, len(sample) // 200)):
        far = ((sample - sample[i]) ** 2).sum(1)
        far[i] = np.inf
        nearest = np.argsort(far)[: min(k, len(sample) - 1)]
        distances.extend(np.bitwise_count(packed[nearest] ^ packed[i]).sum(1))
    return Codes(centre, codes.rotation, int(np.quantile(distances, coverage, method="higher")) if distances else bits)


class SubstringIndex:
    """The rows of a block by each byte of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[rows], np.arange(257)) for column, rows in zip(codes.T, self.rows)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from ``code`` in at most ``radius`` bits.

        Some byte of such a row differs in at most ``radius`` / number of
        bytes, so only the buckets of so near bytes are opened.
        """
        share = radius // self.codes.shape[1]
        seen = np.zeros(len(self.codes), bool)
        for byte, rows, starts in zip(code, self.rows, self.starts):
            for value in np.flatnonzero(BYTE_DISTANCE[byte] <= share):
                seen[rows[starts[value] : starts[value + 1]]] = True
        found = np.flatnonzero(seen)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(1) <= radius]


def _search(queries: pa.Table, rows: pa.Table, codes: Codes, k: int) -> pa.Table:
    """The nearest ``k`` of a block's rows found for each query of a block."""
    matrix = lambda t: np.stack(t["vector"].to_numpy(zero_copy_only=False)) if len(t) else np.zeros((0, len(codes.centre)))
    ids, vectors = rows["vec_id"].to_numpy(), matrix(rows)
    index = SubstringIndex(codes.encode(vectors))
    query_vectors = matrix(queries)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    wide = codes.rotation.shape[1]
    for query, vector, code in zip(queries["vec_id"].to_numpy(), query_vectors, codes.encode(query_vectors)):
        radius = codes.radius
        while True:
            near = index.within(code, radius)
            near = near[ids[near] != query]
            if len(near) >= k or radius >= wide:
                break
            radius = min(wide, radius + index.codes.shape[1])
        score = np.sqrt(((vectors[near] - vector) ** 2).sum(1))
        best = np.lexsort((ids[near], score))[:k]
        out.append((np.full(len(best), query), ids[near][best], score[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table({"query_id": columns[0].astype("int64"), "vec_id": columns[1].astype("int64"), "score": columns[2].astype(float)})


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, vector)``, in double precision, of all vectors that are neither null nor zero nor hold a null or non-finite number."""
    vector = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall(vector, lambda x: F.coalesce(finite(x), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    return embeddings.where(F.col("vec_id").isNotNull() & usable).select("vec_id", vector.alias("vector"))


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query row the ``k`` nearest other rows found, by Euclidean distance.

    ``embeddings`` has vec_id and embedding. The codes are learned from at
    most ``SAMPLE_ROWS`` rows; all rows are indexed. Rows and queries are
    dealt into blocks of about ``ROWS_PER_BLOCK`` and ``QUERIES_PER_BLOCK``,
    and each block of queries meets each block of rows in a task of its own,
    which gives back only ``k`` rows for each query.

    Vectors that are null, zero, or hold a null or non-finite number take no
    part. If fewer than ``k`` rows lie within the radius, it grows until
    enough are found, so only a small table gives fewer. Ties go to the
    smaller vec_id. Rows that share a vec_id are candidates each, but not for
    each other. All vectors have the same length. An empty table gives an
    empty result.
    """
    rows = pinned(usable_vectors(embeddings))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    if sample.empty:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = learn_codes(np.stack(sample), k)
    queries = rows.where(is_query)
    row_blocks = math.ceil(rows.count() / ROWS_PER_BLOCK)
    query_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    block = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(SEED)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select("*", block(row_blocks).alias("row_block"), every(query_blocks).alias("query_block"))
    queries = queries.select("*", block(query_blocks).alias("query_block"), every(row_blocks).alias("row_block"))
    pair = ["row_block", "query_block"]
    found = queries.groupBy(*pair).cogroup(rows.groupBy(*pair)).applyInArrow(
        lambda q, r: _search(q, r, codes, k), "query_id long, vec_id long, score double"
    )
    best = F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("place", "b"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "b.vec_id", "b.score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
