"""Near-duplicate documents: SimHash fingerprints linked by pigeonring-filtered search."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.llm.codes import similar_codes
from shelterlake.llm.components import connected_components
from shelterlake.llm.storage import pinned, read_table

SHINGLE_WORDS = 3
MAX_BITS = 3

# The five multipliers that define the 64-bit xxHash.
PRIMES = (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
P1, P2, P3, P4, P5 = map(np.uint64, PRIMES)
HASH_SEED = 42
CHARS_AT_ONCE = 1 << 20
SHINGLES_AT_ONCE = (1 << 16) - 1  # as many as a lane of 16 bits can count
LANES = np.uint64(0x0001000100010001)


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit xxHash (seed 42) of ``data[start:end]`` for all slices at once."""
    padded = data + bytes(8)
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    four = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    one = np.frombuffer(padded, np.uint8)
    size = (ends - starts).astype(np.uint64)
    at = starts.copy()
    begin = lambda n, offset: np.full(n, (HASH_SEED + offset) % 2**64, np.uint64)
    h = begin(len(at), PRIMES[4])

    if len(wide := np.flatnonzero(size >= 32)):
        lanes = [begin(len(wide), offset) for offset in (PRIMES[0] + PRIMES[1], PRIMES[1], 0, -PRIMES[0])]
        live = np.arange(len(wide))
        while len(live):
            for k in range(4):
                lanes[k][live] = _rotate(lanes[k][live] + eight[at[wide[live]] + 8 * k] * P2, 31) * P1
            at[wide[live]] += 32
            live = live[ends[wide[live]] - at[wide[live]] >= 32]
        joined = sum(_rotate(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18)))
        for lane in lanes:
            joined = (joined ^ (_rotate(lane * P2, 31) * P1)) * P1 + P4
        h[wide] = joined

    h += size
    live = np.flatnonzero(ends - at >= 8)
    while len(live):
        h[live] = _rotate(h[live] ^ (_rotate(eight[at[live]] * P2, 31) * P1), 27) * P1 + P4
        at[live] += 8
        live = live[ends[live] - at[live] >= 8]
    if len(live := np.flatnonzero(ends - at >= 4)):
        h[live] = _rotate(h[live] ^ (four[at[live]].astype(np.uint64) * P1), 23) * P2 + P3
        at[live] += 4
    live = np.flatnonzero(ends > at)
    while len(live):
        h[live] = _rotate(h[live] ^ (one[at[live]].astype(np.uint64) * P5), 11) * P1
        at[live] += 1
        live = live[ends[live] > at[live]]
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    return h ^ (h >> np.uint64(32))


def hash_longs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Spark's ``xxhash64(first, second)`` of two arrays of 64-bit numbers."""
    h = np.uint64(HASH_SEED)
    for numbers in (first, second):
        h = h + P5 + np.uint64(8)
        h = _rotate(h ^ (_rotate(numbers.view(np.uint64) * P2, 31) * P1), 27) * P1 + P4
        h = (h ^ (h >> np.uint64(33))) * P2
        h = (h ^ (h >> np.uint64(29))) * P3
        h = h ^ (h >> np.uint64(32))
    return h.view(np.int64)


def _fingerprints(texts: list[str | None], shingle_words: int) -> np.ndarray:
    words = [(t or "").encode().lower().split() for t in texts]  # of bytes: only A-Z and ASCII white space
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    flat = list(chain.from_iterable(words))
    data = b" ".join(flat)
    sizes = np.fromiter(map(len, flat), np.int64, len(flat))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    width = np.minimum(shingle_words, n_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    owner = np.repeat(np.arange(len(texts)), n_shingles)
    skipped = np.cumsum(n_words - n_shingles) - (n_words - n_shingles)
    first = np.arange(len(owner)) + skipped[owner]
    last = first + width[owner] - 1
    counts = np.zeros((len(texts), 64), np.int64)
    for i in range(0, len(owner), SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        hashes = hash_slices(data, starts[first[part]], ends[last[part]])
        begins = np.flatnonzero(np.diff(owner[part], prepend=-1))
        for bit in range(16):  # bits 16 apart are counted together, in the four lanes of one number
            lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, begins)
            counts[owner[part][begins], bit::16] += lanes.astype("<u8").view("<u2").reshape(-1, 4)
    return np.packbits(2 * counts > n_shingles[:, None], axis=1, bitorder="little").view("<i8").ravel()


def fingerprints(texts: Iterable[str | None], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of the word shingles of each whole text; zero where there are no words.

    Texts are handled a few megabytes at a time, and a longer one on its own.
    """
    done, waiting, size = [np.zeros(0, np.int64)], [], 0
    for text in texts:
        waiting.append(text)
        size += len(text or "")
        if size > CHARS_AT_ONCE:
            done.append(_fingerprints(waiting, shingle_words))
            waiting, size = [], 0
    if waiting:
        done.append(_fingerprints(waiting, shingle_words))
    return np.concatenate(done)


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``simhash``, the fingerprint of ``text`` as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(fingerprints(texts, shingle_words))

    return docs.withColumn("simhash", simhash("text"))


def _labels(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(code, component, component_id)`` for each distinct ``simhash`` of ``prints(doc_id, simhash)``; component is a code of the group."""
    codes = pinned(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(similar_codes(codes, max_bits))
    members = codes.join(groups, codes["simhash"] == groups["node"], "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return members.join(smallest, "component").select(F.col("simhash").alias("code"), "component", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, simhash, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and ``component_id`` is the smallest ``doc_id`` reachable over
    links. Documents with equal fingerprints are searched for only once, so
    thousands of copies cost one search.

    Null and empty texts, and texts of white space, have the fingerprint zero
    and are linked like any other. Repeated rows stay as they are. A null
    ``doc_id`` is never a component's id unless all of its members have none.
    An empty table gives an empty result.
    """
    prints = pinned(with_fingerprint(docs.select("doc_id", "text"), shingle_words).select("doc_id", "simhash"))
    labels = _labels(prints, max_bits)
    return prints.join(labels, prints["simhash"] == labels["code"]).select("doc_id", "simhash", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` reduced to the row with the smallest ``doc_id`` of each near-duplicate group.

    Exactly one row of each group stays, also where rows of several groups
    share a ``doc_id``. Rows without one count as after all others.
    """
    version = F.xxhash64("text")
    prints = with_fingerprint(docs.select("doc_id", "text"), shingle_words).select("doc_id", "simhash", version.alias("version"))
    prints = pinned(prints)
    labels = _labels(prints, max_bits)
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "version")
    first = prints.join(labels, prints["simhash"] == labels["code"]).groupBy("component").agg(F.min(row).alias("row"))
    first = first.select(F.col("component").alias("_component"), F.col("row.doc_id").alias("_doc_id"), F.col("row.version").alias("_version"))
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["_doc_id"]) & (F.xxhash64(docs["text"]) == first["_version"]))
    return kept.dropDuplicates(["_component"]).drop("_component", "_doc_id", "_version")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
