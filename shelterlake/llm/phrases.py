"""Phrases whose words occur together far more often than chance, mined length by length.

The occurrences of phrases of one length form a relation, sorted by piece of text and
position and stored in blocks. Occurrences one position apart are joined to phrases
one word longer, which are counted over all blocks. Only occurrences of frequent
phrases are kept for the next length.

A block's relation is one array of phrases in text order, with a gap wherever two
neighbours aren't adjacent, so the merge join is a comparison of neighbours. Phrases
are known by 64-bit hashes. The semi-join with the frequent ones uses a bitmap of
fixed size. What it lets through by mistake only costs work, since every
count is made over all occurrences and tested exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterlake.llm.simhash import hash_longs, hash_slices
from shelterlake.llm.storage import read_table, stored

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
BYTES_IN_BLOCK = 2 << 20
GAP = -1
BITMAP_BITS = 25

RELATION = "relation binary, ids binary"

WORD, SPACE, STOP = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\n\v\f\r")] = STOP


def _words(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """The words of ``text`` as numbers with gaps between pieces, and the distinct words."""
    raw = np.frombuffer(text.lower(), np.uint8)  # of bytes, so only A-Z change
    kinds = KINDS[raw]
    inside = np.concatenate(([False], kinds == WORD, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    letters = raw[inside[1:-1]]
    coded = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    stops = np.flatnonzero(kinds == STOP)
    new_piece = np.diff(np.searchsorted(stops, starts), prepend=0) > 0
    places = np.arange(len(starts)) + np.cumsum(new_piece)
    relation = np.full(places[-1] + 1 if len(places) else 0, GAP, np.int32)
    relation[places] = coded.indices.to_numpy()
    return relation, coded.dictionary


def _blocks(docs: DataFrame) -> DataFrame:
    """``(lang, relation, ids, words, counts)``: the word occurrences of some megabytes of text in one language each."""

    def block(lang: str, texts: list[bytes]) -> pd.DataFrame:
        relation, words = _words(b"\n".join(texts))
        names = words.to_pylist()
        letters = [w.encode() for w in names]
        ends = np.cumsum([0, *map(len, letters)])
        ids = hash_longs(hash_slices(lang.encode(), *np.array([[0], [len(lang.encode())]])), hash_slices(b"".join(letters), ends[:-1], ends[1:]))
        counts = np.bincount(relation[relation != GAP], minlength=len(words))
        columns = {"lang": lang, "relation": relation.tobytes(), "ids": ids.tobytes(), "words": names, "counts": counts}
        return pd.DataFrame({c: [v] for c, v in columns.items()})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang").text:
                waiting, size = [], 0
                for text in texts:
                    waiting.append(text.encode())
                    size += len(waiting[-1])
                    if size >= BYTES_IN_BLOCK:
                        yield block(lang, waiting)
                        waiting, size = [], 0
                if waiting:
                    yield block(lang, waiting)

    filled = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return stored(filled.mapInPandas(read, f"lang string, {RELATION}, words array<string>, counts array<long>"), "zstd")


def _neighbours(relation: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each two adjacent phrases their place and which distinct pair they are; then the first and second half of each pair."""
    places = np.flatnonzero((relation[:-1] != GAP) & (relation[1:] != GAP))
    pairs, which = np.unique(relation[places].astype(np.int64) * n_ids + relation[places + 1], return_inverse=True)
    return places, which, pairs // max(n_ids, 1), pairs % max(n_ids, 1)


def _joined(relations: DataFrame) -> DataFrame:
    """``(left, right, n)``: the phrases one word longer in each block, by the two phrases that overlap in them."""

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for relation, ids in zip(batch.relation, batch.ids):
                ids = np.frombuffer(ids, np.int64)
                _, which, left, right = _neighbours(np.frombuffer(relation, np.int32), len(ids))
                yield pd.DataFrame({"left": ids[left], "right": ids[right], "n": np.bincount(which, minlength=len(left))})

    return relations.select("relation", "ids").mapInPandas(join, "left long, right long, n long")


def _bitmap(groups: DataFrame) -> np.ndarray:
    """Bits set at the last ``BITMAP_BITS`` bits of each ``id``; at most one row for every 64 of them is gathered."""
    place = F.col("id").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    words = np.zeros(1 << BITMAP_BITS - 6, np.int64)
    for at, bits in groups.groupBy(F.shiftright(place, 6)).agg(F.bit_or(bit)).collect():
        words[at] = bits
    return words.view(np.uint64)


def _kept(relations: DataFrame, groups: DataFrame, longer: bool) -> DataFrame:
    """``(relation, ids)`` with the occurrences of ``groups(id)`` only: of the same phrases, or of those one word ``longer``."""
    bitmap = relations.sparkSession.sparkContext.broadcast(_bitmap(groups))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for relation, ids in zip(batch.relation, batch.ids):
                relation, ids = np.frombuffer(relation, np.int32), np.frombuffer(ids, np.int64)
                if longer:
                    places, which, left, right = _neighbours(relation, len(ids))
                    ids = hash_longs(ids[left], ids[right])
                    relation = np.full(len(relation), GAP, np.int32)
                    relation[places] = which
                place = ids.view(np.uint64) & np.uint64((1 << BITMAP_BITS) - 1)
                frequent = (bitmap.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
                numbers = np.append(np.where(frequent, np.cumsum(frequent) - 1, GAP), GAP).astype(np.int32)
                relation = numbers[relation]  # a gap points to the last number, a gap again
                filled = relation != GAP
                relation = relation[filled | np.concatenate(([False], filled[:-1]))]  # one gap is enough
                yield pd.DataFrame({"relation": [relation.tobytes()], "ids": [ids[frequent].tobytes()]})

    return stored(relations.select("relation", "ids").mapInPandas(keep, RELATION), "zstd")


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """``(lang, phrase, n_words, a, n, firsts, rests, longer)`` of every phrase that occurs ``min_count`` times in its language.

    ``a`` counts its occurrences and ``n`` all words of the language. ``firsts`` and ``rests``
    hold the counts of its first 1, 2, ... and its last 1, 2, ... words, and ``longer`` the
    largest count of a phrase one word longer that contains it (0 if none is frequent).
    """
    blocks = _blocks(docs)
    found = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
    counted = found.groupBy("lang", F.col("w.words").alias("phrase")).agg(F.sum("w.counts").alias("a"))
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n"))

    none = F.array().cast("array<long>")
    level = counted.where(F.col("a") >= min_count).select("*", F.col("phrase").alias("last"), none.alias("firsts"), none.alias("rests"))
    level = stored(level.withColumn("id", F.xxhash64(F.xxhash64("lang"), F.xxhash64("phrase"))))
    relations = _kept(blocks, level, longer=False)

    levels = []
    for n_words in range(2, max_words + 1):
        groups = _joined(relations).groupBy("left", "right").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)
        groups = stored(groups.withColumn("id", F.xxhash64("left", "right")))
        contained = groups.select(F.explode(F.array_distinct(F.array("left", "right"))).alias("id"), "a").groupBy("id").agg(F.max("a").alias("longer"))
        levels.append(level.join(contained, "id", "left").withColumn("n_words", F.lit(n_words - 1)))
        if n_words < max_words:
            relations = _kept(relations, groups, longer=True)
        left = level.select(F.col("id").alias("left"), "lang", "phrase", F.concat("firsts", F.array("a")).alias("firsts"))
        right = level.select(F.col("id").alias("right"), "last", F.concat("rests", F.array("a")).alias("rests"))
        level = stored(
            groups.join(left, "left").join(right, "right")
            .select("id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "a", "firsts", "rests")
        )
    levels.append(level.withColumns({"longer": F.lit(None).cast("long"), "n_words": F.lit(max_words)}))

    phrases = levels[0]
    for more in levels[1:]:
        phrases = phrases.unionByName(more)
    return phrases.join(totals, "lang").select("lang", "phrase", "n_words", "a", "n", "firsts", "rests", F.coalesce("longer", F.lit(0)).alias("longer"))


def _weakest_cut() -> Column:
    """The lowest score over all places to cut a phrase in two, with the counts of both parts; ties go to the earliest cut.

    The products can pass 64 bits, so they are made as decimals of 38 digits and divided without a fraction.
    """
    return F.expr("""
        array_min(transform(sequence(1, n_words - 1), k -> struct(
            (1000 * cast(a as decimal(19, 0)) * cast(n as decimal(19, 0)))
                div (cast(firsts[k - 1] as decimal(19, 0)) * cast(rests[n_words - k - 1] as decimal(19, 0))) as score,
            k, firsts[k - 1] as l, rests[n_words - k - 1] as r)))
    """)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language of ``docs(lang, text)`` by how much more often they occur than their parts suggest.

    Words are parted by spaces and tabs, and phrases don't reach across ``. , ; : ! ?`` or
    the end of a line. A phrase of 2 to ``max_words`` words that occurs ``a`` times (``min_count``
    at least) scores ``1000 * a * n / (l * r)``, rounded down, at the cut where that is lowest; ``l`` and
    ``r`` count its two parts, ``n`` all words. Phrases that only occur inside a longer one are left
    out. Ranks follow the score, then ``a``, then the phrase.

    A-Z count as a-z, null texts as empty and null languages as ``und``. Repeated rows count each
    time, other columns are ignored, and an empty table gives an empty result.
    """
    scored = frequent_phrases(docs, min_count, max_words).where("n_words > 1 and longer < a").withColumn("cut", _weakest_cut())
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
