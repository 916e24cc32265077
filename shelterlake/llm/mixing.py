"""Mixing sources to target weights: whole copies per document by pivotal dependent rounding."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.llm.storage import pinned, read_table
from shelterlake.operators.numbering import sorted_positions

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
ROWS_PER_GROUP = 50_000
SEED = 17

UNIT = ["doc_id", "source", "size"]


def source_targets(sources: DataFrame, weights: tuple[float, ...], total_share: float, max_copies: int) -> DataFrame:
    """``sources(source, source_size)`` with ``target``, the words that the mix should take from each.

    Sources in code point order, null last, take the ``weights`` in turn.
    Together they get ``total_share`` times all words. No target exceeds
    ``max_copies`` times its source; what lies above is shared out again by
    weight. Each turn needs only two sums over the sources.
    """
    if not 0 <= total_share <= max_copies:
        raise ValueError("the share of all words must lie between 0 and the number of copies")
    weight = F.array(*map(F.lit, weights))[(F.col("position") % len(weights)).cast("int")]
    ranked = pinned(sorted_positions(sources, F.asc_nulls_last("source")).withColumn("weight", weight).drop("position"))
    most = F.col("source_size") * max_copies
    total = total_share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("weight") * level >= most
        used, open_weight = ranked.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (used or 0)) / open_weight if open_weight else level
        if higher <= level:
            break
        level = higher
    return ranked.withColumn("target", F.least(F.col("weight") * level, most.cast("double"))).drop("weight")


def round_pivotal(size: np.ndarray, share: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """``share`` with all but at most one entry moved to 0 or 1, while the sum of size times share stays.

    Two fractional entries at a time exchange words until one of them is
    whole. The direction is drawn so that no entry's expected value changes.
    """
    share = share.copy()
    held = -1
    draws = random.random(len(share))
    for i in np.flatnonzero((share > 0) & (share < 1)):
        if held < 0:
            held = i
            continue
        a, b, p, q = size[held], size[i], share[held], share[i]
        up, down = min(a * (1 - p), b * q), min(a * p, b * (1 - q))
        moved = up if draws[i] * (up + down) < down else -down
        p, q = p + moved / a, q - moved / b
        if moved > 0:
            p, q = (1.0, q) if a * (1 - share[held]) <= b * share[i] else (p, 0.0)
        else:
            p, q = (0.0, q) if a * share[held] <= b * (1 - share[i]) else (p, 1.0)
        share[held], share[i] = p, q
        held = held if 0 < p < 1 else i if 0 < q < 1 else -1
    return share


def _round_groups(units: DataFrame, level: int) -> DataFrame:
    """Round within every source and block; a block leaves at most one fractional unit."""

    def rounded(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("doc_id", "ascending")])  # so that what is left is small
        name = f"{SEED}:{level}:{group['source'][0]}:{group['block'][0]}"
        random = np.random.default_rng(zlib.crc32(name.encode()))
        words = group["size"].to_numpy() * group["n_rows"].to_numpy().astype(float)
        share = pa.array(round_pivotal(words, group["share"].to_numpy(), random))
        return group.set_column(group.column_names.index("share"), "share", share)

    return units.groupBy("source", "block").applyInArrow(rounded, units.schema)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """How often the mix takes each document: ``(doc_id, source, size, source_size, target, copies, n_rows)``.

    ``docs`` has doc_id, text and source; a document's size is its number of
    words. Every document of a source starts with the same fractional number
    of copies, which pivotal rounding makes whole: first in blocks of at most
    some 50,000 documents, so a source of any size is spread over many tasks,
    then among the one fractional document that each block leaves, and so on
    up to one per source, which goes to the nearer whole number. So a source's
    words miss its target by at most half a document, and reruns agree.

    Rows with equal doc_id, source and size are one result row with their
    number in ``n_rows``; all of them get the same copies. Texts that are null
    or hold no words have size 0 and no copies. A null source is a source of
    its own. An empty table gives an empty result.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))
    units = pinned(sized.groupBy(*UNIT).agg(F.count("*").alias("n_rows")))
    sources = units.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size"), F.count("*").alias("n_units"))
    targets = pinned(source_targets(sources, weights, total_share, max_copies))
    by_source = targets.select(
        F.col("source").alias("_source"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("wanted"),
        F.ceil(F.col("n_units") / ROWS_PER_GROUP).alias("n_blocks"),
    )
    started = units.join(by_source, F.col("source").eqNullSafe(F.col("_source"))).select(
        *UNIT, "n_rows", F.floor("wanted").alias("whole"),
        F.when(F.col("size") > 0, F.col("wanted") - F.floor("wanted")).otherwise(0.0).alias("share"),
        F.pmod(F.xxhash64("doc_id", "size"), "n_blocks").alias("block"),
    )
    blocks = (targets.agg(F.max("n_units")).first()[0] or 0) // ROWS_PER_GROUP + 1
    fractional = (F.col("share") > 0) & (F.col("share") < 1)
    level = 0
    state = pinned(_round_groups(started, level))
    settled = state.where(~fractional)
    while blocks > 1:
        level += 1
        blocks = blocks // ROWS_PER_GROUP + 1
        above = state.where(fractional).withColumn("block", F.floor(F.col("block") / ROWS_PER_GROUP))
        state = pinned(_round_groups(above, level))
        settled = settled.union(state.where(~fractional))
    last = state.where(fractional).withColumn("share", F.round("share"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("share")).otherwise(0).cast("long")
    rounded = settled.union(last).select(*UNIT, copies.alias("copies"), "n_rows")
    sizes = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return rounded.join(sizes, F.col("source").eqNullSafe(F.col("_source"))).select(*UNIT, "source_size", "target", "copies", "n_rows")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it, all its columns unchanged."""
    plan = mix_sources(docs, weights, total_share).where("copies > 0").select(*(F.col(c).alias(f"_{c}") for c in [*UNIT, "copies"]))
    size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    rows = docs.select(F.struct("*").alias("_row"), "doc_id", "source", size.cast("long").alias("size"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in UNIT]
    taken = rows.join(plan, same[0] & same[1] & same[2])
    return taken.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int")))).select("_row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document by a mix of all documents' sources."""
    plan = mix_sources(read_table(spark, data_dir, "documents"))
    one_each = plan.select("*", F.explode(F.array_repeat(F.lit(0), F.col("n_rows").cast("int"))))
    return one_each.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
