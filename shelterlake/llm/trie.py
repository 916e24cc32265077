"""The prefix trie of conversations: how many begin alike, and what storing their common turns once saves.

A turn's id is the MD5 digest of its role and text, and a conversation's key is the string
of its ids. Distinct keys are sorted and dealt out in ranges, so that a beginning
shared by a third of all conversations is spread over many tasks. Each task puts
short stretches of its range into adaptive radix trees. Only the nodes on the
seams between stretches are incomplete, and only those are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterlake.llm.radix import ID_BYTES, Sequence, node_rows, shared_ids
from shelterlake.llm.storage import pinned, stored

TURNS_IN_TREE = 100_000
# Members of a sequence are joined to strings for ranges of 2^12 ids first, so a sequence that very many share comes in few rows.
MEMBER_BITS = 12
COLUMNS = (
    "node_key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"
)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``(key, weights, members, n, first)``: the members of each distinct sequence, in parts sorted by id."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    said = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", role.alias("role"), turn_id.alias("id"), F.octet_length(text).alias("size")).alias("said")
    )
    talks = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    if conversations is not None:
        talks = conversations.select("conv_id").where("conv_id is not null").distinct().join(talks, "conv_id", "left")
    talks = talks.select(
        "conv_id", F.unhex(F.array_join(F.coalesce("said.id", F.array().cast("array<string>")), "")).alias("key"),
        F.coalesce("said.size", F.array().cast("array<int>")).alias("weights"),
    )
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    return talks.groupBy("key", F.shiftright("conv_id", MEMBER_BITS).alias("part")).agg(
        F.first("weights").alias("weights"), F.array_join(ids, ",").alias("members"), F.count("*").alias("n"), F.min("conv_id").alias("first")
    )


def _seams(ranges: DataFrame) -> dict[int, tuple[int, int]]:
    """For each range, how many ids its ends share with the neighbouring ranges; -1 where there is none."""
    edges = ranges.groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("range")
    seams, number, last = {}, None, None
    for edge in edges.toLocalIterator():
        shared = -1 if last is None else shared_ids(last, edge["first"])
        if last is not None:
            seams[number] = (seams[number][0], shared)
        number, last = edge["range"], edge["last"]
        seams[number] = (shared, -1)
    return seams


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, Sequence]]:
    """The range and each distinct sequence of sorted rows; members are digested as they come."""
    current = digest = number = None
    for batch in batches:
        for r in batch.itertuples(index=False):
            if current and current.key == r.key:
                digest.update(b"," + r.members.encode())
                current.n += r.n
                continue
            if current:
                current.digest = digest.hexdigest()
                yield number, current
            number, digest = r.range, sha256(r.members.encode())
            current = Sequence(bytes(r.key), list(r.weights), r.n, r.first, "")
    if current:
        current.digest = digest.hexdigest()
        yield number, current


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, turns_in_tree: int = TURNS_IN_TREE) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    ``depth`` is the number of turns, 0 for the root. ``conv_id`` is the smallest of the
    ``n_convs`` members, the conversations that begin so, and ``parent_conv_id`` that of
    the beginning one turn shorter. ``n_leaves`` counts the nodes without children at or
    below this one. ``saved_bytes`` is what storing every node's last text once saves
    there. ``ends_sha256`` is the digest of the comma-joined ids of the members with no
    further turn, in ascending order.

    Turns are ordered by ``turn`` (null first), then role, then the text's digest. Null roles and
    texts count as empty, repeated rows as repeated turns, and rows without a ``conv_id`` are left
    out. ``conversations(conv_id)``, if given, tells which conversations there are, also those without a
    turn. No conversation gives no row. A conversation's ids and sizes, 20 bytes a turn, must fit into a row.
    """
    sequences = _sequences(turns, conversations)
    ranges = sequences.repartitionByRange("key").sortWithinPartitions("key", "part").withColumn("range", F.spark_partition_id())
    ranges = pinned(ranges)
    seams = turns.sparkSession.sparkContext.broadcast(_seams(ranges))

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in COLUMNS.split(", ")]
        whole = ["depth", "parent_conv_id", "conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]

        def rows(stretch: list[Sequence], before: int, after: int) -> pd.DataFrame:
            return pd.DataFrame(node_rows(stretch, before, after), columns=names, dtype=object).astype({c: "Int64" for c in whole})

        stretch, size, before, number = [], 0, -1, None
        for number, sequence in _merged(batches):
            if not stretch:
                before = seams.value[number][0]
            elif size >= turns_in_tree:
                after = shared_ids(stretch[-1].key, sequence.key)
                yield rows(stretch, before, after)
                stretch, size, before = [], 0, after
            stretch.append(sequence)
            size += 1 + len(sequence.key) // ID_BYTES
        if stretch:
            yield rows(stretch, before, seams.value[number][1])

    nodes = stored(ranges.drop("part").mapInPandas(trees, COLUMNS))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    on_seams = stored(
        nodes.where("node_key is not null").groupBy("node_key").agg(
            F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums,
            F.max("ends_sha256").alias("ends_sha256"),
        )
    )
    inner = nodes.where("node_key is null")
    complete = inner.where("parent_key is null").drop("node_key", "parent_key")
    parents = on_seams.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = inner.where("parent_key is not null").drop("node_key", "parent_conv_id").unionByName(on_seams.drop("node_key"))
    completed = below.join(parents, "parent_key", "left").drop("parent_key")
    return complete.unionByName(completed).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
