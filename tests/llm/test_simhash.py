"""Near-duplicates and connected components against brute force."""

from __future__ import annotations

import random

import xxhash

from shelterlake.llm import components
from shelterlake.llm.simhash import fingerprints, keep_one_of_each, near_duplicates


def _simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def _groups(edges: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def _texts() -> list[str | None]:
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abcdefghij", k=rnd.randint(1, 14))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One two", "É é\x0bx " + "y" * 90]
    for _ in range(12):
        base = rnd.choices(words, k=300)
        for _ in range(5):
            texts.append(" ".join(base))
            base[rnd.randrange(300)] = "changed"
    return texts


def test_near_duplicates_match_brute_force(spark):
    texts = _texts()
    prints = [_simhash(t) for t in texts]
    assert [int(p) % 2**64 for p in fingerprints(texts)] == prints
    edges = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    expected = _groups(edges, list(range(len(texts))))
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()} == expected
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "other words here")]
    docs = spark.createDataFrame(rows, schema)
    assert sorted(near_duplicates(docs).select("doc_id", "component_id").collect(), key=str) == [(1, 1), (1, 1), (None, 1), (None, None)]
    assert keep_one_of_each(docs).count() == 2
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_groups_with_equal_or_no_ids_keep_a_row_each(spark):
    rows = [(None, "a b c d"), (None, "other words here"), (7, "the third text of all"), (7, "and now a fourth one"), (7, "and now a fourth one")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(set(rows), key=str)


def test_components_of_long_chain_and_hub(spark, monkeypatch):
    edges = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000)]
    nodes = sorted({n for e in edges for n in e})
    table = spark.createDataFrame(edges, "a long, b long")
    for limit in (components.SMALL_GRAPH, 0):
        monkeypatch.setattr(components, "SMALL_GRAPH", limit)
        assert {r["node"]: r["component"] for r in components.connected_components(table).collect()} == _groups(edges, nodes)
