"""Personal data, secrets, fingerprints, mixing, neighbours, pages and quality on small tables built here.

All addresses, numbers and credentials are made up for these tests.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shelterlake.llm.labelled_pages import labelled_pages
from shelterlake.llm.mixing import mix_sources, mixed_documents
from shelterlake.llm.multiset import compare_with_edits, fingerprints
from shelterlake.llm.neighbours import nearest_neighbours
from shelterlake.llm.pages import default_chain, extract_main_text, read_blocks
from shelterlake.llm.pii import find_personal_data
from shelterlake.llm.quality import keep_good_text, score_quality
from shelterlake.llm.secrets import find_secrets

DOCS = "doc_id long, text string"


def _found(df, column):
    return {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r[column]] for r in df.collect()}


def test_personal_data(spark):
    rows = [(i, f"É call +1 202 555 01{i:02d} now") for i in range(10, 14)]
    rows += [(1, "a.b@c.org%d@e.org 1.2.3.256 4111 1111 1111 1111 10.0.0.1"), (6, "no 4111 1111 1111 1111."), (2, None), (3, ""), (4, "please call 555-0199-77 or wait 12345678"), (None, "x" * 100_000)]
    out = find_personal_data(spark.createDataFrame(rows, DOCS))
    known, spans = _found(out, "known"), _found(out, "spans")
    # Neighbouring numbers belong to the card's run of digits, which is then too long.
    assert known[1] == [("email", 0, 9), ("email", 9, 17), ("ip", 48, 56)]
    assert known[6] == [("card", 3, 22)]
    assert known[10] == spans[10] == [("phone", 7, 22)]
    assert known[4] == [] and spans[4] == [("phone", 12, 23)]
    assert known[2] == known[3] == known[None] == []
    assert find_personal_data(spark.createDataFrame([], DOCS)).count() == 0


def test_secrets(spark):
    key = "Zx9" + "aB3d" * 6
    rows = [(1, f"É AKIA{'Q7' * 8} {key}"), (2, f"only {key}"), (3, "Password: 'abc' API_key = abcdef"), (4, None), (5, f"{key} {'word ' * 60}AKIA{'Q7' * 8}")]
    out = find_secrets(spark.createDataFrame(rows, DOCS))
    assert _found(out, "spans") == {
        1: [("access", 2, 22), ("key", 23, 50)], 2: [], 3: [("assign", 16, 32)], 4: [], 5: [("access", 328, 348)],
    }
    assert find_secrets(spark.createDataFrame([], DOCS)).count() == 0


def test_fingerprints_add_up_in_any_order(spark):
    rows = [(1, "One.\nTwo two."), (2, "Two two.\nOne."), (3, "One."), (4, "Two two."), (5, None), (6, "")]
    prints = {r["doc_id"]: r["fingerprint"] for r in fingerprints(spark.createDataFrame(rows, DOCS), ["doc_id"]).collect()}
    assert prints[1] == prints[2] != prints[3] and prints[5] == prints[6]
    added = [a + b for a, b in zip(prints[3], prints[4])]
    assert [x % 2**32 for x in added[:4]] == prints[1][:4] and added[4:] == prints[1][4:]


def test_edits_take_the_next_text(spark):
    texts = {i: f"text number {i} é" * i for i in range(1, 40)}
    out = {r["doc_id"]: r["edited_sha256"] for r in compare_with_edits(spark.createDataFrame(list(texts.items()), DOCS)).collect()}
    edited = lambda i: texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i % 39 + 1][: len(texts[i]) // 2]
    expected = spark.createDataFrame([(i, edited(i)) for i in texts], DOCS).select("doc_id", F.sha2("text", 256))
    assert out == {i: h for i, h in expected.collect()}
    assert compare_with_edits(spark.createDataFrame([], DOCS)).count() == 0


def test_mix_meets_its_targets(spark):
    rows = [(i, "word " * (i % 17), ["a", "b", None][i % 3], i) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long").drop("size")
    plan = mix_sources(docs)
    for r in plan.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("size") * F.col("copies")).alias("w")).collect():
        assert abs(r["t"] - r["w"]) <= 16
    assert plan.where("copies > 2").isEmpty() and sorted(plan.collect(), key=str) == sorted(mix_sources(docs).collect(), key=str)
    assert mixed_documents(docs).count() == plan.agg(F.sum("copies")).first()[0]
    assert mix_sources(docs.limit(0)).count() == 0


def test_neighbours_match_brute_force(spark):
    x = np.random.default_rng(1).normal(size=(600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (700, [0.0] * 16), (800, [float("nan")] * 16)]
    schema = "vec_id long, embedding array<double>"
    out = nearest_neighbours(spark.createDataFrame(rows, schema), F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 600, 100):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        far[q] = np.inf
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in out if r["query_id"] == q)
        assert [m[0] for m in mine] == list(range(1, 11)) and all(abs(far[i] - s) < 1e-12 for _, i, s in mine)
        hits += len({m[1] for m in mine} & set(np.argsort(far)[:10].tolist()))
    assert len(out) == 60 and hits >= 54
    assert nearest_neighbours(spark.createDataFrame([], schema), F.lit(True)).count() == 0


def test_main_text(spark):
    blocks = [(b, page) for page, html in enumerate(labelled_pages(60, seed=99)) for b in [read_blocks(html)]]
    right = [a == b.is_main for page, _ in blocks for a, b in zip(default_chain().label(page), page)]
    assert sum(right) / len(right) > 0.98
    html = "<nav><a href=x>Menu</a></nav><article><p>Fish &amp;\n chips, as ever.<p>Second part.</article><footer>&copy; us</footer>"
    out = extract_main_text(spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id long, html string"))
    assert [r["text"] for r in out.orderBy("page_id").collect()] == ["Fish & chips, as ever.\nSecond part.", "", ""]


def test_quality_separates_shouting_from_prose(spark):
    good = [(i, f"The {i} cats of this house sleep, eat and play. Nobody minds them at all.") for i in range(60)]
    bad = [(i, f"BUY {i} NOW!! BUY NOW!! $$$ %%% BUY NOW!!") for i in range(60, 120)]
    docs = spark.createDataFrame([*good, *bad, (500, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int")
    held_out = [r for r in score_quality(docs, labels).collect() if r["held_out"] and r["doc_id"] < 120]
    assert held_out and all(r["predicted"] == (r["doc_id"] < 60) for r in held_out)
    kept = keep_good_text(docs, labels)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} >= set(range(60))
    assert {r["score"] for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
