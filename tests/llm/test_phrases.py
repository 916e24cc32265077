"""Collocations against a plain-Python version on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shelterlake.llm import phrases
from shelterlake.llm.phrases import collocations
from shelterlake.llm.simhash import hash_longs

SCHEMA = "doc_id long, lang string, text string, rank string"


def _brute(rows: list[tuple], min_count: int, max_words: int, top: int) -> set[tuple]:
    counts = {}
    for _, lang, text, _ in rows:
        seen = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            seen.update(tuple(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    out = set()
    for lang, seen in counts.items():
        n = sum(c for p, c in seen.items() if len(p) == 1)
        candidates = {p: c for p, c in seen.items() if len(p) > 1 and c >= min_count}
        inside = {q[i : i + k] for q, c in candidates.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if c >= candidates[q[i : i + k]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * n // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return out


def _rows() -> list[tuple]:
    rng = random.Random(5)
    words = ["New", "york", "the", "of", "É", "é", "a", "ſ", "Zoë", "x y", "\U0001f600"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "\v"]) for _ in range(rng.randrange(60)))
    rows = [(i, rng.choice(["en", "en", "fr", None]), text(), "x") for i in range(200)]
    return rows + [(None, "en", None, None), (1, "en", "", None), (2, "de", "only once", None), (3, "en", "a " * 50_000, None), *rows[:20]]


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BYTES_IN_BLOCK", 500)
    rows = _rows()
    out = collocations(spark.createDataFrame(rows, SCHEMA), min_count=5, max_words=4, top=60)
    assert {tuple(r) for r in out.collect()} == _brute(rows, 5, 4, 60)


def test_hashes_equal_those_of_spark(spark):
    numbers = [0, 1, -1, 2**63 - 1, -(2**63), 123_456_789]
    out = spark.createDataFrame([(a, b) for a in numbers for b in numbers], "a long, b long").select("a", "b", F.xxhash64("a", "b")).toPandas()
    assert hash_longs(out.iloc[:, 0].to_numpy(), out.iloc[:, 1].to_numpy()).tolist() == out.iloc[:, 2].tolist()


def test_products_past_64_bits_are_exact(spark):
    a, n, l, r = 3_000_000_000_007, 9_000_000_000_000_003, 3_000_000_000_011, 3_000_000_000_013
    row = spark.createDataFrame([(2, a, n, [l], [r])], "n_words int, a long, n long, firsts array<long>, rests array<long>")
    assert row.select(phrases._weakest_cut()["score"]).first()[0] == 1000 * a * n // (l * r)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, "en", None, None)], SCHEMA).withColumn("n", F.lit(1))).count() == 0
