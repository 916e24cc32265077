"""Line dedup against a brute-force version on small texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

from shelterlake.llm.lines import drop_repeated_lines

SCHEMA = "doc_id long, text string, source string, _row string"
BASE = "the quick brown fox jumps over the lazy dog while seven other animals watch from behind a very old wooden fence near our house"


def _distance(a: list[str] | str, b: list[str] | str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _similar(a: str, b: str) -> bool:
    x, y = a.split(" "), b.split(" ")
    if max(len(x), len(y)) <= 20:
        x, y = a, b
    return _distance(x, y) <= 0.2 * max(len(x), len(y)) + 1e-9


def _brute(texts: list[str]) -> list[str]:
    places = [(d, i, " ".join(re.findall(r"[^\W_]+", line.lower()))) for d, t in enumerate(texts) for i, line in enumerate(t.split("\n")) if any(c.isalnum() for c in line)]
    root = list(range(len(places)))

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for i, j in combinations(range(len(places)), 2):
        if _similar(places[i][2], places[j][2]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    dropped = {places[i][:2] for i in range(len(places)) if find(i) != i}
    return ["\n".join(line for i, line in enumerate(t.split("\n")) if (d, i) not in dropped) for d, t in enumerate(texts)]


def _variants() -> list[str]:
    words = BASE.split(" ")
    return [" ".join([*words[:i], f"word{i}", *words[i + 1 :]]) for i in range(len(words))]


def test_matches_brute_force(spark):
    variants = _variants()
    texts = [
        "Unique opening.\n" + BASE, "\n".join(variants[:8]) + "\n***\n***", BASE.upper() + "\nshort\n  short  ",
        "short\nnew line here", "\n".join(variants[8:]), "", "***", "short",
    ]
    rows = [(i, t, "s", "kept") for i, t in enumerate(texts)]
    out = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["doc_id", "text", "source", "_row"]
    assert [r["text"] for r in out.orderBy("doc_id").collect()] == _brute(texts)


def _word(rnd: random.Random) -> str:
    return "".join(rnd.choices("abcdefghij", k=6))


def _edited(rnd: random.Random, words: list[str], edits: int) -> list[str]:
    """``words`` with so many words replaced, left out or added."""
    words = list(words)
    for _ in range(edits):
        at = rnd.randrange(len(words))
        words[at : at + 1] = rnd.choice(([_word(rnd)], [], [words[at], _word(rnd)]))
    return words


def test_finds_lines_that_are_similar_by_edits_alone(spark):
    least = {(5, 1): 1, (8, 1): 1, (10, 1): 1, (11, 1): 1, (20, 1): 1, (20, 2): 0.9, (40, 2): 0.95, (40, 4): 0.85, (60, 6): 0.8}
    rnd = random.Random(5)
    pairs = []
    for case in least:
        n = 0
        while n < 100:
            words = [_word(rnd) for _ in range(case[0])]
            pair = " ".join(words), " ".join(_edited(rnd, words, case[1]))
            if _similar(*pair):
                pairs.append((case, *pair))
                n += 1
    rows = [(i, f"{a}\n{b}", None, None) for i, (_, a, b) in enumerate(pairs)]
    out = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    found = Counter(case for r, (case, a, _) in zip(out, pairs, strict=True) if r["text"] == a)
    assert {case: found[case] for case in least if found[case] < 100 * least[case]} == {}, found


def test_finds_long_lines_that_are_alike_in_their_middle(spark):
    """Both ends differ, so that only the parts between them are equal."""
    rnd = random.Random(7)
    words = [_word(rnd) for _ in range(200)]
    ends = lambda: [_word(rnd) if at % 5 == 0 and (at < 20 or at >= 180) else word for at, word in enumerate(words)]
    rows = [(1, " ".join(words), None, None), (2, " ".join(ends()), None, None), (3, " ".join(_word(rnd) for _ in range(200)), None, None)]
    out = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [r["text"] for r in out] == [rows[0][1], "", rows[2][1]]


def test_finds_long_lines_whose_equal_words_are_shifted_at_both_ends(spark):
    """Words are added and left out near both ends, so that no equal run has the same distance from either end."""
    rnd = random.Random(9)
    rows = []
    for n in (30, 60, 120, 400):
        words = [_word(rnd) for _ in range(n)]
        for other in ([_word(rnd), *words, _word(rnd)], words[2:-2], [*words[:3], _word(rnd), *words[3:-3], _word(rnd), *words[-3:]]):
            rows.append((len(rows), " ".join(words) + "\n" + " ".join(other), None, None))
    out = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [r["text"] for r in out] == [row[1].split("\n")[0] if row[0] % 3 == 0 else "" for row in rows]


def test_typo_in_a_short_line(spark):
    rows = [(1, "Read the whole article here", None, None), (2, "Read the whole artcle here", None, None), (3, "Read the whole menu here", None, None)]
    out = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [r["text"] for r in out] == [rows[0][1], "", rows[2][1]]


def test_punctuation_and_spacing_do_not_tell_lines_apart(spark):
    lines = ["All rights reserved, always.", "all rights reserved always", "All  rights reserved,\talways.\r", "- All rights reserved: always!", "की", "कि"]
    rows = [(i, line, None, None) for i, line in enumerate(lines)]
    out = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [r["text"] for r in out] == [lines[0], "", "", "", "की", "कि"]


def test_odd_rows(spark):
    rows = [(None, "same line", None, None), (1, "same line", None, None), (1, "same line", None, None), (2, None, None, None), (3, "long " * 50_000, None, None)]
    out = {(r["doc_id"], r["text"]) for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {(None, "same line"), (1, ""), (2, None), (3, "long " * 50_000)}
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
