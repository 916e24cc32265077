"""Identifiers found through their surroundings. All names and numbers are made up for these tests."""

from __future__ import annotations

from shelterlake.llm.pii import find_personal_data


def _spans(spark, texts):
    out = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in out.collect()}


def test_labels_at_the_start_of_a_line(spark):
    texts = [f"Name{'abcd'[i]} Smith\nPhone:\t+1 202 555 01{i}0" for i in range(4)]
    assert _spans(spark, [*texts, "Jane Roe\nPhone: 555-0199-77"])[4] == [("phone", 16, 27)]


def test_phrases_of_common_words(spark):
    plain = ["This is my number of cats, and it is what it is. She is at home, which is fine."] * 4
    before = [f"{w} my number is +1 202 555 01{i}0" for i, w in enumerate(("Well,", "So", "Yes:", "Oh"))]
    after = [f"{w} +1 202 555 02{i}0 is my cell" for i, w in enumerate(("And", "Or", "But", "Now"))]
    found = _spans(spark, [*plain, *before, *after, "Hi, my number is 555-0199-77", "Then 555-0188-66 is my cell.", "It is 555-0177-55"])
    assert found[12] == [("phone", 17, 28)] and found[13] == [("phone", 5, 16)] and found[14] == []
