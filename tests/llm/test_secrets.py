"""Parts of credentials that complete each other. All keys and addresses are made up for these tests."""

from __future__ import annotations

from shelterlake.llm.secrets import find_secrets


def test_endpoint_and_key_are_both_reported(spark):
    key = "Zx9" + "aB3d" * 6
    rows = [(1, f"https://api.example.com {key}"), (2, "https://api.example.com alone")]
    out = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in out} == {1: [("endpoint", 0, 23), ("key", 24, 51)], 2: []}
