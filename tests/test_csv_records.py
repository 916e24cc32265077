"""CSV records numbered in file order, wherever files and their parts are cut. All text is made up for these tests."""

from __future__ import annotations

import csv
import tempfile

import pytest

from shelterlake.sources.csv_records import read_csv_records

ROWS = [
    ["a", "b", "c"], ["plain", "x,y", 'say "hi"'], ["two\nlines", "\r\n\r\n", "  padded  "], ["", "é", "back\\slash"],
    ["\n\n\n" + 'long "quoted"\n' * 40, ",", "\tend"], ['"', '""', "'"], ["NULL", "0", "last\n"],
] + [[f"{i}", "line\n" * (i % 5) + "x", ""] for i in range(60)]


def _write(name: str, rows: list[list[str]], end: str = "\n") -> None:
    with open(name, "w", encoding="utf-8", newline="") as f:
        csv.writer(f, lineterminator=end).writerows(rows)


@pytest.mark.parametrize("part_bytes, end", [(50, "\n"), (7, "\n"), (1 << 20, "\r\n")])
def test_records_keep_text_and_order(spark, part_bytes, end):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in (("1", ROWS[:5]), ("2", ROWS[:1]), ("3", ROWS[:1] + ROWS[5:])):
        _write(f"{folder}/{name}.csv", rows, end)
    open(f"{folder}/4.csv", "w").close()
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, part_bytes)
        out = read_csv_records(spark, folder).orderBy("source_row_id").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert [r["source_row_id"] for r in out] == list(range(1, len(ROWS)))
    assert [[r["a"], r["b"], r["c"]] for r in out] == [[v or None for v in row] for row in ROWS[1:]]


def test_different_headers_are_refused(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(f"{folder}/1.csv", [["a"], ["1"]])
    _write(f"{folder}/2.csv", [["b"], ["1"]])
    with pytest.raises(ValueError, match="different headers"):
        read_csv_records(spark, folder)
