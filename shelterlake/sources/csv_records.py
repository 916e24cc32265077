"""Headed CSV exports as numbered records, read in parallel also where values hold line breaks.

Large files are read in parts. Whether a part begins inside a quoted value follows from
the number of quotes before it in its file, so one cheap pass counts them. The second
pass joins lines to records. A record that reaches across parts is put together from its pieces.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterlake.session import checkpoint_root

PIECES = "file string, start long, number long, record string, begins boolean, ends boolean"


def _join_lines(batches: Iterator[pd.DataFrame], inside: set[tuple[str, int]]) -> Iterator[pd.DataFrame]:
    """Records of lines in file order; ``inside`` names the parts that begin within a quoted value.

    ``number`` counts the records that begin in a part. What remains of an earlier
    part's record has the number -1.
    """
    part, open_value, number, waiting = None, False, -1, []

    def piece(ends: bool) -> tuple:
        return (*part, number, "\n".join(waiting), number >= 0, ends)

    for batch in batches:
        out = []
        for found, lines in batch.groupby(["file", "start"], sort=False)["value"]:
            if found != part:
                if waiting:
                    out.append(piece(ends=False))
                part, open_value, number, waiting = found, found in inside, -1, []
            lines = lines.tolist()
            odd = np.fromiter((line.count('"') & 1 for line in lines), np.int64, len(lines))
            before = (np.cumsum(odd) - odd + open_value) & 1
            begins = np.flatnonzero(before == 0).tolist()
            waiting += lines[: begins[0] if begins else len(lines)]
            for begin, end in pairwise([*begins, len(lines)]):
                if waiting:
                    out.append(piece(ends=True))
                    waiting = []
                if lines[begin].strip("\r"):  # an empty line is no record
                    number += 1
                    waiting = lines[begin:end]
            open_value = bool((before[-1] + odd[-1]) & 1)
            if waiting and not open_value:
                out.append(piece(ends=True))
                waiting = []
        yield pd.DataFrame(out, columns=["file", "start", "number", "record", "begins", "ends"])
    if waiting:
        yield pd.DataFrame([piece(ends=False)], columns=["file", "start", "number", "record", "begins", "ends"])


def _whole(pieces: DataFrame) -> DataFrame:
    """``(file, start, number, record)``; a file part has at most two pieces to be joined, one at each end."""
    complete = pieces.where("begins and ends").select("file", "start", "number", "record")
    in_order = Window.partitionBy("file").orderBy("start", "number")
    split = pieces.where("not (begins and ends)").withColumn("whole", F.sum(F.col("begins").cast("int")).over(in_order))
    place = F.struct("start", "number", "record")
    joined = split.groupBy("file", "whole").agg(F.sort_array(F.collect_list(place)).alias("p"))
    return complete.unionByName(joined.select("file", F.col("p")[0]["start"].alias("start"), F.col("p")[0]["number"].alias("number"), F.array_join("p.record", "\n").alias("record")))


def read_csv_records(spark: SparkSession, path: str, id_col: str = "source_row_id") -> DataFrame:
    """The records of a CSV file, or of a folder's files in name order, as text columns and their position in ``id_col``.

    Each file begins with a header, and all headers must be equal. Positions
    count records from 1 over all files, headers and empty lines excluded. An empty field is NULL;
    quotes inside a quoted value are doubled. Without any header there is nothing to read, which is an error.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes")).withColumn("before", F.sum("quotes").over(earlier))
    inside = {(r["file"], r["start"]) for r in parts.where("before % 2 = 1").toLocalIterator()}  # one entry a file part at most

    checkpoint_root(spark)
    records = _whole(lines.mapInPandas(lambda batches: _join_lines(batches, inside), PIECES)).checkpoint()
    first = Window.partitionBy("file").orderBy("start", "number")
    sizes = records.groupBy("file", "start").agg(F.count("*").alias("n"), F.min("number").alias("number"))
    sizes = sizes.withColumn("headers", (F.row_number().over(first) == 1).cast("int")).withColumn("rows", F.col("n") - F.col("headers"))
    offsets = sizes.select("file", "start", "headers", (F.sum("rows").over(Window.orderBy("file", "start")) - F.col("rows")).alias("offset"))
    placed = records.join(F.broadcast(offsets), ["file", "start"])  # one row a file part
    is_header = (F.col("headers") == 1) & (F.col("number") == 0)

    headers = [r["record"] for r in placed.where(is_header).select("record").distinct().limit(2).collect()]
    if len(headers) != 1:
        raise ValueError(f"{path}: {'files have different headers' if headers else 'no header'}")
    names = next(csv.reader([headers[0].removeprefix("\ufeff").removesuffix("\r")]))
    record = F.regexp_replace("record", "\r$", "") if headers[0].endswith("\r") else F.col("record")
    options = {"escape": '"', "multiLine": "true"}
    position = F.col("offset") + F.col("number") + 1 - F.col("headers")
    parsed = F.from_csv(record, ", ".join(f"`{name}` string" for name in names), options)
    return placed.where(~is_header).select(position.alias(id_col), parsed.alias("r")).select(id_col, "r.*")
