"""Secrets in texts: assigned values, access keys and long hexadecimal numbers, and parts of credentials that complete each other.

DataFrame functions only on the whole path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.llm.spans import find_all, joined
from shelterlake.llm.storage import pinned, read_table

SCOPE = 200

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"[0-9a-f]{24,}+"
# Parts that say little alone. A key has at least 16 characters, with capitals, small letters and digits.
WEAK_KEY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+"
WEAK_USER = r"(?i:user(?:name)?|login|client_?id|account)\x20*+[:=]\x20*+[^\s,;]++"
WEAK_ENDPOINT = r"(?<![A-Za-z])(?:https?|jdbc:[a-z]++|postgres|mysql|mongodb|redis|amqp|ftp|s3)://[^\s\"'<>]++"

KINDS = ("assign", "access", "hex", "key", "user", "endpoint")


def _spans(text: Column, kind: str, pattern: str, hint: str, valid) -> Column:
    number = KINDS.index(kind)
    return F.transform(F.filter(find_all(text, pattern, hint), lambda s: valid(s["found"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(number).alias("number"), s["end"].alias("end"), F.lit(kind).alias("kind")
    ))


def _known(text: Column) -> Column:
    return F.array_sort(F.concat(
        _spans(text, "assign", ASSIGN, "[:=]", lambda f: F.length(F.regexp_extract(f, ASSIGN, 1)) >= 6),
        _spans(text, "access", ACCESS, "AKIA", lambda f: F.length(f) >= 20),
        _spans(text, "hex", HEX, HEX, lambda f: F.lit(True)),
    ))


def _weak(text: Column) -> Column:
    mixed = lambda f: f.rlike("[A-Z]") & f.rlike("[a-z]") & f.rlike("[0-9]")
    return F.concat(
        _spans(text, "key", WEAK_KEY, "[A-Za-z0-9+/_=-]{16}", mixed),
        _spans(text, "user", WEAK_USER, "[:=]", lambda f: F.lit(True)),
        _spans(text, "endpoint", WEAK_ENDPOINT, "://", lambda f: F.lit(True)),
    )


def _completed(scanned: DataFrame, scope: int) -> DataFrame:
    """``(doc_id, version, more)``: weak parts with a complementary part at most ``scope`` characters away.

    A weak key counts beside an access identifier, a user or an endpoint, and
    a user or an endpoint beside a secret. Only parts of neighbouring stretches of a text
    meet in the join, so its work follows the number of parts.
    """
    place = ["doc_id", "version"]
    secret, identifier = ("assign", "hex", "key"), ("access", "user", "endpoint")
    with_weak = scanned.where(F.size("weak") > 0)
    parts = pinned(with_weak.select(*place, F.explode(F.concat("known", "weak")).alias("s")).distinct())
    stretch = F.floor(F.col("s.start") / scope)
    weak = parts.where(F.col("s.kind").isin("key", "user", "endpoint")).select(
        *place, "s", F.explode(F.sequence(stretch - 1, F.floor(F.col("s.end") / scope) + 1)).alias("stretch")
    )
    reach = F.explode(F.sequence(stretch, F.floor((F.col("s.end") - 1) / scope)))
    other = parts.select(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), F.col("s").alias("o"), reach.alias("_stretch"))
    near = (F.col("s.start") - F.col("o.end") <= scope) & (F.col("o.start") - F.col("s.end") <= scope)
    apart = (F.col("s.start") >= F.col("o.end")) | (F.col("o.start") >= F.col("s.end"))
    complete = F.when(F.col("s.kind") == "key", F.col("o.kind").isin(*identifier)).otherwise(F.col("o.kind").isin(*secret))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("version") == F.col("_version")) & (F.col("stretch") == F.col("_stretch"))
    return weak.join(other, same & near & apart & complete, "left_semi").groupBy(*place).agg(F.collect_set("s").alias("more"))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``(doc_id, known, spans)`` for every row of ``docs(doc_id, text)``: arrays of start, number, end and kind.

    ``known`` has values assigned to a telling name, access keys and long
    hexadecimal numbers. ``spans`` adds weak parts (a mixed key, a user, an
    endpoint) where a complementary part lies within ``scope`` characters of
    the same text, and that overlap no known span.

    Both are sorted by start, which counts code points, and then kind. Null
    and empty texts have no spans; repeated rows are searched each; an empty
    table gives an empty result.
    """
    text = F.col("text")
    scanned = pinned(docs.select("doc_id", F.xxhash64("text").alias("version"), _known(text).alias("known"), _weak(text).alias("weak")))
    more = _completed(scanned, scope).select(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), "more")
    rows = scanned.drop("weak").join(more, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("version") == F.col("_version")), "left")
    apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    spans = F.when(F.col("more").isNull(), F.col("known")).otherwise(F.array_sort(F.concat("known", F.filter("more", apart))))
    return rows.select("doc_id", "known", spans.alias("spans"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the fixed kinds' spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    counts = [F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("known")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
