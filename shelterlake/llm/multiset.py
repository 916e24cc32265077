"""Document fingerprints that add up: a homomorphic hash of the multiset of a text's paragraphs.

DataFrame functions only on the whole path.
"""

from __future__ import annotations

from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterlake.llm.storage import read_table

# Sentences, or at most 60 characters of one.
PIECE = r"[^.!?]{1,60}+[.!?]*+|[.!?]++"
LANES = 4
COORDINATES = 128
WIDTH = 1 << 32
FIRST = -(1 << 63)


def add_fingerprints(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' paragraphs together."""
    return F.zip_with(a, b, lambda x, y: x + y)


def subtract_fingerprints(a: Column, b: Column) -> Column:
    """The fingerprint of what is left of ``a`` when the paragraphs of ``b`` are deleted."""
    return F.zip_with(a, b, lambda x, y: x - y)


def _wrapped(vector: Column) -> Column:
    """All modulo 2^32: lanes from 0 on, coordinates from -2^31 on."""
    half = WIDTH // 2
    return F.transform(vector, lambda x, i: F.when(i < LANES, F.pmod(x, F.lit(WIDTH))).otherwise(F.pmod(x + half, F.lit(WIDTH)) - half))


def to_hex(fingerprint: Column) -> Column:
    """A fingerprint as text: eight digits for each lane and each coordinate."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(F.pmod(x, F.lit(WIDTH))), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """From two fingerprints, about the share of sentences that two texts have in common: 0 to 1, and 1 if they are equal."""
    product = lambda x, y: F.aggregate(
        F.zip_with(F.slice(x, LANES + 1, COORDINATES), F.slice(y, LANES + 1, COORDINATES), lambda p, q: (p * q).cast("double")), F.lit(0.0), add
    )
    cosine = product(a, b) / F.nullif(F.sqrt(product(a, a)) * F.sqrt(product(b, b)), F.lit(0.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``texts`` by ``keys`` with ``fingerprint``, the wrapped sum of a wide vector for each paragraph.

    Four lanes take the two 64-bit hashes of the whole paragraph, modulo
    2^32: they tell whether two multisets of paragraphs are equal in any
    order. Of the other 128 coordinates, modulo 2^32 too, each goes up or down by
    one for each sentence of the paragraph: they tell how much two texts
    share. Inserting or deleting paragraphs adds or subtracts their
    fingerprint. Rows with equal keys count as one text.
    """
    paragraphs = texts.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), "\n")).alias("paragraph"))
    pieces = paragraphs.select(*keys, "paragraph", F.posexplode_outer(F.regexp_extract_all("paragraph", F.lit(PIECE), F.lit(0))).alias("place", "piece"))
    begins = F.coalesce("place", F.lit(0)) == 0
    whole = lambda salt: F.when(begins, F.xxhash64(F.lit(salt), "paragraph")).otherwise(F.lit(0).cast("long"))
    hashed = pieces.select(*keys, whole(1).alias("w1"), whole(2).alias("w2"), F.xxhash64(F.lit(3), "piece").alias("p1"), F.xxhash64(F.lit(4), "piece").alias("p2"))
    low = F.lit(WIDTH - 1)
    lanes = [F.sum(part) for w in ("w1", "w2") for part in (F.col(w).bitwiseAND(low), F.shiftrightunsigned(w, 32))]
    both = F.lit(WIDTH + 1)  # counts one bit in each half of a sum
    pairs = [F.sum(F.shiftrightunsigned(p, i).bitwiseAND(both)) for p in ("p1", "p2") for i in range(32)]
    sums = [s.alias(f"s{i}") for i, s in enumerate([*lanes, *pairs])]
    summed = hashed.groupBy(*keys).agg(F.count("*").alias("n"), *sums)
    counts = [half for i in range(LANES, LANES + 64) for half in (F.col(f"s{i}").bitwiseAND(low), F.shiftrightunsigned(f"s{i}", 32))]
    vector = F.array(*(F.col(f"s{i}") for i in range(LANES)), *(2 * c - F.col("n") for c in counts))
    return summed.select(*keys, _wrapped(vector).alias("fingerprint"))


def _stretch(key: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are at most ``key``, by binary search."""
    padded = F.lit([*cuts, *[None] * ((1 << len(cuts).bit_length()) - 1 - len(cuts))]) if cuts else F.lit(None)
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))))
    if not cuts:
        return F.lit(0)
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(padded[at + step - 1] <= key, at + step).otherwise(at))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``(stretch, number, doc_id, text, next_text, halo)``: each text with that of the next document by doc_id.

    Measured quantiles cut the ids into stretches, each sorted on its own, so
    the texts are shuffled once. Each stretch also gets the first row of the
    next one, marked ``halo``; the last gets the very first.
    """
    spark = docs.sparkSession
    key = F.coalesce("doc_id", F.lit(FIRST))
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(key, [i / n for i in range(1, n)], 20 * n)).first()[0] or []
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"), _stretch(key, sorted(set(cuts))).alias("stretch"))
    heads = sorted(rows.groupBy("stretch").agg(F.min("key")).collect())  # one row for each stretch
    before = [(stretch, first, heads[i - 1][0]) for i, (stretch, first) in enumerate(heads)]
    before = F.broadcast(spark.createDataFrame(before, "stretch int, key long, previous int"))
    version = F.xxhash64("text")
    halo = rows.join(before, ["stretch", "key"]).groupBy("previous").agg(F.min_by(F.struct("doc_id", "text", "key"), version).alias("r"))
    together = rows.withColumn("halo", F.lit(False)).unionByName(halo.select("r.*", F.col("previous").alias("stretch"), F.lit(True).alias("halo")))
    order = Window.partitionBy("stretch").orderBy("halo", "key", "version")
    return together.withColumn("version", version).select(
        "stretch", F.row_number().over(order).alias("number"), "doc_id", "text", F.lead("text").over(order).alias("next_text"), "halo"
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of each text of ``docs(doc_id, text)``, of an edit of it, and of the next document.

    The edit replaces the second half of the text by the beginning of the
    next one. Null texts count as empty; null ids come first; of rows with
    equal ids each is followed by another one; the last document is followed
    by the first, a single one by itself. An empty table gives an empty result.
    """
    rows = with_next_text(docs)
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    rows = rows.select("stretch", "number", "doc_id", "halo", "text", size.cast("long").alias("n_chars"), edited.alias("edited"))
    sides = rows.select(
        "stretch", "number", "doc_id", "halo", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("side", "whole"),
    )
    keys = ["stretch", "number", "side", "doc_id", "halo", "n_chars", "edited_sha256"]
    order = Window.partitionBy("stretch").orderBy("number", "side")
    compared = fingerprints(sides, keys, "whole").select(
        "*", F.lead("fingerprint").over(order).alias("edited_fingerprint"), F.lead("fingerprint", 2).over(order).alias("next_fingerprint")
    )
    return compared.where(~F.col("halo") & (F.col("side") == 0)).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, that of its edit, and how like the edit and the next document are."""
    return compare_with_edits(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_chars", "edited_sha256", to_hex(F.col("fingerprint")).alias("fingerprint"),
        to_hex(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
