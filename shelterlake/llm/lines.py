"""Repeated lines across a corpus, exact and nearly so: one occurrence of each stays.

DataFrame functions only. A line is known by the digest of its normal form, so
that a line found in a third of all documents is one row after the map-side
part of the first aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.llm.components import connected_components
from shelterlake.llm.spans import bound
from shelterlake.llm.storage import pinned, read_table, stored

MIN_SIMILARITY = 0.8
# Words in each hashed run of a line.
RUN_WORDS = 5
# Edits after which two lines surely have a code in common, wherever in the lines they are.
SURE_EDITS = 2
# Edits are counted in characters between lines of at most so many words, else in words.
SHORT_WORDS = 20
# 64-bit sets in which the words of a line are marked.
MARK_SETS = 4
# Of a key with more lines than this, each task compares so many with the others.
CHUNK_LINES = 500
# Tables of at most so many rows of fixed width are sent to all executors; larger ones are joined by shuffling.
BROADCAST_ROWS = 100_000
# A filter has so many bits for each value, rounded up to a power of two between these bounds.
FILTER_BITS, FEWEST_BITS, MOST_BITS = 64, 2**18, 2**27


def small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _among(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Rows of ``df`` whose long ``column`` is in the only column of ``values``, and a few others.

    The values are marked in a bitmap, with two bits each, which is sent to all
    executors. It stays small however many there are, so that the rest of
    ``df`` needs no shuffle.
    """
    bits = min(max(1 << (FILTER_BITS * values.count()).bit_length(), FEWEST_BITS), MOST_BITS)
    one, hashed = F.lit(1).cast("long"), F.xxhash64(column)
    # A block has 512 words of 64 bits; both bits of a value lie in one block.
    block = lambda h: F.shiftrightunsigned(h, 30).bitwiseAND(F.lit(bits // 2**15 - 1))
    places = lambda h: [h.bitwiseAND(F.lit(2**15 - 1)).cast("int"), F.shiftright(h, 15).bitwiseAND(F.lit(2**15 - 1)).cast("int")]
    marked = values.select(F.xxhash64(values[0]).alias("h")).select(block(F.col("h")).alias("block"), F.explode(F.array(*places(F.col("h")))).alias("place"))
    marked = marked.select("block", F.shiftright("place", 6).alias("word"), F.call_function("shiftleft", one, F.col("place").bitwiseAND(F.lit(63))).alias("set"))
    unmarked = df.sparkSession.range(bits // 64).select(F.shiftright("id", 9).alias("block"), F.col("id").bitwiseAND(F.lit(511)).cast("int").alias("word"), F.lit(0).cast("long").alias("set"))
    words = marked.unionByName(unmarked).groupBy("block", "word").agg(F.bit_or("set").alias("set"))
    bitmap = words.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("word", "set"))).alias("words")).select(F.col("block").alias("_block"), F.col("words.set").alias("_words"))
    first, second = (F.call_function("shiftright", F.get("_words", F.shiftright(at, 6)), at.bitwiseAND(F.lit(63))).bitwiseAND(one) == 1 for at in places(hashed))
    return df.join(F.broadcast(bitmap), block(hashed) == F.col("_block")).where(first & second).drop("_block", "_words")


def _codes(words: Column) -> Column:
    """Hashes under which similar lines meet, wherever in the lines their equal words stand.

    From ten words on, every run of five neighbouring words is hashed, and the
    smallest eleven hashes are the codes. One edit changes at most five runs.
    So after two edits at most ten of a line's runs are not in the other line,
    and the smallest run in common is among the codes of both. After more edits
    that is likely, as long as they leave runs in common. Lines of four to ten
    words have one code for all words and one without each word, in any order,
    so that one changed, added or missing word always leaves a code in common.
    """
    n = F.size(words)
    runs = lambda hashes: F.transform(F.sequence(F.lit(1), n - RUN_WORDS + 1), lambda i: F.xxhash64(F.slice(hashes, i, RUN_WORDS)))
    least = lambda hashes: F.slice(F.sort_array(F.array_distinct(runs(hashes))), 1, SURE_EDITS * RUN_WORDS + 1)

    def fewer(hashes: Column) -> Column:
        total = F.aggregate(hashes, F.lit(0).cast("long"), lambda at, h: at + h)
        return bound(total, lambda whole: F.transform(F.concat(F.array(F.lit(0).cast("long")), hashes), lambda h: F.xxhash64(F.lit(0), whole - h)))

    none = F.array().cast("array<bigint>")
    # Hashes of 56 bits, whose sum fits a long.
    return bound(
        F.transform(words, lambda w: F.shiftrightunsigned(F.xxhash64(w), 8)),
        lambda hashes: F.concat(F.when(n >= 2 * RUN_WORDS, least(hashes)).otherwise(none), F.when(n.between(4, 2 * RUN_WORDS), fewer(hashes)).otherwise(none)),
    )


def _lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, place, normal, line_key, codes)`` of every line with a letter or digit; version tells apart texts of one id."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    normal = F.trim(F.regexp_replace(F.lower("line"), r"[^\p{L}\p{M}\p{N}]++", " "))
    lines = lines.where(F.col("line").rlike(r"[\p{L}\p{N}]")).select("doc_id", "version", "place", normal.alias("normal"))
    return lines.select("*", F.unhex(F.md5("normal")).alias("line_key"), bound(F.split("normal", " "), _codes).alias("codes"))


def _shared(members: DataFrame) -> DataFrame:
    """The values of ``key`` in ``members(key, member)`` that have different members."""
    return members.groupBy("key").agg(F.min("member").alias("a"), F.max("member").alias("b")).where("a < b").select("key")


def _word_symbols(normal: Column) -> Column:
    """A string with one character for each word, so that its edit distance counts words."""
    symbol = lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(0xD000)) + 0x100), 4, "0")
    return F.decode(F.unhex(F.array_join(F.transform(F.split(normal, " "), symbol), "")), "UTF-16BE")


def _marks(normal: Column) -> Column:
    """``MARK_SETS`` times 64 bits, set for the words of a line; an edit of one word changes at most two of them."""
    def marked(hashes: Column) -> Column:
        bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))
        own = lambda i: F.filter(hashes, lambda h: F.pmod(F.shiftright(h, 6), F.lit(MARK_SETS)) == i)
        return F.array(*[F.aggregate(own(i), F.lit(0).cast("long"), lambda marks, h: marks.bitwiseOR(bit(h))) for i in range(MARK_SETS)])

    return bound(F.transform(F.split(normal, " "), lambda w: F.xxhash64(w)), marked)


def _dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` in as many parts as the session shuffles into: comparing takes long for few bytes, so small parts must not be merged."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _unconnected(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two sides for comparing lines with the same key that lie in different components.

    The lines of a key's largest component stand on the second side only, since
    they need no comparison with each other; keys with one component need none
    at all. The second side of a crowded key is dealt over several values of
    ``chunk``, and the first repeated for each.
    """
    sizes = placed.groupBy("key", "component").count()
    largest = sizes.groupBy("key").agg(F.max_by("component", "count").alias("largest"), F.sum("count").alias("lines"), F.count("*").alias("components"))
    several = pinned(largest.where("components > 1").drop("components"))
    dealt = _among(placed, "key", several.select("key")).join(several, "key").withColumn("chunks", F.ceil(F.col("lines") / CHUNK_LINES))
    one = dealt.where("component <> largest").withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    other = dealt.withColumn("chunk", F.pmod(F.xxhash64("line_key"), "chunks"))
    return _dealt(one, "key", "chunk"), _dealt(other, "key", "chunk")


def _allowed(a: Column, b: Column, min_similarity: float) -> Column:
    """The edits that leave ``min_similarity`` of the longer of two lines, given their lengths."""
    return F.floor(F.greatest(a, b) * (1 - min_similarity) + 1e-9).cast("int")


def _likely(min_similarity: float) -> Column:
    """Whether lines ``a`` and ``b`` are similar, if both are short; else whether their lengths and marked words allow it.

    Short lines with several keys in common are compared at the smallest of them only.
    """
    letters = _allowed(F.length("a.letters"), F.length("b.letters"), min_similarity)
    short = (
        (F.abs(F.length("a.letters") - F.length("b.letters")) <= letters)
        & (F.array_min(F.array_intersect("a.keys", "b.keys")) == F.col("a.key"))
        & (F.call_function("levenshtein", F.col("a.letters"), F.col("b.letters"), letters) >= 0)
    )
    words = _allowed(F.col("a.words"), F.col("b.words"), min_similarity)
    apart = sum((F.bit_count(F.col("a.marks")[i].bitwiseXOR(F.col("b.marks")[i])) for i in range(MARK_SETS)), F.lit(0))
    # A replaced word changes two marks, but the difference in length is words added, which change one each.
    longer = F.abs(F.col("a.words") - F.col("b.words"))
    long = (longer <= words) & (apart <= 2 * words - longer)
    return (F.col("a.line_key") != F.col("b.line_key")) & F.when(_both_short(), short).otherwise(long)


def _both_short() -> Column:
    return F.col("a.letters").isNotNull() & F.col("b.letters").isNotNull()


def _similar(pairs: DataFrame, symbols: DataFrame, min_similarity: float) -> DataFrame:
    """Those of ``pairs(a, b, short)`` that are similar; long lines are compared here, once for all keys in common."""
    pairs = pinned(pairs.distinct())
    one, other = (symbols.select(F.col("line_key").alias(side), F.col("symbols").alias(f"{side}_symbols")) for side in "ab")
    allowed = _allowed(F.length("a_symbols"), F.length("b_symbols"), min_similarity)
    compared = _dealt(pairs.where("not short").join(one, "a"), "b").join(other, "b").where(F.call_function("levenshtein", F.col("a_symbols"), F.col("b_symbols"), allowed) >= 0)
    return pairs.where("short").select("a", "b").unionByName(compared.select("a", "b"))


def _groups(probes: DataFrame, symbols: DataFrame, min_similarity: float) -> DataFrame:
    """``(line_key, component)`` of the lines in ``probes(key, line_key, words, marks, letters, keys)`` that are similar to another.

    Thousands of variants of one line would give millions of links. So each
    line is first linked only to the first and the last line with the same
    key, if similar. Then the lines with the same key that are not connected yet
    are compared.
    """
    likely = _likely(min_similarity)
    ordered = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    dealt = _dealt(probes, "key")
    ends = dealt.groupBy("key").agg(F.min("line_key").alias("first"), F.max("line_key").alias("last"))
    ends = dealt.join(ends, "key").where("line_key = first or line_key = last").drop("first", "last")
    stars = ends.alias("a").join(dealt.alias("b"), (F.col("a.key") == F.col("b.key")) & likely)
    stars = stars.select(*ordered(F.col("a.line_key"), F.col("b.line_key")), _both_short().alias("short"))
    connected = pinned(connected_components(_similar(stars, symbols, min_similarity)))
    placed = stored(
        probes.join(connected, probes["line_key"] == connected["node"], "left").drop("node")
        .withColumn("component", F.coalesce("component", "line_key"))
    )
    apart = (F.col("a.component") < F.col("b.component")) | ((F.col("b.component") == F.col("b.largest")) & (F.col("a.component") != F.col("b.component")))
    one, other = _unconnected(placed)
    further = one.alias("a").join(other.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.chunk") == F.col("b.chunk")) & apart & likely)
    further = further.select(*ordered(F.col("a.line_key"), F.col("b.line_key")), _both_short().alias("short"))
    # A line's component is linked through the line itself, so that both kinds of links meet in one graph.
    known = connected.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = connected_components(_similar(further, symbols, min_similarity).unionByName(known))
    return groups.withColumnRenamed("node", "line_key")


def repeated_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``(doc_id, version, places)``: the lines of ``docs(doc_id, text)`` that are no first occurrence.

    Lines are equal if they differ only in case, punctuation and white space.
    Different lines are linked if they have a code in common and at least
    ``min_similarity`` of them stays in an optimal edit. Of each connected group
    the occurrence with the smallest doc_id, version and place is the first.
    ``places`` counts lines from 0.
    """
    lines = stored(_lines(docs).withColumn("row", F.monotonically_increasing_id()), "zstd")
    line, occurrence = F.xxhash64("line_key"), F.xxhash64("doc_id", "version", "place")
    # The whole rows of each code would be most of what is shuffled, so lines are told apart by 32 bits there.
    coded = lines.select("line_key", "row", F.explode("codes").alias("key"))
    shared_codes = pinned(_shared(coded.select("key", F.hash("line_key").alias("member"))))
    repeated = _shared(lines.select(line.alias("key"), occurrence.alias("member")))

    # One row stands for all occurrences of a line, so that no text is shuffled to find it.
    wanted = _among(coded, "key", shared_codes).groupBy("line_key").agg(F.collect_set("key").alias("keys"), F.min("row").alias("row"))
    wanted = pinned(wanted.drop("line_key"))
    words = F.size(F.split("normal", " "))
    short = lambda value: F.when(words <= SHORT_WORDS, F.col(value))
    variants = stored(
        _among(lines.select("row", "line_key", "normal"), "row", wanted.select("row")).join(wanted, "row")
        .select(
            "line_key", words.alias("words"), _marks(F.col("normal")).alias("marks"), short("normal").alias("letters"),
            short("keys").alias("short_keys"), "keys", _word_symbols(F.col("normal")).alias("symbols"),
        )
    )
    # Long texts stay out of the rows for each key, of which a long line has many.
    probes = variants.select(F.explode("keys").alias("key"), "line_key", "words", "marks", "letters", F.col("short_keys").alias("keys"))
    groups = _groups(probes, variants.select("line_key", "symbols"), min_similarity)

    exact = lines.select("line_key", line.alias("key")).join(small(pinned(repeated)), "key", "left_semi").select("line_key", F.lit(None).cast("binary").alias("component"))
    wanted = groups.unionByName(exact).groupBy("line_key").agg(F.max("component").alias("component"))
    grouped = pinned(
        lines.select("doc_id", "version", "place", "line_key").join(small(pinned(wanted)), "line_key")
        .select("doc_id", "version", "place", F.coalesce("component", "line_key").alias("group"))
    )
    place = F.struct("doc_id", "version", "place")
    first = grouped.groupBy("group").agg(F.min(place).alias("first"))
    later = grouped.join(small(pinned(first)), "group").where(~place.eqNullSafe(F.col("first")))
    return later.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("place")).alias("places"))


def drop_repeated_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with each repeated line left in ``text`` only where it occurs first; all rows and columns stay.

    Lines without a letter or digit always stay, and so do null and empty
    texts. A text of which no line is left is empty. Repeated rows with equal
    doc_id and text count as one document and keep the same lines; null ids
    come first. An empty table gives an empty result.
    """
    later = pinned(repeated_lines(docs.select("doc_id", "text"), min_similarity))
    later = later.select(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), "places")
    whole = docs.select(F.struct("*").alias("_row"), "doc_id", "text")
    marked = whole.join(small(later), F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_version")), "left")

    def kept(lines: Column) -> Column:
        between = lambda ends, i: F.slice(lines, ends[i] + 2, ends[i + 1] - ends[i] - 1)
        pieces = lambda ends: F.transform(F.sequence(F.lit(0), F.size("places")), lambda i: between(ends, i))
        return bound(F.concat(F.array(F.lit(-1)), "places", F.array(F.size(lines))), lambda ends: F.array_join(F.flatten(pieces(ends)), "\n"))

    text = F.when(F.col("places").isNull(), F.col("text")).otherwise(bound(F.split("text", "\n"), kept))
    return marked.select(F.col("_row").withField("text", text).alias("_row")).select("_row.*")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with what is left of its text."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
