"""Personal data: fixed patterns, and further identifiers found through the phrases that stand beside known ones.

DataFrame functions only on the whole path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.llm.lines import small
from shelterlake.llm.spans import find_all, joined
from shelterlake.llm.storage import pinned, read_table

ROUNDS = 3
MIN_CONFIDENCE = 0.5
MIN_INSTANCES = 3
CUE_WORDS = 3

KINDS = ("email", "ip", "card", "phone")
# Where a run of characters can't lead to a match, no later start within the run can either.
# So a search begins only where the run or the search itself begins, and runs are never given back.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Anything with a digit or an at sign: a group of numbers, or one word.
IDENTIFIER = (
    rf"{PHONE}|(?<!\S)[0-9](?:[\x20-]?[0-9])++(?=[.,;:!?)]?+(?:\s|$))"
    r"|(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
)
# What is no letter at the beginning or the end of a word; a word without letters as a whole.
OUTER = r"(?<!\S)[^\p{L}\s]++|(?<=\p{L})[^\p{L}\s]++(?!\S)"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid_card(found: Column) -> Column:
    return F.length(_digits(found)).between(13, 19) & F.call_function("luhn_check", _digits(found))


def _valid_phone(found: Column) -> Column:
    return F.length(_digits(found)).between(9, 15)


def _known(text: Column) -> Column:
    """Spans of the four fixed kinds, by kind and then start."""
    checks = (
        ("email", EMAIL, "@", lambda f: F.lit(True)),
        ("ip", IP, r"[0-9]\.[0-9]++\.[0-9]", lambda f: f.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        ("card", CARD, r"[0-9][\x20-]?[0-9]", _valid_card),
        ("phone", PHONE, r"\+[0-9]", _valid_phone),
    )
    found = []
    for number, (kind, pattern, hint, valid) in enumerate(checks):
        spans = F.filter(find_all(text, pattern, hint, CUE_WORDS), lambda s: valid(s["found"]))
        found.append(F.transform(spans, lambda s: F.struct(
            F.lit(number).alias("number"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            s["before"].alias("before"), s["after"].alias("after"), s["found"].alias("found"),
        )))
    return F.concat(*found)


def _candidates(text: Column) -> Column:
    """Identifier-like spans that hold no valid span of a fixed kind themselves."""
    unknown = lambda s: (
        (F.length(_digits(s["found"])) >= 5) | s["found"].contains("@")
    ) & ~s["found"].rlike(rf"{EMAIL}|{IP}") & ~_valid_card(s["found"]) & ~(s["found"].startswith("+") & _valid_phone(s["found"]))
    return F.filter(find_all(text, IDENTIFIER, "[0-9@]", CUE_WORDS), unknown)


def _words(text: Column) -> Column:
    """The words of a text that have letters, without case and outer punctuation."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), OUTER, ""), r"\s+"), "")


def _cues(span: Column) -> Column:
    """The phrases of one to ``CUE_WORDS`` words right before a span, marked ``<``, and right after it, marked ``>``."""
    before, after = _words(span["before"]), _words(span["after"])
    phrase = lambda side, words, start, n: F.when(F.size(words) >= n, F.concat(F.lit(side), F.array_join(F.slice(words, start, n), " ")))
    sizes = range(1, CUE_WORDS + 1)
    return F.array_compact(F.array(*(phrase("<", before, -n, n) for n in sizes), *(phrase(">", after, 1, n) for n in sizes)))


def _phrases(docs: DataFrame) -> DataFrame:
    """Every ``phrase`` of one to ``CUE_WORDS`` words, as often as it occurs."""
    words = docs.select(_words(F.col("text")).alias("words"))
    names = [f"w{i}" for i in range(CUE_WORDS)]
    ahead = words.select(*(F.slice("words", i + 1, F.size("words")).alias(name) for i, name in enumerate(names)))
    rows = ahead.select(F.explode(F.arrays_zip(*names)).alias("w")).select("w.*")
    longer = [F.concat(*(part for name in names[:n] for part in (F.lit(" "), F.col(name)))) for n in range(1, CUE_WORDS + 1)]
    return rows.select(F.explode(F.array(*longer)).alias("phrase")).select(F.substring("phrase", 2, 1 << 30).alias("phrase"))


def _discover(scanned: DataFrame, docs: DataFrame, rounds: int, min_confidence: float, min_instances: int) -> DataFrame:
    """``(doc_id, version, more)``: spans of identifiers beside trusted cues.

    Cues, the phrases right before or after an identifier, and identifiers
    form a graph. A cue's confidence is the share of all occurrences of its
    phrase in the corpus that stand beside a believed identifier; an
    identifier is believed as far as its best cue, and known ones fully. A few
    rounds carry belief from known identifiers over cues to unseen ones. The
    most trusted cue of an occurrence gives its kind.
    """
    place = ["doc_id", "version"]
    known = scanned.select(F.explode("known").alias("s")).select(F.explode(_cues(F.col("s"))).alias("cue"), "s.found", "s.number")
    unseen = pinned(scanned.select(*place, F.explode("candidates").alias("s")).select(
        *place, F.explode(_cues(F.col("s"))).alias("cue"), "s.found", "s.start", "s.end"
    ))
    edges = pinned(
        known.groupBy("cue", "found", "number").agg(F.count("*").alias("n"))
        .unionByName(unseen.groupBy("cue", "found").agg(F.count("*").alias("n")).withColumn("number", F.lit(None).cast("int")))
    )
    cues = edges.groupBy("cue").agg(F.countDistinct("found").alias("n_found")).where(F.col("n_found") >= min_instances)
    cues = pinned(cues.select("cue", F.substring("cue", 2, 1 << 30).alias("phrase")))
    totals = _phrases(docs).join(small(cues.select("phrase").distinct()), "phrase", "left_semi").groupBy("phrase").agg(F.count("*").alias("total"))
    totals = pinned(cues.join(totals, "phrase").select("cue", "total"))
    edges = pinned(edges.join(small(totals), "cue"))
    belief = edges.select("found").distinct().withColumn("belief", F.lit(0.0))
    for _ in range(rounds):
        rated = edges.join(belief, "found").withColumn("belief", F.when(F.col("number").isNotNull(), 1.0).otherwise(F.col("belief")))
        kind = F.max_by("number", F.when(F.col("number").isNotNull(), F.col("n")))
        trust = pinned(rated.groupBy("cue").agg((F.sum(F.col("n") * F.col("belief")) / F.first("total")).alias("confidence"), kind.alias("number")))
        belief = pinned(edges.drop("number").join(small(trust), "cue").groupBy("found").agg(F.max(F.least("confidence", F.lit(1.0))).alias("belief")))
    trusted = pinned(trust.where((F.col("confidence") >= min_confidence) & F.col("number").isNotNull()))
    best = F.max(F.struct("confidence", "number"))["number"].alias("number")
    beside = unseen.join(small(trusted), "cue").groupBy(*place, "start", "end").agg(best)
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("number") + 1)
    span = F.struct("number", "start", "end", kind.alias("kind"))
    return beside.groupBy(*place).agg(F.collect_set(span).alias("more"))


def find_personal_data(
    docs: DataFrame, rounds: int = ROUNDS, min_confidence: float = MIN_CONFIDENCE, min_instances: int = MIN_INSTANCES
) -> DataFrame:
    """``(doc_id, known, spans)`` for every row of ``docs(doc_id, text)``: arrays of number, start, end and kind.

    ``known`` has e-mail and IP addresses, card and phone numbers by fixed
    patterns. ``spans`` adds identifiers of other forms right after or before a
    phrase of one to three words which, wherever it occurs in the corpus,
    mostly stands there beside such data: after many phone numbers behind "my
    number is", an unusual number behind it counts as one. A phrase needs
    ``min_instances`` different identifiers beside it.

    Both are sorted by kind and then start, which counts code points. Null and
    empty texts have no spans; repeated rows are searched each; an empty table
    gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    scanned = pinned(docs.select("doc_id", F.xxhash64("text").alias("version"), _known(F.col("text")).alias("known"), _candidates(F.col("text")).alias("candidates")))
    more = _discover(scanned, docs, rounds, min_confidence, min_instances).select(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), "more")
    plain = F.transform("known", lambda s: F.struct(s["number"], s["start"], s["end"], s["kind"]))
    rows = scanned.select("doc_id", "version", plain.alias("known")).join(
        more, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("version") == F.col("_version")), "left"
    )
    apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    spans = F.when(F.col("more").isNull(), F.col("known")).otherwise(F.array_sort(F.concat("known", F.filter("more", apart))))
    return rows.select("doc_id", "known", spans.alias("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the fixed kinds' spans, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("known")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
