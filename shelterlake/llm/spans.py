"""Finding pattern matches with their places in a text; column expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

FOUND = "array<struct<start:int,end:int,before:string,after:string,found:string>>"
AT_ONCE = 256


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _empty(kind: str) -> Column:
    return F.array().cast(kind)


def _last_words(gap: Column, n: int) -> Column:
    """The last ``n`` words of ``gap``; read backwards, so that the search is bound to one place."""
    return F.reverse(F.regexp_extract(F.reverse(gap), rf"^\s*+(\S*+(?:\s++\S++){{0,{n - 1}}})", 1)) if n else F.lit("")


def _first_words(gap: Column, n: int) -> Column:
    """The first ``n`` words of ``gap``, without the rest of a word that began before it."""
    return F.regexp_extract(gap, rf"^\S*+\s*+((?:\S++\s*+){{0,{n}}})", 1) if n else F.lit("")


def find_all(text: Column, pattern: str, hint: str, words: int = 0) -> Column:
    """All leftmost non-overlapping matches of ``pattern``: start, end (code points, exclusive), up to ``words`` words before and after, the match.

    Only texts that match ``hint``, a cheaper pattern without which there is
    no match, are searched. The text is split at the matches, and the lengths
    of the pieces are summed up, 256 at a time: appending to one long array
    would copy it for every match. Null gives an empty array.
    """
    def sides(gaps: Column) -> Column:
        return F.zip_with(gaps, F.slice(gaps, 2, F.size(gaps)), lambda gap, following: F.struct(
            F.length(gap).alias("gap"), _last_words(gap, words).alias("before"), _first_words(following, words).alias("after")
        ))

    pieces = F.zip_with(
        bound(F.split(text, pattern, -1), sides), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda side, found: F.struct(side["gap"].alias("gap"), side["before"].alias("before"), side["after"].alias("after"), found.alias("found")),
    )

    def one(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.length(piece["found"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["before"].alias("before"), piece["after"].alias("after"), piece["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["done"], F.array(span)).alias("done"))

    def several(state: Column, block: Column) -> Column:
        begun = F.struct(state["at"].alias("at"), _empty(FOUND).alias("done"))
        return bound(
            F.aggregate(block, begun, one),
            lambda added: F.struct(added["at"].alias("at"), F.concat(state["done"], F.array(added["done"])).alias("done")),
        )

    def placed(matches: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / AT_ONCE).cast("int")), lambda i: F.slice(matches, i * AT_ONCE + 1, AT_ONCE)
        )
        begun = F.struct(F.lit(0).alias("at"), _empty(f"array<{FOUND}>").alias("done"))
        return F.when(F.size(matches) > 0, F.flatten(F.aggregate(blocks, begun, several)["done"])).otherwise(_empty(FOUND))

    matches = bound(F.filter(pieces, lambda p: p["found"].isNotNull()), placed)
    return F.when(text.rlike(hint), matches).otherwise(_empty(FOUND))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
