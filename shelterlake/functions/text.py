"""Text cleaning rules applied to raw shelter exports.

Every rule here is a ``Column -> Column`` expression built from Spark's own
functions, so it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values a CSV export uses for "missing". A text cell equal to one of these,
# byte for byte, is read as NULL; padded or re-cased variants stay text.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "1.#QNAN",
    "-1.#IND",
    "-1.#QNAN",
)

# Unicode white space plus the four ASCII separator controls (0x1c-0x1f),
# which general-purpose string trimming also treats as white space.
_EDGE_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# The same characters listed one by one, for a cheap test of the two ends.
WHITESPACE_CHARS = (
    "\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1d", "\x1e", "\x1f", " ", "\x85", "\xa0", "\u1680",
    *[chr(c) for c in range(0x2000, 0x200B)],
    "\u2028", "\u2029", "\u202f", "\u205f", "\u3000",
)

# A private-use character marks word starts while title-casing; it is
# inserted and removed again inside one expression.
_WORD_MARK = "\ue000 "


def normalize_column_name(name: str) -> str:
    """Lower-case a header and turn each run outside a-z0-9 into one ``_``."""
    name = re.sub(r"[^a-z0-9]+", "_", name.strip().lower())
    return name.strip("_")


def null_missing_tokens(c: Column) -> Column:
    """NULL when the text is exactly a missing-value token, else unchanged."""
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_text(c: Column) -> Column:
    """Remove Unicode white space at both ends.

    Most values have none, so the regular expression only runs when the first
    or last character is white space.
    """
    edge = F.substring(c, 1, 1).isin(*WHITESPACE_CHARS) | F.substring(c, -1, 1).isin(*WHITESPACE_CHARS)
    return F.when(edge, F.regexp_replace(c, _EDGE_WS, "")).otherwise(c)


def clean_text(c: Column) -> Column:
    """Strip white space at both ends; empty text becomes NULL."""
    return F.nullif(strip_text(c), F.lit(""))


def title_case(c: Column) -> Column:
    """Upper-case each letter at the start or after a non-letter, lower-case the rest.

    ``initcap`` only starts words after a space, so a marker plus a space is put
    before every letter that follows a character other than a letter or a
    space, ``initcap`` capitalises it, and the marker is removed again.
    ``Black/white`` becomes ``Black/White``.
    """
    marked = F.regexp_replace(F.lower(c), r"([^\p{L} ])(\p{L})", "$1" + _WORD_MARK + "$2")
    return F.replace(F.initcap(marked), F.lit(_WORD_MARK), F.lit(""))


def collapse_spaces(c: Column) -> Column:
    """Turn every run of white space into a single space."""
    return F.regexp_replace(c, r"(?U)[\s\x1c-\x1f]+", " ")


def canonical_text(c: Column) -> Column:
    """Strip, lower-case, ``&`` to ``/``, collapse white space; missing gives ``unknown``."""
    cleaned = clean_text(c)
    text = collapse_spaces(F.replace(F.lower(cleaned), F.lit("&"), F.lit("/")))
    return F.coalesce(text, F.lit("unknown"))
