"""Age text and age-bucket rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit keyword and its multiplier to days, in the order they are tried.
AGE_UNIT_DAYS = (("day", 1), ("week", 7), ("month", 30), ("year", 365))

# Exact form-side units and their multipliers to days.
FORM_UNIT_DAYS = {"days": 1, "weeks": 7, "months": 30, "years": 365}

# Upper bounds (exclusive) of the age buckets in days; older is ``senior``.
BUCKET_LIMITS = (("baby", 180), ("young", 730), ("adult", 2920))
SENIOR_DAYS = 2920
PUPPY_KITTEN_DAYS = 180

_AGE = r"(?U)^([0-9]+)\s+(\w+)"


def age_in_days(c: Column) -> Column:
    """Days from text such as ``3 weeks``: leading digits, white space, a word.

    The first of day, week, month, year found inside the word picks the
    multiplier; anything else (``1.5 years``, ``2years``, ``4 hours``) is NULL.
    """
    text = F.lower(c)
    number = F.regexp_extract(text, _AGE, 1).try_cast("int")
    unit = F.regexp_extract(text, _AGE, 2)
    expr = None
    for keyword, factor in AGE_UNIT_DAYS:
        branch = F.try_multiply(number, F.lit(factor))
        cond = unit.contains(keyword)
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return F.when(text.rlike(_AGE), expr).cast("int")


def age_bucket(days: Column) -> Column:
    """``baby`` under 180 days, ``young`` under 730, ``adult`` under 2920, else ``senior``; NULL stays NULL."""
    expr = None
    for label, limit in BUCKET_LIMITS:
        expr = F.when(days < limit, label) if expr is None else expr.when(days < limit, label)
    return expr.when(days.isNotNull(), "senior")


def age_from_units(value: Column, unit: Column) -> Column:
    """Form ages: the value times the unit's days for an exact known unit, else the value."""
    factors = F.create_map(*[x for k, v in FORM_UNIT_DAYS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_multiply(value, F.coalesce(F.try_element_at(factors, unit), F.lit(1))).cast("int")
