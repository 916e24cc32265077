"""Hand-traced vectors and properties of the row-level rules."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelterlake.functions.age import age_bucket, age_from_units, age_in_days
from shelterlake.functions.datetime import length_of_stay, parse_timestamp
from shelterlake.functions.numeric import ratio_half_up
from shelterlake.functions.text import clean_text, normalize_column_name, strip_text, title_case

BREEDS = [
    # input, standard breed, training group, serving group (of the standard breed), display breed
    ("lab mix", "Labrador Retriever Mix", "Labrador / Retriever", "Labrador / Retriever", "Labrador Retriever Mix"),
    ("Golden Retriever", "Golden Retriever", "Labrador / Retriever", "Labrador / Retriever", "Golden Retriever"),
    ("Am Pit Bull Ter", "American Pit Bull Terrier", "Pit Bull / Bully", "Pit Bull / Bully", "American Pit Bull Terrier"),
    ("amstaff", "American Staffordshire Terrier", "Pit Bull / Bully", "Pit Bull / Bully", "American Staffordshire Terrier"),
    ("Staffordshire Bull Terrier", "Staffordshire Terrier Bull Terrier", "Pit Bull / Bully", "Pit Bull / Bully",
     "Staffordshire Terrier Bull Terrier"),
    ("Bull Terrier", "Bull Terrier", "Pit Bull / Bully", "Pit Bull / Bully", "Bull Terrier"),
    ("GSD & Beagle", "German Shepherd / Beagle", "German Shepherd", "German Shepherd", "German Shepherd Mix"),
    ("Chihuahua Shorthair Mix", "Chihuahua Mix", "Toy Breed", "Toy Breed", "Chihuahua Mix"),
    ("Miniature Pinscher", "Min Pin", "Toy Breed", "Toy Breed", "Min Pin"),
    ("Black/Tan Hound", "Black / Tan Hound", "Hound", "Hound", "Black Mix"),
    ("Bluetick Hound", "Bluetick Hound", "Hound", "Hound", "Bluetick Hound"),
    ("Pbgv", "Petit Basset Griffon Vendeen", "Hound", "Hound", "Petit Basset Griffon Vendeen"),
    ("Border Collie/Akita", "Border Collie / Akita", "Herding Breed", "Working Breed", "Border Collie Mix"),
    ("Queensland Heeler", "Queensland Heeler", "Herding Breed", "Herding Breed", "Queensland Heeler"),
    ("Wire Hair Fox Terrier", "Wirehaired Fox Terrier", "Terrier (non-bully)", "Terrier (non-bully)",
     "Wirehaired Fox Terrier"),
    ("Toy Poodle", "Toy Poodle", "Toy Breed", "Toy Breed", "Toy Poodle"),
    ("Standard Poodle", "Standard Poodle", "Sporting Breed", "Sporting Breed", "Standard Poodle"),
    ("Vizsla", "Vizsla", "Sporting Breed", "Sporting Breed", "Vizsla"),
    ("Catahoula Mix", "Catahoula Mix", "Other Regional / Primitive", "Other Regional / Primitive", "Catahoula Mix"),
    ("Anatol Shepherd", "Anatol Shepherd", "Working Breed", "Working Breed", "Anatol Shepherd"),
    ("Chow Chow Mix", "Chow Mix", "Other Regional / Primitive", "Other Regional / Primitive", "Chow Mix"),
    ("Siamese Mix", "Siamese Mix", "Cat", "Cat", "Siamese Mix"),
    (None, "Unknown", "Unknown", "Other", "Unknown"),
]

COLORS = [
    ("black/white", "Black"), ("Wht & Brn", "White"), ("Black/White/Tan", "Tricolor"), ("Blue/Gray/Silver", "Gray / Blue"),
    ("White/Brown Brindle", "Brindle"), ("Tortie Point", "Tricolor"), ("Lynx Point", "Gray / Blue"), ("Seal Point", "Brown"),
    ("Chocolate Point", "Cream / Yellow"), ("Orange Tabby", "Orange / Red"), ("Fawn", "Tan"), ("Pink", "Other"),
    (None, "Unknown"), ("   ", "Unknown"),
]

AGES = [
    ("0 years", 0, "baby"), ("5 days", 5, "baby"), ("3 Weeks", 21, "baby"), ("179 days", 179, "baby"),
    ("6 months", 180, "young"), ("1 year 6 months", 365, "young"), ("24 months", 720, "young"), ("2 years", 730, "adult"),
    ("5 years", 1825, "adult"), ("2919 days", 2919, "adult"), ("8 years", 2920, "senior"), ("12 years", 4380, "senior"),
    ("-1 years", None, None), ("1.5 years", None, None), ("2years", None, None), ("4 hours", None, None), (None, None, None),
]


def test_age_vectors(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in AGES], "age string")
    days = age_in_days(F.col("age"))
    out = df.select("age", days.alias("d"), age_bucket(days).alias("b")).collect()
    assert [(r["age"], r["d"], r["b"]) for r in out] == AGES


def test_form_age_units(spark):
    df = spark.createDataFrame([(2, "weeks"), (3, "months"), (1, "years"), (4, "days"), (5, "hours"), (None, "days")],
                               "v int, u string")
    out = [r[0] for r in df.select(age_from_units(F.col("v"), F.col("u"))).collect()]
    assert out == [14, 90, 365, 4, 5, None]


def test_timestamps_and_stays(spark):
    rows = [
        ("2017-06-15 23:00:00", "2017-06-16 01:00:00"),
        ("06/15/2017 11:00:00 PM", "06/16/2017 12:30:00 AM"),
        ("2017-06-15 10:00:00", "2017-06-15 08:00:00"),
        ("2019-02-30 01:00:00", None),
        ("not a date", "13/01/2017 01:00:00 PM"),
        ("01/05/2017 12:00:00 PM", "01/05/2017 00:10:00 AM"),
    ]
    df = spark.createDataFrame(rows, "i string, o string")
    i, o = parse_timestamp(F.col("i")), parse_timestamp(F.col("o"))
    out = df.select(i.alias("i"), o.alias("o"), length_of_stay(i, o).alias("los")).collect()
    assert out[0]["los"] == 0
    assert out[1]["i"] == dt.datetime(2017, 6, 15, 23) and out[1]["o"] == dt.datetime(2017, 6, 16, 0, 30)
    assert out[2]["los"] is None
    assert out[3]["i"] is None
    assert out[4]["i"] is None and out[4]["o"] is None
    assert out[5]["i"] == dt.datetime(2017, 1, 5, 12) and out[5]["o"] is None


def test_half_up_ratios(spark):
    df = spark.createDataFrame([(201, 200), (1, 8), (0, 5), (3, 0), (-1, 8), (2, 3)], "n long, d long")
    out = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2)).collect()]
    assert out == [1.01, 0.13, 0.0, None, -0.13, 0.67]


def test_header_names():
    assert normalize_column_name("Age upon Intake_(Years)") == "age_upon_intake_years"
    assert normalize_column_name("  DateTime ") == "datetime"


# Text mixing Latin letters, digits, punctuation and Unicode spaces.
_TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ éÉñ/-'&.3 \t  　")), max_size=12)


@settings(max_examples=60, deadline=None)
@given(values=st.lists(_TEXT, min_size=1, max_size=20))
def test_strip_and_title_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(strip_text(F.col("v")), clean_text(F.col("v")), title_case(F.col("v"))).collect()
    for v, (stripped, cleaned, titled) in zip(values, out):
        assert stripped == v.strip()
        assert cleaned == (v.strip() or None)
        assert titled == v.title()


@pytest.mark.parametrize("text,expected", [("return to owner", "Return To Owner"), ("rto-adopt", "Rto-Adopt"),
                                           ("black/white", "Black/White"), ("o'neil", "O'Neil")])
def test_title_case_examples(spark, text, expected):
    assert spark.createDataFrame([(text,)], "v string").select(title_case(F.col("v"))).first()[0] == expected


def test_day_counts_ignore_the_session_time_zone(spark):
    from shelterlake.functions.datetime import whole_days_between

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        # Made-up times across the 2017 spring clock change in that zone.
        df = spark.createDataFrame(
            [(dt.datetime(2017, 3, 12, 1, 0), dt.datetime(2017, 3, 13, 1, 0)),
             (dt.datetime(2017, 3, 12, 2, 30), dt.datetime(2017, 3, 12, 3, 10))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        got = [r[0] for r in df.select(whole_days_between(F.col("a"), F.col("b"))).collect()]
        assert got == [1, 0]
        los = [r[0] for r in df.select(length_of_stay(F.col("a"), F.col("b"))).collect()]
        assert los == [1, 0]
        texts = spark.createDataFrame([("03/12/2017 01:30:00 PM",), ("03/12/2017 02:30:00 AM",)], "t string")
        parsed = [r[0] for r in texts.select(parse_timestamp(F.col("t"))).collect()]
        assert parsed == [dt.datetime(2017, 3, 12, 13, 30), dt.datetime(2017, 3, 12, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
