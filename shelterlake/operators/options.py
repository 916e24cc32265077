"""The intake form's option lists, built from the training table.

Lists are sorted distinct values gathered with ``collect_set`` per species or
over the table. Their size is bounded by the vocabulary (display breeds,
colour families, intake types), never by the number of stays, and the
partial aggregation dedupes inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from shelterlake.functions.text import strip_text
from shelterlake.functions.taxonomy import display_breed

SPECIES = ("Dog", "Cat")

CATALOGUE_SCHEMA = StructType(
    [
        StructField("animal_types", ArrayType(StringType())),
        StructField("breeds", MapType(StringType(), ArrayType(StringType()))),
        StructField("colors", MapType(StringType(), ArrayType(StringType()))),
        StructField("intake_types", ArrayType(StringType())),
        StructField("intake_conditions", ArrayType(StringType())),
    ]
)


def _sorted_set(value, species: str | None = None):
    """Aggregate: sorted distinct non-NULL ``value``, optionally for one species only."""
    if species is not None:
        value = F.when(F.col("animal_type") == species, value)
    return F.array_sort(F.collect_set(value))


def form_breed_options(training: DataFrame) -> DataFrame:
    """Per species: sorted distinct display breeds, ``Unknown`` kept, and their number."""
    shown = display_breed(F.col("breed_clean"))
    lists = training.agg(*[_sorted_set(shown, s).alias(s) for s in SPECIES])
    per_species = F.explode(
        F.array(*[F.struct(F.lit(i).alias("_pos"), F.lit(s).alias("animal_type"), F.col(s).alias("breeds"))
                  for i, s in enumerate(SPECIES)])
    )
    return (
        lists.select(per_species.alias("r"))
        .select("r.*")
        .select("animal_type", "breeds", F.size("breeds").alias("breed_count"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def _non_blank(c):
    return F.when(strip_text(c) != "", c)


def option_catalogue(training: DataFrame) -> DataFrame:
    """One row: species, display breeds and colours per species, intake types and conditions."""
    shown = display_breed(F.col("breed_clean"))
    listed_breed = F.when(shown != "Unknown", shown)
    color = _non_blank(F.col("color_primary"))
    lists = training.agg(
        *[_sorted_set(listed_breed, s).alias(f"b_{s}") for s in SPECIES],
        *[_sorted_set(color, s).alias(f"c_{s}") for s in SPECIES],
        _sorted_set(_non_blank(F.col("intake_type"))).alias("intake_types"),
        _sorted_set(_non_blank(F.col("intake_condition"))).alias("intake_conditions"),
    )
    return lists.select(
        F.array(*[F.lit(s) for s in SPECIES]).alias("animal_types"),
        F.create_map(*[x for s in SPECIES for x in (F.lit(s), F.col(f"b_{s}"))]).alias("breeds"),
        F.create_map(*[x for s in SPECIES for x in (F.lit(s), F.col(f"c_{s}"))]).alias("colors"),
        "intake_types",
        "intake_conditions",
    )


def catalogue_sizes(catalogue: DataFrame) -> DataFrame:
    """List sizes of a catalogue: species, breeds and colours per species, intake lists."""
    return catalogue.select(
        F.size("animal_types").alias("animal_types"),
        *[F.size(F.col("breeds")[s]).alias(f"breeds_{s.lower()}") for s in SPECIES],
        *[F.size(F.col("colors")[s]).alias(f"colors_{s.lower()}") for s in SPECIES],
        F.size("intake_types").alias("intake_types"),
        F.size("intake_conditions").alias("intake_conditions"),
    )


def write_catalogue(catalogue: DataFrame, path: str) -> None:
    """Write the one-row catalogue as a single JSON document."""
    catalogue.coalesce(1).write.mode("overwrite").json(path)


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue written by ``write_catalogue``."""
    return spark.read.schema(CATALOGUE_SCHEMA).json(path)
