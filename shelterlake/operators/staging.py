"""Staging: turn raw export lines into the cleaned 33-column table of dog and cat stays.

Order of work: number every line (before any filter), trim all text, bind the
staging fields to the export's headers, title-case the category columns, keep
dogs and cats, derive ages, stays, flags and calendar parts, and project the
fixed schema. Everything is row-local except the numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelterlake.functions.age import age_bucket, age_in_days
from shelterlake.functions.datetime import date_parts, length_of_stay, parse_timestamp
from shelterlake.functions.text import clean_text, title_case
from shelterlake.operators.numbering import dense_positions

ALLOWED_ANIMAL_TYPES = ("Dog", "Cat")

# Staging fields in output order.
RAW_FIELDS = (
    "animal_id",
    "name",
    "animal_type",
    "breed",
    "color",
    "sex_upon_intake",
    "age_upon_intake",
    "intake_datetime",
    "outcome_datetime",
    "intake_type",
    "intake_condition",
    "outcome_type",
    "outcome_subtype",
)

# Headers each staging field may come from, most preferred first. Fields not
# listed match only their own name.
FIELD_ALIASES = {
    "animal_id": ("animal_id", "animalid"),
    "name": ("name", "animal_name"),
    "animal_type": ("animal_type", "animaltype", "type"),
    "sex_upon_intake": ("sex_upon_intake", "sex_upon_outcome", "sex"),
    "age_upon_intake": ("age_upon_intake", "age_upon_outcome", "age"),
    "intake_datetime": ("datetime_intake", "intake_datetime", "datetime", "date_time"),
    "outcome_datetime": ("datetime_outcome", "outcome_datetime"),
}

# Category columns that are title-cased after trimming.
TITLE_CASED = (
    "animal_type",
    "breed",
    "color",
    "sex_upon_intake",
    "intake_type",
    "intake_condition",
    "outcome_type",
    "outcome_subtype",
)

OUTCOME_FLAGS = {
    "is_adopted": ("Adoption",),
    "is_transferred": ("Transfer",),
    "is_died_or_euthanized": ("Died", "Euthanasia"),
}

STAGING_COLUMNS = (
    ("source_row_id", "bigint"),
    ("animal_id", "string"),
    ("name", "string"),
    ("animal_type", "string"),
    ("breed", "string"),
    ("color", "string"),
    ("sex_upon_intake", "string"),
    ("age_upon_intake", "string"),
    ("intake_datetime", "timestamp_ntz"),
    ("outcome_datetime", "timestamp_ntz"),
    ("intake_type", "string"),
    ("intake_condition", "string"),
    ("outcome_type", "string"),
    ("outcome_subtype", "string"),
    ("age_in_days", "int"),
    ("age_bucket", "string"),
    ("length_of_stay_days", "int"),
    ("has_name", "boolean"),
    ("is_dog", "boolean"),
    ("is_cat", "boolean"),
    ("is_adopted", "boolean"),
    ("is_transferred", "boolean"),
    ("is_died_or_euthanized", "boolean"),
    ("intake_year", "int"),
    ("intake_month", "int"),
    ("intake_day", "int"),
    ("intake_dayofweek", "int"),
    ("intake_is_weekend", "boolean"),
    ("outcome_year", "int"),
    ("outcome_month", "int"),
    ("outcome_day", "int"),
    ("outcome_dayofweek", "int"),
    ("outcome_is_weekend", "boolean"),
)
STAGING_NAMES = tuple(name for name, _ in STAGING_COLUMNS)


def bind_headers(columns) -> dict[str, str | None]:
    """Header each staging field is read from: the first present alias, or None."""
    present = set(columns)
    binding = {}
    for field in RAW_FIELDS:
        candidates = FIELD_ALIASES.get(field, (field,))
        binding[field] = next((c for c in candidates if c in present), None)
    return binding


def clean_all_text(df: DataFrame) -> DataFrame:
    """Trim every text column; blank becomes NULL."""
    return df.select(
        *[
            clean_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def resolve_fields(df: DataFrame, keep=()) -> DataFrame:
    """Project the 13 staging fields from their bound headers (NULL text when absent), plus ``keep``."""
    binding = bind_headers(df.columns)
    cols = [F.col(c) for c in keep]
    for field in RAW_FIELDS:
        src = binding[field]
        cols.append((F.col(src).cast("string") if src else F.lit(None).cast("string")).alias(field))
    return df.select(*cols)


def title_case_categories(df: DataFrame) -> DataFrame:
    return df.withColumns({c: title_case(F.col(c)) for c in TITLE_CASED})


def scope_filter(df: DataFrame, allowed=ALLOWED_ANIMAL_TYPES) -> DataFrame:
    """Keep rows whose cleaned species is allowed; NULL species is dropped."""
    return df.where(F.col("animal_type").isin(*allowed))


def _flag(c: Column, values) -> Column:
    return F.coalesce(c.isin(*values), F.lit(False))


def derive_features(df: DataFrame, has_name_source: bool = True, id_col: str = "source_row_id") -> DataFrame:
    """Parse times and ages and add flags and calendar parts, projecting the staging schema.

    ``id_col`` names the row identifier placed first (``source_row_id`` in
    batch staging, ``row_order`` for streams).
    """
    intake = parse_timestamp(F.col("intake_datetime"))
    outcome = parse_timestamp(F.col("outcome_datetime"))
    parsed = df.withColumns(
        {
            "intake_datetime": intake,
            "outcome_datetime": outcome,
            "age_in_days": age_in_days(F.col("age_upon_intake")),
        }
    )
    outcome_type = F.col("outcome_type")
    out = parsed.select(
        F.col(id_col).cast("bigint").alias(id_col),
        *[F.col(c) for c in RAW_FIELDS],
        F.col("age_in_days"),
        age_bucket(F.col("age_in_days")).alias("age_bucket"),
        length_of_stay(F.col("intake_datetime"), F.col("outcome_datetime")).alias("length_of_stay_days"),
        (F.col("name").isNotNull() if has_name_source else F.lit(False)).alias("has_name"),
        _flag(F.col("animal_type"), ("Dog",)).alias("is_dog"),
        _flag(F.col("animal_type"), ("Cat",)).alias("is_cat"),
        *[_flag(outcome_type, values).alias(flag) for flag, values in OUTCOME_FLAGS.items()],
        *date_parts(F.col("intake_datetime"), "intake"),
        *date_parts(F.col("outcome_datetime"), "outcome"),
    )
    return out


def clean_and_resolve(raw: DataFrame, keep=()) -> DataFrame:
    """Trim text, bind fields and title-case categories; no rows are removed."""
    return title_case_categories(resolve_fields(clean_all_text(raw), keep=keep))


def stage_rows(raw: DataFrame, id_col: str = "source_row_id") -> DataFrame:
    """Stage raw lines that already carry ``id_col``: clean, keep dogs and cats, derive."""
    binding = bind_headers(raw.columns)
    resolved = clean_and_resolve(raw, keep=(id_col,))
    if binding["animal_type"] is not None:
        resolved = scope_filter(resolved)
    return derive_features(resolved, has_name_source=binding["name"] is not None, id_col=id_col)


def add_source_row_ids(raw: DataFrame, order_col: str, rows_per_bucket: int | None = None) -> DataFrame:
    """Number every raw line 1..N by ``order_col`` before any filtering."""
    kwargs = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    return dense_positions(raw, order_col, "source_row_id", **kwargs)


def stage_pet_features(raw: DataFrame, order_col: str = "row_order", rows_per_bucket: int | None = None) -> DataFrame:
    """The 33-column staging table from a raw export, numbered by ``order_col``."""
    return stage_rows(add_source_row_ids(raw, order_col, rows_per_bucket))


def scope_filter_audit(raw: DataFrame) -> DataFrame:
    """Rows per cleaned species before and after the dog-and-cat filter."""
    binding = bind_headers(raw.columns)
    src = binding["animal_type"]
    species = title_case(clean_text(F.col(src))) if src else F.lit(None).cast("string")
    kept = species.isin(*ALLOWED_ANIMAL_TYPES) if src else F.lit(True)
    return (
        raw.select(species.alias("species"), F.coalesce(kept, F.lit(False)).alias("kept"))
        .groupBy("species")
        .agg(F.count(F.lit(1)).alias("rows_before"), F.count_if("kept").alias("rows_after"))
        .select(
            F.coalesce(F.col("species"), F.lit("NULL")).alias("animal_type"),
            F.col("rows_before").cast("bigint"),
            F.col("rows_after").cast("bigint"),
            (F.col("rows_before") - F.col("rows_after")).cast("bigint").alias("rows_removed"),
        )
    )


def quarantine_reasons(raw: DataFrame, key_col: str = "row_order") -> DataFrame:
    """Reasons each line is out of scope or partly unreadable; one row per distinct ``key_col``.

    A missing or out-of-scope species quarantines the line; unparsed times or
    ages and reversed times only flag it.
    """
    resolved = clean_and_resolve(raw, keep=(key_col,))
    species = F.col("animal_type")
    intake = parse_timestamp(F.col("intake_datetime"))
    outcome = parse_timestamp(F.col("outcome_datetime"))
    reasons = [
        ("type_missing", species.isNull()),
        ("type_out_of_scope", species.isNotNull() & ~species.isin(*ALLOWED_ANIMAL_TYPES)),
        ("intake_unparsed", F.col("intake_datetime").isNotNull() & intake.isNull()),
        ("outcome_unparsed", F.col("outcome_datetime").isNotNull() & outcome.isNull()),
        ("age_unparsed", F.col("age_upon_intake").isNotNull() & age_in_days(F.col("age_upon_intake")).isNull()),
        ("outcome_before_intake", F.coalesce(outcome < intake, F.lit(False))),
    ]
    arr = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons]))
    return (
        resolved.dropDuplicates([key_col])
        .select(F.col(key_col), arr.alias("reasons"))
        .withColumn(
            "quarantined",
            F.array_contains("reasons", "type_missing") | F.array_contains("reasons", "type_out_of_scope"),
        )
    )


def header_binding_report(exports: dict[str, list[str]]) -> list[tuple[str, str, str | None]]:
    """(export, field, bound header) for each export's normalised header list."""
    rows = []
    for export, columns in exports.items():
        for field, header in bind_headers(columns).items():
            rows.append((export, field, header))
    return rows


def union_exports(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Both staged exports in one table, each row tagged with its source."""
    return current.select(F.lit("current").alias("source"), *STAGING_NAMES).unionByName(
        legacy.select(F.lit("legacy").alias("source"), *STAGING_NAMES)
    )


def latest_outcome_updates(updates: DataFrame) -> DataFrame:
    """Per (animal_id, intake_datetime), the update with the latest export time, ties to the larger id."""
    order = F.struct("exported_at", "update_id")
    latest = F.max_by(F.struct("outcome_datetime", "outcome_type", "outcome_subtype"), order)
    return (
        updates.where(F.col("animal_id").isNotNull())
        .groupBy("animal_id", "intake_datetime")
        .agg(latest.alias("u"))
        .select("animal_id", "intake_datetime", "u.*")
    )


def apply_outcome_updates(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace each matched line's outcome fields by its latest update, NULLs included."""
    latest = latest_outcome_updates(updates).select(
        F.col("animal_id").alias("_u_id"),
        F.col("intake_datetime").alias("_u_intake"),
        F.lit(True).alias("_u_hit"),
        F.col("outcome_datetime").alias("_u_outcome_datetime"),
        F.col("outcome_type").alias("_u_outcome_type"),
        F.col("outcome_subtype").alias("_u_outcome_subtype"),
    )
    joined = raw.join(
        latest,
        (raw["animal_id"] == latest["_u_id"]) & (raw["intake_datetime"] == latest["_u_intake"]),
        "left",
    )
    hit = F.coalesce(F.col("_u_hit"), F.lit(False))
    return joined.withColumns(
        {c: F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)) for c in ("outcome_datetime", "outcome_type", "outcome_subtype")}
    ).select(*raw.columns)


def unmatched_updates(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates whose stay key matches no export line."""
    keys = raw.select("animal_id", "intake_datetime").where(F.col("animal_id").isNotNull())
    return updates.join(keys, ["animal_id", "intake_datetime"], "left_anti")
