"""Reading shelter exports into the raw layer.

An export arrives as Parquet or as a headed CSV. Ingest keeps every line and
every value as exported, except that header names are normalised and text
cells equal to a missing-value token become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.sql.utils import AnalysisException

from shelterlake.functions.text import normalize_column_name, null_missing_tokens
from shelterlake.sources.csv_records import read_csv_records


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an export file or folder; raise ``FileNotFoundError`` when it is missing.

    CSV is read with a header, RFC 4180 quoting and every column as text, so no
    value is reinterpreted before the missing-token rule runs.
    """
    if not _exists(spark, path):
        raise FileNotFoundError(f"export not found: {path}")
    try:
        if fmt == "csv":
            return spark.read.csv(path, header=True, escape='"', multiLine=True, inferSchema=False)
        return spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"export not readable: {path}: {exc}") from exc


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename columns to lower-case snake case; two headers mapping to one name is an error."""
    names = [normalize_column_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {original!r} both normalise to {name!r}")
        seen[name] = original
    return df.toDF(*names)


def null_tokens(df: DataFrame) -> DataFrame:
    """Turn exact missing-value tokens in every text column into NULL; other columns unchanged."""
    return df.select(
        *[
            null_missing_tokens(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def ingest_raw_export(df: DataFrame, types: StructType | None = None) -> DataFrame:
    """Raw-layer table of an export: normalised headers, missing tokens as NULL, nothing else changed.

    ``types`` optionally gives target types for text columns (as a CSV export
    delivers them); values that do not convert become NULL instead of failing.
    """
    out = null_tokens(normalize_headers(df))
    if types is None:
        return out
    wanted = {f.name: f.dataType for f in types.fields}
    return out.select(
        *[
            F.col(c).try_cast(wanted[c]).alias(c) if c in wanted and not isinstance(wanted[c], StringType) else F.col(c)
            for c in out.columns
        ]
    )


def load_raw_export(spark: SparkSession, path: str, fmt: str = "parquet", types: StructType | None = None) -> DataFrame:
    """Read and ingest one export."""
    return ingest_raw_export(read_export(spark, path, fmt), types)


def load_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read and ingest a CSV export, a file or a folder, with each record's position in ``source_row_id``."""
    if not _exists(spark, path):
        raise FileNotFoundError(f"export not found: {path}")
    return ingest_raw_export(read_csv_records(spark, path))
