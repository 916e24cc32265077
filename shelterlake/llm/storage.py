"""Reading the corpus tables, and cutting lineage through the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelterlake.session import checkpoint_path, checkpoint_root


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One Parquet table of ``data_dir``, which may lie in any store that Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    Unlike ``checkpoint()`` the copy is columnar and compressed, so it suits
    wide or large intermediate tables that several later steps read in part.
    """
    spark = df.sparkSession
    path = checkpoint_path(spark, "intermediate", uuid.uuid4().hex)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once through a reliable checkpoint; for small tables used repeatedly."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
