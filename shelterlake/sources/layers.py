"""Layered table storage (raw, staging, mart, ml) in the session catalog, and JDBC transfer."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.session import compiled_methods

JDBC_BATCH_ROWS = 5_000


def replace_table(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Create the layer if needed and replace ``layer.name`` with ``df``; returns the stored table.

    The rows go to a new folder in the warehouse before the catalog changes,
    so another application's files at the same place don't matter, and a stop
    leaves the old table.
    """
    spark = df.sparkSession
    repoint(spark, layer, write_versioned({name: df}, layer, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_tables"))
    return spark.table(f"`{layer}`.`{name}`")


def write_versioned(tables: dict[str, DataFrame], layer: str, location: str) -> dict[str, str]:
    """Write every table to a fresh versioned folder below ``location``; returns their paths.

    Nothing in the catalog changes here, so readers keep the previous versions
    until ``repoint`` runs, typically after the written copies were checked.
    """
    version = uuid.uuid4().hex
    paths = {}
    for name, df in tables.items():
        path = f"{location.rstrip('/')}/{layer}/{name}/v={version}"
        with compiled_methods(df.sparkSession):
            df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def repoint(spark: SparkSession, layer: str, paths: dict[str, str]) -> None:
    """Register each table of ``layer`` at its newly written location; if one fails, all return to their old one."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    before = {name: _location(spark, layer, name) for name in paths}
    try:
        for name, path in paths.items():
            _register(spark, layer, name, path)
    except Exception:
        for name, path in before.items():
            _register(spark, layer, name, path)
        raise


def _location(spark: SparkSession, layer: str, name: str) -> str | None:
    if not spark.catalog.tableExists(f"{layer}.{name}") or spark.catalog.getTable(f"{layer}.{name}").tableType == "VIEW":
        return None
    return spark.sql(f"DESCRIBE FORMATTED `{layer}`.`{name}`").where("col_name = 'Location'").first()["data_type"]


def drop_table(spark: SparkSession, layer: str, name: str) -> None:
    """Take ``layer.name``, a table or a view, out of the catalog, if it is there; stored files stay."""
    if spark.catalog.tableExists(f"{layer}.{name}"):
        kind = "VIEW" if spark.catalog.getTable(f"{layer}.{name}").tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} `{layer}`.`{name}`")


def _register(spark: SparkSession, layer: str, name: str, path: str | None) -> None:
    drop_table(spark, layer, name)
    if path is not None:
        spark.catalog.createTable(f"{layer}.{name}", path=path, source="parquet")


def jdbc_round_trip(
    df: DataFrame,
    url: str | None = None,
    table: str = "raw_intakes_outcomes",
    batch_rows: int = JDBC_BATCH_ROWS,
    partition_col: str | None = "row_order",
    properties: dict | None = None,
) -> DataFrame:
    """Replace a database table with ``df`` in batches, then read it back in parallel ranges.

    Without ``url`` an in-memory Derby database private to this JVM is used.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    if url is None:
        url = f"jdbc:derby:memory:shelter_{uuid.uuid4().hex};create=true"
        props.setdefault("driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver")
    df.write.mode("overwrite").option("batchsize", batch_rows).option("isolationLevel", "NONE").jdbc(
        url, table, properties=props
    )
    if partition_col is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = df.agg(F.min(partition_col), F.max(partition_col)).first()
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    parts = max(1, df.rdd.getNumPartitions())
    return spark.read.jdbc(
        url, table, column=partition_col, lowerBound=lo, upperBound=hi + 1, numPartitions=parts, properties=props
    )
