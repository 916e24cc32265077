"""Session settings the jobs rely on, and the shared folder for checkpoints."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes. The cluster's own values win where already set.
JOB_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Remove checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
# Bytes of code above which the JVM interprets a method instead of compiling it.
COMPILED_BYTES = 8000


def build_session(master: str | None = None, app_name: str = "shelterlake", conf: dict | None = None) -> SparkSession:
    """A session with the job defaults; extra ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Let Spark split generated code that the JVM would not compile as one method.

    The expressions of a table with many derived columns make such a method,
    and interpreting it takes longer. A limit set for the session stays.
    """
    if spark.conf.get(METHOD_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(METHOD_LIMIT, str(COMPILED_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(METHOD_LIMIT)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a ``_checkpoints`` folder inside the session's
    warehouse folder (shared storage on a cluster) is used and recorded in the
    setting. Also registers the folder as the context's checkpoint directory
    so that ``DataFrame.checkpoint()`` writes there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), *parts])


def table_path(data_dir: str, table: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")
