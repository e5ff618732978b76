"""Staging of intermediate results in the cluster's shared storage, so that they survive executor loss."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.session import temporary_settings
from rollbook.sources import files

_OWNER = ContextVar("scratch_owner", default=uuid4().hex)
_WRITE_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffle files are no longer needed once the rows are written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single JVM)."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below ``spark.checkpoint.dir``."""
    return f"{_get_owner_dir(spark, _OWNER.get())}/{label}-{uuid4().hex}"


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory and delete it on exit, which invalidates any DataFrames that read from it."""
    owner = uuid4().hex
    file_system, scratch_dir = files.locate(spark, _get_owner_dir(spark, owner))
    token = _OWNER.set(owner)
    try:
        yield
    finally:
        _OWNER.reset(token)
        file_system.delete(scratch_dir, True)


def write_counted(rows: DataFrame, path: str) -> int:
    """Write rows as Parquet to a new directory, one file per task, and return the observed row count."""
    observation = Observation()
    with temporary_settings(rows.sparkSession, _WRITE_SETTINGS):
        rows.observe(observation, F.count("*").alias("rows")).write.option(
            "maxRecordsPerFile", 0
        ).parquet(path)
    return observation.get["rows"]


def stage_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`stage`, but also return the row count."""
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    row_count = write_counted(rows, path)
    return spark.read.schema(rows.schema).parquet(path), row_count


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize rows to shared storage and return a DataFrame that reads them back.

    This truncates the lineage and frees upstream shuffle files. It also gives Spark accurate size statistics, so
    a join broadcasts the result if it is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    return stage_with_count(rows, label)[0]


def _get_owner_dir(spark: SparkSession, owner: str) -> str:
    return f"{_get_scratch_root(spark)}/rollbook-{owner}"


def _get_scratch_root(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(_get_process_temp_dir().name).as_uri()


@cache
def _get_process_temp_dir() -> TemporaryDirectory:
    """Return the fallback for local sessions with no checkpoint directory. It is removed when Python exits."""
    return TemporaryDirectory(prefix="rollbook-")
