"""Readers for the tables in a dataset directory.

A dataset directory contains ``people``, ``load_runs``, ``api_pages``, ``raw_records`` and ``name_calls``,
each as a file or directory named ``<name>.parquet``. The last three are logs with at-least-once
delivery: rows with the same ID are exact duplicates, and rows may arrive late.

``people`` is the only stored table. It is read from ``people.parquet`` until its first commit, after which
every job reads the latest snapshot. A row keeps its ``row_id`` until a load replaces it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.schemas import DATASET_SCHEMAS
from rollbook.sources import files
from rollbook.sources.scratch import scratch_path
from rollbook.sources.tables import Table, read_folders


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a dataset directory."""
    return f"{data_dir}/{table_name}.parquet"


def open_stored_table(spark: SparkSession, data_dir: str) -> Table:
    """Open the dataset's ``people`` table for writing, creating it if it does not exist."""
    initial_paths = [
        path
        for path in _list_stored_paths(spark, data_dir)
        if files.exists(spark, path)
    ]
    return _get_people_table(spark, data_dir).create_if_absent(
        DATASET_SCHEMAS["people"], initial_paths
    )


def copy_stored_table(
    spark: SparkSession, data_dir: str, schema: StructType | str
) -> Table:
    """Clone the ``people`` table into the scratch directory. Columns missing from the source are null."""
    return Table(spark, scratch_path(spark, "people")).create_if_absent(
        schema, _list_stored_paths(spark, data_dir)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if table_name == "people":
        return read_folders(
            spark, DATASET_SCHEMAS[table_name], _list_stored_paths(spark, data_dir)
        )
    return spark.read.schema(DATASET_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int = 16 << 30
) -> DataFrame:
    """Read a table as a file stream, with about ``batch_bytes`` per micro-batch."""
    if not files.exists(spark, table_path(data_dir, table_name)):
        raise FileNotFoundError(table_path(data_dir, table_name))
    reader = spark.readStream.schema(DATASET_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The streaming file source rejects a single-file path, but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))


def _get_people_table(spark: SparkSession, data_dir: str) -> Table:
    return Table(spark, f"{data_dir}/people")


def _list_stored_paths(spark: SparkSession, data_dir: str) -> list[str]:
    table = _get_people_table(spark, data_dir)
    return (
        [part.path for part in table.snapshot().parts]
        if table.exists()
        else [table_path(data_dir, "people")]
    )
