"""Atomic publishing of multiple result sets."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.sources import files
from rollbook.sources.commits import CommitLog
from rollbook.sources.tables import read_folders


class Delivery:
    """Named results published in a single commit. Publishing again replaces all of them."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._log = CommitLog(spark, location)

    def publish(
        self, results: Mapping[str, DataFrame], partition_columns: Sequence[str] = ()
    ) -> Self:
        """Write the results concurrently, each partitioned by ``partition_columns``, then commit them."""
        version = self._log.version()
        output_dir = self._log.new_folder()

        def write_result(name: str) -> None:
            results[name].write.partitionBy(*partition_columns).parquet(
                f"{output_dir}/result={name}"
            )

        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write_result), name)
                for name in results
            ]
        for future in futures:
            future.result()
        schemas = {
            name: df.drop(*partition_columns).schema for name, df in results.items()
        }
        return self._commit(output_dir, schemas, version)

    def publish_split(
        self,
        df: DataFrame,
        result_name: Column,
        columns_by_result: Mapping[str, Sequence[str]],
    ) -> Self:
        """Publish ``df`` in one pass, partitioned by ``result_name``. Each result exposes only its own columns."""
        version = self._log.version()
        output_dir = self._log.new_folder()
        df.withColumn("result", result_name).write.partitionBy("result").parquet(
            output_dir
        )
        schemas = {
            name: df.select(*columns).schema
            for name, columns in columns_by_result.items()
        }
        return self._commit(output_dir, schemas, version)

    def folders(self) -> dict[str, str]:
        """Return the data directory of each result in the latest commit."""
        commit = self._log.read(self._log.version())
        return {name: result["path"] for name, result in commit.items()}

    def read(self, in_order: bool = False) -> dict[str, DataFrame]:
        """Read all results from the latest commit as one consistent snapshot.

        A result's part files, ordered by part number, hold its rows in their published order.
        Spark only returns that order when ``in_order`` is set, which requires a sort.
        """
        part_number = F.split_part(
            F.col("_metadata.file_name"), F.lit("-"), F.lit(2)
        ).cast("bigint")
        results = {}
        for name, result in self._log.read(self._log.version()).items():
            existing_paths = (
                [result["path"]] if files.exists(self.spark, result["path"]) else []
            )
            df = read_folders(
                self.spark, StructType.fromJson(result["schema"]), existing_paths
            )
            if in_order and existing_paths:
                df = df.orderBy(
                    part_number, "_metadata.file_name", "_metadata.row_index"
                )
            results[name] = df
        return results

    def _commit(
        self, output_dir: str, schemas: Mapping[str, StructType], base_version: int
    ) -> Self:
        metadata = {
            name: {"path": f"{output_dir}/result={name}", "schema": schema.jsonValue()}
            for name, schema in schemas.items()
        }
        self._log.commit(metadata, base_version)
        return self
