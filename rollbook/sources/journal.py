"""Append-only log of raw service responses, persisted before any processing."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rollbook.schemas import DATASET_SCHEMAS
from rollbook.sources import files
from rollbook.sources.datasets import read_table, table_path
from rollbook.sources.tables import create_empty_df

# Keep row groups small: response bodies can be large, and a reader may buffer a whole row group in memory.
_ROW_GROUP_BYTES = 16 << 20


@dataclass(frozen=True)
class Journal:
    """An append-only log table in a dataset directory.

    Spark would resend the requests each time it recomputed a DataFrame of responses. Reading them back
    from this log keeps them stable and lets a restarted job skip completed requests.
    """

    spark: SparkSession
    data_dir: str
    name: str

    def read(self) -> DataFrame:
        """Read all logged rows, or return an empty DataFrame if the log does not exist yet."""
        if not files.exists(self.spark, table_path(self.data_dir, self.name)):
            return create_empty_df(self.spark, DATASET_SCHEMAS[self.name])
        return read_table(self.spark, self.data_dir, self.name)

    def save(self, batches: Iterable[DataFrame]) -> None:
        """Append each batch to the log before consuming the next."""
        for batch in batches:
            df = batch.select(*DATASET_SCHEMAS[self.name].names).to(
                DATASET_SCHEMAS[self.name]
            )
            writer = df.write.mode("append").option(
                "parquet.block.size", _ROW_GROUP_BYTES
            )
            writer.parquet(table_path(self.data_dir, self.name))
