"""Parquet tables with atomic commits: readers see either the old version or the new one, never a mix."""

from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.sources import files
from rollbook.sources.commits import CommitLog
from rollbook.sources.scratch import write_counted

MAX_PARTS = 16


class Part(NamedTuple):
    """A directory of data files from one write. The row count is 0 if unknown."""

    path: str
    rows: int


class Snapshot(NamedTuple):
    """The state of a table at one version. ``batch_id`` is the last committed batch ID, if any."""

    version: int
    schema: StructType
    parts: Sequence[Part] = ()
    batch_id: int | None = None


class Table:
    """A table with a fixed schema, stored at a location. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._log = CommitLog(spark, location)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._log.version() > 0

    def create_if_absent(
        self, schema: StructType | str, initial_paths: Sequence[str] = ()
    ) -> Self:
        """Create the table if it does not exist, either empty or from the Parquet files at ``initial_paths``.

        Those files are read in place and are never modified.
        """
        if not self.exists():
            table_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            parts = [
                Part(files.qualify_path(self.spark, path), 0) for path in initial_paths
            ]
            self._commit(Snapshot(0, table_schema, parts))
        return self

    def snapshot(self) -> Snapshot:
        """Return the current snapshot. Raises ``FileNotFoundError`` if the table does not exist."""
        version = self._log.version()
        commit = self._log.read(version)
        parts = [Part(**part) for part in commit["parts"]]
        return Snapshot(
            version, StructType.fromJson(commit["schema"]), parts, commit["batch_id"]
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later changes to the table do not affect the returned DataFrame."""
        return self._rows_of(self.snapshot())

    def register(self, name: str) -> None:
        """Point a catalog table, created if absent, at the data written by the last :meth:`replace`."""
        current = self.snapshot()
        if len(current.parts) > 1:
            raise ValueError(
                f"the rows of {self.location} were not published in one piece"
            )
        part = (
            current.parts[0]
            if current.parts
            else self._write(self._rows_of(current), current.schema)
        )
        path = part.path.replace("\\", "\\\\").replace("'", "\\'")
        columns = current.schema.toDDL()
        for statement in (
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns}) USING parquet LOCATION '{path}'",
            f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{path}'",
        ):
            self.spark.sql(statement, args={"name": name})

    def replace(self, df: DataFrame, *, skip_empty: bool = False) -> int:
        """Overwrite the table with ``df`` and return the row count. A failed write leaves the data unchanged.

        With ``skip_empty``, an empty DataFrame leaves the existing rows in place.
        """
        current = self.create_if_absent(df.schema.toNullable()).snapshot()
        part = self._write(df, current.schema)
        if part.rows or not skip_empty:
            self._commit(current._replace(parts=[part]))
        return part.rows

    def append(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Append ``df`` and return the number of rows written. An already committed ``batch_id`` is skipped."""
        current = self.create_if_absent(df.schema.toNullable()).snapshot()
        if batch_id is not None:
            if current.batch_id is not None and batch_id <= current.batch_id:
                return 0
            current = current._replace(batch_id=batch_id)
        part = self._write(df, current.schema)
        if part.rows:
            self._commit(
                self._compacted(current._replace(parts=[*current.parts, part]))
            )
        return part.rows

    def _compacted(self, snapshot: Snapshot) -> Snapshot:
        """Above ``MAX_PARTS``, compact the newest parts, stopping at one with more rows than all newer ones combined."""
        if len(snapshot.parts) <= MAX_PARTS:
            return snapshot
        older_parts = list(snapshot.parts[:-2])
        parts_to_compact = list(snapshot.parts[-2:])
        while older_parts and older_parts[-1].rows <= sum(
            part.rows for part in parts_to_compact
        ):
            parts_to_compact.append(older_parts.pop())
        compacted_part = self._write(
            self._rows_of(snapshot._replace(parts=parts_to_compact)), snapshot.schema
        )
        return snapshot._replace(parts=[*older_parts, compacted_part])

    def _rows_of(self, snapshot: Snapshot) -> DataFrame:
        return read_folders(
            self.spark, snapshot.schema, [part.path for part in snapshot.parts]
        )

    def _write(self, df: DataFrame, schema: StructType) -> Part:
        path = self._log.new_folder()
        return Part(path, write_counted(df.select(*schema.names).to(schema), path))

    def _commit(self, snapshot: Snapshot) -> None:
        contents = {
            "schema": snapshot.schema.jsonValue(),
            "parts": [part._asdict() for part in snapshot.parts],
            "batch_id": snapshot.batch_id,
        }
        self._log.commit(contents, after=snapshot.version)


class MergeTable(Table):
    """A merge-on-read table, whose upsert cost scales with the batch size rather than the table size.

    ``combine`` deduplicates or aggregates rows, for example to the latest per key, and must give the
    same result however they are split into batches. Batches are stored as separate parts and are
    combined when the table is read or compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, location)
        self._combine = combine

    def merge(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Upsert a batch into the table. Pass a ``batch_id`` if the merge is not otherwise idempotent."""
        return self.append(self._combine(df), batch_id)

    def _rows_of(self, snapshot: Snapshot) -> DataFrame:
        df = super()._rows_of(snapshot)
        return self._combine(df).select(*df.columns) if len(snapshot.parts) > 1 else df


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).limit(0)


def read_folders(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Recursively read the Parquet files under ``paths``. Return an empty DataFrame if no paths are given."""
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
