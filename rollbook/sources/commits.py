"""Commit log for atomically publishing newly written Parquet directories.

Spark's overwrite mode deletes the old files first, so a failed write destroys the table. Instead, data
is always written to a new directory, and a small versioned commit file, written last, lists the current
directories. Nothing is deleted, so readers get snapshot isolation.
"""

import json
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from rollbook.sources import files


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first, so this write was not published."""


@dataclass(frozen=True)
class CommitLog:
    """A log of versioned commits stored under ``location``."""

    spark: SparkSession
    location: str

    def new_folder(self) -> str:
        """Return a unique data directory path for an upcoming commit."""
        return files.qualify_path(self.spark, f"{self.location}/data/{uuid4().hex}")

    def version(self) -> int:
        """Return the latest commit version, or 0 if there is none. Versions are contiguous."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, version: int) -> dict[str, Any]:
        """Read the commit metadata for ``version``."""
        if version == 0:
            raise FileNotFoundError(f"nothing has been published at {self.location}")
        return json.loads(files.read_text(self.spark, self._path(version)))

    def commit(self, metadata: Mapping[str, Any], after: int) -> None:
        """Commit ``metadata`` as version ``after + 1``."""
        try:
            files.create_text(self.spark, self._path(after + 1), json.dumps(metadata))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} changed while it was being written"
            ) from error

    def _path(self, version: int) -> str:
        return f"{self.location}/commits/{version:012d}.json"
