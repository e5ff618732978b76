"""Exact deduplication against a persistent index of previously seen texts."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.columns import pack_rows, text_digest, unpack_rows
from rollbook.operators.joins import lookup_join
from rollbook.sources import files
from rollbook.sources.scratch import stage

_ENTRY_SCHEMA = "digest binary, keep_id bigint"


class DigestIndex:
    """A directory-backed index from each text's SHA-256 digest to the integer id of its canonical document.

    Files are bucketed and sorted by digest. Each batch is shuffled into the same buckets for a sort-merge join,
    so the index itself is never shuffled. Concurrent writers are not supported. Adding a batch is idempotent, and
    a failed batch can be retried.

    ``buckets`` applies only to a new index and defaults to the session's number of shuffle partitions.
    The index uses 40 bytes per distinct text. Each batch adds a file to each bucket; :meth:`compact` merges these
    files and can increase the bucket count as the index grows.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        layout_path = f"{self.path}/_layout.json"
        if not files.exists(spark, layout_path):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            files.create_text(spark, layout_path, json.dumps({"buckets": buckets}))
        self.buckets = int(json.loads(files.read_text(spark, layout_path))["buckets"])

    def entries(self) -> DataFrame:
        """Return the ``digest`` and ``keep_id`` of every text currently in the index."""
        with self._in_catalog() as table:
            return self.spark.table(table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Insert a batch's new texts into the index and map each row to its canonical document.

        Returns ``doc_id``, ``digest``, ``keep_id``, ``group_size`` (rows in this batch with the same text) and
        ``kept``. A document from an earlier batch takes precedence, then the largest id, with null sorting lowest.
        Only one of several identical rows is kept. Texts are compared bytewise, and null equals the empty string.
        """
        entry = F.struct(
            F.col(id_column).cast("bigint").alias("id"),
            F.monotonically_increasing_id().alias("number"),
        )
        digests = stage(
            docs.select(entry.alias("entry"), text_digest(text_column).alias("digest")),
            "digests",
        )
        groups = digests.groupBy("digest").agg(
            F.max("entry").alias("best"), F.count("*").alias("group_size")
        )
        groups = stage(groups, "groups")
        self._append(groups.select("digest", F.col("best.id").alias("keep_id")))

        resolved_groups = groups.join(self.entries().hint("merge"), "digest")
        is_kept = (F.col("entry.number") == F.col("best.number")) & F.col(
            "entry.id"
        ).eqNullSafe(F.col("keep_id"))
        return lookup_join(digests, resolved_groups, ["digest"]).select(
            F.col("entry.id").alias("doc_id"),
            "digest",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
        )

    def deduplicate(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Like :meth:`add`, but return the deduplicated rows with all their original columns."""
        kept_keys = (
            self.add(docs, id_column, text_column)
            .filter("kept")
            .select(F.struct("doc_id", "digest").alias("key"))
        )
        join_key = F.struct(
            F.col(id_column).cast("bigint").alias("doc_id"),
            text_digest(text_column).alias("digest"),
        )
        return unpack_rows(
            pack_rows(docs, key=join_key)
            .dropDuplicates(["key"])
            .join(kept_keys, "key", "left_semi")
        )

    def compact(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new directory with one sorted file per bucket. ``buckets`` defaults to the current count.

        The source is not modified, so a failed compaction can be retried. Add later batches to the returned index.
        """
        compacted = DigestIndex(self.spark, path, buckets or self.buckets)
        if compacted.path == self.path:
            raise ValueError("an index cannot be compacted into its own folder")
        compacted._append(self.spark.read.schema(_ENTRY_SCHEMA).parquet(self.path))
        return compacted

    def _append(self, entries: DataFrame) -> None:
        """Append entries not yet in the index, writing at most one file per bucket. Digests must be distinct."""
        with self._in_catalog() as table:
            self.unseen(entries).repartition(self.buckets, "digest").write.insertInto(
                table
            )

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register the index as a table, since Spark reads bucketing metadata only from the catalog.

        The table is external, so dropping it does not delete the files.
        """
        table = f"digest_index_{uuid4().hex}"
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")
