"""Tests for atomic table writes, snapshot isolation and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from rollbook.plans.publish.loader import load_snapshot
from rollbook.plans.publish.updates import refresh_stored_predictions, upsert_people
from rollbook.schemas import DATASET_SCHEMAS
from rollbook.sources import tables
from rollbook.sources.commits import CommitLog, ConcurrentWriteError
from rollbook.sources.datasets import read_table, open_stored_table
from rollbook.sources.delivery import Delivery
from rollbook.sources.scratch import own_scratch, scratch_path, stage
from rollbook.sources.tables import MergeTable, Table
from tests.building import write_dataset
from tests.comparing import assert_same_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "it's a table")).create_if_absent("id bigint")


def ids(df):
    return sorted(row.id for row in df.collect())


def make_df_failing_on_last_row(spark):
    return spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id"))
        .otherwise(F.raise_error("rigged"))
        .alias("id")
    )


def test_new_table_has_schema_and_no_rows(table):
    assert table.read().dtypes == [("id", "bigint")]
    assert ids(table.read()) == []


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_preserves_rows_after_create_if_absent_empty_batch_and_failed_write(
    spark, table
):
    assert table.replace(spark.range(3)) == 3
    table.create_if_absent("id bigint")
    assert table.replace(spark.range(0), skip_empty=True) == 0
    with pytest.raises(Exception, match="rigged"):
        table.replace(make_df_failing_on_last_row(spark))
    assert ids(Table(spark, table.location).read()) == [0, 1, 2]


def test_reads_use_snapshot_isolation(spark, table):
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(spark.range(7, 9))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 2], [7, 8])


def test_replace_rejects_schema_mismatch(spark, table):
    for invalid_df in (
        spark.range(1).toDF("other"),
        spark.range(1).select(F.lit("text").alias("id")),
    ):
        with pytest.raises(Exception, match="`id`"):
            table.replace(invalid_df)


def test_conflicting_commit_raises_concurrent_write_error(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for version in range(10):
        assert log.version() == version
        log.commit({"by": "faster"}, after=version)
    with pytest.raises(ConcurrentWriteError):
        log.commit({"by": "slower"}, after=9)
    assert log.read(log.version()) == {"by": "faster"}


def test_append_is_idempotent_per_batch_id(spark, table):
    for batch_id in (0, 0, 1, 0, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(table.read()) == [0, 1]


def test_compaction_preserves_result_and_skips_large_part(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    totals_table = MergeTable(
        spark, str(tmp_path), lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    for size in (9, 1, 2, 1):
        totals_table.merge(spark.range(size).withColumn("n", F.lit(1)))
    assert [part.rows for part in totals_table.snapshot().parts] == [9, 2]
    assert_same_rows(
        totals_table.read(), [(0, 4), (1, 2), *((key, 1) for key in range(2, 9))]
    )


def test_reregistering_refreshes_catalog_table(spark, table):
    table.register("registered_ids")
    assert ids(spark.table("registered_ids")) == []
    for size in (2, 3):
        table.replace(spark.range(size))
        table.register("registered_ids")
        assert ids(spark.table("registered_ids")) == list(range(size))


def test_result_bundle_is_published_atomically(spark, tmp_path):
    bundle = Delivery(spark, str(tmp_path)).publish(
        {"a": spark.range(1), "b": spark.range(0)}
    )
    with pytest.raises(Exception, match="rigged"):
        bundle.publish({"a": spark.range(5), "b": make_df_failing_on_last_row(spark)})
    assert {name: ids(df) for name, df in bundle.read().items()} == {"a": [0], "b": []}


def test_jobs_read_latest_published_snapshot(spark, tmp_path):
    people = [{"row_id": 70 + age, "age": age} for age in range(9)]
    data_dir = write_dataset(
        tmp_path, **{**dict.fromkeys(DATASET_SCHEMAS, []), "people": people}
    )
    table = open_stored_table(spark, data_dir)
    assert read_table(spark, data_dir, "people").count() == 9

    table.replace(table.read().filter("age > 6").repartition(3))
    assert_same_rows(
        read_table(spark, data_dir, "people").select("row_id", "age"),
        [(77, 7), (78, 8)],
    )
    assert_same_rows(
        upsert_people(spark, data_dir).select("row_id", "age"), [(77, 7), (78, 8)]
    )
    assert_same_rows(
        refresh_stored_predictions(spark, data_dir).select("row_id"), [(77,), (78,)]
    )
    assert_same_rows(load_snapshot(spark, data_dir).select("age"), [(7,), (8,)])


def test_scratch_context_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    previously_staged_df = stage(spark.range(1), "earlier")
    with own_scratch(spark):
        stage(spark.range(1), "trial")
        assert list(checkpoint_dir.glob("*/trial-*"))
    assert not list(checkpoint_dir.glob("*/trial-*")) and ids(previously_staged_df) == [
        0
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "trial")


def test_local_scratch_path_uses_fallback_dir_without_modifying_session():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    first_path, second_path = (
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "trial")
        for _ in range(2)
    )
    assert (
        first_path != second_path
        and first_path.startswith("file:")
        and Path(first_path).parent == Path(second_path).parent
    )
