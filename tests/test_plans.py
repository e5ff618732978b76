"""Tests for the physical plan properties that determine whether jobs scale to large data."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollbook.plans.publish.loader import load, get_recorded_inputs, count_page_entries
from rollbook.plans.reports.marketing import compute_segment_sizes
from rollbook.queries import discover_queries
from rollbook.sources.datasets import read_table
from rollbook.sources.name_service import RecordedNameService
from rollbook.sources.person_service import RecordedPersonService
from rollbook.sources.replies import get_latest_predictions, with_predictions
from rollbook.sources.tables import Table
from tests.building import (
    call,
    make_df,
    with_row_ids,
    make_page,
    record,
    run,
    write_dataset,
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.mark.parametrize(
    "name", ["top_first_names_by_state", "sample_people_by_country"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(discover_queries()[name](spark, small_dir)),
    )


@pytest.mark.parametrize(
    "name, logs",
    [
        ("load_run_audit", 2),
        ("enrichment_blockers", 2),
        ("enrich_records", 1),
        ("missing_field_counts", 1),
    ],
)
def test_response_bodies_are_parsed_once(spark, small_dir, name, logs):
    assert (
        get_executed_plan(discover_queries()[name](spark, small_dir)).count(
            '{"envelope"'
        )
        == logs
    )


def test_private_and_unused_fields_are_pruned(spark, small_dir):
    assert not re.search(
        "login|password",
        get_executed_plan(discover_queries()["flatten_records"](spark, small_dir)),
    )
    demand_plan = get_executed_plan(
        discover_queries()["approx_lookup_demand"](spark, small_dir)
    )
    assert (
        "ReadSchema: struct<fetched_at:timestamp_ntz,name:struct<first:string,last:string>>"
        in demand_plan
    )


def test_enrichment_uses_skew_join_for_hot_name(spark, awkward_dir, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    name = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    columns = {
        "first_name": name,
        "last_name": F.lit("Li"),
        "email": F.sha2(F.col("id").cast("string"), 512),
    }
    records = spark.range(0, 30_000, numPartitions=8).withColumns(columns)
    enriched = with_predictions(
        records, get_latest_predictions(read_table(spark, awkward_dir, "name_calls"))
    )
    assert enriched.toArrow().num_rows == 30_000
    assert "skew=true" in get_executed_plan(enriched)


def get_shuffle_row_counts(df):
    """Execute the query and return the row count of each shuffle stage."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        int(float(count))
        for count in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)
    ]


@pytest.fixture
def redelivered_pages(spark, tmp_path):
    pages = [make_page(page_id, [record(), record("Ana")]) for page_id in range(50)]
    return read_table(
        spark,
        write_dataset(tmp_path, api_pages=pages + pages[:2] + pages[:1]),
        "api_pages",
    )


def test_fetch_shuffles_only_duplicate_pages(redelivered_pages):
    requests = redelivered_pages.select("page_id").distinct().filter("page_id != 9")
    (fetched,) = RecordedPersonService(redelivered_pages).fetch(requests)
    assert get_shuffle_row_counts(fetched) == [2]
    assert sorted(row.page_id for row in fetched.collect()) == [
        page_id for page_id in range(50) if page_id != 9
    ]


def test_count_page_entries_deduplicates_pages_and_shuffles_only_counts(
    redelivered_pages,
):
    entry_counts = count_page_entries(redelivered_pages)
    assert get_shuffle_row_counts(entry_counts) == [6]
    assert dict(entry_counts.groupBy("first_name").sum("entries").collect()) == {
        "Zoë": 50,
        "Ana": 50,
    }


def test_load_parses_pages_once_for_lookups_and_audit(
    spark, tmp_path, redelivered_pages
):
    class SpyNameService(RecordedNameService):
        def answers(self, pairs):
            assert "envelope" not in get_executed_plan(pairs)
            return super().answers(pairs)

    sources = RecordedPersonService(redelivered_pages), SpyNameService(
        make_df(spark, "name_calls", [call(1), call(2, "Ana")])
    )
    result = load(
        make_df(spark, "load_runs", [run(1)]),
        *sources,
        Table(spark, str(tmp_path / "people")),
    )
    assert tuple(result.published) == (1, "saved", 100, 100, 100, 20)


@pytest.fixture
def large_run_then_small_run(tmp_path):
    """Write two successful runs of 40 and 3 records, with predictions for their names and 20 others."""
    names = [f"Name{i}" for i in range(60)]
    return write_dataset(
        tmp_path,
        load_runs=[run(1), run(2)],
        api_pages=[
            make_page(1, [*map(record, names[:40])]),
            make_page(2, [*map(record, names[:3])], run_id=2),
        ],
        name_calls=[call(i, name) for i, name in enumerate(names)],
    )


def test_audit_shuffles_predictions_once(
    spark, large_run_then_small_run, as_on_a_cluster
):
    assert (
        get_shuffle_row_counts(
            discover_queries()["load_run_audit"](spark, large_run_then_small_run)
        ).count(60)
        == 1
    )


def test_batch_joins_only_predictions_for_its_own_run(
    spark, tmp_path, large_run_then_small_run, as_on_a_cluster
):
    shuffle_row_counts = []

    class SpyTable(Table):
        def replace(self, df, **options):
            shuffle_row_counts.extend(get_shuffle_row_counts(df))
            return super().replace(df, **options)

    load(
        *get_recorded_inputs(spark, large_run_then_small_run),
        SpyTable(spark, str(tmp_path / "people")),
    )
    assert max(shuffle_row_counts) == 3


def test_enrichment_shuffles_records_and_predictions_once_each(
    spark, tmp_path, as_on_a_cluster
):
    raw_records = [{"record_id": i, **record(f"Name{i}")} for i in range(50)]
    calls = [call(i, f"Name{i}") for i in range(70)]
    enriched = discover_queries()["enrich_records"](
        spark, write_dataset(tmp_path, raw_records=raw_records, name_calls=calls)
    )
    assert sorted(get_shuffle_row_counts(enriched)) == [50, 70]


@pytest.mark.parametrize("hot_name", ["Ana", None])
def test_hot_name_records_are_spread_across_partitions_and_shuffled_once(
    spark, tmp_path, configure, hot_name
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    raw_records = [
        {"record_id": i, **record(f"Name{i}" if i % 3 else hot_name)}
        for i in range(900)
    ]
    data_dir = write_dataset(
        tmp_path,
        raw_records=raw_records,
        name_calls=[call(1, hot_name), call(2, "Name1")],
    )
    enriched = discover_queries()["enrich_records"](spark, data_dir)

    # All records are shuffled, plus the single prediction for a non-skewed name.
    assert sum(get_shuffle_row_counts(enriched)) == 900 + 1
    partition_sizes = Counter(
        row.task
        for row in enriched.withColumn("task", F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 900 and max(partition_sizes.values()) < 100


@pytest.mark.parametrize("hot_email", ["nobody@example.com", "", None])
def test_segment_sizes_shuffles_non_skewed_emails_once(
    spark, as_on_a_cluster, hot_email
):
    people = [
        {"email": f"{i}@example.com" if i % 5 else hot_email} for i in range(1000)
    ]
    *other_counts, max_count = sorted(
        get_shuffle_row_counts(
            compute_segment_sizes(make_df(spark, "people", with_row_ids(people)))
        )
    )
    assert max_count <= 800 and sum(other_counts) < 400
