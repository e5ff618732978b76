"""Tests for the loaders, the batch limit and page files. Invalid pages are intentionally corrupted."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from rollbook.plans.enrich.cache import PredictionCache
from rollbook.plans.ingest.batches import limit_records_per_run, rejected_runs
from rollbook.plans.publish.loader import load, get_names_to_look_up, count_page_entries
from rollbook.plans.publish.quarantine import load_valid_records
from rollbook.schemas import STORED_PERSON
from rollbook.sources.name_service import RecordedNameService
from rollbook.sources.page_files import land_pages, read_page_folder
from rollbook.sources.person_service import RecordedPersonService
from rollbook.sources.replies import get_latest_predictions
from rollbook.sources.tables import Table
from tests.building import timestamp_at, call, make_df, make_page, record, reply, run
from tests.comparing import assert_same_rows, collect_tuples

FLAT_ROW = (
    *(
        "Zoë",
        "van Dam",
        "Dr",
        "female",
        "zoe@example.com",
        "555-0100",
        "555-0101",
        "AA",
        date(1970, 3, 1),
        54,
    ),
    *("12 Mill Road", "Millby", "North", "A", "04021", "-12.5000", "40.2500"),
)
STORED_ROW = (*FLAT_ROW, "female", 7.5, 0.9)

WITHOUT_EMAIL = {key: value for key, value in record().items() if key != "email"}
FAULTY_PAGES = {
    "http_error": {"records": [record()], "status_code": 500},
    "bad_page": {"records": [], "body": '{"results": ['},
    "missing_field": {"records": [WITHOUT_EMAIL]},
    "lookup_failed": {"records": [record("Nobody")]},
    "bad_date": {"records": [record(dob={"date": "1970-02-30", "age": 54})]},
}


@pytest.fixture
def target(spark, tmp_path):
    return Table(spark, str(tmp_path / "people"))


def load_rows(target, runs, pages, name_service=None):
    spark = target.spark
    person_service = RecordedPersonService(make_df(spark, "api_pages", pages))
    name_service = name_service or RecordedNameService(
        make_df(spark, "name_calls", [call(1)])
    )
    return load(make_df(spark, "load_runs", runs), person_service, name_service, target)


def test_load_publishes_latest_successful_run_and_is_idempotent(
    target, as_on_a_cluster
):
    runs = [run(1, started_at=timestamp_at(9)), run(2)]
    pages = [
        make_page(1, [record(), record()]),
        make_page(1, [record(), record()]),
        make_page(2, [record(email="old")], run_id=2),
    ]
    for _ in range(2):
        assert tuple(load_rows(target, runs, pages).published) == (
            1,
            "saved",
            2,
            2,
            2,
            20,
        )
        assert collect_tuples(target.read()) == [STORED_ROW, STORED_ROW]


def test_failed_and_empty_runs_preserve_existing_rows(target):
    load_rows(target, [run(1)], [make_page(1, [record()])])
    pages = [
        make_page(run_id, [record(email="new")], run_id=run_id)
        for run_id in range(1, 7)
    ]
    pages += [
        make_page(10 + run_id, run_id=run_id, **fault)
        for run_id, fault in enumerate(FAULTY_PAGES.values(), 1)
    ]
    result = load_rows(
        target, [run(run_id, key_present=run_id != 6) for run_id in range(1, 8)], pages
    )

    assert result.published is None
    assert [row.outcome for row in result.audit.orderBy("run_id").collect()] == [
        *FAULTY_PAGES,
        "no_key",
        "empty",
    ]
    assert collect_tuples(target.read()) == [STORED_ROW]


def test_name_shared_by_duplicate_and_unique_pages_causes_no_join_fan_out(
    target, as_on_a_cluster
):
    pages = (
        [make_page(1, [record()])] * 3
        + [make_page(2, [record()])]
        + [make_page(3, [record(email=email)]) for email in "ab"]
    )
    load_rows(target, [run(1)], pages)
    assert sorted(row.email for row in target.read().collect()) == [
        "a",
        "b",
        "zoe@example.com",
        "zoe@example.com",
    ]


def test_edge_case_predictions_are_preserved_and_null_name_fails_lookup(
    spark, target, as_on_a_cluster
):
    calls = [
        call(1, "", "", body=reply(None, None, None)),
        call(2, body=reply(score=-0.0)),
        call(3, None),
    ]
    pages = [
        make_page(1, [record("", ""), record()]),
        make_page(2, [record(None), record()], run_id=2),
    ]
    result = load_rows(
        target,
        [run(1), run(2)],
        pages,
        RecordedNameService(make_df(spark, "name_calls", calls)),
    )

    assert_same_rows(
        result.audit, [(1, "saved", 2, 2, 2, 20), (2, "lookup_failed", 2, 1, 0, 0)]
    )
    scores = {
        row.first_name: repr(row.predicted_gender_score)
        for row in target.read().collect()
    }
    assert scores == {"": "None", "Zoë": "-0.0"}


def test_double_encoded_record_fails_its_run(target):
    load_rows(target, [run(1)], [make_page(1, [record()])])
    result = load_rows(
        target, [run(2)], [make_page(2, [json.dumps(record(email="new"))], run_id=2)]
    )
    assert collect_tuples(result.audit) == [(2, "missing_field", 1, 0, 0, 0)]
    assert collect_tuples(target.read()) == [STORED_ROW]


def test_empty_initial_load_creates_table(target):
    load_rows(target, [run(1)], [make_page(1, [])])
    assert target.read().schema == STORED_PERSON and target.read().isEmpty()


def test_load_can_use_cached_predictions(spark, target, tmp_path):
    cache = PredictionCache(spark, str(tmp_path / "cache"))
    cache.merge(make_df(spark, "name_calls", [call(1)]))
    load_rows(target, [run(1)], [make_page(1, [record()])], cache)
    assert collect_tuples(target.read()) == [STORED_ROW]


def test_name_lookups_skip_failed_runs(spark):
    runs = make_df(
        spark, "load_runs", [run(1), run(2, key_present=False), run(3), run(4)]
    )
    pages = [
        make_page(run_id, [record(f"Name{run_id}")], run_id=run_id)
        for run_id in range(1, 5)
    ]
    pages += [
        make_page(5, [WITHOUT_EMAIL], run_id=3),
        make_page(6, [], run_id=4, status_code=None),
    ]
    assert collect_tuples(
        get_names_to_look_up(
            runs, count_page_entries(make_df(spark, "api_pages", pages))
        )
    ) == [("Name1", "van Dam")]


def test_load_valid_records_excludes_private_fields_and_is_idempotent(spark, tmp_path):
    pages = [
        make_page(1, [record(), record("Nobody", email="private-email")]),
        make_page(2, [record()], status_code=500),
    ]
    predictions = get_latest_predictions(make_df(spark, "name_calls", [call(1)]))
    for _ in range(2):
        results = load_valid_records(
            make_df(spark, "api_pages", pages), predictions, str(tmp_path)
        ).read()
    assert collect_tuples(results["loaded"]) == [(1, 0, *STORED_ROW)]
    assert_same_rows(
        results["quarantine"], [(1, 1, "lookup_failed"), (2, -1, "http_error")]
    )
    assert "private" not in str(
        [
            pq.ParquetFile(part).read().to_pylist()
            for part in tmp_path.rglob("*.parquet")
        ]
    )


def test_batch_fills_from_later_pages_when_early_pages_are_short(spark):
    pages = [make_page(page_id, []) for page_id in range(1, 6)] + [
        make_page(0, [record("a")]),
        make_page(6, [None, *map(record, "bc")]),
    ]
    pages += [make_page(10 + i, [record(str(i))], run_id=2) for i in range(5)]
    runs = make_df(
        spark, "load_runs", [run(1), run(2, requested=2), run(3, requested=-1)]
    )
    assert_same_rows(
        limit_records_per_run(
            make_df(spark, "api_pages", pages), runs, "first_name", cap=3
        ),
        [
            (1, 1, 0, 0, "a"),
            (1, 2, 6, 0, None),
            (1, 3, 6, 1, "b"),
            (2, 1, 10, 0, "0"),
            (2, 2, 11, 0, "1"),
        ],
    )
    assert collect_tuples(rejected_runs(runs)) == [(3, -1)]


def test_landed_files_exclude_private_fields(spark, tmp_path):
    land_pages(
        make_df(spark, "api_pages", [make_page(1, [record()])]), str(tmp_path / "pages")
    )
    text = "".join(part.read_text() for part in tmp_path.rglob("*.json"))
    assert "van Dam" in text and "private" not in text


def test_read_page_folder_parses_raw_response_and_fails_on_truncated_file(
    spark, tmp_path
):
    (tmp_path / "whole.json").write_text(
        json.dumps({"page_id": 7, "results": [record()]}, indent=2)
    )
    assert collect_tuples(
        read_page_folder(spark, str(tmp_path), one_page_per_file=True)
    ) == [(7, 0, *FLAT_ROW)]
    (tmp_path / "cut-off.json").write_text('{"results": [')
    with pytest.raises(Exception, match="cut-off.json"):
        read_page_folder(spark, str(tmp_path), one_page_per_file=True).collect()
