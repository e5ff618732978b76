"""Tests for the CLI, using fake web services."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from rollbook import cli
from rollbook.sources.datasets import read_table
from rollbook.sources.delivery import Delivery
from rollbook.sources.tables import Table
from tests.building import (
    GROWING_ROWS_SQL,
    timestamp_at,
    call,
    make_page,
    record,
    reply,
    run,
    write_dataset,
)
from tests.comparing import assert_same_rows, collect_tuples
from tests.services import API_KEY, NAME_URL, PERSON_URL, FakeTransport

SERVICE_ARGS = ("--person-url", PERSON_URL, "--name-url", NAME_URL)


@pytest.fixture
def service(tmp_path):
    return FakeTransport(tmp_path / "requests.jsonl")


@pytest.fixture
def command(spark, tmp_path, service, monkeypatch):
    monkeypatch.setenv(cli.API_KEY_ENV_VAR, API_KEY)

    def run_command(name, *args, transport=service):
        options = cli.build_parser().parse_args([name, str(tmp_path), *map(str, args)])
        options.transport = transport
        return cli.run_command(spark, options)

    return run_command


def test_rate_limited_load_fails_and_resumes_without_refetching(
    spark, tmp_path, command, service
):
    args = (
        *SERVICE_ARGS,
        "--count",
        302,
        "--run-id",
        1,
        "--reports",
        tmp_path / "reports",
    )
    assert (
        command("load", *args, transport=replace(service, faults={"First2": 429})) == 1
    )
    assert read_table(spark, str(tmp_path), "people").isEmpty()

    assert command("load", *args) == 0
    assert sorted(service.paths(PERSON_URL)) == ["?results=2", "?results=300"]
    assert len(service.paths(NAME_URL)) == 5
    assert read_table(spark, str(tmp_path), "load_runs").count() == 1
    assert collect_tuples(
        Delivery(spark, str(tmp_path / "reports")).read()["gender_accuracy"]
    ) == [("A", 302, 302, 0, 100.0)]


def test_failed_page_blocks_publishing_and_is_refetched_on_resume(
    spark, tmp_path, command, service, caplog
):
    write_dataset(
        tmp_path, api_pages=[], name_calls=[call(i, f"First{i}") for i in range(4)]
    )
    args = (*SERVICE_ARGS, "--count", 602, "--run-id", 1)
    assert (
        command("load", *args, transport=replace(service, faults={"results=2": 503}))
        == 1
    )
    assert "http_error (status 503): 1 pages" in caplog.text
    assert command("replay") == 0
    assert read_table(spark, str(tmp_path), "people").isEmpty()

    for _ in range(2):
        assert command("load", *args) == 0
        assert (
            sorted(service.paths(PERSON_URL))
            == ["?results=2"] * 2 + ["?results=300"] * 2
        )
        assert (
            collect_tuples(
                read_table(spark, str(tmp_path), "api_pages").select("status_code")
            )
            == [(200,)] * 3
        )
    assert_same_rows(
        read_table(spark, str(tmp_path), "people").select("row_id"), zip(range(1, 603))
    )


@pytest.mark.parametrize(
    "fault, reason",
    [
        (429, "rate_limited (status 429)"),
        (401, "http_error (status 401)"),
        (TimeoutError(), "timeout"),
    ],
)
def test_failed_load_logs_reason_and_affected_records(
    command, service, caplog, fault, reason
):
    failing_transport = replace(service, faults={"First2": fault})
    assert (
        command(
            "load",
            *SERVICE_ARGS,
            "--count",
            8,
            "--workers",
            1,
            transport=failing_transport,
        )
        == 1
    )
    assert f"{reason}: 2 records, such as 'First2 van Dam'" in caplog.text
    assert "no_call: 2 records, such as 'First3 van Dam'" in caplog.text


def test_load_with_missing_api_key_or_negative_count_fails_without_writing(
    tmp_path, command, monkeypatch
):
    assert command("load", *SERVICE_ARGS, "--count", -1) == 1
    monkeypatch.delenv(cli.API_KEY_ENV_VAR)
    assert command("load", *SERVICE_ARGS) == 1
    assert list(tmp_path.iterdir()) == []


def test_replay_lookup_merge_and_refresh_operate_on_same_table(
    spark, tmp_path, command
):
    feed = [
        {
            "record_id": 1,
            "fetched_at": timestamp_at(0),
            **record("Ana", email="ana@example.com"),
        }
    ]
    write_dataset(
        tmp_path,
        load_runs=[run(1)],
        api_pages=[make_page(1, [record()])],
        name_calls=[call(1)],
        raw_records=feed,
    )
    assert command("replay", "--catalog-name", "replayed_people") == 0
    assert spark.table("replayed_people").count() == 1

    assert command("lookup", "--name-url", NAME_URL) == 0
    assert command("merge") == 0
    write_dataset(tmp_path, name_calls=[call(2, body=reply("male"))])
    assert command("refresh") == 0
    people_df = read_table(spark, str(tmp_path), "people").select(
        "row_id", "first_name", "predicted_gender"
    )
    assert_same_rows(people_df, [(1, "Zoë", "male"), (2, "Ana", "female")])


def test_merge_and_refresh_preserve_row_ids(spark, tmp_path, command):
    people = [
        {"row_id": 90, "email": "a"},
        {"row_id": 7, "email": "b"},
        {"row_id": 41, "email": "a"},
    ]
    feed = [
        {"record_id": i, "fetched_at": timestamp_at(0), **record(email=email)}
        for i, email in enumerate("dac")
    ]
    write_dataset(tmp_path, people=people, raw_records=feed, name_calls=[call(1)])
    for name in ("merge", "refresh", "merge"):
        assert command(name) == 0
        people_df = read_table(spark, str(tmp_path), "people").select(
            "row_id", "email", "age"
        )
        assert_same_rows(
            people_df,
            [
                (90, "a", 54),
                (7, "b", None),
                (41, "a", 54),
                (91, "d", 54),
                (92, "c", 54),
            ],
        )


def test_load_fetches_requested_record_count(spark, tmp_path, command, service):
    assert command("load", *SERVICE_ARGS, "--count", 1000) == 0
    assert sorted(service.paths(PERSON_URL)) == ["?results=100", *["?results=300"] * 3]
    assert read_table(spark, str(tmp_path), "people").count() == 1000


def test_sql_results_are_printed_and_published_in_order(
    spark, tmp_path, command, capsys, as_on_a_cluster
):
    write_dataset(tmp_path, people=[])
    (tmp_path / "script.sql").write_text(GROWING_ROWS_SQL)
    positions = list(range(0, -400, -1))
    assert command("sql", tmp_path / "script.sql") == 0
    assert (
        list(map(int, re.findall(r"(?m)^\|(-?\d+)", capsys.readouterr().out)))
        == positions[:50]
    )

    assert command("sql", tmp_path / "script.sql", "--output", tmp_path / "out") == 0
    parts = [
        pq.ParquetFile(path).read()["position"]
        for path in sorted((tmp_path / "out").rglob("*.parquet"))
    ]
    assert (
        len(parts) > 1
        and [position for part in parts for position in part.to_pylist()] == positions
    )
    published_df = Delivery(spark, str(tmp_path / "out")).read(in_order=True)[
        "statement_1"
    ]
    assert [row.position for row in published_df.collect()] == positions


def test_streaming_job_writes_table_to_given_location(spark, tmp_path, command):
    write_dataset(
        tmp_path,
        raw_records=[{"record_id": 1, "fetched_at": timestamp_at(0), **record()}],
    )
    assert command("stream", "birth-months", tmp_path / "job") == 0
    assert collect_tuples(Table(spark, str(tmp_path / "job" / "report")).read()) == [
        ("A", "03", 1)
    ]
