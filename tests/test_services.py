"""Tests for calling external services from executors. No network access is used."""

import io
from collections import Counter
from dataclasses import replace
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext

from rollbook.plans.enrich.lookups import look_up_names, create_throttled_lookup
from rollbook.sources import web
from rollbook.sources.journal import Journal
from rollbook.sources.name_service import (
    KEY_HEADER,
    LiveNameService,
    MissingKeyError,
    SavedReplies,
)
from rollbook.sources.person_service import LivePersonService, CachedPageSource
from rollbook.sources.web import Caller
from tests.building import make_df, with_row_ids, run
from tests.comparing import assert_same_rows
from tests.services import API_KEY, NAME_URL, PERSON_URL, FakeTransport


@pytest.fixture
def service(tmp_path):
    return FakeTransport(tmp_path / "requests.jsonl")


@pytest.fixture
def call_log(spark, tmp_path):
    return Journal(spark, str(tmp_path / "data"), "name_calls")


@pytest.fixture
def page_log(spark, tmp_path):
    return Journal(spark, str(tmp_path / "data"), "api_pages")


def make_people_df(spark, *first_names):
    return make_df(
        spark,
        "people",
        with_row_ids([{"first_name": name, "last_name": "Li"} for name in first_names]),
    )


def collect_lookup_outcomes(people_df, source):
    return {
        row.first_name: row.outcome
        for row in look_up_names(people_df, source).collect()
    }


def test_requests_each_name_pair_once_with_api_key_and_timeout(
    spark, service, call_log
):
    source = SavedReplies(LiveNameService(NAME_URL, API_KEY, Caller(service)), call_log)
    assert collect_lookup_outcomes(
        make_people_df(spark, "Zoë A/B", "Zoë A/B", "", None), source
    ) == {"Zoë A/B": "ok", "": "ok"}
    assert collect_lookup_outcomes(make_people_df(spark, "", "New"), source) == {
        "": "ok",
        "New": "ok",
    }

    assert sorted(service.paths(NAME_URL)) == [
        "/gender//Li",
        "/gender/New/Li",
        "/gender/Zo%C3%AB%20A%2FB/Li",
    ]
    assert all(
        request["headers"] == {KEY_HEADER: API_KEY} and request["timeout"] == 10
        for request in service.requests()
    )
    logged_calls = call_log.read().collect()
    assert len({row.call_id for row in logged_calls}) == 3
    assert API_KEY not in f"{logged_calls} {source}"


@pytest.mark.parametrize("key", [None, "", f"{API_KEY}\n"])
def test_missing_or_invalid_api_key_raises_before_any_request(
    spark, service, call_log, key
):
    with pytest.raises(MissingKeyError):
        collect_lookup_outcomes(
            make_people_df(spark, "Ana"),
            create_throttled_lookup(NAME_URL, key, Caller(service), call_log),
        )
    assert service.requests() == []


def test_classifies_failures_without_aborting_lookup(spark, service, call_log):
    faults = {
        "rate_limited": 429,
        "http_error": 503,
        "bad_reply": 200,
        "timeout": URLError(TimeoutError()),
        "request_error": ConnectionResetError(),
    }
    client = Caller(replace(service, faults=faults), workers=1)
    source = SavedReplies(LiveNameService(NAME_URL, API_KEY, client), call_log)
    assert collect_lookup_outcomes(make_people_df(spark, "ok", *faults), source) == {
        name: name for name in ("ok", *faults)
    }


def test_throttled_lookup_stops_on_failure_and_resumes_with_unattempted_names(
    spark, service, call_log
):
    def run_lookup(transport):
        client = Caller(transport, workers=1, wave_size=3)
        return collect_lookup_outcomes(
            make_people_df(spark, *"abcde"),
            create_throttled_lookup(NAME_URL, API_KEY, client, call_log),
        )

    partial_outcomes = run_lookup(replace(service, faults={"/b/": 429}))
    assert partial_outcomes == {
        "a": "ok",
        "b": "rate_limited",
        **dict.fromkeys("cde", "no_call"),
    }
    assert run_lookup(service) == dict.fromkeys("abcde", "ok")
    assert [path.split("/")[2] for path in service.paths(NAME_URL)] == list("abcdeb")


def test_enforces_rate_limit_across_workers(spark, service, call_log):
    client = Caller(service, workers=4, calls_per_second=40)
    collect_lookup_outcomes(
        make_people_df(spark, *map(str, range(60))),
        create_throttled_lookup(NAME_URL, API_KEY, client, call_log),
    )
    request_times = sorted(request["time"] for request in service.requests())
    assert len(request_times) == 60
    # Each worker may be late for one time slot, which can push that request into the next second.
    assert all(
        later - earlier > 1
        for earlier, later in zip(
            request_times, request_times[40 + client.workers + 1 :]
        )
    )


def test_failure_stops_all_workers_and_preserves_completed_responses(
    spark, service, call_log
):
    client = Caller(
        replace(service, faults={"/1010/": 429}), workers=2, calls_per_second=40
    )
    outcomes = collect_lookup_outcomes(
        make_people_df(spark, *map(str, range(1000, 1600))),
        create_throttled_lookup(NAME_URL, API_KEY, client, call_log),
    )
    request_count = len(service.requests())
    assert request_count < 100
    assert Counter(outcomes.values()) == {
        "rate_limited": 1,
        "ok": request_count - 1,
        "no_call": 600 - request_count,
    }


def test_request_batch_size_depends_on_workers_rate_limit_and_throughput():
    assert Caller(workers=100).next_wave_size(None) == 600_000
    assert Caller(workers=100).next_wave_size(20_000) == 12_000_000
    assert Caller(workers=100, calls_per_second=5).next_wave_size(20_000) == 3000
    assert Caller(workers=100, calls_per_second=0.001).next_wave_size(None) == 100


def test_workers_get_distinct_time_slots():
    client = Caller(workers=4, calls_per_second=2)
    assert [client.next_slot(worker, now=100.5) for worker in range(4)] == [
        102.0,
        102.5,
        101.0,
        101.5,
    ]


def test_paginates_batch_requests(spark):
    page_sizes = {1: [300], 2: [50], 3: [300, 300, 1]}
    runs_df = make_df(
        spark,
        "load_runs",
        [run(n, requested=size) for n, size in enumerate([None, 50, 601, 0, -5], 1)],
    )
    requests = (
        LivePersonService(PERSON_URL).requests(runs_df).orderBy("page_id").collect()
    )
    expected = [
        (run_id, f"{PERSON_URL}?results={size}")
        for run_id in page_sizes
        for size in page_sizes[run_id]
    ]
    assert [(request.run_id, request.url) for request in requests] == expected


def test_restart_requests_only_uncached_pages(spark, service, page_log):
    runs_df = make_df(
        spark,
        "load_runs",
        [run(1, requested=1), run(2, requested=2), run(3, key_present=False)],
    )

    def fetch_pages(transport):
        return CachedPageSource(
            LivePersonService(PERSON_URL, Caller(transport, wave_size=1)), page_log
        ).pages(runs_df)

    with pytest.raises(Exception, match="rigged"):
        fetch_pages(replace(service, faults={"=2": RuntimeError("rigged")}))
    cached_pages_df = page_log.read()
    assert_same_rows(fetch_pages(service).filter("run_id = 1"), cached_pages_df)
    assert service.paths(PERSON_URL).count("?results=1") == 1
    assert sorted(row.run_id for row in page_log.read().collect()) == [1, 2]


def test_task_retry_does_not_duplicate_pages(spark, service, page_log):
    def fail_on_first_attempt(url, headers, timeout):
        if url.endswith("=2") and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("rigged")
        return service(url, headers, timeout)

    runs_df = make_df(spark, "load_runs", [run(1, requested=1), run(2, requested=2)])
    pages_df = CachedPageSource(
        LivePersonService(PERSON_URL, Caller(fail_on_first_attempt, workers=1)),
        page_log,
    ).pages(runs_df)
    assert sorted(row.run_id for row in pages_df.collect()) == [1, 2]


@pytest.mark.parametrize("status", [200, 429])
def test_http_get_returns_any_status_and_omits_api_key_from_redirects(
    monkeypatch, status
):
    def fake_urlopen(request, timeout):
        assert (
            API_KEY in request.unredirected_hdrs.values()
            and API_KEY not in request.headers.values()
            and timeout == 10
        )
        body = io.BytesIO("Zoë".encode())
        if status != 200:
            raise HTTPError(request.full_url, status, "refused", {}, body)
        return addinfourl(body, {}, request.full_url, status)

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    assert web.http_get(NAME_URL, {KEY_HEADER: API_KEY}, 10) == (status, "Zoë")
