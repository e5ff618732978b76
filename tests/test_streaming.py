"""Tests for streaming jobs with late-arriving data, duplicates, restarts and failures."""

import pytest
from rollbook.sources.datasets import stream_table
from rollbook.sources.tables import Table
from rollbook.streaming.loading import LatestPeople, LookupQueue, PageLoad
from rollbook.streaming.reports import BirthMonthLeaders, DailyAccuracy
from rollbook.streaming.service_watch import ReplyMatches, ThrottlingEpisodes
from tests.building import timestamp_at, call, make_page, record, write_dataset
from tests.comparing import assert_same_rows, collect_tuples

JOBS = {
    "stream_page_load": PageLoad,
    "stream_new_names": LookupQueue,
    "stream_latest_person": LatestPeople,
    "stream_prediction_accuracy": DailyAccuracy,
    "stream_birth_month_leader": BirthMonthLeaders,
    "stream_record_reply_match": ReplyMatches,
    "stream_rate_limit_episodes": ThrottlingEpisodes,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes input rows and runs a new job instance until they are processed."""

    def write_and_process(job_type, **tables):
        return job_type.follow(
            spark, write_dataset(tmp_path / "data", **tables), str(tmp_path / "job")
        )

    return write_and_process


def test_running_job_processes_new_files(spark, tmp_path):
    def write_records(birth_month, *record_ids):
        person = record(dob={"date": f"1970-{birth_month}-01", "age": 54})
        records = [
            {"record_id": record_id, "fetched_at": timestamp_at(0), **person}
            for record_id in record_ids
        ]
        return write_dataset(tmp_path, raw_records=records)

    job = BirthMonthLeaders(spark, str(tmp_path / "job"))
    query = job.start(
        stream_table(spark, write_records("03", 1), "raw_records"),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert collect_tuples(job.read()) == [("A", "03", 1)]
        write_records("07", 2, 3, 3)
        query.processAllAvailable()
        assert collect_tuples(job.read()) == [("A", "07", 2)]
    finally:
        query.stop()


def test_missing_source_table_raises(deliver):
    with pytest.raises(FileNotFoundError, match="raw_records"):
        deliver(LatestPeople)


def test_rejected_page_is_recorded_once_with_most_severe_error(deliver):
    pages = [
        make_page(1, [record()]),
        make_page(2, [record(), record("Nobody"), None]),
        make_page(3, [], status_code=503),
    ]
    deliver(PageLoad, api_pages=pages, name_calls=[call(1)])
    job = deliver(PageLoad, api_pages=pages)
    assert_same_rows(job.rejected.read(), [(2, "missing_field"), (3, "http_error")])
    assert collect_tuples(job.read().select("page_id", "pos")) == [(1, 0)]


def test_late_call_merges_throttling_episodes(deliver):
    def process_throttled_calls(*minutes):
        return deliver(
            ThrottlingEpisodes,
            name_calls=[call(minute, status_code=429) for minute in minutes],
        ).read()

    assert_same_rows(
        process_throttled_calls(1, 6, 16),
        [
            (timestamp_at(1), timestamp_at(6), 2),
            (timestamp_at(16), timestamp_at(16), 1),
        ],
    )
    assert_same_rows(
        process_throttled_calls(11, 3, 6), [(timestamp_at(1), timestamp_at(16), 5)]
    )


def test_late_calls_update_match_to_earliest_call_in_window(deliver):
    def process_and_collect_matches(records, *call_minutes):
        job = deliver(
            ReplyMatches, raw_records=records, name_calls=list(map(call, call_minutes))
        )
        return collect_tuples(job.read().select("call_id"))

    assert process_and_collect_matches(
        [{"record_id": 1, "fetched_at": timestamp_at(20), **record()}], 19, 31
    ) == [(None,)]
    assert process_and_collect_matches([], 30) == [(30,)]
    assert process_and_collect_matches([], 20, 25) == [(20,)]


def test_late_data_rewrites_only_changed_matches(spark, tmp_path, deliver):
    def make_raw_record(minute):
        return {"record_id": minute, "fetched_at": timestamp_at(minute), **record()}

    hourly_offsets = range(0, 72 * 60, 60)
    deliver(
        ReplyMatches,
        raw_records=list(map(make_raw_record, hourly_offsets)),
        name_calls=[call(minute + 5) for minute in hourly_offsets],
    )
    job = deliver(
        ReplyMatches,
        raw_records=[make_raw_record(5000), make_raw_record(120)],
        name_calls=[call(2), call(67), call(125)],
    )

    latest_part = Table(spark, str(tmp_path / "job" / "matches")).snapshot().parts[-1]
    assert_same_rows(
        spark.read.parquet(latest_part.path).select("record_id", "call_id"),
        [(0, 2), (5000, None)],
    )
    assert_same_rows(
        job.read().filter("record_id < 150").select("record_id", "call_id"),
        [(0, 2), (60, 65), (120, 125)],
    )


@pytest.mark.parametrize("job_type", [BirthMonthLeaders, ThrottlingEpisodes])
def test_state_store_uses_rocksdb_and_holds_only_ids_regardless_of_session_config(
    spark, tmp_path, job_type
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    assert "RocksDB" not in spark.conf.get(provider_key)
    records = [{"record_id": 7, "fetched_at": timestamp_at(0), **record()}]
    data_dir = write_dataset(
        tmp_path, raw_records=records * 2, name_calls=[call(7, status_code=429)] * 2
    )
    query = job_type(spark, str(tmp_path / "job")).start(
        stream_table(spark, data_dir, *job_type.streamed_tables)
    )
    query.awaitTermination()

    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert collect_tuples(
        spark.read.format("statestore")
        .load(str(tmp_path / "job" / "checkpoint"))
        .select("key.*")
    ) == [(7,)]
    assert "RocksDB" not in spark.conf.get(provider_key)
