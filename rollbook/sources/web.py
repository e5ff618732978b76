"""Distributed HTTP requests under a rate limit shared by all executors."""

import math
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Accumulator, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rollbook.operators.ordered import order_within_groups
from rollbook.sources import files
from rollbook.sources.scratch import scratch_path

# Takes a URL, headers and a timeout in seconds. Returns the status and body, or raises if there is no response.
Transport = Callable[[str, Mapping[str, str], float], tuple[int, str | None]]

_TYPICAL_CALL_SECONDS = 0.1
_POLL_INTERVAL_SECONDS = 0.5
_REQUESTS_PER_FOLDER = 1 << 22
_MAX_BUFFERED_RESPONSES = 128
_RESPONSE_SCHEMA = pa.schema(
    {
        "sent_at": pa.timestamp("us"),
        "status_code": pa.int32(),
        "error_kind": pa.string(),
        "elapsed_ms": pa.int32(),
        "body": pa.string(),
    }
)


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, str]:
    """Send a GET request (the default transport). ``headers`` may hold an API key, so redirects omit them."""
    request = Request(
        url, headers={"Accept": "application/json", "User-Agent": "rollbook"}
    )
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urlopen(request, timeout=timeout)
    except HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class Caller:
    """An HTTP client with concurrency, rate limit and batching settings.

    ``workers`` tasks send requests concurrently and together stay within ``calls_per_second``. Requests are sent
    in batches (waves) lasting about ``wave_seconds``. This bounds the work lost if a job is interrupted, and makes
    the number of Spark jobs and files scale with run time rather than request count. Set ``wave_size`` to use a
    fixed number of requests per wave instead.

    With ``stop_on_failure``, the first call that does not return status 200 stops its worker. The others poll a
    marker file in shared storage and stop shortly after. If PyArrow cannot access it, they finish their wave.

    A retried task resends its partition of the wave. Keep speculative execution disabled.
    """

    transport: Transport = http_get
    workers: int = 8
    calls_per_second: float | None = None
    wave_seconds: float = 600.0
    wave_size: int | None = None
    timeout_seconds: float = 10.0
    stop_on_failure: bool = False

    def __post_init__(self) -> None:
        limits = (
            self.workers,
            self.calls_per_second,
            self.wave_seconds,
            self.wave_size,
            self.timeout_seconds,
        )
        if any(limit is not None and limit <= 0 for limit in limits):
            raise ValueError("workers, rate, waves and timeout must be positive")

    def next_wave_size(self, measured_rate: float | None) -> int:
        """Return the number of requests in the next wave, given the previous wave's calls per second, if any."""
        rate = min(
            measured_rate or self.workers / _TYPICAL_CALL_SECONDS,
            self.calls_per_second or math.inf,
        )
        return self.wave_size or max(self.workers, round(rate * self.wave_seconds))

    def next_slot(self, worker_id: int, now: float) -> float:
        """Return the next time after ``now`` at which a worker may send a request.

        Time is divided into one slot per allowed call, and slots are assigned to workers round-robin. This
        enforces the shared rate limit without coordination, across waves and task retries.
        """
        if self.calls_per_second is None:
            return now
        next_cycle = (
            math.floor((now * self.calls_per_second - worker_id) / self.workers) + 1
        )
        return (next_cycle * self.workers + worker_id) / self.calls_per_second

    def call(self, url: str, headers: Mapping[str, str]) -> dict:
        """Send one request and return its send time, response or error, and latency."""
        response = {"sent_at": datetime.now(UTC).replace(tzinfo=None)}
        start_time = time.monotonic()
        try:
            response["status_code"], response["body"] = self.transport(
                url, headers, self.timeout_seconds
            )
        except (OSError, HTTPException) as error:
            timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
            response["error_kind"] = "timeout" if timed_out else type(error).__name__
        return response | {"elapsed_ms": round((time.monotonic() - start_time) * 1000)}


def call_in_waves(
    caller: Caller,
    requests_df: DataFrame,
    order_by: Sequence[str | Column],
    headers: Mapping[str, str],
) -> Iterator[DataFrame]:
    """Call each ``url`` in ``order_by`` order, yielding one DataFrame per wave. Write each before requesting the next.

    Adds the columns ``turn`` (a 1-based row number), ``sent_at``, ``status_code``, ``error_kind``, ``elapsed_ms``
    and ``body``. The headers are passed in the task closure and never appear in a column or query plan.
    """
    spark = requests_df.sparkSession
    queue_path = files.qualify_path(spark, scratch_path(spark, "requests"))
    numbered_df = (
        order_within_groups(requests_df, [], order_by).with_row_numbers("turn").rows
    )
    partitioned_df = numbered_df.withColumn(
        "folder", F.floor(F.col("turn") / _REQUESTS_PER_FOLDER)
    )
    partitioned_df.write.partitionBy("folder").parquet(queue_path)
    queue_df = spark.read.schema(partitioned_df.schema).parquet(queue_path)

    schema = StructType(
        [
            *queue_df.drop("folder").schema,
            *from_arrow_schema(_RESPONSE_SCHEMA, prefer_timestamp_ntz=True),
        ]
    )
    stop = _StopSignal(f"{queue_path}/_stopped", spark.sparkContext.accumulator(0))
    worker_id = (F.col("turn") % caller.workers).cast("int")
    first = 1
    request_count = queue_df.count()
    rate = None
    while first <= request_count and not stop.failures.value:
        last = first + caller.next_wave_size(rate) - 1
        start_time = time.monotonic()
        pruned_df = queue_df.where(
            F.col("folder").between(
                first // _REQUESTS_PER_FOLDER, last // _REQUESTS_PER_FOLDER
            )
        )
        wave_df = pruned_df.where(F.col("turn").between(first, last)).drop("folder")
        by_worker_df = wave_df.repartitionById(
            caller.workers, worker_id
        ).sortWithinPartitions("turn")
        yield by_worker_df.mapInArrow(
            partial(_run_worker, caller, dict(headers), stop), schema
        )
        first, rate = last + 1, (last + 1 - first) / (time.monotonic() - start_time)


@dataclass
class _StopSignal:
    """Signals a failure to other workers through a marker file, and to the driver through an accumulator."""

    uri: str
    failures: Accumulator
    next_look: float = -math.inf

    def give(self) -> None:
        self.failures.add(1)
        with suppress(OSError, pa.ArrowException):
            file_system, path = FileSystem.from_uri(self.uri)
            file_system.open_output_stream(path).close()

    def is_given(self) -> bool:
        if time.monotonic() < self.next_look:
            return False
        self.next_look = time.monotonic() + _POLL_INTERVAL_SECONDS
        try:
            file_system, path = FileSystem.from_uri(self.uri)
            marker_exists = file_system.get_file_info(path).is_file
        except (OSError, pa.ArrowException):
            self.next_look = math.inf
            return False
        # The task that wrote the marker may have failed, losing its accumulator update.
        self.failures.add(int(marker_exists))
        return marker_exists


def _run_worker(
    caller: Caller,
    headers: Mapping[str, str],
    stop: _StopSignal,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    worker_id = TaskContext.get().partitionId()
    for batch in _split_batches(batches):
        responses, has_stopped = [], False
        for url in batch["url"].to_pylist():
            _sleep_until(caller.next_slot(worker_id, time.time()))
            if has_stopped := caller.stop_on_failure and stop.is_given():
                break
            responses.append(caller.call(url, headers))
            if (
                has_stopped := caller.stop_on_failure
                and responses[-1].get("status_code") != HTTPStatus.OK
            ):
                stop.give()
                break
        yield _append_response_columns(batch, responses)
        if has_stopped:
            return


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into small slices to bound task memory, since responses are far larger than requests."""
    for batch in batches:
        yield from (
            batch.slice(start, _MAX_BUFFERED_RESPONSES)
            for start in range(0, len(batch), _MAX_BUFFERED_RESPONSES)
        )


def _sleep_until(target_time: float) -> None:
    while (remaining := target_time - time.time()) >= 0:
        time.sleep(remaining)


def _append_response_columns(
    requests: pa.RecordBatch, responses: list[dict]
) -> pa.RecordBatch:
    sent = requests.slice(0, len(responses))
    results = pa.RecordBatch.from_pylist(responses, _RESPONSE_SCHEMA)
    return pa.record_batch(
        sent.columns + results.columns, sent.column_names + results.column_names
    )
