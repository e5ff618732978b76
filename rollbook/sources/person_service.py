"""Live and log-replay clients for the service that returns pages of person records."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import ceil_div
from rollbook.operators.copies import deduplicate_by_id
from rollbook.operators.joins import lookup_join
from rollbook.operators.keyed import latest_per_key
from rollbook.sources.journal import Journal
from rollbook.sources.pages import decode_pages
from rollbook.sources.scratch import stage
from rollbook.sources.web import Caller, call_in_waves

DEFAULT_BATCH_SIZE = 300
PAGE_SIZE = 300

_PAGE_IDS_PER_RUN = 10**9
_PAGES_PER_BLOCK = 10_000


def resolve_batch_size(requested_size: Column) -> Column:
    """Return a run's batch size, using the default if unset. A negative size is rejected and yields null."""
    size = F.coalesce(requested_size, F.lit(DEFAULT_BATCH_SIZE))
    return F.when(size >= 0, size)


class PageSource(Protocol):
    """Interface for supplying pages to a load."""

    def pages(self, runs: DataFrame) -> DataFrame:
        """Return the responses for ``runs``. The result is stable across reads and may contain duplicates."""


class PersonService(Protocol):
    """Interface for person service clients."""

    def requests(self, runs: DataFrame) -> DataFrame:
        """Return one request row for each ``page_id`` required by ``runs``."""

    def fetch(self, requests: DataFrame) -> Iterable[DataFrame]:
        """Return one response per request, in batches of ``api_pages`` rows to persist sequentially."""


@dataclass(frozen=True)
class RecordedPersonService:
    """Replays a response log. The responses are already persisted, so this also acts as a page source."""

    log: DataFrame

    def pages(self, runs: DataFrame) -> DataFrame:
        return lookup_join(self.log, runs, ["run_id"], "left_semi")

    def requests(self, runs: DataFrame) -> DataFrame:
        return self.pages(runs).select("page_id").distinct()

    def fetch(self, requests: DataFrame) -> Iterable[DataFrame]:
        return [deduplicate_by_id(self.log, "page_id", wanted=requests)]


@dataclass(frozen=True)
class LivePersonService:
    """Calls ``<url>?results=<n>`` for each page of a run's batch."""

    url: str
    caller: Caller = Caller()

    def requests(self, runs: DataFrame) -> DataFrame:
        batch_size = F.col("size")
        page_index = F.col("index")
        run_sizes = runs.select(
            "run_id", resolve_batch_size(F.col("requested")).alias("size")
        ).filter(batch_size > 0)
        last_index = ceil_div(batch_size, PAGE_SIZE) - 1
        # Explode in two steps to avoid materializing all page indexes of a very large run in one array.
        blocks = run_sizes.withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(_PAGES_PER_BLOCK))),
        )
        block_end = F.least(last_index, F.col("block") + _PAGES_PER_BLOCK - 1)
        pages = blocks.repartition("block").withColumn(
            "index", F.explode(F.sequence("block", block_end))
        )

        record_count = F.least(F.lit(PAGE_SIZE), batch_size - page_index * PAGE_SIZE)
        url_prefix = f"{self.url}{'&' if '?' in self.url else '?'}results="
        return pages.select(
            (F.col("run_id") * _PAGE_IDS_PER_RUN + page_index).alias("page_id"),
            "run_id",
            F.concat(F.lit(url_prefix), record_count.cast("string")).alias("url"),
        )

    def fetch(self, requests: DataFrame) -> Iterable[DataFrame]:
        for batch in call_in_waves(self.caller, requests, ["page_id"], headers={}):
            yield batch.withColumnRenamed("sent_at", "fetched_at")


@dataclass(frozen=True)
class CachedPageSource:
    """A page source that fetches each page only once, since repeating a request returns different records."""

    service: PersonService
    journal: Journal

    def fetch(self, requests: DataFrame) -> None:
        """Fetch and persist the requested pages that are not yet in the journal."""
        self.journal.save(
            self.service.fetch(_exclude_pages(requests, self.journal.read()))
        )

    def pages(self, runs: DataFrame) -> DataFrame:
        """Return the pages for ``runs``. No requests are sent for runs without a name service API key."""
        self.fetch(self.service.requests(runs.filter("key_present")))
        return lookup_join(self.journal.read(), runs, ["run_id"], "left_semi")


@dataclass(frozen=True)
class RetryingPageSource:
    """A page source that retries failed pages on each call and never refetches successful ones.

    Every response is logged in ``attempts``, which may hold several per page ID. Pages are committed to ``journal``
    only once all are valid, in a single write that also compacts the per-batch files. Journal rows with the same ID
    therefore remain exact duplicates, and a replay cannot mistake a failed or interrupted run for a complete one.
    """

    service: PersonService
    journal: Journal
    attempts: Journal

    def pages(self, runs: DataFrame) -> DataFrame:
        """Return the valid response for each page of ``runs``, falling back to its latest response."""
        requests = _exclude_pages(
            self.service.requests(runs.filter("key_present")), self.journal.read()
        )
        valid_pages, _ = self._attempted(runs)
        self.attempts.save(self.service.fetch(_exclude_pages(requests, valid_pages)))

        valid_pages, invalid_pages = self._attempted(runs)
        failed = latest_per_key(
            _exclude_pages(invalid_pages, valid_pages), ["page_id"], ["fetched_at"]
        )
        uncommitted = valid_pages.join(
            stage(self._entered(runs).select("page_id"), "entered"),
            "page_id",
            "left_anti",
        )
        if not failed.isEmpty():
            return self._entered(runs).union(uncommitted).union(failed)
        self.journal.save([uncommitted])
        return self._entered(runs)

    def _entered(self, runs: DataFrame) -> DataFrame:
        return lookup_join(self.journal.read(), runs, ["run_id"], "left_semi")

    def _attempted(self, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the logged attempts for ``runs`` into valid and invalid responses."""
        responses = lookup_join(self.attempts.read(), runs, ["run_id"], "left_semi")
        failures = decode_pages(responses).filter(F.col("page_fault").isNotNull())
        invalid_pages = stage(failures.select(*responses.columns), "unreadable")
        return (
            lookup_join(
                responses, invalid_pages, ["page_id", "fetched_at"], "left_anti"
            ),
            invalid_pages,
        )


def _exclude_pages(pages: DataFrame, excluded_pages: DataFrame) -> DataFrame:
    return pages.join(
        excluded_pages.select("page_id").distinct(), "page_id", "left_anti"
    )
