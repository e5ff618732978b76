"""Live and log-replay clients for the service that predicts gender from a first and last name."""

from collections.abc import Iterable
from dataclasses import dataclass, field
from time import time_ns
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import path_segment
from rollbook.schemas import DATASET_SCHEMAS, NAME_PAIR
from rollbook.sources.journal import Journal
from rollbook.sources.replies import (
    select_preferred_calls,
    decode_replies,
    get_latest_predictions,
)
from rollbook.sources.web import Caller, call_in_waves

KEY_HEADER = "X-API-KEY"


class MissingKeyError(RuntimeError):
    """The API key for the name service is missing or malformed."""


def request_path() -> Column:
    """Build the request URL path for a row's name pair."""
    return F.format_string(
        "/gender/%s/%s", *(path_segment(F.col(name)) for name in NAME_PAIR)
    )


class PredictionSource(Protocol):
    """Interface for supplying predictions to a load."""

    def check_key(self) -> None:
        """Raise :class:`MissingKeyError` if a required API key is missing or malformed."""

    def answers(self, pairs: DataFrame) -> DataFrame:
        """Return one row of prediction columns per answered name pair. May include pairs not in ``pairs``."""


class NameService(Protocol):
    """Interface for name service clients."""

    def check_key(self) -> None:
        """Raise :class:`MissingKeyError` if a required API key is missing or malformed."""

    def ask(self, pairs: DataFrame) -> Iterable[DataFrame]:
        """Make at most one call per pair and return batches of ``name_calls`` rows to persist sequentially.

        ``pairs`` contains the first name, last name and number of previous ``attempts``.
        """


@dataclass(frozen=True)
class RecordedNameService:
    """Replays a call log. The calls are already persisted, so this also acts as a prediction source."""

    log: DataFrame

    def check_key(self) -> None:
        """Do nothing, since replay does not require an API key."""

    def answers(self, pairs: DataFrame) -> DataFrame:
        return get_latest_predictions(self.log)

    def ask(self, pairs: DataFrame) -> Iterable[DataFrame]:
        """Return each pair's latest successful call, falling back to its latest call. Omit pairs with no calls."""
        non_key_columns = (
            name
            for name in DATASET_SCHEMAS["name_calls"].names
            if name not in NAME_PAIR
        )
        return [
            select_preferred_calls(self.log, *non_key_columns).join(
                pairs, list(NAME_PAIR), "left_semi"
            )
        ]


@dataclass(frozen=True)
class LiveNameService:
    """Calls ``<url>/gender/<first>/<last>`` with the API key in a request header."""

    url: str
    key: str | None = field(repr=False)
    caller: Caller = Caller()

    def check_key(self) -> None:
        # An HTTP library would also reject a non-printable key, but would leak it in the error message.
        if not (self.key and self.key.isascii() and self.key.isprintable()):
            raise MissingKeyError(
                "the name service needs a key of printable ASCII characters"
            )

    def ask(self, pairs: DataFrame) -> Iterable[DataFrame]:
        """Request pairs with the fewest attempts first, so one that always fails cannot starve the rest."""
        self.check_key()
        requests = pairs.withColumn(
            "url", F.concat(F.lit(self.url.rstrip("/")), request_path())
        )
        # Offset IDs by the start time in microseconds to keep them unique and increasing across jobs.
        base_call_id = time_ns() // 1000
        for batch in call_in_waves(
            self.caller, requests, ["attempts", *NAME_PAIR], {KEY_HEADER: self.key}
        ):
            yield batch.withColumns(
                {"call_id": F.col("turn") + base_call_id, "called_at": F.col("sent_at")}
            )


@dataclass(frozen=True)
class SavedReplies:
    """A prediction source that calls the service only for name pairs missing from the call log.

    With ``retry_failed``, pairs whose calls have all failed are retried.
    """

    service: NameService
    journal: Journal
    retry_failed: bool = False

    def check_key(self) -> None:
        self.service.check_key()

    def look_up(self, pairs: DataFrame) -> None:
        """Call the service for pending pairs and persist the responses. ``pairs`` must be distinct."""
        self.check_key()
        call_counts = (
            decode_replies(self.journal.read())
            .groupBy(*NAME_PAIR)
            .agg(
                F.count("*").alias("attempts"),
                F.count_if(F.col("outcome") == "ok").alias("successes"),
            )
        )
        pairs_with_counts = pairs.join(call_counts, list(NAME_PAIR), "left").fillna(
            0, ["attempts", "successes"]
        )
        pending = pairs_with_counts.filter(
            F.col("successes" if self.retry_failed else "attempts") == 0
        )
        self.journal.save(self.service.ask(pending.select(*NAME_PAIR, "attempts")))

    def answers(self, pairs: DataFrame) -> DataFrame:
        self.look_up(pairs)
        return get_latest_predictions(self.journal.read())
