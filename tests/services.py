"""In-process fakes for the two web services. The URLs and API key are dummy test values."""

import json
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from uuid import uuid4

from tests.building import record, reply

PERSON_URL = "https://people.invalid/api"
NAME_URL = "https://names.invalid"
API_KEY = "made-up-test-key"


@dataclass(frozen=True)
class FakeTransport:
    """Fake transport for both services that logs each request to a file.

    ``faults`` maps a URL substring to the status code to return or the exception to raise for matching requests.
    """

    log: Path
    faults: Mapping[str, int | Exception] = field(default_factory=dict)

    def __call__(
        self, url: str, headers: Mapping[str, str], timeout: float
    ) -> tuple[int, str | None]:
        with self.log.open("a") as log_file:
            log_file.write(
                json.dumps(
                    {
                        "url": url,
                        "headers": headers,
                        "timeout": timeout,
                        "time": time.time(),
                    }
                )
                + "\n"
            )
        for substring, fault in self.faults.items():
            if substring in url:
                if isinstance(fault, Exception):
                    raise fault
                return fault, None
        if url.startswith(NAME_URL):
            return 200, reply()
        count = int(url.rpartition("=")[2])
        people = [record(f"First{i % 4}", email=uuid4().hex) for i in range(count)]
        return 200, json.dumps({"results": people})

    def requests(self, base_url: str = "") -> list[dict]:
        lines = self.log.read_text().splitlines() if self.log.exists() else []
        return [
            request
            for request in map(json.loads, lines)
            if request["url"].startswith(base_url)
        ]

    def paths(self, base_url: str) -> list[str]:
        return [
            request["url"].removeprefix(base_url) for request in self.requests(base_url)
        ]
