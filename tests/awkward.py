"""A synthetic dataset sampled from small pools of edge cases, so that ties, nulls and boundary values are common.

The malformed JSON is intentional.
"""

import json
from datetime import date
from math import inf, nan, nextafter
from random import Random

from tests.building import (
    timestamp_at,
    call,
    with_row_ids,
    make_page,
    record,
    reply,
    run,
)

FIRST_NAMES = [
    "Ana",
    "Ana",
    "Ana",
    "ana",
    "Anna",
    "Zoë",
    "Zoë",
    "",
    "a/b c*~+",
    "😀",
    "～",
    None,
]
LAST_NAMES = ["Li", "Li", "Lim", "O'Neil\n", "", None]
PLACES = ["A", "A", "A", "a", "A ", "", "Île/d'Or", "😀", "～", "x" * 400, None]
LABELS = ["female", "female", "male", "MALE", "male ", "", "ΆΝΔΡΑΣ", "άνδρας", None]
AGES = [-11, -1, 0, 30, 30, 31, 32, 33, 44, 54, 54, 999, None]
NUMBERS = [
    0.0,
    -0.0,
    0.1,
    0.3,
    nextafter(0.9, 0),
    0.9,
    0.7,
    1.0,
    -1.0,
    7.5,
    nan,
    inf,
    -inf,
    None,
]
DEGREES = [
    "0",
    "-0.0",
    "-0.5",
    "090",
    "90.00000000000000000001",
    "-180",
    "1.",
    "1e1",
    "5\n",
    "٣",
    "9" * 12,
    "",
    None,
]
BIRTH_DATES = [
    date(1980, 2, 29),
    date(1981, 2, 15),
    date(1970, 3, 16),
    date(1970, 3, 17),
    date(2025, 3, 1),
    None,
]
GOOD_DATES = [
    "1970-03-01T00:30:00.000Z",
    "1970-03-10",
    "1970-03-11T23:30:00-11:00",
    "1500-01-015",
    None,
]
BAD_DATES = ["1981-02-29T00:00:00Z", "1990-1-1", " 1990-01-01", "0000-00-00", ""]
MALFORMED_PAGE_BODIES = [
    None,
    "",
    "<html>",
    '{"results": [{"nat":',
    '{"results": null}',
    '{"results": {}}',
    '[{"results": []}]',
]
BAD_REPLIES = [
    None,
    "",
    "null",
    reply()[:-1],
    f"[{reply()}]",
    reply().replace("score", "Score"),
    f"{reply()} x",
]
# Suffixes that would close any wrapper JSON that a parser adds around the text.
JSON_SUFFIXES = [',"x":1', "}]}<html>", "]}<html>", ",{}", ",{}]}", ',{"end":true}]}']
MALFORMED_PAGE_BODIES += ['{"results":[]}' + suffix for suffix in JSON_SUFFIXES]
BAD_REPLIES += [reply() + suffix for suffix in JSON_SUFFIXES]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for the five tables. The logs are shuffled and contain duplicates."""
    rng = Random(seed)

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows + rows[::4], len(rows) + len(rows[::4]))

    requested_sizes = [None, 3, 0, -5, 1, 301, 2, None, 7]
    feed = [
        {
            "record_id": index - 9,
            "fetched_at": _random_timestamp(rng),
            **_random_record(rng, FIRST_NAMES, GOOD_DATES + BAD_DATES),
        }
        for index in range(200)
    ]
    for row in feed[::9]:
        row[rng.choice(["name", "dob", "location"])] = None
    return {
        "people": with_row_ids(
            shuffle_with_duplicates([_random_person(rng) for _ in range(240)])
        ),
        "load_runs": [
            run(run_id, requested=size, key_present=run_id != 9)
            for run_id, size in enumerate(requested_sizes, 1)
        ],
        "api_pages": shuffle_with_duplicates(_random_pages(rng)),
        "raw_records": shuffle_with_duplicates(feed),
        "name_calls": shuffle_with_duplicates(_random_calls(rng)),
    }


def _random_timestamp(rng: Random) -> object:
    return timestamp_at(
        5 * rng.randrange(30) + rng.choice([0, 0, 0, 1e-7, 24 * 60, 9 * 24 * 60])
    )


def _random_email(rng: Random) -> str | None:
    return rng.choice(
        [
            "nobody@example.com",
            f"{rng.randrange(60)}@example.com",
            rng.choice(["7", "", None]),
        ]
    )


def _random_person(rng: Random) -> dict:
    pools = {
        "first_name": FIRST_NAMES,
        "last_name": LAST_NAMES,
        "birth_date": BIRTH_DATES,
        "age": AGES,
        "cell": [str(rng.randrange(400)), "", None],
        **dict.fromkeys(("country", "state", "nationality"), PLACES),
        **dict.fromkeys(("gender", "predicted_gender"), LABELS),
        **dict.fromkeys(("latitude", "longitude"), DEGREES),
        **dict.fromkeys(
            ("predicted_gender_score", "predicted_gender_probability"), NUMBERS
        ),
    }
    return {
        "email": _random_email(rng),
        **{column: rng.choice(pool) for column, pool in pools.items()},
    }


def _random_record(
    rng: Random, first_names: list, dates: list, last_names: list = LAST_NAMES
) -> dict:
    person = record(
        rng.choice(first_names), rng.choice(last_names), email=_random_email(rng)
    )
    person.update(
        gender=rng.choice(LABELS),
        dob={"date": rng.choice(dates), "age": rng.choice(AGES)},
    )
    person["location"].update(
        street={
            "number": rng.choice(["12", "12", "", None]),
            "name": rng.choice(["Mill Road"] * 5 + [None]),
        },
        country=rng.choice(PLACES[:4] + [None]),
        coordinates={"latitude": rng.choice(DEGREES), "longitude": rng.choice(DEGREES)},
    )
    return person


def _random_pages(rng: Random) -> list[dict]:
    """Generate pages: valid for runs 1, 2 and 9, a different defect for each of 3 to 7, empty for 8. Run 99 is unknown."""

    def make_valid_record() -> dict:
        return _random_record(rng, ["Ana", "Zoë", ""], GOOD_DATES, ["Li"])

    edge_case_keys = {
        "a.b": 1.5,
        "a": {"b": -2e30, '":,1\\': {"": True}},
        "e": {},
        "text": '": 1',
    }
    numeric_record = make_valid_record() | {
        "tags": [1, {"a": 1}, 2],
        "größe 2": edge_case_keys,
    }
    numeric_record["location"].update(
        postcode=4021, street={"number": 7, "name": "Quay"}
    )
    no_email = {
        key: value for key, value in make_valid_record().items() if key != "email"
    } | {"Email": "a@example.com"}
    page_contents = [
        *(
            (
                run_id,
                [
                    make_valid_record(),
                    make_valid_record(),
                    numeric_record,
                    numeric_record,
                ],
            )
            for run_id in (1, 1, 2, 2, 3, 4, 5, 6, 7, 9, 99)
        ),
        (
            5,
            [
                None,
                5,
                "text",
                [make_valid_record()],
                {},
                no_email,
                make_valid_record() | {"name": None},
                make_valid_record() | {"location": "here"},
            ],
        ),
        (
            6,
            [
                _random_record(rng, FIRST_NAMES, GOOD_DATES + BAD_DATES)
                for _ in range(60)
            ],
        ),
        (
            7,
            [
                _random_record(rng, ["Ana"], [bad_date], ["Li"])
                for bad_date in BAD_DATES
            ],
        ),
        (8, []),
        (2, []),
        (
            5,
            [
                json.dumps(make_valid_record()),
                make_valid_record(),
                " " + json.dumps(make_valid_record()),
                str(record()),
            ],
        ),
    ]
    pages = [
        make_page(index, records, run_id)
        for index, (run_id, records) in enumerate(page_contents)
    ]
    pages[0]["body"] = json.dumps(
        json.loads(pages[0]["body"]), indent=2, ensure_ascii=False
    )
    pages += [
        make_page(30 + index, [make_valid_record()], 3, status_code=status)
        for index, status in enumerate([None, 206, 500])
    ]
    return pages + [
        make_page(40 + index, [], 4, body=body)
        for index, body in enumerate(MALFORMED_PAGE_BODIES)
    ]


def _random_calls(rng: Random) -> list[dict]:
    calls = [
        call(-index, first_name, "Li")
        for index, first_name in enumerate(["Ana", "Zoë", ""], 1)
    ]
    for index in range(260):
        reply_body = reply(
            rng.choice(LABELS),
            rng.choice([7, 7.0, 7.0, None]),
            rng.choice([0.9, 0.9, -1, None]),
        )
        overrides = {
            "called_at": _random_timestamp(rng),
            "status_code": rng.choice([200, 200, 200, 429, 503, None]),
            "error_kind": rng.choice(["timeout", "Timeout", None]),
            "elapsed_ms": rng.choice([rng.randrange(50), None]),
            "body": rng.choice([reply_body, rng.choice(BAD_REPLIES)]),
        }
        calls.append(
            call(index, rng.choice(FIRST_NAMES), rng.choice(LAST_NAMES), **overrides)
        )
    return calls
