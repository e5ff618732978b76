"""Tests for page and reply decoding against Python's JSON parser, using synthetic, deliberately corrupted bodies."""

import json
from functools import reduce
from operator import getitem

from rollbook.sources.pages import decode_pages, extract_page_records
from rollbook.sources.records import REQUIRED_PATHS
from rollbook.sources.replies import REPLY_KEYS, decode_replies
from tests.awkward import JSON_SUFFIXES
from tests.building import call, make_df, make_page, record, reply
from tests.comparing import assert_same_rows

ABSENT = object()


def generate_corruptions(text):
    """Yield the text with a truncation, a deleted character or an inserted JSON syntax character at each position."""
    for index in range(len(text) + 1):
        yield text[:index]
        yield text[:index] + text[index + 1 :]
        yield from (text[:index] + char + text[index:] for char in '{}[]",:\\')


def parse_json_object(text):
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        return {}
    return value if isinstance(value, dict) else {}


def follow(node, path):
    for key in path.split("."):
        node = node.get(key, ABSENT) if isinstance(node, dict) else ABSENT
    return node


def test_page_decodes_iff_valid_json_with_results_array(spark):
    bodies = set(
        generate_corruptions(
            '{"a":[1],"results":[{"b":{"c":"é"},"d":[2]},null],"info":{"e":"f"}}'
        )
    )
    decoded_df = decode_pages(
        make_df(spark, "api_pages", [make_page(1, [], body=body) for body in bodies])
    )
    results_by_body = {body: parse_json_object(body).get("results") for body in bodies}
    expected = [
        (body, len(results) if isinstance(results, list) else None)
        for body, results in results_by_body.items()
    ]
    assert_same_rows(decoded_df.selectExpr("body", "array_size(records)"), expected)


def test_reply_is_ok_iff_valid_json_with_all_required_keys(spark):
    template = '{"a":[1],"likelyGender":"male","score":SCORE,"probabilityCalibrated":0.5,"b":{"c":"d"}}'
    bodies = {
        body
        for score in ("null", "7")
        for body in generate_corruptions(template.replace("SCORE", score))
    }
    decoded_df = decode_replies(
        make_df(spark, "name_calls", [call(1, body=body) for body in bodies])
    )
    expected = [
        (
            body,
            (
                "ok"
                if parse_json_object(body).keys() >= REPLY_KEYS.keys()
                else "bad_reply"
            ),
        )
        for body in bodies
    ]
    assert_same_rows(decoded_df.select("body", "outcome"), expected)


def test_malformed_field_does_not_affect_other_fields(spark):
    parent_paths = sorted({path.rpartition(".")[0] for path in REQUIRED_PATHS} - {""})
    mutations = [
        (path, value)
        for path in parent_paths
        for value in (ABSENT, None, 7, "", "text", [], [{"first": "x"}], {})
    ]
    mutations += [(path, value) for path in REQUIRED_PATHS for value in (ABSENT, None)]
    mutations += [("dob.age", value) for value in ("old", 10**30, {"years": [1]})]

    records = []
    for path, value in mutations:
        records.append(record())
        *parent_keys, key = path.split(".")
        parent = reduce(getitem, parent_keys, records[-1])
        parent[key] = value
        if value is ABSENT:
            del parent[key]

    paths = (
        "name.first",
        "email",
        "nat",
        "location.city",
        "location.coordinates.longitude",
    )
    expected = [
        (
            1,
            pos,
            *(
                None if (field_value := follow(person, path)) is ABSENT else field_value
                for path in paths
            ),
            all(follow(person, path) is not ABSENT for path in REQUIRED_PATHS),
        )
        for pos, person in enumerate(records)
    ]
    columns = ("first_name", "email", "nationality", "city", "longitude", "complete")
    assert_same_rows(
        extract_page_records(
            make_df(spark, "api_pages", [make_page(1, records)]), *columns
        ),
        expected,
    )


def test_rejects_trailing_content_after_json_object(spark):
    pages_df = make_df(
        spark,
        "api_pages",
        [make_page(1, [], body='{"results":[]}' + suffix) for suffix in JSON_SUFFIXES],
    )
    calls_df = make_df(
        spark,
        "name_calls",
        [call(1, body=reply() + suffix) for suffix in JSON_SUFFIXES],
    )
    assert {row.page_fault for row in decode_pages(pages_df).collect()} == {"bad_page"}
    assert {row.outcome for row in decode_replies(calls_df).collect()} == {"bad_reply"}


def test_stringified_record_is_not_parsed_as_record(spark):
    plain_page = make_page(1, [json.dumps(record()), record('Zo"e'), str(record())])
    escaped_page = make_page(2, [], body=plain_page["body"].replace('\\"', "\\u0022"))
    assert_same_rows(
        extract_page_records(
            make_df(spark, "api_pages", [plain_page, escaped_page]),
            "first_name",
            "complete",
        ).drop("page_id"),
        [(0, None, False), (1, 'Zo"e', True), (2, None, False)] * 2,
    )
