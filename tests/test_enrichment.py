"""Tests for enriching feed records with predictions."""

import pytest

from rollbook.definitions import get_query_sql
from rollbook.plans.enrich.lookups import enrich_records
from tests.building import call, record, reply, write_dataset
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize("hot_name", ["Ana", "Nobody", None])
def test_drops_only_exact_duplicates_with_skewed_join_key(
    spark, tmp_path, as_on_a_cluster, hot_name
):
    edge_cases = [
        record("Ana"),
        record("Ana", email=None),
        record("ana"),
        record(None),
        record("", ""),
        record(name=None),
        {},
    ]
    feed = [
        {"record_id": record_id, **person}
        for record_id in (-1, None)
        for person in edge_cases
    ]
    feed += [{"record_id": record_id, **record(hot_name)} for record_id in range(60)]
    calls = [
        call(1, "Ana"),
        call(2, "Ana", body=reply("male")),
        call(3, "Ana", status_code=429),
        call(4, None),
    ]
    calls += [call(5, "", "", body=reply(None, None, None))]
    data_dir = write_dataset(tmp_path, raw_records=feed * 2, name_calls=calls * 2)

    enriched = enrich_records(spark, data_dir).toArrow()
    assert enriched.num_rows == len(feed)
    assert_matches_sql(enriched, get_query_sql("enrich_records"), data_dir)
