"""Builders for small test inputs. All persons, logins and ids in the tests are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rollbook.schemas import DATASET_SCHEMAS
from rollbook.sources.datasets import table_path

# Simulate a cluster run on small data: shuffle joins, multiple partitions and a time zone far from UTC.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

# Row size increases along the sort order, so later output files are larger too.
GROWING_ROWS_SQL = """
    SELECT -id AS position, transform(sequence(0, id), step -> xxhash64(id, step)) AS filler
    FROM range(400) ORDER BY position DESC
"""

# Half an hour before daylight saving time started in Los Angeles.
START = datetime(2024, 3, 10, 1, 30)


def timestamp_at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def record(
    first: str | None = "Zoë", last: str | None = "van Dam", **changes: object
) -> dict:
    """Build a complete person service record with a fake login and national id."""
    return {
        "name": {"first": first, "last": last, "title": "Dr"},
        "gender": "female",
        "email": "zoe@example.com",
        "phone": "555-0100",
        "cell": "555-0101",
        "nat": "AA",
        "dob": {"date": "1970-03-01T00:30:00.000Z", "age": 54},
        "location": {
            "street": {"number": "12", "name": "Mill Road"},
            "city": "Millby",
            "state": "North",
            "country": "A",
            "postcode": "04021",
            "coordinates": {"latitude": "-12.5000", "longitude": "40.2500"},
        },
        "login": {"username": "private-user", "password": "private-password"},
        "id": {"name": "CIV", "value": "private-id"},
        **changes,
    }


def make_page(page_id: int, records: list, run_id: int = 1, **changes: object) -> dict:
    body = json.dumps({"results": records, "info": {"results": len(records)}})
    ids = {"page_id": page_id, "run_id": run_id}
    return {
        **ids,
        "fetched_at": timestamp_at(page_id),
        "status_code": 200,
        "body": body,
        **changes,
    }


def run(run_id: int, **changes: object) -> dict:
    return {
        "run_id": run_id,
        "started_at": timestamp_at(run_id),
        "requested": None,
        "key_present": True,
        **changes,
    }


def reply(
    gender: str | None = "female",
    score: float | None = 7.5,
    probability: float | None = 0.9,
) -> str:
    return json.dumps(
        {"likelyGender": gender, "score": score, "probabilityCalibrated": probability}
    )


def call(
    call_id: int,
    first: str | None = "Zoë",
    last: str | None = "van Dam",
    **changes: object,
) -> dict:
    names = {"first_name": first, "last_name": last}
    return {
        "call_id": call_id,
        "called_at": timestamp_at(call_id),
        **names,
        "status_code": 200,
        "body": reply(),
        **changes,
    }


def with_row_ids(rows: list[dict]) -> list[dict]:
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows, 1)]


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of a dataset table. Missing columns default to null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), DATASET_SCHEMAS[table_name]
    )


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table in a dataset directory."""
    for table_name, rows in tables.items():
        table_dir = Path(table_path(str(data_dir), table_name))
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden path and rename, so a running stream never reads a partial file.
        temp_path = table_dir / "_arriving"
        pq.write_table(_to_arrow_table(table_name, rows), temp_path)
        temp_path.rename(table_dir / f"{uuid4().hex}.parquet")
    return str(data_dir)


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(DATASET_SCHEMAS[table_name]))
