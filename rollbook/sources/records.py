"""Flatten nested person records into the 17 retained columns."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.dates import written_date
from rollbook.functions.text import is_non_empty
from rollbook.operators.hot_keys import distinct_in_key_order
from rollbook.operators.keyed import latest_per_key
from rollbook.schemas import FLAT_COLUMNS, NAME_PAIR, PERSON_RECORD

# IDs reflect arrival order, so they are only a tiebreaker for equal timestamps.
RECORD_ORDER = ("fetched_at", "record_id")

# Maps each pass-through column to its source path in the nested record.
_COLUMN_SOURCE_PATHS = {
    "first_name": "name.first",
    "last_name": "name.last",
    "title": "name.title",
    "gender": "gender",
    "email": "email",
    "phone": "phone",
    "cell": "cell",
    "nationality": "nat",
    "age": "dob.age",
    "city": "location.city",
    "state": "location.state",
    "country": "location.country",
    "postcode": "location.postcode",
    "latitude": "location.coordinates.latitude",
    "longitude": "location.coordinates.longitude",
}


def _leaf_paths(schema: StructType) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (f"{field.name}.{path}" for path in _leaf_paths(field.dataType))
        else:
            yield field.name


REQUIRED_PATHS = tuple(_leaf_paths(PERSON_RECORD))


def flat_columns() -> list[Column]:
    """Return the column expressions that flatten a nested person record."""
    columns = {
        name: F.expr(f"{path} AS {name}") for name, path in _COLUMN_SOURCE_PATHS.items()
    }
    columns["address"] = F.concat_ws(
        " ", "location.street.number", "location.street.name"
    ).alias("address")
    columns["birth_date"] = written_date(F.col("dob.date")).alias("birth_date")
    return [columns[name] for name in FLAT_COLUMNS]


def has_bad_date() -> Column:
    """Check whether a person record has a non-null date of birth that is not a valid date."""
    raw_date = F.col("dob.date")
    return raw_date.isNotNull() & written_date(raw_date).isNull()


def flatten_feed(feed: DataFrame) -> DataFrame:
    """Select ``record_id``, ``fetched_at`` and the flattened columns from the record feed. Duplicates are kept."""
    return feed.select("record_id", "fetched_at", *flat_columns())


def feed_records(
    feed: DataFrame, *columns: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated feed records with ``record_id`` and the requested ``columns`` of :func:`flatten_feed`.

    With ``partition_by``, a join on those columns can reuse the deduplication shuffle, but all rows with the
    same key are processed by a single task.
    """
    records = flatten_feed(feed).select("record_id", *columns)
    return (
        distinct_in_key_order(records, partition_by)
        if partition_by
        else records.distinct()
    )


def latest_per_person(records: DataFrame) -> DataFrame:
    """Return the latest flattened record for each email. Records without an email are dropped."""
    return latest_per_key(
        records.filter(is_non_empty(F.col("email"))), ["email"], RECORD_ORDER
    )


def has_both_names() -> Column:
    """Check that first and last name are non-null, as the name service requires. Empty strings are allowed."""
    return F.col("first_name").isNotNull() & F.col("last_name").isNotNull()


def name_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null first and last names."""
    return df.filter(has_both_names()).select(*NAME_PAIR).distinct()
