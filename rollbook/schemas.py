"""Schemas for the stored table and its upstream sources."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_UTC_TIME = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


NAME_PAIR = ("first_name", "last_name")

# This schema is an allow-list. Logins, national IDs and unknown fields are not declared, so they are never read.
PERSON_RECORD = _struct(
    name=_struct(first=_TEXT, last=_TEXT, title=_TEXT),
    gender=_TEXT,
    email=_TEXT,
    phone=_TEXT,
    cell=_TEXT,
    nat=_TEXT,
    dob=_struct(date=_TEXT, age=_LONG),
    location=_struct(
        street=_struct(number=_TEXT, name=_TEXT),
        city=_TEXT,
        state=_TEXT,
        country=_TEXT,
        postcode=_TEXT,
        coordinates=_struct(latitude=_TEXT, longitude=_TEXT),
    ),
)

FLAT_PERSON = _struct(
    first_name=_TEXT,
    last_name=_TEXT,
    title=_TEXT,
    gender=_TEXT,
    email=_TEXT,
    phone=_TEXT,
    cell=_TEXT,
    nationality=_TEXT,
    birth_date=DateType(),
    age=_LONG,
    address=_TEXT,
    city=_TEXT,
    state=_TEXT,
    country=_TEXT,
    postcode=_TEXT,
    latitude=_TEXT,
    longitude=_TEXT,
)

PREDICTION = _struct(
    predicted_gender=_TEXT,
    predicted_gender_score=_DOUBLE,
    predicted_gender_probability=_DOUBLE,
)

STORED_PERSON = _concat_schemas(FLAT_PERSON, PREDICTION)

FLAT_COLUMNS = tuple(FLAT_PERSON.names)
PREDICTED_COLUMNS = tuple(PREDICTION.names)
STORED_COLUMNS = tuple(STORED_PERSON.names)

# Schema of each table in a dataset directory.
DATASET_SCHEMAS = {
    "people": _concat_schemas(_struct(row_id=_LONG), STORED_PERSON),
    "load_runs": _struct(
        run_id=_LONG, started_at=_UTC_TIME, requested=_LONG, key_present=BooleanType()
    ),
    "api_pages": _struct(
        page_id=_LONG, run_id=_LONG, fetched_at=_UTC_TIME, status_code=_INT, body=_TEXT
    ),
    "raw_records": _concat_schemas(
        _struct(record_id=_LONG, fetched_at=_UTC_TIME), PERSON_RECORD
    ),
    "name_calls": _struct(
        call_id=_LONG,
        called_at=_UTC_TIME,
        first_name=_TEXT,
        last_name=_TEXT,
        status_code=_INT,
        error_kind=_TEXT,
        elapsed_ms=_INT,
        body=_TEXT,
    ),
}
