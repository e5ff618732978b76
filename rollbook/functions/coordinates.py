"""Parse coordinates stored as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LATITUDE = 90
MAX_LONGITUDE = 180

_PLAIN_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def floor_coordinate(text: Column, max_degrees: int) -> Column:
    """Floor a coordinate to whole degrees. Return null unless it is a plain decimal within +/- ``max_degrees``.

    The range check uses the string's digits, since casting to double could round an out-of-range value to the limit.
    """
    degrees = F.substring_index(text, ".", 1).try_cast("int")
    has_fraction = text.contains(".") & ~F.rtrim(text, F.lit("0")).endswith(".")
    in_range = F.abs(degrees.cast("bigint")) + has_fraction.cast("int") <= max_degrees
    return F.when(
        text.rlike(_PLAIN_DECIMAL) & in_range,
        degrees - (text.startswith("-") & has_fraction).cast("int"),
    )
