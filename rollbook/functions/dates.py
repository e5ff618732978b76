"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match a leading yyyy-MM-dd. Year 0000 is excluded because it is not a valid calendar year.
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def written_date(timestamp_text: Column) -> Column:
    """Parse the date prefix of an ISO 8601 string, ignoring time and offset. Return null for invalid dates."""
    return F.regexp_extract(timestamp_text, _ISO_DATE, 0).try_cast("date")


def format_month(month: Column) -> Column:
    """Format a month number as a zero-padded string from ``01`` to ``12``."""
    return F.lpad(month.cast("string"), 2, "0")


def age_on(as_of_date: Column, birth_date: Column) -> Column:
    """Return the age in completed years on ``as_of_date``."""

    def to_month_day(date: Column) -> Column:
        return F.month(date) * 100 + F.dayofmonth(date)

    is_before_birthday = to_month_day(as_of_date) < to_month_day(birth_date)
    return F.year(as_of_date) - F.year(birth_date) - is_before_birthday.cast("int")


def truncate_to_interval(ts: Column, minutes: int) -> Column:
    """Truncate a ``timestamp_ntz`` to a multiple of ``minutes``, which must divide an hour evenly.

    ``date_trunc`` would convert through the session time zone and shift timestamps in its daylight-saving gap.
    """
    if minutes <= 0 or 60 % minutes:
        raise ValueError(f"an hour cannot be cut into periods of {minutes} minutes")
    minute = F.minute(ts) - F.minute(ts) % minutes
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), minute, F.lit(0)
    )
