"""String comparison and escaping."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacements that convert form encoding to URL path encoding (RFC 3986).
_FORM_TO_PATH_ENCODING = {"+": "%20", "*": "%2A", "%7E": "~"}

_READABLE_FOLDER_LENGTH = 60


def is_non_empty(text: Column) -> Column:
    """Return whether a string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def lower_case(text: Column) -> Column:
    """Lowercase a string using Unicode rules, regardless of the JVM locale.

    ASCII strings take a fast path, because the first Unicode case mapping in a JVM spends seconds
    loading tables.
    """
    is_ascii = F.octet_length(text) == F.length(text)
    unicode_lower = F.lower(F.collate(text, "UNICODE")).cast("string")
    return F.when(
        is_ascii, F.translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(unicode_lower)


def equals_ignore_case(left: Column, right: Column) -> Column:
    """Compare two strings for case-insensitive, null-safe equality."""
    return left.eqNullSafe(right) | lower_case(left).eqNullSafe(lower_case(right))


def path_segment(text: Column) -> Column:
    """Percent-encode a string for use as a URL path segment."""
    escaped = F.url_encode(text)
    for form_encoded, path_encoded in _FORM_TO_PATH_ENCODING.items():
        escaped = F.replace(escaped, F.lit(form_encoded), F.lit(path_encoded))
    return escaped


def folder_name(text: Column) -> Column:
    """Convert a value to a readable directory name that is valid on any file system.

    A hash suffix prevents collisions between values that differ only in case, accents or punctuation.
    """
    slug = F.left(
        F.regexp_replace(text, "[^A-Za-z0-9]+", "_"), F.lit(_READABLE_FOLDER_LENGTH)
    )
    return F.coalesce(
        F.concat(slug, F.lit("-"), F.hex(F.xxhash64(text))), F.lit("unknown")
    )
