"""Strict JSON parsing.

Values are parsed with ``from_json``. Variants are used only to distinguish missing keys from nulls and check types:
Spark decodes variant strings with the JVM's default charset, which corrupts names on hosts without a UTF-8 locale.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END_SENTINEL = f"end_{uuid4().hex}"


def read_json(text: Column, fields: str) -> Column:
    """Parse a JSON object into a struct of ``fields``. Other input, and fields of the wrong type, become null.

    Spark ignores anything after the first JSON value, so the input is wrapped in a two-element array ending in a
    random sentinel. Trailing content then either causes a syntax error or displaces the sentinel.
    """
    wrapped = F.concat(
        F.lit('{"envelope":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    parsed = F.from_json(
        wrapped,
        f"envelope array<struct<{fields}, {_END_SENTINEL} boolean>>",
        STRICT_JSON_OPTIONS,
    )
    valid = F.filter(
        F.array(parsed["envelope"]),
        lambda items: (F.size(items) == 2) & F.get(items, 1)[_END_SENTINEL],
    )
    return F.get(F.get(valid, 0), 0)


def drop_string_elements(elements: Column, text: Column, path: str) -> Column:
    """Null out JSON strings that could be mistaken for objects in ``elements``, the array at ``path`` in ``text``.

    When elements are read as strings, Spark returns a string's contents and an object's JSON alike. A string can
    contain a key only with escaped quotes, so only such input is reparsed and has its string elements set to null.
    """
    has_escaped_quote = text.contains('\\"') | text.contains("\\u0022")
    variants = F.when(
        has_escaped_quote,
        F.try_variant_get(F.try_parse_json(text), f"$.{path}", "array<variant>"),
    )
    is_string = F.transform(
        variants, lambda value: F.schema_of_variant(value) == "STRING"
    )
    return F.zip_with(
        elements,
        F.coalesce(is_string, F.array()),
        lambda item, drop: F.when(drop, None).otherwise(item),
    )


def has_path_sql(text: str, path: str, value: str) -> str:
    """Build SQL testing if a dotted path exists in JSON ``text``, even as null. Parses only if ``value`` is null."""
    return f"if({value} IS NULL, try_variant_get(try_parse_json({text}), '$.{path}', 'variant') IS NOT NULL, true)"
