"""Lenient JSON object parsing as Spark expressions.

Payloads are parsed once with ``from_json`` into a struct whose fields are all strings:
Spark keeps a string value as given and renders any other JSON value as its text, so
numbers, quoted numbers and booleans can be coerced afterwards by one rule.  Field names
match case-sensitively.  A comma followed only by white space before the final ``}`` is
accepted, as lenient producers emit it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A comma, then only white space, then the closing brace at the end of the text.
_TRAILING_COMMA = r",\s*\}\s*$"
# A field that no payload has.  Its object is put after the payload, and shows that all before it was read.
_END = "end of payload"
# JSON white space, trimmed before checking that the text is one object.
_JSON_SPACE = " \n\r\t"


def strip_trailing_comma(text: Column) -> Column:
    """Drop a comma that directly precedes the final closing brace."""
    return F.regexp_replace(text, _TRAILING_COMMA, "}")


def looks_like_object(text: Column) -> Column:
    """True when the text starts with ``{`` and ends with ``}`` (outer white space aside)."""
    trimmed = F.btrim(text, F.lit(_JSON_SPACE))
    return trimmed.startswith("{") & trimmed.endswith("}")


def json_object_fields(text: Column, fields: Iterable[str]) -> Column:
    """Parse ``text`` as JSON objects into ``array<struct<field: string, ...>>``.

    The text is read as the first part of a JSON array that ends with an object of its own, so
    text after the payload is noticed: it makes more than two elements, or the last one is missing.
    Returns NULL for NULL text and for text that is not JSON.
    """
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in (*fields, _END)]))
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.concat(F.lit("["), strip_trailing_comma(text), F.lit(f',{{"{_END}":0}}]')), schema, options)


def parsed_ok(text: Column, parsed: Column) -> Column:
    """True when ``text`` is a single JSON object that parsed without error."""
    return text.isNotNull() & parsed.isNotNull() & (F.size(parsed) == 2) & F.get(parsed, 1)[_END].isNotNull() & looks_like_object(text)


def is_json_boolean(text: Column, field: str) -> Column:
    """True when the field is the JSON value ``true`` or ``false``, not a string of that text."""
    value = F.try_variant_get(F.try_parse_json(strip_trailing_comma(text)), f"$.{field}", "variant")
    return F.coalesce(F.schema_of_variant(value) == "BOOLEAN", F.lit(False))
