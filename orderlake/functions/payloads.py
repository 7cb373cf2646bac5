"""Parse and serialize JSON message payloads."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    explode,
    from_json,
    map_keys,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)

from orderlake.functions.logic import any_of
from orderlake.schemas import string_schema

_UNPARSED = "_unparsed"
_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

# Producers encode missing values as an unquoted NaN. When parsing into a string field, Spark wraps NaN and numbers
# that overflow a double in quotes.
_PARSED_NON_NUMBERS = ('"NaN"', '"Infinity"', '"-Infinity"')
_PARSED_FRACTION = r"\A-?\d+\.\d+(?:E-?\d+)?\z"

# In valid JSON, a quote between a word character and a colon can only be the end of a field name.
_END_OF_NAME = r'(\w"\s*:\s*)'
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"


def serialize_payload(*fields: Column | str) -> Column:
    """Serialize fields as a UTF-8 JSON object. Null fields are included so every payload has the same schema."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def parse_payload(
    payload: Column, verbatim_fields: Sequence[str], typed_fields: Sequence[str] = ()
) -> Column:
    """Parse the given top-level fields into a struct of strings, or null if the payload is not a JSON object.

    In ``verbatim_fields``, such as ids, JSON numbers keep their original text and an unquoted ``NaN`` becomes null.
    ``typed_fields`` are meant for the parsers in :mod:`orderlake.functions.values`, so only their value is preserved.

    The result is a single-row generator for use in ``select``, because Catalyst does not push predicates through
    generators. With a plain projection, it would reparse the payload for every field used in a downstream filter.
    """
    schema = string_schema(*verbatim_fields, *typed_fields, _UNPARSED)

    def parse_json(text: Column) -> Column:
        return from_json(
            text, schema, {**_OPTIONS, "columnNameOfCorruptRecord": _UNPARSED}
        )

    def restore_numeric_literals(record: Column) -> Column:
        # Rewriting a payload costs twice as much as parsing it, so only do it for the few that may be reformatted.
        needs_reparse = any_of(
            _may_be_reformatted(record[name]) for name in verbatim_fields
        )
        restored = when(
            needs_reparse, parse_json(_normalize_numeric_literals(payload))
        ).otherwise(record)
        return when(record[_UNPARSED].isNull(), restored)

    return explode(
        transform(
            array(parse_json(_invalidate_if_infinite(payload))),
            restore_numeric_literals,
        )
    )


def payload_field_names(payload: Column) -> Column:
    """Return the distinct top-level field names, or null if the payload is not a single complete JSON object."""
    return array_distinct(
        map_keys(
            from_json(_invalidate_if_infinite(payload), "map<string,string>", _OPTIONS)
        )
    )


def _invalidate_if_infinite(payload: Column) -> Column:
    """Replace the payload with malformed JSON (``{``) if it contains an unquoted ``Infinity`` or ``INF``.

    Allowing ``NaN`` makes Spark accept these too. A valid payload never has a capital I outside a string literal.
    """
    is_infinite = payload.contains("I") & regexp_replace(
        payload, _JSON_STRING, ""
    ).contains("I")
    return when(is_infinite, "{").otherwise(payload)


def _may_be_reformatted(text: Column) -> Column:
    """Check whether Spark may have reformatted the original literal, as with ``NaN``, ``-0``, ``1.50`` or ``1e3``."""
    return text.isin(*_PARSED_NON_NUMBERS, "0") | (
        text.contains(".") & text.rlike(_PARSED_FRACTION)
    )


def _normalize_numeric_literals(payload: Column) -> Column:
    """Quote the payload's numeric field values and replace each unquoted ``NaN`` with null."""
    quoted = regexp_replace(payload, _END_OF_NAME + _JSON_NUMBER, '$1"$2"')
    return regexp_replace(quoted, _END_OF_NAME + "NaN", "$1null")
