"""Parse individual CSV lines, for files whose schema is only known from their header."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping their quotes. Return null if a quoted field is not properly closed."""
    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_FIELD},)++\z"),
        regexp_extract_all(terminated_line, lit(rf"({_FIELD}),"), 1),
    )


def field_value(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Return null if the field is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unquoted).otherwise(field)
    )
