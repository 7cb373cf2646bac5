"""Parse string columns into typed values. Invalid input returns null instead of failing the job.

Spark's built-in casts are too permissive for a warehouse (``2017`` as a timestamp, ``NaN`` and ``1d`` as numbers),
so each parser validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

_TIME = r"\A *(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?)? *\z"
_NUMBER = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_WHOLE_NUMBER = r"\A *[+-]?\d+ *\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are kept."""
    text = as_column(text)
    return when(text != "", text)


def read_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd[( |T)HH:mm:ss[.fraction]]`` as ``timestamp_ntz``, independent of the session time zone."""
    text = as_column(text)
    return when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))


def read_number(text: Column | str) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent as a double."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def read_whole_number(text: Column | str) -> Column:
    """Parse a 32-bit integer with an optional sign. Decimals such as ``1.0`` return null."""
    text = as_column(text)
    return when(text.rlike(_WHOLE_NUMBER), text.try_cast("int"))
