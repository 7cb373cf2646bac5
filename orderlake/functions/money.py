"""Deterministic monetary sums that do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

from orderlake.functions.values import as_column

_UNITS_PER_ONE = 10_000
_MAX_EXACT_AMOUNT = 2**53 / _UNITS_PER_ONE


def money_sum(amount: Column | str) -> Column:
    """Sum double amounts without floating-point drift. Return null if there are no non-null values.

    Amounts are summed as integer multiples of 0.0001, which doubles represent exactly up to a total of
    900 billion. A recomputed total is therefore bit-identical to the stored one, and equal totals tie in
    rankings. Remainders and out-of-range amounts are summed separately, so nothing is rounded away and,
    unlike with a decimal type, no amount overflows.
    """
    amount = as_column(amount)
    scaled_amount = rint(
        when(F.abs(amount) < _MAX_EXACT_AMOUNT, amount).otherwise(0.0) * _UNITS_PER_ONE
    )
    return F.sum(scaled_amount) / _UNITS_PER_ONE + F.sum(
        amount - scaled_amount / _UNITS_PER_ONE
    )


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum amounts like :func:`money_sum`, but return 0 instead of null."""
    return coalesce(money_sum(amount), lit(0.0))
