"""Rounding that is independent of Spark's floating-point summation order."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, ifnull, lit, sqrt, var_pop, when

from sparestock.functions import as_column

# Values are rounded to six decimal places before comparison or further rounding.
MICROS_PER_UNIT = 1_000_000

JUST_OVER_ONE = math.nextafter(1.0, 2.0)
JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def _round_half_up_sql(value: str) -> str:
    """Return SQL that rounds to the nearest integer as a double, with ties away from zero.

    ``round`` converts every value to a decimal. ``rint`` avoids that but rounds ties to even, so
    the value is first scaled away from zero by machine epsilon.
    """
    return f"rint({value} * {JUST_OVER_ONE}d)"


def _to_micros_sql(value: str) -> str:
    return _round_half_up_sql(f"double({value}) * {MICROS_PER_UNIT}")


def round_to_micros_sql(value: str) -> str:
    """Return the SQL for ``settled``, for use in other expressions."""
    return f"({_to_micros_sql(value)} / {MICROS_PER_UNIT})"


def round_to_integer_sql(value: str) -> str:
    """Return the SQL for ``whole``, typed as a double, for use in other expressions."""
    return _round_half_up_sql(round_to_micros_sql(value))


def settled(value: str) -> Column:
    """Round to six decimal places so that floating-point error does not affect comparisons."""
    return expr(round_to_micros_sql(value))


def cents(value: str) -> Column:
    """Round to six and then two decimal places, with ties away from zero and no negative zero."""
    return expr(
        _round_half_up_sql(f"{_to_micros_sql(value)} / {MICROS_PER_UNIT // 100}")
        + " / 100 + 0d"
    )


def whole(value: str) -> Column:
    """Round to six decimal places and then to an integer, with ties away from zero."""
    return expr(round_to_integer_sql(value)).try_cast("long")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return ifnull(value, lit(0))


def clip_at_zero(value: Column | str) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value <= 0, 0).otherwise(value)


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over rows matching the optional ``condition``, returning 0 if there are none."""
    return null_to_zero(
        F.sum(value if condition is None else when(condition, as_column(value)))
    )


def checksum(*columns: str) -> Column:
    """Return a 64-bit hash of the columns that, unlike plain ``xxhash64``, reflects null positions."""
    return expr(f"xxhash64({', '.join(f'{name} is null, {name}' for name in columns)})")


def parse_number_sql(text: str) -> str:
    """Return the SQL for ``parse_number``, for use in other expressions."""
    number = f"try_cast({text} as double)"
    return f"if({text} rlike r'{JSON_NUMBER}' and abs({number}) < double('inf'), {number}, null)"


def parse_number(text: str) -> Column:
    """Parse a JSON number as a finite double. Return null for invalid input like '2,5', '' or 'NaN'."""
    return expr(parse_number_sql(text))


def zero_padded_stddev(value: str, periods: int) -> Column:
    """Compute the population standard deviation over ``periods``, treating missing periods as 0.

    The zeros enter the combined variance as a second group, so no padding rows are needed.
    """
    observed_ratio = count(value) / periods
    return sqrt(
        observed_ratio * (var_pop(value) + (1 - observed_ratio) * avg(value) ** 2)
    )
