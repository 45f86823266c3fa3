"""Rounding and aggregates whose results don't depend on row order or partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    nullif,
    pmod,
    rint,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DecimalType

WIDE_INTEGER = DecimalType(38, 0)


def round_half_even(value: Column, places: int) -> Column:
    """Scale the double, round half to even, and unscale, as NumPy does.

    `round` and `bround` work on the printed digits instead, and differ in cases such as 0.545.
    """
    scale = 10.0**places
    return rint(value * scale) / scale


def total(value: Column | str) -> Column:
    """A sum that is 0, not null, when there is nothing to add."""
    return coalesce(F.sum(value), lit(0))


def to_hundredths(name: str) -> Column:
    """A two-place decimal of up to 15 digits as a whole number, which sums exactly and faster than a decimal."""
    return rint(col(name).cast("double") * 100).cast("long")


def mean_of_hundredths(summed: Column, count: Column, data_type: DecimalType) -> Column:
    """The exact mean of `count` values that add up to `summed` hundredths, rounded half to even."""
    count = nullif(count, lit(0))
    remainder = pmod(summed, count)
    lower = call_function("div", summed - remainder, count)
    # More than half goes up, and an odd lower neighbour tips an exact half.
    goes_up = 2 * remainder + pmod(lower, 2) > count
    return ((lower + goes_up.cast("long")).cast("decimal(12,0)") * expr("0.01")).cast(
        data_type
    )


def exact_mean(name: str, data_type: DecimalType) -> Column:
    """Aggregate: the mean of a two-place decimal column, rounded half to even."""
    return mean_of_hundredths(F.sum(to_hundredths(name)), F.count(name), data_type)


def stddev_from_sums(
    count: Column, summed: Column, squares: Column, exact_in: DataType = WIDE_INTEGER
) -> Column:
    """The sample standard deviation of whole numbers from their exact sums, so equal values give exactly 0."""
    spread = count * squares - summed.cast(exact_in) * summed
    return sqrt(try_divide(spread.cast("double"), count * (count - 1)))


def first_non_null(name: str, order: Column) -> Column:
    """Aggregate: the non-null value that comes first in `order`."""
    return min_by(name, when(col(name).isNotNull(), order))


def percent_change(before: Column, after: Column) -> Column:
    """Null if `before` is 0."""
    return try_divide(after - before, before) * 100


def absolute_percentage_error(actual: Column, forecast: Column) -> Column:
    """The absolute error as a fraction of the actual value, and null if that is 0."""
    actual = actual.cast("double")
    return try_divide(F.abs(actual - forecast), F.abs(actual))
