"""Window functions and other order-dependent expressions.

Spark recomputes a sliding frame from scratch for every row. These rolling aggregates instead use a cumulative sum
of incoming minus outgoing values, so their cost is independent of frame size. Inputs must be non-null integers.
"""

from functools import reduce

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
)
from pyspark.sql.types import LongType

from shelfcast.functions.numeric import WIDE_INTEGER, stddev_from_sums

# `monotonically_increasing_id` stores the row index within the partition in its low 33 bits.
ROW_INDEX_BITS = 33

# Values are split into high and low parts at this bit before squaring.
LOW_BITS = 24


def row_index_in_partition() -> Column:
    """Return the zero-based index of a row within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << ROW_INDEX_BITS) - 1)


def _split_square(value: Column) -> list[Column]:
    high = shiftright(value, LOW_BITS)
    low = value.bitwiseAND((1 << LOW_BITS) - 1)
    return [high * high, 2 * high * low, low * low]


def rolling_sum(
    incoming: Column, outgoing: Column, cumulative_window: WindowSpec
) -> Column:
    """Compute a rolling sum by adding `incoming` and subtracting `outgoing` at each row of `cumulative_window`."""
    return F.sum(incoming - outgoing).over(cumulative_window)


def rolling_sum_of_squares(
    incoming: Column, outgoing: Column, cumulative_window: WindowSpec
) -> list[Column]:
    """Compute an exact rolling sum of squares, returned as three partial sums.

    Squares can overflow 64 bits and decimal windows are slow, so each square is split into three parts that fit.
    """
    return [
        rolling_sum(*pair, cumulative_window)
        for pair in zip(_split_square(incoming), _split_square(outgoing))
    ]


def rolling_stddev(n_rows: Column, sum_x: Column, sum_sq_parts: list[Column]) -> Column:
    """Compute a frame's sample standard deviation from its sum and partial sums of squares.

    Wide decimals are slow, so they are used only where a frame's values or length could overflow 64 bits.
    """
    sum_sq = reduce(
        lambda acc, part: acc.cast(WIDE_INTEGER) * (1 << LOW_BITS) + part, sum_sq_parts
    )
    fits_in_long = (sum_sq_parts[0] == 0) & (n_rows < 1 << (31 - LOW_BITS))
    fast_stddev = stddev_from_sums(n_rows, sum_x, sum_sq_parts[-1], LongType())
    return when(fits_in_long, fast_stddev).otherwise(
        stddev_from_sums(n_rows, sum_x, sum_sq)
    )


def moving_mean(name: str, n_rows: int, window: WindowSpec) -> Column:
    """Return the mean of the trailing `n_rows` rows, including the current one, or null if there are fewer."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    frame_sum = rolling_sum(
        col(name), lag(name, n_rows, 0).over(window), cumulative_window
    )
    return when(row_number().over(window) >= n_rows, frame_sum / n_rows)
