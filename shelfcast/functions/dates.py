"""Date and timestamp expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    element_at,
    instr,
    lit,
    rpad,
    weekofyear,
    when,
    year,
)

# Indonesian month abbreviations, January to December, used in the seasonality reports.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "Mei",
    "Jun",
    "Jul",
    "Agu",
    "Sep",
    "Okt",
    "Nov",
    "Des",
)


def latest_date(df: DataFrame, months_before: int = 0) -> Column:
    """Return the latest `sale_date` in `df` minus `months_before` months, as a scalar subquery.

    The offset is applied inside the subquery so that filters on the result are pushed down to the Parquet scan.
    """
    return df.select(add_months(F.max("sale_date"), -months_before)).scalar()


def collect_date_literal(df: DataFrame, agg_expr: Column) -> Column:
    """Eagerly evaluate a date aggregate on `df` and return it as a literal, for reuse across Spark actions."""
    return lit(df.agg(agg_expr.cast("string")).first()[0]).cast("date")


def month_name(month: Column, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Map a month number (1-12) to its name."""
    return element_at(lit(list(names)), month)


def calendar_features(date: Column) -> dict[str, Column]:
    """Return the month and ISO week columns for a date."""
    return {"month": F.month(date), "week_of_year": weekofyear(date)}


def calendar_months_between(start_date: Column, end_date: Column) -> Column:
    """Count the month boundaries between two dates."""
    return (
        (year(end_date) - year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def months_to_cover(date: Column, end_date: Column) -> Column:
    """Return the shortest lookback from `end_date`, in whole months, that includes `date`."""
    months = calendar_months_between(date, end_date)
    return when(date >= add_months(end_date, -months), months).otherwise(months + 1)


def format_timestamp(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ as a string with either six fractional digits or none.

    Uses a cast because `date_format` would convert through the session time zone.
    """
    text = timestamp.cast("string")
    return when(text.contains("."), rpad(text, instr(text, ".") + 6, "0")).otherwise(
        text
    )
