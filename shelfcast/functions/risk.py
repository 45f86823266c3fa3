"""Stock-risk rules."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, lit, try_divide, when

from shelfcast.functions.numeric import round_half_even

# Risk classes, most urgent first, and the thresholds between them.
RISK_CLASSES = ("CRITICAL", "WARNING", "OVERSTOCK", "OK")
WARNING_LEAD_TIMES = 1.5
OVERSTOCK_DAYS = 90


def days_of_stock(stock: Column, daily_demand: Column) -> Column:
    """Return the days of supply, rounded to one decimal place, or null if there is no demand."""
    return round_half_even(try_divide(stock, daily_demand), 1)


def classify_risk(stock: Column, daily_demand: Column, lead_time: Column) -> Column:
    """Classify stockout and overstock risk from the days of supply and the lead time.

    With zero demand, any positive stock is OVERSTOCK and only negative stock (a backlog) is CRITICAL.
    """
    days = days_of_stock(stock, daily_demand)
    return (
        when(coalesce(days < lead_time, stock < 0), "CRITICAL")
        .when(days < lead_time * WARNING_LEAD_TIMES, "WARNING")
        .when(stock > daily_demand * OVERSTOCK_DAYS, "OVERSTOCK")
        .otherwise("OK")
    )


def risk_sort_key(risk: Column) -> Column:
    """Return a sort key that puts the most urgent risk class first."""
    return array_position(lit(list(RISK_CLASSES)), risk)


def needs_reorder(risk: Column) -> Column:
    """Return whether the risk class requires a reorder."""
    return risk.isin("CRITICAL", "WARNING")
