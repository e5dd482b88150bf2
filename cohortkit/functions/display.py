"""Number formatting for dashboards. Values are rounded once, half to even, to the digits shown."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.numeric import round_half_even


def count_label(count: Column) -> Column:
    """Format a count with thousands separators, e.g. 12345 as '12,345'."""
    return F.format_string("%,d", count)


def dollar_label(amount: Column) -> Column:
    """Format an amount in whole dollars, e.g. 1480.2 as '$1,480' and -12 as '$-12'."""
    return F.format_string("$%,.0f", round_half_even(amount))


def thousands_label(amount: Column) -> Column:
    """Format an amount in thousands of dollars, e.g. 83400 as '$83k'."""
    return F.format_string("$%.0fk", round_half_even(amount / 1000))


def percent_label(percentage: Column) -> Column:
    """Format a percentage to one decimal place, e.g. 48 as '48.0%'."""
    return F.format_string("%.1f%%", round_half_even(percentage, 1))
