"""Column expressions for day-first date parsing, age, tenure and UTC dates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST_PATTERN = r"^\d\d?([/-])\d\d?\1\d{4}\z"
_ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
_SECONDS_PER_DAY = 86_400


def parse_day_first(text: Column, strict: bool = False) -> Column:
    """Parse day/month/year, day-month-year or yyyy-mm-dd, ignoring surrounding spaces.

    Day and month are never swapped. Null and blank strings return null. Unsupported formats and
    invalid dates also return null or, if `strict` is set, raise an error that includes the input.
    """
    trimmed = F.trim(text)
    normalized = F.replace(trimmed, F.lit("-"), F.lit("/"))
    day = F.substring_index(normalized, "/", 1)
    year = F.substring_index(normalized, "/", -1)
    month = F.substring_index(F.substring_index(normalized, "/", 2), "/", -1)
    parsed = (
        F.when(trimmed.rlike(_DAY_FIRST_PATTERN), F.concat_ws("-", year, month, day))
        .when(trimmed.rlike(_ISO_PATTERN), trimmed)
        .try_cast("date")
    )
    # Spark's calendar has a year zero; the civil calendar does not.
    parsed = F.when(~trimmed.contains("0000"), parsed)
    if not strict:
        return parsed
    parse_error = F.raise_error(F.format_string("Unreadable date: '%s'", text))
    return F.coalesce(parsed, F.when(trimmed != "", parse_error))


def detect_date_format(text: Column, parsed: Column) -> Column:
    """Classify a date string as 'slash', 'dash', 'iso', 'missing' or 'unreadable'."""
    trimmed = F.trim(text)
    return (
        F.when(text.isNull() | (trimmed == ""), "missing")
        .when(parsed.isNull(), "unreadable")
        .when(trimmed.contains("/"), "slash")
        .when(trimmed.rlike(_ISO_PATTERN), "iso")
        .otherwise("dash")
    )


def tenure_days(join_date: Column, as_of: date) -> Column:
    """Return the days from `join_date` to `as_of`, negative if `join_date` is later."""
    return F.datediff(F.lit(as_of), join_date).cast("bigint")


def age_years(birth_year: Column, as_of: date) -> Column:
    """Return the age reached in the year of `as_of`, ignoring month and day."""
    return F.try_subtract(F.lit(as_of.year), birth_year.cast("bigint"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC calendar month."""
    return F.trunc(utc_date(timestamp), "month")
