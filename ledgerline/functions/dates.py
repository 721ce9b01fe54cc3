"""Strict day/month/year dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or two digit day and month, a four digit year, '/' separators, nothing else.
DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_day_month_year(s: Column) -> Column:
    """Parse ``d/M/yyyy`` text to a DATE; null unless the text is exactly that form of a real date."""
    return F.when(s.rlike(DAY_MONTH_YEAR), F.try_to_date(s, "d/M/yyyy"))


def midnight_utc(d: Column) -> Column:
    """00:00 UTC of a date as a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86400))


def bill_date_problem(text: Column) -> Column:
    """Why day/month/year text is unusable: 'missing', 'bad_format' or 'not_a_date'; null when valid."""
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(~text.rlike(DAY_MONTH_YEAR), F.lit("bad_format"))
        .when(F.try_to_date(text, "d/M/yyyy").isNull(), F.lit("not_a_date"))
    )
