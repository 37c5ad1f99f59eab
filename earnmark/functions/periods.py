"""Calendar periods, identified by their start date and independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def quarter_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its calendar quarter."""
    return F.trunc(date_col, "quarter")


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index for counting the months between two dates."""
    return F.year(date_col) * 12 + F.month(date_col)


def quarter_number(date_col: Column | str) -> Column:
    """Return a sequential quarter index for counting the quarters between two dates."""
    return F.year(date_col) * 4 + F.quarter(date_col)


def hour_of(ts_col: str) -> Column:
    """Truncate a TIMESTAMP_NTZ column to the hour.

    `date_trunc` would convert through the session time zone and shift timestamps that fall in a
    daylight saving gap.
    """
    return F.make_timestamp_ntz(
        F.year(ts_col),
        F.month(ts_col),
        F.day(ts_col),
        F.hour(ts_col),
        F.lit(0),
        F.lit(0),
    )


def epoch_micros(ts_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to epoch microseconds without time zone conversion."""
    elapsed = F.col(ts_col) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(19,6)") * 1_000_000).cast("long")


def in_month_close(date_col: Column | str, closing_days: int = 3) -> Column:
    """Return whether a date is in the last `closing_days` days of its month, when reps rush to close deals."""
    return F.datediff(F.last_day(date_col), date_col) < closing_days
