"""Calendar columns, computed with date and integer arithmetic so they are independent of the session time zone."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import dayofmonth, expr, month, to_date, trunc, weekday

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# transaction_dt is an offset in seconds from the start of this date.
EPOCH = datetime.date(2017, 11, 30)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
CALENDAR_COLUMNS = ("tx_hour", "tx_day_of_week", "tx_day_of_month", "tx_month")


def date_to_offset(day: datetime.date) -> int:
    """Return the transaction_dt offset for the start of the given day."""
    return (day - EPOCH).days * SECONDS_PER_DAY


def transaction_date() -> Column:
    return expr(
        f"date_add(DATE'{EPOCH}', int((transaction_dt - pmod(transaction_dt, {SECONDS_PER_DAY})) div {SECONDS_PER_DAY}))"
    )


def with_calendar(df: DataFrame) -> DataFrame:
    """Add hour, day of week (Monday is 0), day of month and month columns derived from transaction_dt."""
    tx_date = transaction_date()
    hour = expr(f"int(pmod(transaction_dt, {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR})")
    return df.withColumns(
        dict(
            zip(
                CALENDAR_COLUMNS,
                (hour, weekday(tx_date), dayofmonth(tx_date), month(tx_date)),
            )
        )
    )


def period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a date or timestamp to the first day of its 'week' (Monday), 'month' or 'quarter'."""
    return trunc(to_date(timestamp), period)


def hours_interval(hours: int) -> Column:
    return expr(f"INTERVAL {hours} HOURS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two TIMESTAMP_NTZ columns, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ column to microseconds since the Unix epoch."""
    return (
        seconds_between(expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), timestamp)
        * 1_000_000
    ).cast("bigint")
