"""Column expressions for transaction amounts and times (in elapsed seconds)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600


def amount_log(amount: Column) -> Column:
    """Return ``ln(1 + amount)``, or null where it is undefined."""
    return F.when(amount > -1, F.log1p(amount))


def relative_to(amount: Column, baseline: Column) -> Column:
    """Return ``amount / baseline``, treating a zero or null baseline as 1."""
    return amount / F.when(baseline != 0, baseline).otherwise(1.0)


def hour_index(seconds: Column) -> Column:
    """Return the number of hours since time zero, rounded down."""
    return F.floor(seconds / SECONDS_PER_HOUR)


def hour_of_day(seconds: Column) -> Column:
    """Return the hour of day (0 to 23), including for negative times."""
    return F.pmod(hour_index(seconds), F.lit(HOURS_PER_DAY)).cast("int")


def day_index(seconds: Column) -> Column:
    """Return the number of days since time zero, rounded down."""
    return F.floor(seconds / (HOURS_PER_DAY * SECONDS_PER_HOUR))
