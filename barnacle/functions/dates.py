"""Date helpers that do not depend on the session time zone or the JVM locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names in the order of dayofweek(): 1 = Sunday ... 7 = Saturday.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# A series entry key must be written exactly as YYYY-MM-DD.
DATE_KEY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

_MICROS_PER_DAY = 86_400_000_000


def weekday_name(d: Column) -> Column:
    """Full English weekday name of a date, independent of locale settings."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(d))


def quarter_of(d: Column) -> Column:
    """Calendar quarter, (month - 1) div 3 + 1."""
    return F.quarter(d)


def is_month_end(d: Column) -> Column:
    """1 when the date is the last day of its calendar month, else 0."""
    return (d == F.last_day(d)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / float(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def parse_date_key(key: Column) -> Column:
    """Date of an entry key written YYYY-MM-DD that names a real calendar date, else NULL."""
    return F.when(key.rlike(DATE_KEY_PATTERN), F.try_to_date(key, "yyyy-MM-dd"))


def days_between(later: Column, earlier: Column) -> Column:
    """Calendar days from ``earlier`` to ``later`` as INT."""
    return F.datediff(later, earlier).cast("int")
