"""Date and time arithmetic on Unix seconds. Results are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECONDS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

FORECAST_MINUTES = 10


def as_timestamp(epoch: Column | str) -> Column:
    """Convert Unix seconds to a timestamp. Return null on overflow, so one bad file cannot fail a job."""
    return F.timestamp_micros(F.try_multiply(epoch, F.lit(MICROSECONDS_PER_SECOND)))


def period_start(epoch: Column, period_seconds: int) -> Column:
    """Round `epoch` down to a multiple of `period_seconds`, including for times before 1970."""
    return epoch - F.pmod(epoch, F.lit(period_seconds))


def hour_start(epoch: Column) -> Column:
    """Return the start of the UTC hour as a timestamp."""
    return as_timestamp(period_start(epoch, SECONDS_PER_HOUR))


def utc_date(epoch: Column) -> Column:
    """Convert Unix seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch / SECONDS_PER_DAY).try_cast("int"))


def add_forecast_horizon(epoch: Column, minutes: int = FORECAST_MINUTES) -> Column:
    """Return the target time of a forecast made at `epoch`, in Unix seconds."""
    return F.try_add(epoch, F.lit(minutes * SECONDS_PER_MINUTE))
