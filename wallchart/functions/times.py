"""Time arithmetic in integer epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, pmod, unix_micros

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_periods(micros: Column, period: int) -> Column:
    """Floor-divide ``micros`` by ``period`` using only integer arithmetic. Negative values also round down."""
    return call_function("div", micros - pmod(micros, lit(period)), lit(period))


def report_time() -> Column:
    """Return the time the game ended, falling back to the time its report was received."""
    return coalesce("played_at", "received_at")


def report_delay() -> Column:
    """Return the delay in microseconds between the end of a game and the receipt of its report."""
    return unix_micros("received_at") - unix_micros("played_at")
