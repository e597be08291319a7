"""Wall-clock time expressions, independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    lit,
    lpad,
    make_dt_interval,
    minute,
    trunc,
    when,
)


def wall_clock(moment: datetime) -> Column:
    """Convert ``moment`` to a ``timestamp_ntz`` literal."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def hours_interval(num_hours: int) -> Column:
    """Return an interval of exactly ``num_hours`` hours."""
    return make_dt_interval(hours=lit(num_hours))


def week_start(moment: Column) -> Column:
    """Return the Monday of the week containing ``moment``."""
    return trunc(moment.cast("date"), "week")


def format_day(moment: Column) -> Column:
    """The day as a message shows it: ``Thursday, Mar 5``."""
    return date_format(moment.cast("date"), "EEEE, MMM d")


def format_time(moment: Column) -> Column:
    """Format the time for a message, e.g. ``9:05 AM``.

    Built manually because ``date_format`` converts through the session time zone, which shifts
    times that fall in a daylight-saving gap.
    """
    hour = F.hour(moment)
    return concat(
        ((hour + 11) % 12 + 1).cast("string"),
        lit(":"),
        lpad(minute(moment).cast("string"), 2, "0"),
        when(hour < 12, " AM").otherwise(" PM"),
    )
