"""SQL expressions for timezone-naive date and time arithmetic.

Trip and log times are ``timestamp_ntz``. They are never converted to timezone-aware timestamps, so results
are independent of the session time zone and daylight-saving transitions.
"""

from datetime import datetime

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def timestamp_literal(timestamp: datetime) -> str:
    """Format a datetime as a ``TIMESTAMP_NTZ`` literal, dropping any time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'"


def from_epoch_seconds(seconds: str) -> str:
    """Convert Unix epoch seconds to a ``timestamp_ntz``."""
    return f"timestampadd(SECOND, {seconds}, {EPOCH})"


def epoch_seconds(timestamp: str) -> str:
    """Convert a timestamp to Unix epoch seconds, rounding down.

    ``unix_timestamp`` truncates towards zero, so subtract one for pre-epoch timestamps with fractional seconds.
    """
    seconds = f"unix_timestamp({timestamp})"
    return f"({seconds} - IF({timestamp} < {EPOCH} AND {timestamp} < {from_epoch_seconds(seconds)}, 1, 0))"


def seconds_between(start: str, end: str) -> str:
    """Return elapsed seconds, flooring both timestamps first: 0.9 s to 1.1 s counts as one second."""
    return f"({epoch_seconds(end)} - {epoch_seconds(start)})"


def period_number(timestamp: str, period_seconds: int) -> str:
    """Return the index of the epoch-aligned tumbling window that contains ``timestamp``."""
    return f"floor({epoch_seconds(timestamp)} / {period_seconds})"


def day_name(day_of_week: str) -> str:
    """Return the English name of a weekday numbered from Sunday (1) to Saturday (7)."""
    names = ", ".join(f"'{name}'" for name in DAY_NAMES)
    return f"elt({day_of_week}, {names})"


def hour_label(hour: str) -> str:
    """Format an hour of the day as a 12-hour label: 0 is '12 AM', 12 is '12 PM' and 13 is '1 PM'."""
    return (
        f"concat(CAST(({hour} + 11) % 12 + 1 AS STRING), IF({hour} < 12, ' AM', ' PM'))"
    )
