"""Wall-clock arithmetic that is independent of the session time zone.

Times are ``timestamp_ntz``. Several built-in functions, including ``timestamp_diff`` and
``date_trunc``, convert these values through the session time zone, which shifts times that fall in
a daylight-saving gap. This module avoids those functions. ``unix_timestamp`` applies no time zone
conversion to ``timestamp_ntz`` values and costs only a single division.
"""

from __future__ import annotations

from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    floor,
    from_utc_timestamp,
    get,
    lit,
    split,
    substring,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    trim,
    unix_date,
    unix_seconds,
    unix_timestamp,
    when,
)

from timepoint.functions import ColumnOrName, column
from timepoint.functions.text import is_full_match

DEFAULT_ZONE = "Asia/Tokyo"
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH_DATE = date(1970, 1, 1)
_CLOCK_TIME_PATTERN = r"[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]"


def today(zone: str = DEFAULT_ZONE) -> date:
    """Return the current date in the given time zone."""
    return datetime.now(ZoneInfo(zone)).date()


def clock_seconds(text: ColumnOrName) -> Column:
    """Parse ``H:MM:SS`` or ``HH:MM:SS`` into seconds since midnight. Hours may exceed 23, as GTFS allows."""
    trimmed = trim(text)
    hours = substring_index(trimmed, ":", 1).try_cast("int")
    minutes = substring(trimmed, -5, 2).try_cast("int")
    seconds = substring(trimmed, -2, 2).try_cast("int")
    return when(
        is_full_match(trimmed, _CLOCK_TIME_PATTERN),
        hours * SECONDS_PER_HOUR + minutes * SECONDS_PER_MINUTE + seconds,
    )


def format_clock_time(seconds: ColumnOrName) -> Column:
    """Format non-negative seconds since midnight as ``HH:MM:SS``. Hours may exceed 23."""
    seconds = column(seconds)
    parts = (
        floor(seconds / SECONDS_PER_HOUR),
        floor(seconds / SECONDS_PER_MINUTE) % 60,
        seconds % SECONDS_PER_MINUTE,
    )
    # Zero-pad with a lookup array because ``format_string`` reparses its pattern for every row.
    zero_padded = split(lit(" ".join(f"{number:02}" for number in range(60))), " ")
    return concat_ws(
        ":",
        *(
            coalesce(get(zero_padded, part.try_cast("int")), part.cast("string"))
            for part in parts
        ),
    )


def add_seconds(start: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add ``seconds`` to ``start``. A date is treated as midnight at the start of that day."""
    return timestamp_add("SECOND", seconds, column(start).cast("timestamp_ntz"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of whole seconds from ``start`` to ``end``."""
    return unix_timestamp(end) - unix_timestamp(start)


def seconds_since_midnight(day: ColumnOrName, timestamp: ColumnOrName) -> Column:
    """Return the signed number of whole seconds from the start of ``day`` to ``timestamp``."""
    return unix_timestamp(timestamp) - unix_date(day).cast("long") * SECONDS_PER_DAY


def epoch_to_local_time(
    epoch_seconds: ColumnOrName, zone: str = DEFAULT_ZONE
) -> Column:
    """Convert Unix epoch seconds to local wall-clock time in ``zone``."""
    shifted = from_utc_timestamp(timestamp_seconds(epoch_seconds), zone)
    return add_seconds(lit(_EPOCH_DATE), unix_seconds(shifted))
