"""Time helpers for the 17-digit ``yyyyMMddHHmmssSSS`` stamps in log lines.

Request ids start with the request time; notification times are the same
17 digits.  Everything is sliced or built with native expressions so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from topuplens.config import SESSION_TIME_ZONE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_date(c) -> Column:
    """``yyyyMMdd...`` to ``yyyy-MM-dd`` by slicing, without validation.

    Null when the text is shorter than eight characters.
    """
    c = _col(c)
    return F.when(
        F.length(c) >= 8,
        F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2)),
    )


_PART_START = {"hour": 9, "minute": 11}


def compact_time_part(c, part: str) -> Column:
    """Hour (characters 9-10) or minute (11-12) of a compact stamp, as text."""
    c = _col(c)
    start = _PART_START[part]
    return F.when(F.length(c) >= start + 1, F.substring(c, start, 2))


def compact_timestamp(c) -> Column:
    """First 17 characters as a UTC timestamp, or null.

    Null unless they are 17 ASCII digits naming a real calendar time
    (month 02 day 31, hour 24, second 60 and the like give null).
    """
    c = _col(c)
    d = F.substring(c, 1, 17)

    def part(pos: int, n: int) -> Column:
        return F.substring(d, pos, n).try_cast("int")

    seconds = F.concat(F.substring(d, 13, 2), F.lit("."), F.substring(d, 15, 3)).try_cast("decimal(8,3)")
    ts = F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), seconds,
        F.lit(SESSION_TIME_ZONE),
    )
    # Second 60 would roll over to the next minute.
    return F.when(d.rlike(r"^[0-9]{12}[0-5][0-9]{4}\z"), ts)


def epoch_millis(ts) -> Column:
    """Milliseconds since 1970-01-01 UTC of a timestamp."""
    return F.unix_millis(_col(ts))


def elapsed_ms(start, end) -> Column:
    """``end - start`` in milliseconds; negative when the clocks disagree."""
    return F.unix_millis(_col(end)) - F.unix_millis(_col(start))


def format_epoch_millis(c) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` (session time zone, UTC)."""
    return F.date_format(F.timestamp_millis(_col(c)), "yyyy-MM-dd HH:mm:ss")
