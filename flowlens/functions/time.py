"""Reading flow start times.

Sensors write the start of a flow as day-first text, usually
``dd/MM/yyyy hh:mm:ss AM`` but sometimes on a 24-hour clock, unpadded, or in
lower case.  Two readings are offered:

* ``auto`` reads the true time: a 12-hour clock when an AM/PM marker (any case,
  one space before it) is present, otherwise a 24-hour clock.
* ``fold12`` reproduces the historical job, which deleted every upper-case
  `` AM`` and `` PM`` and then read a 12-hour clock, so the marker is lost, a
  12 o'clock hour becomes 00 and a 24-hour time past 12:59 cannot be read.

Both give NULL for text they cannot read, including impossible dates, stray
white space and header lines.  Every expression here is time-zone free: the
text is taken as UTC whatever the session time zone is, so the same input gives
the same instants on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(\d{1,2})/(\d{1,2})/(\d{4})"
_TIME = r"(\d{1,2}):(\d{1,2}):(\d{1,2})"
_ANY_CLOCK = rf"^{_DATE} {_TIME}( [AaPp][Mm])?\z"
_NO_MARKER = rf"^{_DATE} {_TIME}\z"

# Each text is checked against one pattern; its fields are then cut out with
# plain substring functions and the date is read by one built-in call, and
# every range check works by NULL propagation.  Every field is referenced only
# once or twice, so the expression stays small: Spark pushes ``minute IS NOT
# NULL`` filters down to the scan, where the whole expression is evaluated
# again without sharing common parts.


def strip_meridiem(c: Column) -> Column:
    """Delete every upper-case ' AM' and ' PM', wherever it occurs."""
    return F.regexp_replace(c, " (AM|PM)", "")


def _seconds(shape_ok: Column, date_text: Column, clock_text: Column, hour24) -> Column:
    """Epoch seconds of a ``d/M/yyyy`` date and an ``h:m:s`` clock, or NULL.

    ``hour24`` maps the parsed hour (a Column) to the hour of the day, NULL
    when out of range.
    """
    # the shape allows exactly four year digits; year 0000 does not exist
    date = F.when(F.substring_index(date_text, "/", -1) != "0000", F.try_to_date(date_text, "d/M/yyyy"))
    h = F.substring_index(clock_text, ":", 1).try_cast("int")
    m = F.substring_index(F.substring_index(clock_text, ":", 2), ":", -1).try_cast("int")
    s = F.substring_index(clock_text, ":", -1).try_cast("int")
    secs = (F.unix_date(date).cast("long") * 86400 + hour24(h) * 3600
            + F.when(m <= 59, m) * 60 + F.when(s <= 59, s))
    return F.when(shape_ok, secs)


def _auto_seconds(c: Column) -> Column:
    marker = F.when(F.upper(F.substring(c, -1, 1)) == "M", F.upper(F.substring(c, -2, 2)))

    def hour24(h: Column) -> Column:
        return (F.when(marker.isNull(), F.when(h <= 23, h))
                .when((h >= 1) & (h <= 12), h % 12 + F.when(marker == "PM", 12).otherwise(0)))

    clock = F.substring_index(F.substring_index(c, " ", 2), " ", -1)
    return _seconds(c.rlike(_ANY_CLOCK), F.substring_index(c, " ", 1), clock, hour24)


def _fold12_seconds(c: Column) -> Column:
    folded = strip_meridiem(c)

    def hour24(h: Column) -> Column:
        return F.when((h >= 1) & (h <= 12), h % 12)

    return _seconds(folded.rlike(_NO_MARKER), F.substring_index(folded, " ", 1),
                    F.substring_index(folded, " ", -1), hour24)


def parse_flow_time(c: Column, clock: str = "auto") -> Column:
    """Read flow time text into a timestamp (UTC); NULL when unreadable.

    ``clock`` is ``"auto"`` (true time) or ``"fold12"`` (marker dropped).
    """
    if clock == "auto":
        secs = _auto_seconds(c)
    elif clock == "fold12":
        secs = _fold12_seconds(c)
    else:
        raise ValueError(f"clock must be 'auto' or 'fold12', not {clock!r}")
    return F.timestamp_seconds(secs)


def minute_bucket(ts: Column) -> Column:
    """Truncate a timestamp to the start of its minute (UTC)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 60) * 60)


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text in UTC, whole seconds."""
    secs = F.unix_seconds(ts)
    tod = secs - F.floor(secs / 86400) * 86400
    return F.concat(
        utc_day(ts).cast("string"),
        F.format_string(
            " %02d:%02d:%02d",
            (tod / 3600).cast("int"),
            ((tod % 3600) / 60).cast("int"),
            (tod % 60).cast("int"),
        ),
    )
