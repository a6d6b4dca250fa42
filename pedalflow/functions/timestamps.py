"""Wall-clock timestamp parsing and arithmetic that never consult the session zone.

Trip times are local wall-clock readings with no zone.  Three text shapes occur:

* ISO ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of any length,
* US ``M/d/yyyy H:mm:ss`` with one- or two-digit month, day and hour,
* US ``M/d/yyyy H:mm`` (no seconds).

Each text is checked against its strict shape and rewritten as ISO text (US
text has its lone digits padded and its parts reordered), then cast once to
``timestamp_ntz``.  The cast gives NULL for impossible dates such as February
30 and never shifts a time that falls in a daylight-saving gap.
The usual shortcuts are each wrong here: ``to_timestamp`` shifts gap times in
zoned sessions, ``to_timestamp_ntz`` raises on bad text under ANSI mode, and
``cast`` accepts date-only and ``T``-separated text but rejects US dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's ``str.strip()`` removes: ASCII white space and
# separators, plus the Unicode space characters.  ``trim`` with an explicit
# set strips all of them without a regular expression.
WHITE_SPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?$"
US_SECONDS_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$"
US_MINUTES_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def strip_edges(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.trim(text, F.lit(WHITE_SPACE))


# A lone digit (month, day or hour written without its leading zero).
_LONE_DIGIT = r"(?<!\d)(\d)(?!\d)"


def iso_text(t: Column) -> Column:
    """Stripped time text rewritten as ISO ``yyyy-MM-dd HH:mm:ss[.f]``, or NULL
    when it has none of the three shapes.  US text gets its lone digits padded
    and its parts reordered; the missing seconds of ``M/d/yyyy H:mm`` are 00."""
    padded = F.regexp_replace(t, _LONE_DIGIT, "0$1")
    return (
        F.when(t.rlike(ISO_PATTERN), t)
        .when(t.rlike(US_SECONDS_PATTERN),
              F.regexp_replace(padded, r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})$", "$3-$1-$2 $4:$5:$6"))
        .when(t.rlike(US_MINUTES_PATTERN),
              F.regexp_replace(padded, r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$", "$3-$1-$2 $4:$5:00"))
    )


def parse_stripped(t: Column) -> Column:
    """Parse already stripped text (see ``strip_edges``) into ``timestamp_ntz``.

    The cast keeps the wall-clock reading as is, cuts fractions to
    microseconds, and gives NULL for an impossible date or time (February 30,
    hour 24, second 60) in any session zone.  Year 0 also gives NULL: calendar
    dates start at year 1."""
    ts = iso_text(t).try_cast("timestamp_ntz")
    return F.when(F.year(ts) >= 1, ts)


def parse_wall_clock(text: Column) -> Column:
    """Parse trip time text into ``timestamp_ntz``; NULL when no shape fits.

    Surrounding white space is ignored.  For wide tables compute
    ``strip_edges`` in its own projection and call ``parse_stripped``, so the
    stripped text is computed once per row.
    """
    return parse_stripped(strip_edges(text))


def format_of_stripped(t: Column) -> Column:
    """Name the text shape of stripped time text: ``iso``, ``iso_fraction``,
    ``us_seconds``, ``us_minutes``, or ``unparsed`` when no shape fits, the
    value is impossible, or it is NULL."""
    return (
        F.when(parse_stripped(t).isNull(), F.lit("unparsed"))
        .when(t.rlike(ISO_PATTERN), F.when(t.contains("."), F.lit("iso_fraction")).otherwise(F.lit("iso")))
        .when(t.rlike(US_SECONDS_PATTERN), F.lit("us_seconds"))
        .otherwise(F.lit("us_minutes"))
    )


def timestamp_format(text: Column) -> Column:
    """``format_of_stripped`` of raw text."""
    return format_of_stripped(strip_edges(text))


def wall_clock_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock time, cut to the
    second.  Built from the calendar parts, so no zone rule can move it."""
    return (
        F.unix_date(ts.cast("date")).cast("long") * F.lit(86400)
        + F.hour(ts).cast("long") * 3600
        + F.minute(ts).cast("long") * 60
        + F.second(ts).cast("long")
    )


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock time."""
    part = (F.extract(F.lit("SECOND"), ts) * 1000000).cast("long")
    return (wall_clock_seconds(ts) - F.second(ts)) * 1000000 + part


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, counting second boundaries crossed
    (00:00:00.9 to 00:00:02.1 is 2).  Negative when ``end`` precedes ``start``."""
    return wall_clock_seconds(end) - wall_clock_seconds(start)
