"""Date parsing and arithmetic for visit lines.

Visit exports mix several text forms for the same wall-clock time. Each form is matched by
a regular expression and rebuilt with ``try_make_timestamp_ntz``: the result is a zone-free
timestamp cut to whole seconds, independent of the session time zone, and impossible
values (``00/00/0000``, February 30th) become null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five date columns of a visit line, in export order.
DATE_COLUMNS = ("visit_date", "prev_visit_date", "prev_item_move_date",
                "last_edit_date", "creation_date")

# Accepted text forms (month and day with or without a leading zero):
#   YYYY-MM-DD HH:MM:SS, optionally with a fraction of 1 to 6 digits (the fraction is cut)
#   YYYY-MM-DDTHH:MM:SS
#   M/D/YYYY H:MM
#   M/D/YYYY            (midnight)
ISO_FORM = r"^\d{4}-\d{1,2}-\d{1,2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?|T\d{2}:\d{2}:\d{2})$"
US_DATETIME_FORM = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
US_DATE_FORM = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"

# The dominant form is tried first.
PLAIN_FORM = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"

EPOCH = "1970-01-01 00:00:00"
SECONDS_PER_DAY = 86400


def parse_timestamp(col: str | Column) -> Column:
    """Parse a mixed-format date string into a TIMESTAMP_NTZ cut to the second; else null.

    Each accepted form is rewritten to ``YYYY-M-D H:MM:SS`` text and cast with ``try_cast``,
    which rejects impossible dates (``00/00/0000``, February 30th) as null.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    normalized = (
        F.when(text.rlike(PLAIN_FORM), text)
        .when(text.rlike(ISO_FORM), F.regexp_replace(text, r"\.\d+$", ""))
        .when(text.rlike(US_DATETIME_FORM),
              F.regexp_replace(text, US_DATETIME_FORM, "$3-$1-$2 $4:$5:00"))
        .when(text.rlike(US_DATE_FORM), F.regexp_replace(text, US_DATE_FORM, "$3-$1-$2 00:00:00")))
    return normalized.try_cast("timestamp_ntz")


def epoch_seconds(col: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ, both read as wall-clock times."""
    ts = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Signed seconds from ``start`` to ``end``."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e)


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Floor of elapsed days from ``start`` to ``end``; negative when reversed.

    Not a difference of calendar dates: 18:00 on day 1 to 06:00 on day 3 is one day, and
    the reverse is minus two.
    """
    return F.floor(seconds_between(start, end) / F.lit(SECONDS_PER_DAY)).cast("int")


def add_fractional_days(ts: str | Column, days: str | Column) -> Column:
    """``ts`` plus a fractional number of days, kept to the microsecond."""
    t = F.col(ts) if isinstance(ts, str) else ts
    d = F.col(days) if isinstance(days, str) else days
    micros = F.floor(d * F.lit(SECONDS_PER_DAY * 1_000_000))
    return F.timestamp_add("MICROSECOND", micros, t)
