"""Text handling: start times typed by operators, body names and lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted start-time layouts, after trimming white space: date and time with a space or a
# 'T' between them, or a date alone (read as midnight).
_DATETIME = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$"
_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"

# Collation under which two body names are the same name: case, accents and trailing
# spaces are ignored, leading spaces count.  Case is compared by full case folding, so
# 'ß' equals 'ss' (the upper case of 'ß' is 'SS').
NAME_COLLATION = "UNICODE_CI_AI_RTRIM"


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_started_at(c: str | Column) -> Column:
    """Parse a typed start time to ``timestamp_ntz``; unreadable or impossible text gives null."""
    c = F.col(c) if isinstance(c, str) else c
    s = trim_space(c)

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(s, pattern, i).cast("int")

    full = F.try_make_timestamp_ntz(part(_DATETIME, 1), part(_DATETIME, 2), part(_DATETIME, 3),
                                    part(_DATETIME, 4), part(_DATETIME, 5), part(_DATETIME, 6))
    day = F.try_make_timestamp_ntz(part(_DATE, 1), part(_DATE, 2), part(_DATE, 3),
                                   F.lit(0), F.lit(0), F.lit(0))
    return (F.when(s.rlike(_DATETIME), full)
             .when(s.rlike(_DATE), day)
             .otherwise(F.lit(None).cast("timestamp_ntz")))


def same_name(c: str | Column) -> Column:
    """The name under the comparison collation, for equality tests and grouping."""
    c = F.col(c) if isinstance(c, str) else c
    return F.collate(c, NAME_COLLATION)


def plain_name(c: str | Column) -> Column:
    """A spelling of the name that is the same name: of printable ASCII text the one spelling that all
    such equal names share, else the name itself."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"\A[ -~]*\z"), F.lower(F.rtrim(c))).otherwise(c)


def code_points(c: str | Column) -> Column:
    """Length in Unicode code points."""
    c = F.col(c) if isinstance(c, str) else c
    return F.char_length(c)
