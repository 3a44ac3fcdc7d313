"""Report-day parsing and calendar labels.

A report day is text in the exact form ``yyyy-MM-dd`` naming a real calendar date.
Labels are text (``yyyy-MM`` for a month, ``yyyy`` for a year), so they sort and
compare as the warehouse stores them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_report_day(c: Column | str) -> Column:
    """The date named by a ``yyyy-MM-dd`` string, or null when the text is not one.

    Spark's string-to-date cast is lenient (it trims spaces and accepts one-digit
    months, signs and longer years), so a text counts only when the parsed date
    prints back as exactly the same ten characters.  That test is as strict as a
    pattern match plus a calendar check, and cheaper per row than either.
    """
    c = _col(c)
    parsed = c.try_cast("date")
    return F.when((F.length(c) == 10) & (parsed.cast("string") == c), parsed)


def is_valid_day(c: Column | str) -> Column:
    """True when the text is a valid ``yyyy-MM-dd`` date; false otherwise, including null."""
    return F.coalesce(try_report_day(c).isNotNull(), F.lit(False))


def parse_report_day(c: Column | str) -> Column:
    """Strict parse: null stays null, any other text that is not a valid day fails the job."""
    c = _col(c)
    parsed = try_report_day(c)
    return F.when(c.isNull(), F.lit(None).cast("date")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("invalid report day (expected yyyy-MM-dd): "), c))
    )


def checked_day_text(c: Column | str) -> Column:
    """The report-day text itself once it is known to be valid; fails the job like ``parse_report_day``."""
    c = _col(c)
    return F.when(parse_report_day(c).isNotNull(), c)


def month_label(day: Column | str) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(_col(day), "yyyy-MM")


def year_label(day: Column | str) -> Column:
    """``yyyy`` label of a date."""
    return F.date_format(_col(day), "yyyy")


def month_of_day_text(day_text: Column | str) -> Column:
    """``yyyy-MM`` label taken from a valid ``yyyy-MM-dd`` text without reparsing it."""
    return F.substring(_col(day_text), 1, 7)


def year_of_day_text(day_text: Column | str) -> Column:
    """``yyyy`` label taken from a valid ``yyyy-MM-dd`` text without reparsing it."""
    return F.substring(_col(day_text), 1, 4)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
