"""Text columns: alert lines, subjects, message bodies and form parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message wording.  The body frame and the standard and urgent subjects are
# the established alert texts; the expired line and the escalated subject are
# this package's wording for past-due documents.
SUBJECT_STANDARD = "Documents Expiring Soon!"
SUBJECT_URGENT = "URGENT: Documents Expiring Soon!"
SUBJECT_EXPIRED = "ACTION REQUIRED: Documents Expired!"
BODY_HEAD = "The following documents require your attention:\n\n"
BODY_TAIL = "\n\nPlease take action to renew these documents before they expire."


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_blank(col: Column) -> Column:
    """NULL, empty, or white space only."""
    return col.isNull() | (strip_ws(col) == "")


def fold(col: Column) -> Column:
    """Comparison form of a name or address: trimmed and lower-cased."""
    return F.lower(strip_ws(col))


def same_text(col: Column) -> Column:
    """``fold`` with each run of white space as one space."""
    return F.regexp_replace(fold(col), r"\s+", " ")


def utc_day(timestamp: Column) -> Column:
    """The day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))


def parse_form_date(col: Column) -> Column:
    """A typed date as DATE when it is a real ``YYYY-MM-DD`` day, else NULL.

    Surrounding white space is allowed; other layouts (``MM/DD/YYYY``,
    ``DD.MM.YYYY``), impossible days and blanks give NULL.  ``try_to_date``
    returns NULL instead of failing under ANSI mode.
    """
    text = strip_ws(col)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def alert_line(name: Column, document_type: Column, expiration_date: Column,
               days: Column, urgency: Column) -> Column:
    """``{name} - {type} (Expires: {date}, {days} days left[ {urgency}])``.

    Signed days are kept as they are ('1 days', '-3 days').  ``concat``
    yields NULL when the name or type is NULL, which marks the row as a
    reject downstream.
    """
    suffix = F.coalesce(F.concat(F.lit(" "), urgency), F.lit(""))
    return F.concat(name, F.lit(" - "), document_type, F.lit(" (Expires: "),
                    F.date_format(expiration_date, "yyyy-MM-dd"), F.lit(", "),
                    days.cast("string"), F.lit(" days left"), suffix, F.lit(")"))


def expired_line(name: Column, document_type: Column, expiration_date: Column,
                 days: Column) -> Column:
    """``{name} - {type} (Expired: {date}, {n} days ago)`` for past-due rows."""
    return F.concat(name, F.lit(" - "), document_type, F.lit(" (Expired: "),
                    F.date_format(expiration_date, "yyyy-MM-dd"), F.lit(", "),
                    F.abs(days).cast("string"), F.lit(" days ago)"))


def subject_three_tier(has_urgent: Column) -> Column:
    return F.when(has_urgent, F.lit(SUBJECT_URGENT)).otherwise(F.lit(SUBJECT_STANDARD))


def subject_four_tier(severity: Column) -> Column:
    """Escalates with the most critical document: standard, urgent, expired."""
    return (F.when(severity >= 2, F.lit(SUBJECT_EXPIRED))
            .when(severity == 1, F.lit(SUBJECT_URGENT))
            .otherwise(F.lit(SUBJECT_STANDARD)))


def message_body(message: Column) -> Column:
    return F.concat(F.lit(BODY_HEAD), message, F.lit(BODY_TAIL))


def message_id(as_of: Column, email: Column, document_ids: Column) -> Column:
    """Stable id of one message: equal inputs give equal ids on any retry."""
    return F.sha2(F.concat_ws("\u0001", as_of.cast("string"), email,
                              F.array_join(document_ids.cast("array<string>"), ",")), 256)


def contains_pattern(target: Column, probe: Column) -> Column:
    """``target ILIKE '%' || probe || '%'``: case-insensitive containment.

    ``%`` and ``_`` in the probe stay wildcards and there is no escape
    character: a backslash is doubled so it matches itself.  A pattern that
    is a column is compiled per row, so probes without wildcards -- nearly
    all of them -- take a plain substring test, which means the same.
    """
    escaped = F.replace(probe, F.lit("\\"), F.lit("\\\\"))
    pattern = F.ilike(target, F.concat(F.lit("%"), escaped, F.lit("%")))
    plain = F.contains(F.lower(target), F.lower(probe))
    return F.when(probe.rlike("[%_]"), pattern).otherwise(plain)
