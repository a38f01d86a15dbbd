"""Alert rules as Column expressions.

A document moves through alert windows as its expiry date approaches:

=============  ==========================  ========================================
days left      window                      fires when
=============  ==========================  ========================================
61 .. 90       90-day                      never alerted (``last_alert_type`` NULL)
31 .. 60       60-day                      last alert was the 90-day one, or none
0 .. 30        30-day (urgent)             cooldown elapsed: weekly
below 0        expired                     cooldown elapsed: weekly until renewed
=============  ==========================  ========================================

The cooldown counts from any earlier alert: it has elapsed when the document
was never alerted or its last alert is at least seven days old.

Every range test is written on the bare ``expiration_date`` column against
literal dates (``as_of`` shifted on the driver), so Catalyst folds the
constants and pushes the bounds into the Parquet scan.  ``datediff`` is used
only for the reported ``days_left``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

FOUR_TIER = "four_tier"
THREE_TIER = "three_tier"
PROFILES = (FOUR_TIER, THREE_TIER)

COOLDOWN_DAYS = 7
URGENT_DAYS = 30
SECOND_DAYS = 60
FIRST_DAYS = 90


def _exp() -> Column:
    return F.col("expiration_date")


def _sent() -> Column:
    return F.col("last_alert_sent")


def _last() -> Column:
    return F.col("last_alert_type")


def run_date(as_of: str | dt.date | None = None) -> dt.date:
    """The run date: ``as_of`` if given, else today's date, resolved once."""
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of).strip())


def _day(as_of, shift: int = 0) -> Column:
    return F.lit(run_date(as_of) + dt.timedelta(days=shift))


def days_left(as_of) -> Column:
    """Signed whole days from ``as_of`` to the expiry date (INT)."""
    return F.datediff(_exp(), _day(as_of))


def cooldown_elapsed(as_of, days: int = COOLDOWN_DAYS) -> Column:
    """Never alerted, or last alerted at least ``days`` days before ``as_of``.

    A stamp dated after ``as_of`` counts as recent.  Never NULL.
    """
    return _sent().isNull() | (_sent() <= _day(as_of, -days))


def due_expired(as_of) -> Column:
    """Past expiry and cooldown elapsed; repeats weekly until renewed."""
    return (_exp() < _day(as_of)) & cooldown_elapsed(as_of)


def due_30(as_of) -> Column:
    """0 to 30 days left (the expiry day included) and cooldown elapsed."""
    return _exp().between(_day(as_of), _day(as_of, URGENT_DAYS)) & cooldown_elapsed(as_of)


def due_urgent(as_of) -> Column:
    """At most 30 days left, past due included, and cooldown elapsed."""
    return (_exp() <= _day(as_of, URGENT_DAYS)) & cooldown_elapsed(as_of)


def due_60(as_of) -> Column:
    """31 to 60 days left, last alert the 90-day one or none; no cooldown."""
    return (_exp().between(_day(as_of, URGENT_DAYS + 1), _day(as_of, SECOND_DAYS))
            & (_last().isNull() | (_last() == FIRST_DAYS)))


def due_90(as_of) -> Column:
    """61 to 90 days left and never alerted; no cooldown."""
    return (_exp().between(_day(as_of, SECOND_DAYS + 1), _day(as_of, FIRST_DAYS))
            & _last().isNull())


def is_due(as_of) -> Column:
    """Due any alert.  The windows are disjoint; ``expired`` is not read.

    The expired and 30-day windows share the cooldown, so they fold into the
    urgent test.  The outer upper bound is a separate conjunct so that the
    Parquet reader can skip row groups that expire beyond the horizon.
    """
    return ((_exp() <= _day(as_of, FIRST_DAYS))
            & (due_urgent(as_of) | due_60(as_of) | due_90(as_of)))


def window_due(days: Column, day: Column, sent: Column, last: Column) -> Column:
    """The window a document is due in on ``day``, else NULL; ``days`` are those left then.

    The same rule as ``is_due`` for a day and an alert state that are columns
    themselves, such as those of a fold over many days.
    """
    rested = sent.isNull() | (sent <= F.date_sub(day, COOLDOWN_DAYS))
    due = (F.when(days <= URGENT_DAYS, rested)
           .when(days <= SECOND_DAYS, last.isNull() | (last == FIRST_DAYS))
           .when(days <= FIRST_DAYS, last.isNull()))
    return F.when(due, alert_window(days))


def alert_window(days: Column) -> Column:
    """'expired', '30', '60' or '90' from a days-left column."""
    return (F.when(days < 0, F.lit("expired"))
            .when(days <= URGENT_DAYS, F.lit("30"))
            .when(days <= SECOND_DAYS, F.lit("60"))
            .when(days <= FIRST_DAYS, F.lit("90")))


def alert_type(days: Column) -> Column:
    """Tier number an alert is sent under: 30 (past due included), 60 or 90."""
    return (F.when(days <= URGENT_DAYS, F.lit(URGENT_DAYS))
            .when(days <= SECOND_DAYS, F.lit(SECOND_DAYS))
            .when(days <= FIRST_DAYS, F.lit(FIRST_DAYS))).cast("int")


def alert_tier(days: Column) -> Column:
    """'expired' when past due, else the tier number as text."""
    return F.when(days < 0, F.lit("expired")).otherwise(alert_type(days).cast("string"))


def urgency(days: Column, profile: str = FOUR_TIER) -> Column:
    """Urgency label: 'EXPIRED' (four-tier only) or 'URGENT!', else NULL."""
    urgent = F.when(days <= URGENT_DAYS, F.lit("URGENT!"))
    if profile == THREE_TIER:
        return urgent
    return F.when(days < 0, F.lit("EXPIRED")).otherwise(urgent)


def severity(days: Column) -> Column:
    """2 when past due, 1 when urgent, 0 otherwise (aggregate with max)."""
    return F.when(days < 0, 2).when(days <= URGENT_DAYS, 1).otherwise(0)
