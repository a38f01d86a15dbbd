"""Selecting the documents due an alert and attaching their recipients.

Plan shape of ``due_alerts``: the document scan carries the expiry bound as
a pushed Parquet filter, the surviving rows join the people (one row per
``personal_id``; the de-duplicating aggregate hash-partitions on the join
key, so the join reuses that exchange) and then the contacts.  Neither side
is hinted for broadcast: their sizes grow with the data, and adaptive
execution switches a join to broadcast only after measuring the side at run
time.  A household or person holding a large share of the documents makes a
skewed sort-merge partition, which adaptive skew-join handling splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import rules as R


def unique_persons(persons: DataFrame) -> DataFrame:
    """One row per ``personal_id``: repeated person rows are exact copies."""
    return persons.dropDuplicates(["personal_id"])


def cooldown_table(documents: DataFrame, as_of) -> DataFrame:
    """Every document with whether its weekly cooldown has elapsed."""
    return documents.select("document_id",
                            R.cooldown_elapsed(as_of).alias("cooldown_elapsed"))


def _window_rows(documents: DataFrame, predicate, as_of) -> DataFrame:
    return documents.filter(predicate).select(
        "document_id", R.days_left(as_of).alias("days_left"))


def due_expired_rows(documents: DataFrame, as_of) -> DataFrame:
    return _window_rows(documents, R.due_expired(as_of), as_of)


def due_30_rows(documents: DataFrame, as_of) -> DataFrame:
    return _window_rows(documents, R.due_30(as_of), as_of)


def due_urgent_rows(documents: DataFrame, as_of) -> DataFrame:
    return _window_rows(documents, R.due_urgent(as_of), as_of)


def due_60_rows(documents: DataFrame, as_of) -> DataFrame:
    return _window_rows(documents, R.due_60(as_of), as_of)


def due_90_rows(documents: DataFrame, as_of) -> DataFrame:
    return _window_rows(documents, R.due_90(as_of), as_of)


def due_documents(documents: DataFrame, as_of) -> DataFrame:
    """Documents due any alert, without joins, tagged with their window."""
    days = R.days_left(as_of)
    return documents.filter(R.is_due(as_of)).select(
        "document_id", days.alias("days_left"), R.alert_window(days).alias("window"))


def alert_tiers(documents: DataFrame, as_of) -> DataFrame:
    """Tier number and four-tier label of each due document."""
    days = R.days_left(as_of)
    return documents.filter(R.is_due(as_of)).select(
        "document_id", R.alert_type(days).alias("alert_type"),
        R.alert_tier(days).alias("alert_tier"))


def attach_recipients(documents: DataFrame, persons: DataFrame,
                      contacts: DataFrame) -> DataFrame:
    """Document -> holder -> household contact, by inner joins.

    Documents whose owner or household is NULL or missing drop out.  Keeps
    the document columns plus ``person_name``, ``household_contact_id``,
    ``contact_name`` and ``email``.
    """
    people = unique_persons(persons).select(
        "personal_id", F.col("name").alias("person_name"), "household_contact_id")
    households = contacts.select(
        "household_contact_id", F.col("name").alias("contact_name"), "email")
    return documents.join(people, "personal_id").join(households, "household_contact_id")


def recipients_table(documents: DataFrame, persons: DataFrame,
                     contacts: DataFrame) -> DataFrame:
    """``attach_recipients`` with its published columns."""
    return attach_recipients(documents, persons, contacts).select(
        "document_id", "personal_id", "household_contact_id",
        "person_name", "contact_name", "email")


DUE_COLUMNS_FOUR = ["name", "document_type", "expiration_date", "email", "days_left",
                    "urgency", "expired", "last_alert_sent", "last_alert_type",
                    "document_id"]
DUE_COLUMNS_THREE = [c for c in DUE_COLUMNS_FOUR if c != "expired"]


def due_alerts(documents: DataFrame, persons: DataFrame, contacts: DataFrame,
               as_of, profile: str = R.FOUR_TIER) -> DataFrame:
    """Every document due an alert at ``as_of`` with holder name and email.

    Rows with a NULL type, person name or email are kept; the alert run
    sends them to its rejects.  ``urgency`` follows the profile: the
    four-tier one labels past-due rows 'EXPIRED', the three-tier one calls
    them 'URGENT!' like any row with 30 days or fewer left.
    """
    if profile not in R.PROFILES:
        raise ValueError(f"unknown profile {profile!r}")
    due = documents.filter(R.is_due(as_of))
    joined = attach_recipients(due, persons, contacts)
    days = R.days_left(as_of)
    out = joined.select(
        F.col("person_name").alias("name"), "document_type", "expiration_date",
        "email", days.alias("days_left"), R.urgency(days, profile).alias("urgency"),
        "expired", "last_alert_sent", "last_alert_type", "document_id")
    return out.select(*(DUE_COLUMNS_FOUR if profile == R.FOUR_TIER else DUE_COLUMNS_THREE))


def is_reject() -> "F.Column":
    """A due row that cannot be rendered or addressed: no type, name or email."""
    return (F.col("name").isNull() | F.col("document_type").isNull()
            | F.col("email").isNull())


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) for the run date 2024-06-01, over views named
# after the stored tables.  Tests compare the operators above with these.

_DAYS_CTE = """
WITH d AS (
  SELECT *, CAST(expiration_date - DATE '2024-06-01' AS INTEGER) AS dl,
         (last_alert_sent IS NULL OR last_alert_sent <= DATE '2024-05-25') AS cool
  FROM tracked_documents)
"""

COOLDOWN_ELAPSED_SQL = _DAYS_CTE + "SELECT document_id, cool AS cooldown_elapsed FROM d"

DUE_EXPIRED_SQL = _DAYS_CTE + "SELECT document_id, dl AS days_left FROM d WHERE dl < 0 AND cool"

DUE_30_SQL = _DAYS_CTE + \
    "SELECT document_id, dl AS days_left FROM d WHERE dl BETWEEN 0 AND 30 AND cool"

DUE_URGENT_SQL = _DAYS_CTE + "SELECT document_id, dl AS days_left FROM d WHERE dl <= 30 AND cool"

DUE_60_SQL = _DAYS_CTE + """SELECT document_id, dl AS days_left FROM d
WHERE dl BETWEEN 31 AND 60 AND (last_alert_type = 90 OR last_alert_type IS NULL)"""

DUE_90_SQL = _DAYS_CTE + """SELECT document_id, dl AS days_left FROM d
WHERE dl BETWEEN 61 AND 90 AND last_alert_type IS NULL"""

_DUE_WHERE = """((dl < 0 AND cool) OR (dl BETWEEN 0 AND 30 AND cool)
  OR (dl BETWEEN 31 AND 60 AND (last_alert_type = 90 OR last_alert_type IS NULL))
  OR (dl BETWEEN 61 AND 90 AND last_alert_type IS NULL))"""

DUE_DOCUMENTS_SQL = _DAYS_CTE + f"""SELECT document_id, dl AS days_left,
  CASE WHEN dl < 0 THEN 'expired' WHEN dl <= 30 THEN '30' WHEN dl <= 60 THEN '60' ELSE '90' END
    AS "window"
FROM d WHERE {_DUE_WHERE}"""

ALERT_TIERS_SQL = _DAYS_CTE + f"""SELECT document_id,
  CAST(CASE WHEN dl <= 30 THEN 30 WHEN dl <= 60 THEN 60 ELSE 90 END AS INTEGER) AS alert_type,
  CASE WHEN dl < 0 THEN 'expired' WHEN dl <= 30 THEN '30' WHEN dl <= 60 THEN '60' ELSE '90' END
    AS alert_tier
FROM d WHERE {_DUE_WHERE}"""

ATTACH_RECIPIENTS_SQL = """
WITH p AS (SELECT DISTINCT personal_id, name, household_contact_id FROM staff_and_dep)
SELECT t.document_id, t.personal_id, p.household_contact_id, p.name AS person_name,
       c.name AS contact_name, c.email
FROM tracked_documents t
JOIN p ON t.personal_id = p.personal_id
JOIN household_contacts c ON p.household_contact_id = c.household_contact_id
"""

_DUE_JOINED = _DAYS_CTE + f""", p AS (SELECT DISTINCT personal_id, name, household_contact_id
                                     FROM staff_and_dep)
, j AS (
  SELECT p.name, d.document_type, d.expiration_date, c.email, d.dl, d.expired,
         d.last_alert_sent, d.last_alert_type, d.document_id
  FROM d JOIN p ON d.personal_id = p.personal_id
         JOIN household_contacts c ON p.household_contact_id = c.household_contact_id
  WHERE {_DUE_WHERE})
"""

DUE_ALERTS_SQL = _DUE_JOINED + """
SELECT name, document_type, expiration_date, email, dl AS days_left,
       CASE WHEN dl < 0 THEN 'EXPIRED' WHEN dl <= 30 THEN 'URGENT!' END AS urgency,
       expired, last_alert_sent, last_alert_type, document_id
FROM j"""

DUE_ALERTS_THREE_TIER_SQL = _DUE_JOINED + """
SELECT name, document_type, expiration_date, email, dl AS days_left,
       CASE WHEN dl <= 30 THEN 'URGENT!' END AS urgency,
       last_alert_sent, last_alert_type, document_id
FROM j"""

