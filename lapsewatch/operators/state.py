"""Next document state: stamping alerts, expiry flags and delivery checks.

Each function returns the whole next version of the document table; the
caller writes it to a new location.  Stamping joins the full table with the
set of alerted ids on ``document_id``: that set is a small fraction of the
table, and adaptive execution broadcasts it once its measured size allows,
otherwise both sides are shuffled on the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import rules as R
from lapsewatch.operators.selection import is_reject, unique_persons
from lapsewatch.sources.schemas import DOCUMENT_COLUMNS


def stampable(due: DataFrame) -> DataFrame:
    """Due rows that are alerted: those with a type, a name and an email."""
    return due.filter(~is_reject())


def stamp_columns(days, as_of, profile: str, hit) -> dict:
    """New values of the three state columns for rows where ``hit`` holds.

    Four-tier: a past-due row gets the date and ``expired = true`` and
    keeps its tier; any other row gets the date and its tier number.
    Three-tier: every row gets the date and its tier number (30 when past
    due); ``expired`` is never touched.
    """
    day = F.lit(R.run_date(as_of))
    sent = F.when(hit, day).otherwise(F.col("last_alert_sent"))
    tier = R.alert_type(days)
    if profile == R.FOUR_TIER:
        kind = (F.when(hit & (days >= 0), tier)
                .otherwise(F.col("last_alert_type")).cast("int"))
        expired = F.when(hit & (days < 0), F.lit(True)).otherwise(F.col("expired"))
    else:
        kind = F.when(hit, tier).otherwise(F.col("last_alert_type")).cast("int")
        expired = F.col("expired")
    return {"last_alert_sent": sent, "last_alert_type": kind, "expired": expired}


def stamp_alerts(documents: DataFrame, alerted: DataFrame, as_of,
                 profile: str = R.FOUR_TIER) -> DataFrame:
    """Every document once; rows whose id is in ``alerted`` are stamped.

    ``alerted`` needs a ``document_id`` column; ids are unique there.
    """
    ids = alerted.select("document_id", F.lit(True).alias("_hit")).distinct()
    joined = documents.join(ids, "document_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    new = stamp_columns(R.days_left(as_of), as_of, profile, hit)
    return joined.select(*[new[c].alias(c) if c in new else F.col(c)
                           for c in DOCUMENT_COLUMNS])


def mark_expired(documents: DataFrame, as_of) -> DataFrame:
    """Flag documents past their expiry date; others keep their flag.

    A map-only pass: no join, no shuffle.  Applying it twice is the same as
    once.
    """
    expired = F.when(F.col("expiration_date") < F.lit(R.run_date(as_of)), F.lit(True)) \
        .otherwise(F.col("expired"))
    return documents.select(*[expired.alias(c) if c == "expired" else F.col(c)
                              for c in DOCUMENT_COLUMNS])


def delivered_receipts(receipts: DataFrame, as_of) -> DataFrame:
    """Addresses with at least one delivered attempt for the run date."""
    return (receipts
            .filter((F.col("as_of") == F.lit(R.run_date(as_of))) & F.col("delivered"))
            .select("email"))


def delivered_alerts(due: DataFrame, receipts: DataFrame, as_of) -> DataFrame:
    """Due rows whose digest was confirmed delivered on the run date.

    A left-semi join on the exact address: repeated receipts change nothing,
    and a hot address on the due side is split by adaptive skew handling.
    """
    return due.join(delivered_receipts(receipts, as_of), "email", "left_semi") \
        .select(*due.columns)


def rearm_lost_alerts(documents: DataFrame, persons: DataFrame, contacts: DataFrame,
                      receipts: DataFrame) -> DataFrame:
    """Clear alert stamps whose message never arrived, so that the alert is sent again.

    A stamp is lost when the receipts cover its day but none says that the
    document's recipient got that day's message.  Documents without a recipient or
    an address keep their stamp, as do those stamped on a day without receipts.
    Applying it twice is the same as once.
    """
    recipients = unique_persons(persons).join(contacts, "household_contact_id").select(
        "personal_id", "email")
    stamp = F.col("as_of").alias("last_alert_sent")
    # One row per calendar day, so broadcasting it is safe at any size.
    covered = receipts.select(stamp).distinct().withColumn("_covered", F.lit(True))
    arrived = receipts.filter("delivered").select(stamp, "email").distinct() \
        .withColumn("_arrived", F.lit(True))
    lost = F.col("_covered") & F.col("email").isNotNull() & F.col("_arrived").isNull()
    cleared = {c: F.when(~F.coalesce(lost, F.lit(False)), F.col(c)).alias(c)
               for c in ("last_alert_sent", "last_alert_type")}
    return (documents.join(recipients, "personal_id", "left")
            .join(F.broadcast(covered), "last_alert_sent", "left")
            .join(arrived, ["last_alert_sent", "email"], "left")
            .select(*[cleared.get(c, F.col(c)) for c in DOCUMENT_COLUMNS]))


def undelivered_digests(due: DataFrame, receipts: DataFrame, as_of) -> DataFrame:
    """Recipients with alerts due but no delivered receipt for the run date.

    Columns: ``email``, ``attempts`` (distinct receipt ids for that date),
    ``last_error`` (error of the latest attempt, later receipt id first on a
    tie) and ``documents`` (alertable due rows).  Both sides are aggregated
    per address before they meet, so each contributes one row per address.
    """
    recipients = stampable(due).groupBy("email").agg(
        F.count(F.lit(1)).alias("documents"))
    day = receipts.filter(F.col("as_of") == F.lit(R.run_date(as_of)))
    stats = day.groupBy("email").agg(
        F.count_distinct("receipt_id").alias("attempts"),
        F.max_by("error", F.struct("attempted_at", "receipt_id")).alias("last_error"),
        F.max(F.coalesce(F.col("delivered"), F.lit(False))).alias("delivered"))
    joined = recipients.join(stats, "email", "left")
    return (joined.filter(~F.coalesce(F.col("delivered"), F.lit(False)))
            .select("email",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
                    "last_error",
                    F.col("documents").cast("bigint").alias("documents")))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect), run date 2024-06-01.

def _stamp_sql(sql_due: str, four_tier: bool) -> str:
    if four_tier:
        kind = ("CASE WHEN a.document_id IS NOT NULL AND a.days_left >= 0 THEN "
                "CAST(CASE WHEN a.days_left <= 30 THEN 30 WHEN a.days_left <= 60 THEN 60 "
                "ELSE 90 END AS INTEGER) ELSE t.last_alert_type END")
        expired = ("CASE WHEN a.document_id IS NOT NULL AND a.days_left < 0 THEN TRUE "
                   "ELSE t.expired END")
    else:
        kind = ("CASE WHEN a.document_id IS NOT NULL THEN "
                "CAST(CASE WHEN a.days_left <= 30 THEN 30 WHEN a.days_left <= 60 THEN 60 "
                "ELSE 90 END AS INTEGER) ELSE t.last_alert_type END")
        expired = "t.expired"
    return f"""
WITH due AS ({sql_due}),
a AS (SELECT document_id, days_left FROM due
      WHERE name IS NOT NULL AND document_type IS NOT NULL AND email IS NOT NULL)
SELECT t.document_id, t.personal_id, t.document_type, t.expiration_date,
       CASE WHEN a.document_id IS NOT NULL THEN DATE '2024-06-01' ELSE t.last_alert_sent END
         AS last_alert_sent,
       {kind} AS last_alert_type,
       {expired} AS expired
FROM tracked_documents t LEFT JOIN a ON t.document_id = a.document_id
"""


def _delivered_sql(sql_due: str) -> str:
    return f"""
WITH due AS ({sql_due})
SELECT * FROM due WHERE email IN (
  SELECT email FROM delivery_receipts WHERE as_of = DATE '2024-06-01' AND delivered)
"""


def _undelivered_sql(sql_due: str) -> str:
    return f"""
WITH due AS ({sql_due}),
r AS (SELECT email, CAST(count(*) AS BIGINT) AS documents FROM due
      WHERE name IS NOT NULL AND document_type IS NOT NULL AND email IS NOT NULL
      GROUP BY email),
rc AS (SELECT DISTINCT * FROM delivery_receipts WHERE as_of = DATE '2024-06-01'),
s AS (SELECT email, CAST(count(DISTINCT receipt_id) AS BIGINT) AS attempts,
             (array_agg(error ORDER BY attempted_at DESC, receipt_id DESC))[1] AS last_error,
             bool_or(coalesce(delivered, FALSE)) AS ok
      FROM rc GROUP BY email)
SELECT r.email, coalesce(s.attempts, 0) AS attempts, s.last_error, r.documents
FROM r LEFT JOIN s ON r.email = s.email
WHERE NOT coalesce(s.ok, FALSE)
"""


REARM_LOST_ALERTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM staff_and_dep),
r AS (SELECT p.personal_id, c.email FROM p JOIN household_contacts c
      ON c.household_contact_id = p.household_contact_id),
j AS (SELECT d.*, r.email IS NOT NULL
               AND EXISTS (SELECT 1 FROM delivery_receipts x WHERE x.as_of = d.last_alert_sent)
               AND NOT EXISTS (SELECT 1 FROM delivery_receipts x WHERE x.as_of = d.last_alert_sent
                               AND x.email = r.email AND x.delivered) AS lost
      FROM tracked_documents d LEFT JOIN r ON r.personal_id = d.personal_id)
SELECT document_id, personal_id, document_type, expiration_date,
       CASE WHEN NOT lost THEN last_alert_sent END AS last_alert_sent,
       CASE WHEN NOT lost THEN last_alert_type END AS last_alert_type, expired
FROM j
"""

MARK_EXPIRED_SQL = """
SELECT document_id, personal_id, document_type, expiration_date, last_alert_sent,
       last_alert_type,
       CASE WHEN expiration_date < DATE '2024-06-01' THEN TRUE ELSE expired END AS expired
FROM tracked_documents
"""


def expected_sql(sql_due_four: str, sql_due_three: str) -> dict[str, str]:
    """Expected-result SQL of the state jobs, given the due-row SQL."""
    return {
        "stamp_alerts": _stamp_sql(sql_due_four, True),
        "stamp_alerts_three_tier": _stamp_sql(sql_due_three, False),
        "mark_expired": MARK_EXPIRED_SQL,
        "delivered_alerts": _delivered_sql(sql_due_four),
        "undelivered_digests": _undelivered_sql(sql_due_four),
    }
