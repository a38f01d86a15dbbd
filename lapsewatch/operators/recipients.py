"""Who had which address when: the recipients of past alerts.

A household's address changes with its forms.  An alert must be judged by the address
it went to, which may not be the one on file today.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.text import strip_ws, utc_day
from lapsewatch.operators.selection import attach_recipients
from lapsewatch.sources.tables import READ_SUBMISSIONS_SQL


def address_changes(lines: DataFrame) -> DataFrame:
    """``household_contact_id, changes``: each contact's new addresses by day, in order.

    ``lines`` are valid form lines; those that name a contact set its address.  Only a
    day's last change counts, so a contact has at most one for each calendar day,
    however many forms a shared mailbox sends.
    """
    order = F.struct("submitted_at", "submission_id", "line_no")
    return (lines.where(F.col("household_contact_id").isNotNull())
            .groupBy("household_contact_id", utc_day(F.col("submitted_at")).alias("day"))
            .agg(F.max_by(strip_ws(F.col("contact_email")), order).alias("email"))
            .groupBy("household_contact_id")
            .agg(F.sort_array(F.collect_list(F.struct("day", "email"))).alias("changes")))


def alert_recipient_history(documents: DataFrame, persons: DataFrame, contacts: DataFrame,
                            lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Where each document's last alert went, whether it arrived, and the address by now.

    Columns ``document_id, household_contact_id, last_alert_sent, email_then,
    email_now, delivered``, for alerted documents with a recipient.  A change counts
    from the day after its form; before the first one, the stored email holds.
    """
    sent = attach_recipients(documents.where(F.col("last_alert_sent").isNotNull()), persons, contacts)
    before = F.filter("changes", lambda c: c.day < F.col("last_alert_sent"))
    known = sent.join(address_changes(lines), "household_contact_id", "left").select(
        "document_id", "household_contact_id", "last_alert_sent",
        F.coalesce(F.get(before, F.size(before) - 1).email, "email").alias("email_then"),
        F.coalesce(F.get("changes", F.size("changes") - 1).email, "email").alias("email_now"))
    arrived = receipts.where("delivered").select(
        F.col("as_of").alias("last_alert_sent"), F.col("email").alias("email_then")).distinct()
    return (known.join(arrived.withColumn("_arrived", F.lit(True)), ["last_alert_sent", "email_then"], "left")
            .select("document_id", "household_contact_id", "last_alert_sent", "email_then", "email_now",
                    F.coalesce("_arrived", F.lit(False)).alias("delivered")))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect), given the SQL of the lines that fail validation.

def expected_sql(sql_rejected: str) -> str:
    """Expected-result SQL of the recipient history."""
    def last(condition: str) -> str:
        return f"""(SELECT arg_max(l.email, (l.submitted_at, l.submission_id, l.line_no)) FROM l
                    WHERE l.cid = c.household_contact_id {condition})"""

    return f"""
WITH l AS (SELECT household_contact_id AS cid, submitted_at, submission_id, line_no,
                  regexp_replace(contact_email, '^\\s+|\\s+$', '', 'g') AS email
           FROM ({READ_SUBMISSIONS_SQL}) r WHERE household_contact_id IS NOT NULL AND NOT EXISTS (
             SELECT 1 FROM ({sql_rejected}) x
             WHERE x.submission_id = r.submission_id AND x.line_no = r.line_no)),
h AS (SELECT d.document_id, c.household_contact_id, d.last_alert_sent,
             coalesce({last("AND l.submitted_at < d.last_alert_sent")}, c.email) AS email_then,
             coalesce({last("")}, c.email) AS email_now
      FROM tracked_documents d
      JOIN (SELECT DISTINCT * FROM staff_and_dep) p ON p.personal_id = d.personal_id
      JOIN household_contacts c ON c.household_contact_id = p.household_contact_id
      WHERE d.last_alert_sent IS NOT NULL)
SELECT *, EXISTS (SELECT 1 FROM delivery_receipts r WHERE r.delivered AND r.email = h.email_then
                  AND r.as_of = h.last_alert_sent) AS delivered
FROM h
"""
