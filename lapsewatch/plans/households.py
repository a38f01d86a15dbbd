"""Jobs over the form history: moves to new households, and when families renew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.text import fold, is_blank, same_text, strip_ws, utc_day
from lapsewatch.operators import intake as IN
from lapsewatch.operators import quality as Q
from lapsewatch.operators.quality import valid_lines
from lapsewatch.operators.selection import unique_persons
from lapsewatch.sources import tables as TB


def new_household_moves(contacts: DataFrame, persons: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Known people whose latest form line names a household that isn't on file.

    Columns ``personal_id, name, old_household_contact_id, household_contact_id,
    email``, and ``contact_name`` for the contact to add.  People with the same
    address get the same new household id.
    """
    known = unique_persons(persons).select(
        "personal_id", "name", F.col("household_contact_id").alias("old_household_contact_id"))
    named = valid_lines(raw_lines).filter(F.col("personal_id").isNotNull())
    last = IN.latest(named, ["personal_id"], {
        "_cid": F.col("household_contact_id"), "email": same_text(F.col("contact_email")),
        "contact_name": strip_ws(F.col("contact_name")), "_nm": same_text(F.col("contact_name"))})
    fresh = (last.filter(F.col("_cid").isNull()).join(known, "personal_id")
             .join(contacts.select(same_text(F.col("email")).alias("email")), "email", "left_anti")
             .join(contacts.select(same_text(F.col("name")).alias("_nm")), "_nm", "left_anti"))
    ids = IN.assign_ids(fresh.groupBy("email").agg(F.max("contact_name").alias("contact_name")),
                        ["email"], IN.max_id(contacts, "household_contact_id"),
                        "household_contact_id")
    return fresh.drop("contact_name").join(ids, "email").select(
        "personal_id", "name", "old_household_contact_id", "household_contact_id", "email",
        "contact_name")


def move_to_new_households(tables: TB.Tables, raw_lines: DataFrame, folder: str) -> DataFrame:
    """Writes the moves and the next contacts, then the next people; returns the moves."""
    spark = raw_lines.sparkSession
    moves = spark.read.parquet(TB.write_table(
        new_household_moves(tables.contacts, tables.persons, raw_lines), folder, "moves"))
    added = moves.select("household_contact_id", F.col("contact_name").alias("name"),
                         "email").distinct()
    TB.write_table(tables.contacts.unionByName(added), folder, "household_contacts")
    to = moves.select("personal_id", F.col("household_contact_id").alias("_to"))
    TB.write_table(tables.persons.join(to, "personal_id", "left").select(
        "personal_id", "name", F.coalesce("_to", "household_contact_id")
        .alias("household_contact_id")), folder, "staff_and_dep")
    return moves.drop("contact_name")


def renewals(raw_lines: DataFrame) -> DataFrame:
    """Form lines that renew a document, with the date ``_before`` that they replace.

    A document's history holds the lines with the same address (``_addr``), person
    and type; a line renews it if its date is later than the date just before it.
    """
    keys = {"_addr": "contact_email", "_person": "person_name", "document_type": "document_type"}
    lines = valid_lines(raw_lines).filter(
        F.col("expiration_date").isNotNull() & ~is_blank(F.col("document_type"))).select(
        "submission_id", "line_no", "submitted_at", "expiration_date",
        *[fold(F.col(c)).alias(k) for k, c in keys.items()])
    history = Window.partitionBy(*keys).orderBy("submission_id", "line_no")
    return (lines.withColumn("_before", F.lag("expiration_date").over(history))
            .filter("expiration_date > _before"))


def renewal_timing(raw_lines: DataFrame) -> DataFrame:
    """Renewals by document type and by the time left on the document they replace."""
    left = F.datediff("_before", utc_day(F.col("submitted_at")))
    window = (F.when(left < 0, "expired").when(left <= 30, "30").when(left <= 60, "60")
              .when(left <= 90, "90").otherwise("early"))
    return (renewals(raw_lines).groupBy("document_type", window.alias("window"))
            .agg(F.count(F.lit(1)).alias("renewals")))


def alert_response(raw_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each renewal with the last alert mail that reached its address before it.

    Columns ``submission_id, line_no, email, alerted_at, days``; the last two are NULL
    if no mail arrived before.  Renewals from before the mail log began are left out.

    A mailbox may get a large share of all mail and forms.  So mails are compared one by
    one only within a day; of earlier days, each address keeps the last mail of each day.
    """
    renewed = renewals(raw_lines).filter(
        F.col("submitted_at") >= receipts.agg(F.min("attempted_at")).scalar()).select(
        "submission_id", "line_no", F.col("_addr").alias("email"), F.col("submitted_at").alias("_at"),
        utc_day(F.col("submitted_at")).alias("_day"))
    arrived = receipts.filter("delivered").select(
        fold(F.col("email")).alias("email"), F.col("attempted_at").alias("_at"),
        utc_day(F.col("attempted_at")).alias("_day"), F.col("attempted_at").alias("_mail")).distinct()
    same_day = Window.partitionBy("email", "_day").orderBy("_at")
    within = (renewed.unionByName(arrived, allowMissingColumns=True)
              .withColumn("_today", F.max("_mail").over(same_day))
              .filter(F.col("submission_id").isNotNull()))
    days = (arrived.groupBy("email", "_day").agg(F.max("_mail").alias("last"))
            .groupBy("email").agg(F.collect_list(F.struct(F.col("_day").alias("day"), "last")).alias("_days")))
    earlier = F.array_max(F.filter("_days", lambda d: d.day < F.col("_day"))).last
    return (within.join(days, "email", "left")
            .withColumn("alerted_at", F.coalesce("_today", earlier))
            .select("submission_id", "line_no", "email", "alerted_at",
                    F.datediff("_day", utc_day(F.col("alerted_at"))).alias("days")))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over views named after the stored tables.

_FOLD = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"
_SAME = f"regexp_replace({_FOLD}, '\\s+', ' ', 'g')"
_VALID = f"""
valid AS (SELECT * FROM ({TB.READ_SUBMISSIONS_SQL}) r WHERE NOT EXISTS (
  SELECT 1 FROM ({Q.CHECK_SUBMISSIONS_SQL}) x
  WHERE x.submission_id = r.submission_id AND x.line_no = r.line_no))"""

# The new household ids are free to choose, so they are left out.
NEW_HOUSEHOLD_MOVES_SQL = f"""
WITH {_VALID},
known AS (SELECT DISTINCT personal_id, name, household_contact_id FROM staff_and_dep),
last AS (SELECT * FROM valid WHERE personal_id IN (SELECT personal_id FROM known)
         QUALIFY row_number() OVER (PARTITION BY personal_id
                                    ORDER BY submission_id DESC, line_no DESC) = 1)
SELECT k.personal_id, k.name, k.household_contact_id AS old_household_contact_id,
       {_SAME.format('l.contact_email')} AS email
FROM last l JOIN known k ON k.personal_id = l.personal_id
WHERE l.household_contact_id IS NULL AND NOT EXISTS (
  SELECT 1 FROM household_contacts c
  WHERE {_SAME.format('c.email')} = {_SAME.format('l.contact_email')}
     OR {_SAME.format('c.name')} = {_SAME.format('l.contact_name')})
"""

RENEWAL_TIMING_SQL = f"""
WITH {_VALID},
h AS (SELECT {_FOLD.format('document_type')} AS document_type, expiration_date, submitted_at,
             lag(expiration_date) OVER (
               PARTITION BY {_FOLD.format('contact_email')}, {_FOLD.format('person_name')},
                            {_FOLD.format('document_type')}
               ORDER BY submission_id, line_no) AS before
      FROM valid WHERE expiration_date IS NOT NULL AND {_FOLD.format('document_type')} <> ''),
d AS (SELECT document_type, date_diff('day', CAST(submitted_at AS DATE), before) AS days
      FROM h WHERE expiration_date > before)
SELECT document_type,
       CASE WHEN days < 0 THEN 'expired' WHEN days <= 30 THEN '30' WHEN days <= 60 THEN '60'
            WHEN days <= 90 THEN '90' ELSE 'early' END AS "window",
       count(*) AS renewals
FROM d GROUP BY ALL
"""

ALERT_RESPONSE_SQL = f"""
WITH {_VALID},
h AS (SELECT submission_id, line_no, submitted_at, expiration_date,
             {_FOLD.format('contact_email')} AS email,
             lag(expiration_date) OVER (
               PARTITION BY {_FOLD.format('contact_email')}, {_FOLD.format('person_name')},
                            {_FOLD.format('document_type')}
               ORDER BY submission_id, line_no) AS before
      FROM valid WHERE expiration_date IS NOT NULL AND {_FOLD.format('document_type')} <> ''),
r AS (SELECT h.submission_id, h.line_no, h.email, h.submitted_at, max(m.attempted_at) AS alerted_at
      FROM h LEFT JOIN delivery_receipts m
        ON m.delivered AND {_FOLD.format('m.email')} = h.email AND m.attempted_at <= h.submitted_at
      WHERE expiration_date > before
        AND submitted_at >= (SELECT min(attempted_at) FROM delivery_receipts)
      GROUP BY ALL)
SELECT submission_id, line_no, email, alerted_at,
       date_diff('day', CAST(alerted_at AS DATE), CAST(submitted_at AS DATE)) AS days
FROM r
"""
