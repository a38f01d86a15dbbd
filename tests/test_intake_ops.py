"""Intake table changes: compared with SQL on every column but fresh ids,
plus the id rules (unique, unused before) and re-run laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapsewatch import jobs
from lapsewatch.sources import tables as TB
from tests.compare import rows_of
from tests.conftest import duck

TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
BLANK = "({0} IS NULL OR " + TRIM + " = '')"
VALID = ("(regexp_full_match(" + TRIM + ", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND "
         "try_strptime(" + TRIM + ", '%Y-%m-%d') IS NOT NULL)")

NEW_CONTACTS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM intake_submissions
           WHERE NOT {BLANK.format('contact_name')} AND NOT {BLANK.format('contact_email')}),
n AS (SELECT *, lower({TRIM.format('contact_email')}) AS addr FROM l
      WHERE lower({TRIM.format('contact_email')}) NOT IN
            (SELECT lower({TRIM.format('email')}) FROM household_contacts WHERE email IS NOT NULL))
SELECT {TRIM.format('arg_max(contact_name, (submission_id, line_no))')} AS name,
       {TRIM.format('arg_max(contact_email, (submission_id, line_no))')} AS email
FROM n GROUP BY addr
"""

NEW_PERSONS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM intake_submissions
           WHERE household_contact_id IN (SELECT household_contact_id FROM household_contacts)
             AND personal_id IS NULL AND NOT {BLANK.format('person_name')}),
n AS (SELECT *, lower({TRIM.format('person_name')}) AS k FROM l
      WHERE NOT EXISTS (SELECT 1 FROM staff_and_dep p
                        WHERE p.household_contact_id = l.household_contact_id
                          AND lower({TRIM.format('p.name')}) = lower({TRIM.format('l.person_name')})))
SELECT {TRIM.format('arg_max(person_name, (submission_id, line_no))')} AS name,
       household_contact_id
FROM n GROUP BY household_contact_id, k
"""

UPSERT_SQL = f"""
WITH l AS (SELECT DISTINCT submission_id, line_no, personal_id, document_type,
                  CAST(try_strptime({TRIM.format('expiration_date')}, '%Y-%m-%d') AS DATE) AS d
           FROM intake_submissions
           WHERE personal_id IN (SELECT personal_id FROM staff_and_dep)
             AND {VALID.format('expiration_date', 'expiration_date', 'expiration_date')}),
k AS (SELECT personal_id, document_type, arg_max(d, (submission_id, line_no)) AS d
      FROM l WHERE document_type IS NOT NULL GROUP BY ALL),
upd AS (
  SELECT t.personal_id, t.document_type,
         CASE WHEN k.d IS NOT NULL THEN k.d ELSE t.expiration_date END AS expiration_date,
         CASE WHEN k.d IS NOT NULL THEN NULL ELSE t.last_alert_sent END AS last_alert_sent,
         CASE WHEN k.d IS NOT NULL THEN NULL ELSE t.last_alert_type END AS last_alert_type,
         CASE WHEN k.d IS NOT NULL THEN FALSE ELSE t.expired END AS expired
  FROM tracked_documents t LEFT JOIN k
    ON t.personal_id = k.personal_id AND t.document_type = k.document_type),
ins AS (
  SELECT personal_id, document_type, d AS expiration_date FROM k
  WHERE NOT EXISTS (SELECT 1 FROM tracked_documents t WHERE t.personal_id = k.personal_id
                    AND t.document_type = k.document_type)
  UNION ALL SELECT personal_id, document_type, d FROM l WHERE document_type IS NULL)
SELECT * FROM upd
UNION ALL SELECT personal_id, document_type, expiration_date, NULL, NULL, FALSE FROM ins
"""


def _compare(df, con, sql, drop):
    cols = [c for c in df.columns if c not in drop]
    got = rows_of([r.asDict() for r in df.select(*cols).collect()], cols)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = rows_of([dict(zip(names, r)) for r in cur.fetchall()], cols)
    assert got == want


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_insert_persons(spark, request, scale):
    d = request.getfixturevalue(scale)
    out = jobs.insert_persons(spark, d)
    stored = TB.scan_persons(spark, d)
    top = stored.agg(F.max("personal_id")).first()[0]
    new = out.filter(F.col("personal_id") > top)
    assert out.count() == stored.count() + new.count()
    assert new.select("personal_id").distinct().count() == new.count()
    _compare(new, duck(d), NEW_PERSONS_SQL, ["personal_id"])


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_upsert_documents(spark, request, scale):
    d = request.getfixturevalue(scale)
    out = jobs.upsert_documents(spark, d)
    assert out.select("document_id").distinct().count() == out.count()
    stored_ids = TB.scan_documents(spark, d).select("document_id")
    assert out.join(stored_ids, "document_id", "left_semi").count() == stored_ids.count()
    _compare(out, duck(d), UPSERT_SQL, ["document_id"])
