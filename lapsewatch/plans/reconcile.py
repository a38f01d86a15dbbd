"""Form answers against the stored documents: what was never entered, or entered wrongly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.text import fold, is_blank
from lapsewatch.operators import intake as IN
from lapsewatch.operators.quality import CHECK_SUBMISSIONS_SQL
from lapsewatch.operators.selection import attach_recipients
from lapsewatch.plans.households import valid_lines
from lapsewatch.sources import tables as TB

KEYS = ["email", "person_name", "document_type"]


def _keyed(rows: DataFrame) -> DataFrame:
    """Rows whose key is complete, with the key in its comparison form."""
    texts = [F.col(c) for c in KEYS]
    return rows.filter(~(is_blank(texts[0]) | is_blank(texts[1]) | is_blank(texts[2]))) \
        .withColumns({c: fold(F.col(c)) for c in KEYS})


def reconcile_forms(tables: TB.Tables, raw_lines: DataFrame) -> DataFrame:
    """Documents whose stored date isn't that of their latest form line.

    Columns ``email, person_name, document_type, form_date, stored_date, status``.
    ``status`` is ``missing`` (no such document), ``undated`` (it has no date),
    ``outdated`` (the form's date is later) or ``ahead`` (it is earlier).  Both sides
    shrink to one row per document before they meet.
    """
    answers = valid_lines(raw_lines).filter(F.col("expiration_date").isNotNull())
    forms = IN.latest(_keyed(answers.withColumnRenamed("contact_email", "email")), KEYS,
                      {"form_date": F.col("expiration_date")})
    stored = (_keyed(attach_recipients(tables.documents, tables.persons, tables.contacts))
              .groupBy(*KEYS).agg(F.max("expiration_date").alias("stored_date"))
              .withColumn("_stored", F.lit(True)))
    status = (F.when(F.col("_stored").isNull(), "missing")
              .when(F.col("stored_date").isNull(), "undated")
              .when(F.col("stored_date") < F.col("form_date"), "outdated").otherwise("ahead"))
    return (forms.join(stored, KEYS, "left")
            .filter(~F.col("form_date").eqNullSafe(F.col("stored_date")))
            .select(*KEYS, "form_date", "stored_date", status.alias("status")))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over views named after the stored tables.

_FOLD = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

RECONCILE_FORMS_SQL = f"""
WITH f AS (SELECT {_FOLD.format('contact_email')} AS email, {_FOLD.format('person_name')} AS person_name,
                  {_FOLD.format('document_type')} AS document_type,
                  arg_max(expiration_date, (submission_id, line_no)) AS form_date
           FROM ({TB.READ_SUBMISSIONS_SQL}) r
           WHERE expiration_date IS NOT NULL AND NOT EXISTS (
             SELECT 1 FROM ({CHECK_SUBMISSIONS_SQL}) x
             WHERE x.submission_id = r.submission_id AND x.line_no = r.line_no)
           GROUP BY 1, 2, 3),
s AS (SELECT {_FOLD.format('c.email')} AS email, {_FOLD.format('p.name')} AS person_name,
             {_FOLD.format('d.document_type')} AS document_type, max(d.expiration_date) AS stored_date
      FROM tracked_documents d
      JOIN (SELECT DISTINCT * FROM staff_and_dep) p ON p.personal_id = d.personal_id
      JOIN household_contacts c ON c.household_contact_id = p.household_contact_id
      GROUP BY 1, 2, 3)
SELECT f.*, s.stored_date,
       CASE WHEN s.email IS NULL THEN 'missing' WHEN s.stored_date IS NULL THEN 'undated'
            WHEN s.stored_date < f.form_date THEN 'outdated' ELSE 'ahead' END AS status
FROM f LEFT JOIN s ON s.email = f.email AND s.person_name = f.person_name
                  AND s.document_type = f.document_type
WHERE f.email <> '' AND f.person_name <> '' AND f.document_type <> ''
  AND f.form_date IS DISTINCT FROM s.stored_date
"""
