"""Integrity checks over the stored tables and the form lines.

Parquet enforces no keys or NOT NULL columns, so each rule of the source
schema becomes a job that returns its violations, one row each.  All checks
are filters, anti joins and aggregates that combine on the map side; none
gathers a table in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.text import is_blank, parse_form_date
from lapsewatch.operators.selection import unique_persons
from lapsewatch.sources import schemas as S
from lapsewatch.sources.tables import parse_submissions


def check_not_null(contacts: DataFrame, persons: DataFrame) -> DataFrame:
    """Missing contact names and emails and person names."""
    def missing(df, table, column, id_col):
        return df.filter(F.col(column).isNull()).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(id_col).alias("row_id"))
    return (missing(contacts, S.CONTACTS_TABLE, "name", "household_contact_id")
            .unionByName(missing(contacts, S.CONTACTS_TABLE, "email", "household_contact_id"))
            .unionByName(missing(unique_persons(persons), S.PERSONS_TABLE, "name",
                                 "personal_id")))


def _key_violations(df: DataFrame, table: str, id_col: str) -> DataFrame:
    counts = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col(id_col).isNull() | (F.col("copies") > 1)).select(
        F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
        F.col("copies").cast("bigint").alias("copies"))


def check_primary_keys(contacts: DataFrame, persons: DataFrame,
                       documents: DataFrame) -> DataFrame:
    """Ids held by more than one row (exact copies count), and NULL ids."""
    return (_key_violations(contacts, S.CONTACTS_TABLE, "household_contact_id")
            .unionByName(_key_violations(persons, S.PERSONS_TABLE, "personal_id"))
            .unionByName(_key_violations(documents, S.DOCUMENTS_TABLE, "document_id")))


def check_foreign_keys(contacts: DataFrame, persons: DataFrame,
                       documents: DataFrame) -> DataFrame:
    """People pointing to a missing household, documents to a missing person."""
    people = unique_persons(persons)
    orphans = (people.filter(F.col("household_contact_id").isNotNull())
               .join(contacts.select("household_contact_id"), "household_contact_id",
                     "left_anti")
               .select(F.lit(S.PERSONS_TABLE).alias("table_name"),
                       F.col("personal_id").alias("row_id"),
                       F.col("household_contact_id").alias("missing_id")))
    strays = (documents.filter(F.col("personal_id").isNotNull())
              .join(people.select("personal_id"), "personal_id", "left_anti")
              .select(F.lit(S.DOCUMENTS_TABLE).alias("table_name"),
                      F.col("document_id").alias("row_id"),
                      F.col("personal_id").alias("missing_id")))
    return orphans.unionByName(strays)


def check_unique_documents(documents: DataFrame) -> DataFrame:
    """(person, type) pairs held by more than one document row.

    Rows with a NULL in the pair are exempt; types compare exactly.
    """
    keyed = documents.filter(F.col("personal_id").isNotNull()
                             & F.col("document_type").isNotNull())
    key = ["personal_id", "document_type"]
    return (keyed.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.array_sort(F.collect_list("document_id")).alias("document_ids"))
            .filter(F.col("documents") > 1))


def _rejection(typed: Column) -> Column:
    """Why a form line is rejected, NULL if it isn't; ``typed`` is its date as typed."""
    missing = (is_blank(F.col("contact_name")) | is_blank(F.col("contact_email"))
               | is_blank(F.col("person_name")))
    bad_date = ~is_blank(typed) & parse_form_date(typed).isNull()
    return F.when(missing, F.lit("missing_field")).when(bad_date, F.lit("bad_date"))


def check_submissions(lines: DataFrame) -> DataFrame:
    """Form lines rejected: a required field missing, or an unreadable date.

    ``lines`` are raw form lines (the date still as typed); repeated
    deliveries count once.
    """
    # Repeated deliveries are exact copies, so only rejected lines need be compared.
    return (lines.select("submission_id", "line_no",
                         _rejection(F.col("expiration_date")).alias("reason"))
            .filter(F.col("reason").isNotNull()).dropDuplicates(["submission_id", "line_no"]))


def valid_lines(raw_lines: DataFrame) -> DataFrame:
    """Parsed form lines without the rejected ones, repeated deliveries counted once.

    A form's lines stay together, so that later steps combine them before they move.
    """
    return parse_submissions(raw_lines.filter(_rejection(F.col("expiration_date")).isNull())
                             .repartition("submission_id"))


REPORT_RULES = [
    (S.CONTACTS_TABLE, "not_null"), (S.PERSONS_TABLE, "not_null"),
    (S.CONTACTS_TABLE, "primary_key"), (S.PERSONS_TABLE, "primary_key"),
    (S.DOCUMENTS_TABLE, "primary_key"), (S.PERSONS_TABLE, "foreign_key"),
    (S.DOCUMENTS_TABLE, "foreign_key"), (S.DOCUMENTS_TABLE, "unique_document"),
    (S.SUBMISSIONS_TABLE, "submission"),
]


def integrity_report(contacts: DataFrame, persons: DataFrame, documents: DataFrame,
                     lines: DataFrame) -> DataFrame:
    """Violation counts of every check; nine rows, also when all are zero."""
    def per_table(df, rule):
        return df.groupBy("table_name").agg(F.count(F.lit(1)).alias("violations")) \
            .withColumn("rule", F.lit(rule))
    found = (per_table(check_not_null(contacts, persons), "not_null")
             .unionByName(per_table(check_primary_keys(contacts, persons, documents),
                                    "primary_key"))
             .unionByName(per_table(check_foreign_keys(contacts, persons, documents),
                                    "foreign_key"))
             .unionByName(per_table(check_unique_documents(documents)
                                    .select(F.lit(S.DOCUMENTS_TABLE).alias("table_name")),
                                    "unique_document"))
             .unionByName(per_table(check_submissions(lines)
                                    .select(F.lit(S.SUBMISSIONS_TABLE).alias("table_name")),
                                    "submission")))
    return every_rule(found)


def every_rule(found: DataFrame) -> DataFrame:
    """Violation counts with a row for each rule of the report, zero where none was found."""
    rules = found.sparkSession.createDataFrame(REPORT_RULES, "table_name string, rule string")
    return (rules.join(F.broadcast(found), ["table_name", "rule"], "left")
            .select("table_name", "rule",
                    F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over views named after the stored tables.

_P = "(SELECT DISTINCT personal_id, name, household_contact_id FROM staff_and_dep)"

CHECK_NOT_NULL_SQL = f"""
SELECT 'household_contacts' AS table_name, 'name' AS column_name,
       household_contact_id AS row_id FROM household_contacts WHERE name IS NULL
UNION ALL
SELECT 'household_contacts', 'email', household_contact_id FROM household_contacts
WHERE email IS NULL
UNION ALL
SELECT 'staff_and_dep', 'name', personal_id FROM {_P} WHERE name IS NULL
"""

CHECK_PRIMARY_KEYS_SQL = """
SELECT 'household_contacts' AS table_name, household_contact_id AS row_id,
       CAST(count(*) AS BIGINT) AS copies
FROM household_contacts GROUP BY household_contact_id
HAVING count(*) > 1 OR household_contact_id IS NULL
UNION ALL
SELECT 'staff_and_dep', personal_id, CAST(count(*) AS BIGINT) FROM staff_and_dep
GROUP BY personal_id HAVING count(*) > 1 OR personal_id IS NULL
UNION ALL
SELECT 'tracked_documents', document_id, CAST(count(*) AS BIGINT) FROM tracked_documents
GROUP BY document_id HAVING count(*) > 1 OR document_id IS NULL
"""

CHECK_FOREIGN_KEYS_SQL = f"""
SELECT 'staff_and_dep' AS table_name, p.personal_id AS row_id,
       p.household_contact_id AS missing_id
FROM {_P} p WHERE p.household_contact_id IS NOT NULL
  AND p.household_contact_id NOT IN (SELECT household_contact_id FROM household_contacts
                                     WHERE household_contact_id IS NOT NULL)
UNION ALL
SELECT 'tracked_documents', d.document_id, d.personal_id
FROM tracked_documents d WHERE d.personal_id IS NOT NULL
  AND d.personal_id NOT IN (SELECT personal_id FROM staff_and_dep
                            WHERE personal_id IS NOT NULL)
"""

CHECK_UNIQUE_DOCUMENTS_SQL = """
SELECT personal_id, document_type, CAST(count(*) AS BIGINT) AS documents,
       list_sort(list(document_id)) AS document_ids
FROM tracked_documents
WHERE personal_id IS NOT NULL AND document_type IS NOT NULL
GROUP BY personal_id, document_type HAVING count(*) > 1
"""

_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
_BLANK = "({0} IS NULL OR " + _TRIM + " = '')"

CHECK_SUBMISSIONS_SQL = f"""
WITH l AS (SELECT DISTINCT submission_id, line_no, contact_name, contact_email, person_name,
                           expiration_date FROM intake_submissions),
r AS (
  SELECT submission_id, line_no,
    CASE WHEN {_BLANK.format('contact_name')} OR {_BLANK.format('contact_email')}
              OR {_BLANK.format('person_name')} THEN 'missing_field'
         WHEN NOT {_BLANK.format('expiration_date')}
              AND NOT (regexp_full_match({_TRIM.format('expiration_date')},
                                         '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       AND try_strptime({_TRIM.format('expiration_date')}, '%Y-%m-%d')
                           IS NOT NULL)
         THEN 'bad_date' END AS reason
  FROM l)
SELECT * FROM r WHERE reason IS NOT NULL
"""

INTEGRITY_REPORT_SQL = f"""
WITH v AS (
  SELECT table_name, 'not_null' AS rule FROM ({CHECK_NOT_NULL_SQL})
  UNION ALL SELECT table_name, 'primary_key' FROM ({CHECK_PRIMARY_KEYS_SQL})
  UNION ALL SELECT table_name, 'foreign_key' FROM ({CHECK_FOREIGN_KEYS_SQL})
  UNION ALL SELECT 'tracked_documents', 'unique_document' FROM ({CHECK_UNIQUE_DOCUMENTS_SQL})
  UNION ALL SELECT 'intake_submissions', 'submission' FROM ({CHECK_SUBMISSIONS_SQL})),
rules AS (SELECT * FROM (VALUES
  ('household_contacts', 'not_null'), ('staff_and_dep', 'not_null'),
  ('household_contacts', 'primary_key'), ('staff_and_dep', 'primary_key'),
  ('tracked_documents', 'primary_key'), ('staff_and_dep', 'foreign_key'),
  ('tracked_documents', 'foreign_key'), ('tracked_documents', 'unique_document'),
  ('intake_submissions', 'submission')) t(table_name, rule))
SELECT r.table_name, r.rule, CAST(count(v.rule) AS BIGINT) AS violations
FROM rules r LEFT JOIN v ON r.table_name = v.table_name AND r.rule = v.rule
GROUP BY r.table_name, r.rule
"""
