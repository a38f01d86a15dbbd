"""Brings stored tables under the schema's constraints.

Rows that break a rule go to a quarantine with all their values; the rest make
up the next state.  Parents are settled before the rows that point to them, so a
refused contact also refuses its people, and a refused person their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.selection import unique_persons
from lapsewatch.sources import schemas as S
from lapsewatch.sources import tables as TB

ID_COLUMNS = {S.CONTACTS_TABLE: "household_contact_id", S.PERSONS_TABLE: "personal_id",
              S.DOCUMENTS_TABLE: "document_id"}


def _orphans(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Rows that name a parent which isn't there; rows without a parent aren't orphans."""
    return rows.filter(F.col(key).isNotNull()).join(parents.select(key), key, "left_anti") \
        .select(*rows.columns)


def _superseded(documents: DataFrame) -> DataFrame:
    """Documents of a (person, type) pair that another one outlasts.

    The latest expiry stays, a missing date counts as earliest, and the highest id
    decides ties.  One struct per pair is kept on the way, so a large group is
    reduced before it is shuffled.
    """
    key = ["personal_id", "document_type"]
    best = documents.dropna(subset=key).groupBy(*key).agg(
        F.max(F.struct("expiration_date", "document_id")).alias("_best"))
    return (documents.join(best, key)
            .filter(F.col("document_id") != F.col("_best.document_id"))
            .select(*documents.columns))


def enforce_schema(spark: SparkSession, tables: TB.Tables, folder: str) -> DataFrame:
    """Write admitted and refused rows under ``folder``; return what was refused.

    Admitted rows go to the three tables' own names, refused ones to
    ``quarantine/<table>.parquet`` with the broken rule.  The result has one row
    per refused row: ``table_name, row_id, rule``.
    """
    quarantine = f"{folder}/quarantine"

    def split(rows: DataFrame, name: str, refused: DataFrame) -> DataFrame:
        path = TB.write_table(refused, quarantine, name)
        ids = spark.read.parquet(path).select(ID_COLUMNS[name])
        kept = rows.join(ids, ID_COLUMNS[name], "left_anti").select(*rows.columns)
        sort_by = ["expiration_date"] if name == S.DOCUMENTS_TABLE else None
        return spark.read.parquet(TB.write_table(kept, folder, name, sort_by=sort_by))

    def broken(rows: DataFrame, rule: str) -> DataFrame:
        return rows.withColumn("rule", F.lit(rule))

    unnamed = F.col("name").isNull() | F.col("email").isNull()
    contacts = split(tables.contacts, S.CONTACTS_TABLE,
                     broken(tables.contacts.filter(unnamed), "not_null"))

    people = unique_persons(tables.persons)
    named = people.filter(F.col("name").isNotNull())
    persons = split(people, S.PERSONS_TABLE,
                    broken(people.filter(F.col("name").isNull()), "not_null").unionByName(
                        broken(_orphans(named, contacts, "household_contact_id"), "foreign_key")))

    strays = broken(_orphans(tables.documents, persons, "personal_id"), "foreign_key")
    owned = tables.documents.join(persons.select("personal_id"), "personal_id", "left_semi")
    split(tables.documents, S.DOCUMENTS_TABLE,
          strays.unionByName(broken(_superseded(owned), "unique")))

    refused = [spark.read.parquet(TB.table_path(quarantine, name)).select(
        F.lit(name).alias("table_name"), F.col(column).alias("row_id"), "rule")
        for name, column in ID_COLUMNS.items()]
    return refused[0].unionByName(refused[1]).unionByName(refused[2])


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over views named after the stored tables.

ENFORCE_SCHEMA_SQL = """
WITH c AS (SELECT *, name IS NULL OR email IS NULL AS bad FROM household_contacts),
p AS (SELECT DISTINCT * FROM staff_and_dep),
pr AS (SELECT *, CASE WHEN name IS NULL THEN 'not_null'
                      WHEN household_contact_id IS NOT NULL AND household_contact_id NOT IN
                           (SELECT household_contact_id FROM c WHERE NOT bad) THEN 'foreign_key'
                 END AS rule FROM p),
d AS (SELECT *, personal_id IS NOT NULL AND personal_id NOT IN
                (SELECT personal_id FROM pr WHERE rule IS NULL) AS stray FROM tracked_documents),
u AS (SELECT document_id, row_number() OVER (PARTITION BY personal_id, document_type
             ORDER BY expiration_date DESC NULLS LAST, document_id DESC) AS place
      FROM d WHERE NOT stray AND personal_id IS NOT NULL AND document_type IS NOT NULL)
SELECT 'household_contacts' AS table_name, household_contact_id AS row_id, 'not_null' AS rule
FROM c WHERE bad
UNION ALL SELECT 'staff_and_dep', personal_id, rule FROM pr WHERE rule IS NOT NULL
UNION ALL SELECT 'tracked_documents', document_id, 'foreign_key' FROM d WHERE stray
UNION ALL SELECT 'tracked_documents', document_id, 'unique' FROM u WHERE place > 1
"""
