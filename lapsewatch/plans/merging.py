"""One household behind several records: stored duplicates and resubmitted forms.

Families change their address, so neither it nor the contact's name identifies them.
Two records belong together if they share a contact name and also an email or a family
member.  Every such pair of texts is a key; records with the same key hang on the first
of them, and connected components of these links are the households.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.text import same_text
from lapsewatch.operators.components import connected_components
from lapsewatch.operators.selection import unique_persons
from lapsewatch.plans.households import valid_lines
from lapsewatch.sources import tables as TB

KINDS = ["contact", "submission"]


def _record(kind: str, record_id: str) -> Column:
    """One number for a record of either kind; contacts and submissions keep their order."""
    return (F.col(record_id) * 2 + KINDS.index(kind)).alias("record")


def household_records(contacts: DataFrame, persons: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """``kind, record_id, household_contact_id, first_submission_id`` for each record.

    Records are stored contacts with their people, and submissions with their valid
    lines.  The last two columns name the household's smallest contact and submission.
    """
    # Lines and keys are written, as each use would derive them anew.
    lines = TB.written(valid_lines(raw_lines).select(_record("submission", "submission_id"), *[
        same_text(F.col(c)).alias(n) for c, n in (
            ("contact_name", "name"), ("contact_email", "email"), ("person_name", "member"))]),
        "household-lines")
    stored = contacts.select(_record("contact", "household_contact_id"),
                             same_text(F.col("name")).alias("name"), same_text(F.col("email")).alias("email"))
    people = unique_persons(persons).select(_record("contact", "household_contact_id"),
                                            same_text(F.col("name")).alias("member"))

    def texts(rows: DataFrame, role: str) -> DataFrame:
        return rows.select("record", F.lit(role).alias("role"), F.col(role).alias("text"))

    names = stored.select("record", "name").union(lines.select("record", "name")).distinct()
    shared = (texts(stored, "email").union(texts(lines, "email")).union(texts(people, "member"))
              .union(texts(lines, "member")).where("text != ''").distinct())
    keys = TB.written(names.where("name != ''").join(shared, "record")
                      .where("role = 'email' OR text != name").select("record", F.unhex(F.sha2(
                          F.to_json(F.struct("name", "role", "text")), 256)).alias("key")),
                      "household-keys")
    first = keys.groupBy("key").agg(F.min("record").alias("b"), F.count("*").alias("n")).where("n > 1")
    roots = connected_components(keys.join(first, "key").select(F.col("record").alias("a"), "b"))

    every = names.select("record").distinct().join(
        roots.withColumnRenamed("node", "record"), "record", "left").select(
        "record", F.coalesce("root", "record").alias("root"))
    of_kind = [F.when(F.col("record") % 2 == i, F.floor(F.col("record") / 2)) for i in range(2)]
    households = every.groupBy("root").agg(F.min(of_kind[0]).alias("household_contact_id"),
                                           F.min(of_kind[1]).alias("first_submission_id"))
    return every.join(households, "root").select(
        F.when(F.col("record") % 2 == 0, KINDS[0]).otherwise(KINDS[1]).alias("kind"),
        F.shiftright("record", 1).alias("record_id"), "household_contact_id", "first_submission_id")


def merge_households(tables: TB.Tables, raw_lines: DataFrame, folder: str) -> DataFrame:
    """Writes the next people and contacts with duplicates merged; returns the records.

    People of a merged contact move to their household's smallest contact id before the
    other contacts go, so nobody is left without one.  Documents hang on people and stay.
    """
    spark = raw_lines.sparkSession
    records = spark.read.parquet(TB.write_table(household_records(
        tables.contacts, tables.persons, raw_lines), folder, "household_records"))
    merged = records.where("kind = 'contact' AND record_id != household_contact_id").select(
        F.col("record_id").alias("household_contact_id"), F.col("household_contact_id").alias("_to"))
    TB.write_table(tables.persons.join(merged, "household_contact_id", "left").select(
        "personal_id", "name", F.coalesce("_to", "household_contact_id").alias("household_contact_id")),
        folder, "staff_and_dep")
    TB.write_table(tables.contacts.join(merged, "household_contact_id", "left_anti")
                   .select(*tables.contacts.columns), folder, "household_contacts")
    return records
