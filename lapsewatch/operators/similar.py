"""Stored contacts that a misspelt form means: names or addresses one typing error apart.

Two texts are one error apart if inserting, deleting or replacing one character turns
one into the other.  Then they agree once the right character is left out of each, or
of one: so both sides are listed under hashes of their text with and without each
character, an equi-join on these finds the candidates, and the edit distance decides.
Only distinct texts are compared; their rows join afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.text import fold


def one_error_apart(left: Column, right: Column) -> Column:
    """Whether one typing error separates two texts; false for null or empty ones."""
    return F.coalesce((left != "") & (right != "") & (F.levenshtein(left, right, 1) == 1), F.lit(False))


def _keys(text: Column) -> Column:
    """Hashes of the text and of the text without each of its characters."""
    without = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.xxhash64(F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), without))


def similar_texts(probes: DataFrame, stored: DataFrame) -> DataFrame:
    """``probe, text``: distinct texts of two one-column tables that are one error apart."""
    def listed(texts: DataFrame, name: str) -> DataFrame:
        text = texts.select(F.col(texts.columns[0]).alias(name)).where(F.col(name) != "").distinct()
        return text.select(name, F.explode(_keys(F.col(name))).alias("_key"))

    # Listed rows are many times the stored texts; Spark would take them for small and broadcast them.
    return (listed(probes, "probe").hint("merge").join(listed(stored, "text"), "_key")
            .where(one_error_apart(F.col("probe"), F.col("text")))
            .select("probe", "text").distinct())


def match_similar_contacts(contacts: DataFrame, submissions: DataFrame) -> DataFrame:
    """Contacts whose name or email is one typing error from a submitted one.

    One row for each distinct pair of submitted name and email, trimmed and
    lower-cased, and contact.  ``name_error`` and ``email_error`` tell which differs.
    """
    pairs = submissions.select(fold(F.col("contact_name")).alias("probe_name"),
                               fold(F.col("contact_email")).alias("probe_email")).distinct()
    stored = contacts.select("household_contact_id", "name", "email", fold(F.col("name")).alias("_name"),
                             fold(F.col("email")).alias("_email"))

    def found(probe: str, text: str) -> DataFrame:
        hits = similar_texts(pairs.select(probe), stored.select(text)).toDF(probe, text)
        return pairs.join(hits, probe).join(stored, text).select(
            "probe_name", "probe_email", "household_contact_id", "name", "email",
            one_error_apart(F.col("probe_name"), F.col("_name")).alias("name_error"),
            one_error_apart(F.col("probe_email"), F.col("_email")).alias("email_error"))

    by_name = found("probe_name", "_name")
    return by_name.unionByName(found("probe_email", "_email").where("NOT name_error"))
