"""Reading and writing the stored tables.

A tables folder holds one Parquet table per name (``household_contacts``,
``staff_and_dep``, ``tracked_documents`` and, for intake and delivery
tracking, ``intake_submissions`` and ``delivery_receipts``), each stored as
``<folder>/<name>.parquet`` -- a single file or a folder of part files.
Jobs write their outputs in the same layout, so the folder one run writes is
the input of the next.

Parquet files are immutable, and overwriting a path that the same plan reads
destroys the input, so every write goes to a new location.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.text import parse_form_date
from lapsewatch.session import new_run_dir
from lapsewatch.sources import schemas as S


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Tables:
    """The three stored tables of one state."""

    contacts: DataFrame
    persons: DataFrame
    documents: DataFrame


def scan_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(S.CONTACTS).parquet(table_path(folder, S.CONTACTS_TABLE))


def scan_persons(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(S.PERSONS).parquet(table_path(folder, S.PERSONS_TABLE))


def with_defaults(documents: DataFrame) -> DataFrame:
    """Add ``expired = false`` to a document frame that lacks the column.

    Older layouts predate the column, whose declared default is false.  A
    frame that has the column keeps its explicit NULLs.
    """
    if "expired" in documents.columns:
        return documents.select(*S.DOCUMENT_COLUMNS)
    return documents.withColumn("expired", F.lit(False)).select(*S.DOCUMENT_COLUMNS)


def scan_documents(spark: SparkSession, folder: str | None = None, *,
                   path: str | None = None) -> DataFrame:
    """Read the document table with its declared types.

    The stored schema is looked up first (a footer read): when the
    ``expired`` column is absent the table is read without it and the column
    defaults to false; reading with the full schema would have given NULL.
    """
    path = path or table_path(folder, S.DOCUMENTS_TABLE)
    stored = {f.name for f in spark.read.parquet(path).schema.fields}
    declared = S.DOCUMENTS if "expired" in stored else \
        type(S.DOCUMENTS)([f for f in S.DOCUMENTS.fields if f.name != "expired"])
    return with_defaults(spark.read.schema(declared).parquet(path))


def scan_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(S.RECEIPTS).parquet(table_path(folder, S.RECEIPTS_TABLE))


def scan_tables(spark: SparkSession, folder: str) -> Tables:
    """Read contacts, people and documents of one state."""
    return Tables(scan_contacts(spark, folder), scan_persons(spark, folder),
                  scan_documents(spark, folder))


def read_raw_submissions(spark: SparkSession, path: str, fmt: str = "parquet", *,
                         line_breaks: bool = True) -> DataFrame:
    """Read intake form lines as landed, with the one declared schema.

    CSV fields are quoted with ``"``, doubled inside a field; an empty field is null and
    a quoted empty one is blank.  Fields may hold line breaks; without them, say so
    (``line_breaks=False``), and Spark splits large files over tasks.
    """
    reader = spark.read.schema(S.SUBMISSIONS)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return (reader.option("header", True).option("multiLine", line_breaks).option("escape", '"')
                .option("nullValue", "\0").option("emptyValue", "").csv(path))
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported landing format: {fmt}")


def read_submissions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Form lines, one per ``(submission_id, line_no)``, with a parsed date.

    Repeated deliveries of a line are exact copies, so keeping one row per
    key is enough.  ``expiration_date`` becomes a DATE when the typed text is
    a real ``YYYY-MM-DD`` day (surrounding white space allowed), else NULL;
    ``date_text`` keeps what was typed.  No other field is changed.
    """
    return parse_submissions(read_raw_submissions(spark, path, fmt))


def parse_submissions(raw: DataFrame) -> DataFrame:
    lines = raw.dropDuplicates(["submission_id", "line_no"])
    return lines.select(
        "submission_id", "line_no", "submitted_at", "received_at",
        "contact_name", "contact_last_name", "contact_email", "person_name",
        "document_type",
        parse_form_date(F.col("expiration_date")).alias("expiration_date"),
        F.col("expiration_date").alias("date_text"),
        "household_contact_id", "personal_id",
    )


def submissions_path(folder: str) -> str:
    return table_path(folder, S.SUBMISSIONS_TABLE)


def write_table(df: DataFrame, folder: str, name: str, *,
                sort_by: list[str] | None = None) -> str:
    """Write ``df`` as ``<folder>/<name>.parquet``; the path must be new.

    ``sort_by`` orders rows inside each file (no shuffle) so that later
    range filters can skip row groups by their min/max statistics.
    """
    path = table_path(folder, name)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("errorifexists").parquet(path)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under a new folder of the session's work folder, and read back.

    What several later steps read is then computed once.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Tables, folder: str) -> str:
    """Persist one state under a new folder, documents sorted by expiry."""
    write_table(tables.contacts, folder, S.CONTACTS_TABLE)
    write_table(tables.persons, folder, S.PERSONS_TABLE)
    write_table(tables.documents, folder, S.DOCUMENTS_TABLE,
                sort_by=["expiration_date"])
    return folder


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over views named after the stored tables.

_TRIMMED = "regexp_replace(expiration_date, '^\\s+|\\s+$', '', 'g')"

READ_SUBMISSIONS_SQL = f"""
SELECT DISTINCT submission_id, line_no, submitted_at, received_at, contact_name,
       contact_last_name, contact_email, person_name, document_type,
       CASE WHEN regexp_full_match({_TRIMMED}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime({_TRIMMED}, '%Y-%m-%d') AS DATE) END AS expiration_date,
       expiration_date AS date_text, household_contact_id, personal_id
FROM intake_submissions
"""

SCAN_DOCUMENTS_SQL = """
SELECT document_id, personal_id, document_type, expiration_date, last_alert_sent,
       last_alert_type, expired FROM tracked_documents
"""
