"""Declared schemas of the stored tables and of the intake landing.

Tables are always read with these schemas, never with an inferred one, so a
CSV or JSON landing gives the same types as Parquet.
"""

from pyspark.sql import types as T

CONTACTS = T.StructType([
    T.StructField("household_contact_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
])

PERSONS = T.StructType([
    T.StructField("personal_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("household_contact_id", T.LongType()),
])

DOCUMENTS = T.StructType([
    T.StructField("document_id", T.LongType()),
    T.StructField("personal_id", T.LongType()),
    T.StructField("document_type", T.StringType()),
    T.StructField("expiration_date", T.DateType()),
    T.StructField("last_alert_sent", T.DateType()),
    T.StructField("last_alert_type", T.IntegerType()),
    T.StructField("expired", T.BooleanType()),
])

SUBMISSIONS = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("contact_name", T.StringType()),
    T.StructField("contact_last_name", T.StringType()),
    T.StructField("contact_email", T.StringType()),
    T.StructField("person_name", T.StringType()),
    T.StructField("document_type", T.StringType()),
    T.StructField("expiration_date", T.StringType()),
    T.StructField("household_contact_id", T.LongType()),
    T.StructField("personal_id", T.LongType()),
])

RECEIPTS = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("email", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("attempted_at", T.TimestampType()),
    T.StructField("delivered", T.BooleanType()),
    T.StructField("error", T.StringType()),
])

DOCUMENT_COLUMNS = [f.name for f in DOCUMENTS.fields]
CONTACT_COLUMNS = [f.name for f in CONTACTS.fields]
PERSON_COLUMNS = [f.name for f in PERSONS.fields]

# Stored table names inside a tables folder.
CONTACTS_TABLE = "household_contacts"
PERSONS_TABLE = "staff_and_dep"
DOCUMENTS_TABLE = "tracked_documents"
SUBMISSIONS_TABLE = "intake_submissions"
RECEIPTS_TABLE = "delivery_receipts"
