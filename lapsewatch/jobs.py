"""Named jobs over a tables folder: ``job(spark, tables_dir) -> DataFrame``.

Each function reads the stored tables under ``tables_dir`` and returns the
job's result.  Jobs that change state (alert runs, intake, upserts) write
their tables under a new folder inside the session's checkpoint directory
and return what they wrote, read back from storage.

Run one from the command line with ``python -m lapsewatch JOB TABLES_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import DEFAULT_AS_OF
from lapsewatch.functions import rules as R
from lapsewatch.operators import digest as D
from lapsewatch.operators import intake as IN
from lapsewatch.operators import integrity_changes as IC
from lapsewatch.operators import lookup as LK
from lapsewatch.operators import quality as Q
from lapsewatch.operators import recipients as RC
from lapsewatch.operators import selection as SEL
from lapsewatch.operators import similar as SM
from lapsewatch.operators import state as ST
from lapsewatch.plans import alerts as AL
from lapsewatch.plans import constraints as CO
from lapsewatch.plans import guarded as GI
from lapsewatch.plans import households as HH
from lapsewatch.plans import intake as PI
from lapsewatch.plans import merging as MG
from lapsewatch.plans import reconcile as RF
from lapsewatch.plans import review as RV
from lapsewatch.session import new_run_dir
from lapsewatch.sources import tables as TB

AS_OF = DEFAULT_AS_OF
BACKFILL_START = "2024-06-01"
BACKFILL_END = "2024-06-30"


def _tables(spark: SparkSession, tables_dir: str) -> TB.Tables:
    return TB.scan_tables(spark, tables_dir)


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.scan_documents(spark, tables_dir)


def _due(spark, tables_dir, profile=R.FOUR_TIER, as_of=AS_OF) -> DataFrame:
    t = _tables(spark, tables_dir)
    return SEL.due_alerts(t.documents, t.persons, t.contacts, as_of, profile)


# --- selection ---------------------------------------------------------------

def due_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents due a four-tier alert, with holder name and contact email."""
    return _due(spark, tables_dir)


def due_alerts_three_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents due under the three windows; past-due rows are urgent."""
    return _due(spark, tables_dir, R.THREE_TIER)


def due_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Due documents from the document table alone, with their window."""
    return SEL.due_documents(_docs(spark, tables_dir), AS_OF)


def due_expired(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SEL.due_expired_rows(_docs(spark, tables_dir), AS_OF)


def due_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SEL.due_30_rows(_docs(spark, tables_dir), AS_OF)


def due_urgent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SEL.due_urgent_rows(_docs(spark, tables_dir), AS_OF)


def due_60(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SEL.due_60_rows(_docs(spark, tables_dir), AS_OF)


def due_90(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SEL.due_90_rows(_docs(spark, tables_dir), AS_OF)


def cooldown_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SEL.cooldown_table(_docs(spark, tables_dir), AS_OF)


def alert_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SEL.alert_tiers(_docs(spark, tables_dir), AS_OF)


def attach_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return SEL.recipients_table(t.documents, t.persons, t.contacts)


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _docs(spark, tables_dir)


# --- lines and digests -----------------------------------------------------------

def alert_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.alert_lines(_due(spark, tables_dir)).select(
        "document_id", "email", "days_left", "line")


def alert_lines_three_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.alert_lines(_due(spark, tables_dir, R.THREE_TIER), R.THREE_TIER).select(
        "document_id", "email", "line")


def digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.digests(_due(spark, tables_dir))


def digests_three_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.digests(_due(spark, tables_dir, R.THREE_TIER), R.THREE_TIER)


def order_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.order_digests(digests_three_tier(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AL.run_summary(_due(spark, tables_dir), AS_OF)


def due_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AL.due_tier_counts(_due(spark, tables_dir))


# --- state -------------------------------------------------------------------------

def stamp_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    due = SEL.due_alerts(t.documents, t.persons, t.contacts, AS_OF)
    return ST.stamp_alerts(t.documents, ST.stampable(due), AS_OF)


def stamp_alerts_three_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    due = SEL.due_alerts(t.documents, t.persons, t.contacts, AS_OF, R.THREE_TIER)
    return ST.stamp_alerts(t.documents, ST.stampable(due), AS_OF, R.THREE_TIER)


def mark_expired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag past-due documents and write the next table to a new folder."""
    folder = new_run_dir(spark, "mark_expired")
    path = TB.write_table(ST.mark_expired(_docs(spark, tables_dir), AS_OF), folder,
                          "tracked_documents", sort_by=["expiration_date"])
    return TB.scan_documents(spark, path=path)


def rearm_lost_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make documents due again whose alert never arrived; writes the table."""
    t = _tables(spark, tables_dir)
    out = ST.rearm_lost_alerts(t.documents, t.persons, t.contacts,
                               TB.scan_receipts(spark, tables_dir))
    return _write_back(spark, out, "rearm_lost_alerts", "tracked_documents",
                       sort_by=["expiration_date"])


def alert_recipient_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's last alert went, and the household's address by now."""
    t = _tables(spark, tables_dir)
    return RC.alert_recipient_history(t.documents, t.persons, t.contacts,
                                      _valid_lines(spark, tables_dir), TB.scan_receipts(spark, tables_dir))


def delivered_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.delivered_alerts(_due(spark, tables_dir),
                               TB.scan_receipts(spark, tables_dir), AS_OF)


def undelivered_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.undelivered_digests(_due(spark, tables_dir),
                                  TB.scan_receipts(spark, tables_dir), AS_OF)


# --- runs ----------------------------------------------------------------------------

def _outbox_or_empty(spark, run: AL.AlertRun, profile) -> DataFrame:
    if run.wrote:
        return spark.read.parquet(run.outbox_path)
    schema = ("message_id string, as_of date, sender string, email string, "
              "subject string, body string, document_ids array<bigint>")
    return spark.createDataFrame([], schema)


def alert_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One four-tier cycle; returns the outbox it wrote."""
    run = AL.alert_run(spark, _tables(spark, tables_dir), AS_OF,
                       new_run_dir(spark, "alert_run"))
    return _outbox_or_empty(spark, run, R.FOUR_TIER)


def alert_run_three_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One three-tier cycle; returns the outbox it wrote."""
    run = AL.alert_run(spark, _tables(spark, tables_dir), AS_OF,
                       new_run_dir(spark, "alert_run_three_tier"), profile=R.THREE_TIER)
    return _outbox_or_empty(spark, run, R.THREE_TIER)


def alert_run_delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both calls of a delivery-confirmed run; returns the stamped state."""
    tables = _tables(spark, tables_dir)
    folder = new_run_dir(spark, "alert_run_delivered")
    run = AL.alert_run(spark, tables, AS_OF, f"{folder}/send", stamp="delivered")
    path = AL.confirm_deliveries(spark, tables, run, TB.scan_receipts(spark, tables_dir),
                                 AS_OF, f"{folder}/confirm")
    return TB.scan_documents(spark, path=path)


def alert_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second same-day run on the state the first run wrote."""
    tables = _tables(spark, tables_dir)
    run = AL.alert_run(spark, tables, AS_OF, new_run_dir(spark, "alert_rerun"))
    return AL.rerun_due(spark, tables, run, AS_OF)


def alert_outbox_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day's outbox in messages of bounded size, numbered per recipient."""
    path = AL.alert_outbox_pages(spark, _tables(spark, tables_dir), AS_OF,
                                 new_run_dir(spark, "alert_outbox_pages"))
    return spark.read.parquet(path)


def alert_backfill(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Daily cycles over June 2024; returns every alert sent.

    Name the ``folder`` of a stopped run to go on after its last finished day.
    """
    alerts_path, _ = AL.alert_backfill(spark, _tables(spark, tables_dir), BACKFILL_START,
                                       BACKFILL_END, folder or new_run_dir(spark, "alert_backfill"))
    return spark.read.parquet(alerts_path)


def flagship(spark: SparkSession, tables_dir: str) -> DataFrame:
    return due_alerts(spark, tables_dir).orderBy(F.col("document_id"))


# --- lookups -------------------------------------------------------------------------

def _submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.read_submissions(spark, TB.submissions_path(tables_dir))


def contact_ids_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LK.contact_ids_by_email(TB.scan_contacts(spark, tables_dir),
                                   LK.submitted_emails(_raw_submissions(spark, tables_dir)))


def household_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LK.household_members(TB.scan_contacts(spark, tables_dir),
                                TB.scan_persons(spark, tables_dir))


def household_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return LK.household_roster(t.contacts, t.persons, t.documents,
                               LK.submitted_emails(_raw_submissions(spark, tables_dir)))


def order_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return LK.order_roster(LK.roster(t.contacts, t.persons, t.documents))


def match_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LK.match_contacts(TB.scan_contacts(spark, tables_dir),
                             _raw_submissions(spark, tables_dir))


def match_similar_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored contacts whose name or email is one typing error from a submitted one."""
    return SM.match_similar_contacts(TB.scan_contacts(spark, tables_dir),
                                     _raw_submissions(spark, tables_dir))


def match_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return LK.match_persons(t.contacts, t.persons, _raw_submissions(spark, tables_dir))


def match_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return LK.match_documents(t.persons, t.documents, _raw_submissions(spark, tables_dir))


# --- integrity -----------------------------------------------------------------------

def _raw_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.read_raw_submissions(spark, TB.submissions_path(tables_dir))


def read_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form lines once each, with the typed date parsed."""
    return _submissions(spark, tables_dir)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_not_null(TB.scan_contacts(spark, tables_dir), TB.scan_persons(spark, tables_dir))


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return Q.check_primary_keys(t.contacts, t.persons, t.documents)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return Q.check_foreign_keys(t.contacts, t.persons, t.documents)


def check_unique_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_unique_documents(_docs(spark, tables_dir))


def check_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_submissions(_raw_submissions(spark, tables_dir))


def integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return Q.integrity_report(t.contacts, t.persons, t.documents,
                              _raw_submissions(spark, tables_dir))


def integrity_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integrity report after the forms' documents are loaded, kept up from what the load changed."""
    store, t = new_run_dir(spark, "integrity_changes"), _tables(spark, tables_dir)
    IC.commit_changes(spark, store, "stored", **{name: IC.signed_changes(rows) for name, rows in (
        ("contacts", t.contacts), ("persons", t.persons), ("documents", t.documents),
        ("lines", _raw_submissions(spark, tables_dir)))})
    loaded = upsert_documents(spark, tables_dir)
    IC.commit_changes(spark, store, "forms", documents=IC.signed_changes(loaded, t.documents))
    return IC.report(spark, store)


def enforce_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write tables that satisfy every constraint; returns the refused rows."""
    return CO.enforce_schema(spark, _tables(spark, tables_dir), new_run_dir(spark, "enforce_schema"))


# --- intake operators ----------------------------------------------------------------

def _write_back(spark: SparkSession, df: DataFrame, job: str, name: str,
                sort_by: list[str] | None = None) -> DataFrame:
    path = TB.write_table(df, new_run_dir(spark, job), name, sort_by=sort_by)
    return spark.read.parquet(path)


def insert_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add contacts for submitted addresses not on file; writes the table."""
    out = IN.insert_contacts(TB.scan_contacts(spark, tables_dir), _submissions(spark, tables_dir))
    return _write_back(spark, out, "insert_contacts", "household_contacts")


def update_contact_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IN.update_contact_emails(TB.scan_contacts(spark, tables_dir),
                                    _submissions(spark, tables_dir))


def insert_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add people new to their named household; writes the table."""
    out = IN.insert_persons(TB.scan_contacts(spark, tables_dir), TB.scan_persons(spark, tables_dir),
                            _submissions(spark, tables_dir))
    return _write_back(spark, out, "insert_persons", "staff_and_dep")


def reassign_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IN.reassign_persons(TB.scan_contacts(spark, tables_dir),
                               TB.scan_persons(spark, tables_dir), _submissions(spark, tables_dir))


def upsert_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renew or insert submitted documents; writes the table."""
    out = IN.upsert_documents(TB.scan_persons(spark, tables_dir), _docs(spark, tables_dir),
                              _submissions(spark, tables_dir))
    return _write_back(spark, out, "upsert_documents", "tracked_documents",
                       sort_by=["expiration_date"])


# --- intake jobs ---------------------------------------------------------------------

def _valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.valid_lines(_raw_submissions(spark, tables_dir))


def resolve_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reuse, update, insert or review, per submitted contact and person."""
    t = _tables(spark, tables_dir)
    return PI.resolve_intake(_valid_lines(spark, tables_dir), t.contacts, t.persons)


def intake_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that need a reviewer, with the stored contacts and people they resemble."""
    t = _tables(spark, tables_dir)
    return RV.intake_review_queue(_valid_lines(spark, tables_dir), t.contacts, t.persons)


def intake_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every submitted form; returns the integrity report of the new state."""
    run = PI.intake_run(spark, _tables(spark, tables_dir), _raw_submissions(spark, tables_dir),
                        new_run_dir(spark, "intake_run"))
    return spark.read.parquet(run.report_path)


def move_to_new_household(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move known people to households their own forms create; returns the moves."""
    return HH.move_to_new_households(_tables(spark, tables_dir), _raw_submissions(spark, tables_dir),
                                     new_run_dir(spark, "move_to_new_household"))


def renewal_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long before expiry households renew each kind of document."""
    return HH.renewal_timing(_raw_submissions(spark, tables_dir))


def merge_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge stored duplicate households; returns each record's household."""
    return MG.merge_households(_tables(spark, tables_dir), _raw_submissions(spark, tables_dir),
                               new_run_dir(spark, "merge_households"))


def guarded_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the forms that are clear, hold back look-alikes; returns each line's outcome."""
    return GI.guarded_intake(_tables(spark, tables_dir), _raw_submissions(spark, tables_dir),
                             new_run_dir(spark, "guarded_intake"))


def reconcile_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose stored date isn't that of their latest form line."""
    return RF.reconcile_forms(_tables(spark, tables_dir), _raw_submissions(spark, tables_dir))


def alert_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each renewal with the last alert mail that arrived before it."""
    return HH.alert_response(_raw_submissions(spark, tables_dir), TB.scan_receipts(spark, tables_dir))
