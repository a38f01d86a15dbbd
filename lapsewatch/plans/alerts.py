"""The alert cycle as jobs: select, digest, write the outbox, write state.

``alert_run`` writes, under a run folder that must be new:

* ``due_alerts.parquet`` -- the due rows with their rendered lines, computed
  once; the outbox, the rejects and the stamp all read this table, so the
  three-way join runs once per run and a retried step sees the same rows;
* ``outbox.parquet`` -- one message per recipient address, or several short ones;
* ``rejects.parquet`` -- due rows without a type, name or email, unstamped;
* ``tracked_documents.parquet`` -- the next document state, written after
  the outbox (for ``stamp="all"``).

With ``stamp="delivered"`` the state is written by a second call,
``confirm_deliveries``, once delivery receipts are in: only documents whose
digest was delivered are stamped, so failed sends are retried next run.
Message ids are a hash of (run date, address, document ids), so a retry of
the same run on the same input produces the same ids and a sender can drop
repeats.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions import rules as R
from lapsewatch.operators import digest as D
from lapsewatch.operators import selection as SEL
from lapsewatch.operators import state as ST
from lapsewatch.sources import tables as TB
from lapsewatch.sources.commits import committed as _committed
from lapsewatch.sources.commits import fresh as _fresh
from lapsewatch.sources.schemas import DOCUMENT_COLUMNS, DOCUMENTS_TABLE

DEFAULT_SENDER = "alerts@lapsewatch.example"
PAGE_LINES = 50
DAYS_AT_ONCE = 7  # days that a backfill runs through before it writes its state


@dataclass(frozen=True)
class AlertRun:
    """Where one run wrote its tables; ``wrote`` is false when nothing was due."""

    folder: str
    wrote: bool
    due_path: str | None = None
    outbox_path: str | None = None
    rejects_path: str | None = None
    documents_path: str | None = None


def stage_due(tables: TB.Tables, as_of, profile: str) -> DataFrame:
    """Due rows with their line and a reject flag."""
    due = SEL.due_alerts(tables.documents, tables.persons, tables.contacts, as_of, profile)
    return D.alert_lines(due, profile).withColumn("reject", SEL.is_reject())


def alert_run(spark: SparkSession, tables: TB.Tables, as_of, folder: str, *,
              profile: str = R.FOUR_TIER, sender: str = DEFAULT_SENDER,
              stamp: str = "all", page_lines: int | None = None) -> AlertRun:
    """Run one alert cycle and write its tables under ``folder``.

    With ``page_lines``, the outbox holds numbered messages of at most that many lines,
    as by ``alert_outbox_pages``, so that no mailbox is too large for its messages.
    """
    if stamp not in ("all", "delivered"):
        raise ValueError("stamp must be 'all' or 'delivered'")
    if SEL.due_documents(tables.documents, as_of).isEmpty():
        return AlertRun(folder, wrote=False)
    due_path = TB.write_table(stage_due(tables, as_of, profile), folder, "due_alerts")
    due = spark.read.parquet(due_path)
    if due.isEmpty():  # due documents without a recipient
        return AlertRun(folder, wrote=False)

    lines = D.sendable(due.filter(~F.col("reject")))
    messages = (D.outbox(D.digest_groups(lines), as_of, sender, profile) if page_lines is None
                else D.outbox_pages(lines, as_of, sender, page_lines, profile))
    outbox_path = TB.write_table(messages, folder, "outbox")
    rejects_path = TB.write_table(
        due.filter(F.col("reject")).drop("reject", "line"), folder, "rejects")

    documents_path = None
    if stamp == "all":
        next_docs = ST.stamp_alerts(tables.documents, due.filter(~F.col("reject")),
                                    as_of, profile)
        documents_path = TB.write_table(next_docs, folder, DOCUMENTS_TABLE,
                                        sort_by=["expiration_date"])
    return AlertRun(folder, True, due_path, outbox_path, rejects_path, documents_path)


def alert_outbox_pages(spark: SparkSession, tables: TB.Tables, as_of, folder: str, *,
                       page_lines: int = PAGE_LINES, profile: str = R.FOUR_TIER,
                       sender: str = DEFAULT_SENDER) -> str:
    """Write the day's outbox as messages of bounded size; returns its path.

    A shared mailbox with very many due documents gets several numbered messages,
    which together hold every line that ``alert_run`` would send it.
    """
    due = stage_due(tables, as_of, profile).filter(~F.col("reject"))
    pages = D.outbox_pages(D.sendable(due), as_of, sender, page_lines, profile)
    return TB.write_table(pages, folder, "outbox")


def confirm_deliveries(spark: SparkSession, tables: TB.Tables, run: AlertRun,
                       receipts: DataFrame, as_of, folder: str, *,
                       profile: str = R.FOUR_TIER) -> str:
    """Second call of a delivery-confirmed run: stamp delivered documents.

    Reads the due rows the first call wrote, keeps those whose address has a
    delivered receipt for the run date, and writes the next document state
    under ``folder``.  With nothing due, the state is written unchanged.
    """
    if run.wrote:
        due = spark.read.parquet(run.due_path).filter(~F.col("reject"))
        delivered = ST.delivered_alerts(due, receipts, as_of)
        next_docs = ST.stamp_alerts(tables.documents, delivered, as_of, profile)
    else:
        next_docs = tables.documents
    return TB.write_table(next_docs, folder, DOCUMENTS_TABLE, sort_by=["expiration_date"])


def rerun_due(spark: SparkSession, tables: TB.Tables, run: AlertRun, as_of,
              profile: str = R.FOUR_TIER) -> DataFrame:
    """Due rows on the state the run wrote: only the first run's rejects."""
    documents = tables.documents if not run.wrote else \
        TB.scan_documents(spark, path=run.documents_path)
    return SEL.due_alerts(documents, tables.persons, tables.contacts, as_of, profile)


def run_summary(due: DataFrame, as_of) -> DataFrame:
    """One row of counters for a run, also when nothing is due."""
    reject = SEL.is_reject()
    agg = due.agg(
        F.count(F.lit(1)).alias("due_documents"),
        F.count(F.when(reject, 1)).alias("rejected_documents"),
        F.count_distinct(F.when(~reject, F.col("email"))).alias("recipients"))
    return agg.select(
        F.lit(R.run_date(as_of)).alias("as_of"),
        F.col("due_documents").cast("bigint").alias("due_documents"),
        F.col("rejected_documents").cast("bigint").alias("rejected_documents"),
        (F.col("due_documents") - F.col("rejected_documents")).cast("bigint")
        .alias("stamped_documents"),
        F.col("recipients").cast("bigint").alias("recipients"),
        (F.col("due_documents") > 0).alias("any_due"))


TIERS = ["expired", "30", "60", "90"]


def due_tier_counts(due: DataFrame) -> DataFrame:
    """Documents, distinct recipients and rejects per window; four rows always.

    The per-window aggregate has at most four rows, so completing it with
    the fixed list of windows is a join against a four-row literal table.
    """
    spark = due.sparkSession
    tiers = spark.createDataFrame([(t,) for t in TIERS], "tier string")
    counts = (due.withColumn("tier", R.alert_window(F.col("days_left")))
              .groupBy("tier")
              .agg(F.count(F.lit(1)).alias("documents"),
                   F.count_distinct("email").alias("recipients"),
                   F.count(F.when(SEL.is_reject(), 1)).alias("rejects")))
    return (tiers.join(F.broadcast(counts), "tier", "left")
            .select("tier", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ("documents", "recipients", "rejects")]))


# ---------------------------------------------------------------------------
# Backfill: one run per day over a date range


def _days(start, end) -> list[dt.date]:
    first, last = R.run_date(start), R.run_date(end)
    if first > last:
        raise ValueError("start must not be after end")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _same_request(spark: SparkSession, base: str, request: tuple) -> None:
    """Record what a run folder is for, or check that it is for the same."""
    path = _committed(spark, base, "request")
    if path is None:
        spark.createDataFrame([request], "start date, end date, profile string").write.parquet(
            _fresh(spark, base, "request"))
    elif tuple(spark.read.parquet(path).first()) != request:
        raise ValueError(f"{base} holds a backfill of other dates or another profile")


def _after(days: list[dt.date], profile: str) -> Column:
    """Alert state of a document after the given days, with the alerts sent on them."""
    def run(state: Column, day: Column) -> Column:
        left = F.datediff("expiration_date", day)
        window = R.window_due(left, day, state.sent, state.type)
        past = (left < 0) & F.lit(profile == R.FOUR_TIER)
        return F.when(window.isNull(), state).otherwise(F.struct(
            day.alias("sent"), F.when(past, state.type).otherwise(R.alert_type(left)).alias("type"),
            (past | state.expired).alias("expired"),
            F.array_append(state.alerts, F.struct(day.alias("run_date"), window.alias("tier"))).alias("alerts")))

    none = F.array().cast("array<struct<run_date: date, tier: string>>")
    before = F.struct(F.col("last_alert_sent").alias("sent"), F.col("last_alert_type").alias("type"),
                      "expired", none.alias("alerts"))
    return F.aggregate(F.array(*map(F.lit, days)), before, run)


def alert_backfill(spark: SparkSession, tables: TB.Tables, start, end, folder: str, *,
                   profile: str = R.FOUR_TIER) -> tuple[str, str]:
    """Run the daily cycle for every day from ``start`` to ``end``.

    Returns (alerts path, final documents path).  Each day's due set is the
    one ``due_alerts`` gives on the previous day's state, and only non-reject
    rows are alerted and stamped.

    Plan: who receives a document's alerts does not change during the
    backfill, so the joins to people and contacts run once.  Documents that
    cannot be alerted (no recipient, or a reject) or that expire after
    ``end + 90`` days never change and are set aside.  What is sent for one of
    the rest -- the *active* rows, carrying their recipient -- depends on
    nothing but its own row, so a fold inside the row runs it through a week of
    days at once (no shuffle).  Each week reads the written state of the one
    before and writes its own with the alerts sent, which also cuts the lineage.
    Calling again with the same ``folder`` resumes after the last week whose
    state was committed; a folder serves one date range and profile, and others
    are refused.  The final table is the set-aside rows plus the last active state.
    """
    days = _days(start, end)
    horizon = days[-1] + dt.timedelta(days=R.FIRST_DAYS)
    base = f"{folder}/_state"
    _same_request(spark, base, (days[0], days[-1], profile))

    static = _committed(spark, base, "static")
    active = _committed(spark, base, "active")
    if static is None or active is None:
        attached = SEL.attach_recipients(tables.documents, tables.persons, tables.contacts)
        recipients = attached.select(
            "document_id", "email",
            (F.col("person_name").isNotNull() & F.col("document_type").isNotNull()
             & F.col("email").isNotNull()).alias("_ok"))
        docs = tables.documents.join(recipients, "document_id", "left")
        live = F.coalesce(F.col("_ok") & (F.col("expiration_date") <= F.lit(horizon)),
                          F.lit(False))
        if static is None:
            static = _fresh(spark, base, "static")
            docs.filter(~live).select(*DOCUMENT_COLUMNS).write.parquet(static)
        if active is None:
            active = _fresh(spark, base, "active")
            docs.filter(live).select(*DOCUMENT_COLUMNS, "email").write.parquet(active)

    weeks = []
    for first in range(0, len(days), DAYS_AT_ONCE):
        name = f"from_day_{first + 1:04d}"
        path = _committed(spark, base, name)
        if path is None:
            path = _fresh(spark, base, name)
            state = spark.read.parquet(active).withColumn(
                "_after", _after(days[first:first + DAYS_AT_ONCE], profile))
            new = {"last_alert_sent": "sent", "last_alert_type": "type", "expired": "expired"}
            (state.select(*[F.col(f"_after.{new[c]}").alias(c) if c in new else F.col(c)
                            for c in DOCUMENT_COLUMNS], "email", "_after.alerts")
             .write.parquet(path))
        weeks.append(path)
        active = path

    alerts_path = _committed(spark, folder, "alerts")
    if alerts_path is None:
        alerts_path = _fresh(spark, folder, "alerts")
        (spark.read.parquet(*weeks).select("document_id", "email", F.inline("alerts"))
         .select("run_date", "document_id", "tier", "email").write.parquet(alerts_path))
    documents_path = _committed(spark, folder, DOCUMENTS_TABLE)
    if documents_path is None:
        documents_path = _fresh(spark, folder, DOCUMENTS_TABLE)
        final = (spark.read.parquet(static)
                 .unionByName(spark.read.parquet(active).select(*DOCUMENT_COLUMNS)))
        final.sortWithinPartitions("expiration_date").write.parquet(documents_path)
    return alerts_path, documents_path


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect), run date 2024-06-01.

def expected_sql(sql_due_four: str) -> dict[str, str]:
    """Expected-result SQL of the run counters, given the due-row SQL."""
    reject = "(name IS NULL OR document_type IS NULL OR email IS NULL)"
    return {
        "run_summary": f"""
WITH due AS ({sql_due_four})
SELECT DATE '2024-06-01' AS as_of, CAST(count(*) AS BIGINT) AS due_documents,
       CAST(count(*) FILTER (WHERE {reject}) AS BIGINT) AS rejected_documents,
       CAST(count(*) FILTER (WHERE NOT {reject}) AS BIGINT) AS stamped_documents,
       CAST(count(DISTINCT email) FILTER (WHERE NOT {reject}) AS BIGINT) AS recipients,
       count(*) > 0 AS any_due
FROM due""",
        "due_tier_counts": f"""
WITH due AS ({sql_due_four}),
t AS (SELECT *, CASE WHEN days_left < 0 THEN 'expired' WHEN days_left <= 30 THEN '30'
                     WHEN days_left <= 60 THEN '60' ELSE '90' END AS tier FROM due),
w AS (SELECT * FROM (VALUES ('expired'), ('30'), ('60'), ('90')) v(tier))
SELECT w.tier, CAST(count(t.document_id) AS BIGINT) AS documents,
       CAST(count(DISTINCT t.email) AS BIGINT) AS recipients,
       CAST(count(t.document_id) FILTER (WHERE {reject}) AS BIGINT) AS rejects
FROM w LEFT JOIN t ON w.tier = t.tier GROUP BY w.tier""",
    }
