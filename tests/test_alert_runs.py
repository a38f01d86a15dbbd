"""Golden and property tests of the alert cycle jobs."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from lapsewatch.functions import rules as R
from lapsewatch.operators import digest as D
from lapsewatch.operators import selection as SEL
from lapsewatch.operators import state as ST
from lapsewatch.plans import alerts as AL
from lapsewatch.session import checkpoint_root
from lapsewatch.sources import tables as TB
from tests import fixtures as FX

AS_OF = "2024-06-01"


def _folder(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}/{uuid.uuid4().hex}"


def test_due_set_and_three_tier_messages(spark):
    t = FX.tables(spark)
    due = SEL.due_alerts(t.documents, t.persons, t.contacts, AS_OF, R.THREE_TIER)
    assert sorted(r.document_id for r in due.collect()) == [100, 101, 102, 104, 105, 106]
    run = AL.alert_run(spark, t, AS_OF, _folder(spark, "three"), profile=R.THREE_TIER,
                       sender="desk@example.org")
    box = {r.email: r for r in spark.read.parquet(run.outbox_path).collect()}
    assert set(box) == {"chen@example.org", "okafor@example.org", "rivera@example.org"}
    assert box["chen@example.org"].subject == "URGENT: Documents Expiring Soon!"
    assert box["okafor@example.org"].subject == "Documents Expiring Soon!"
    assert box["chen@example.org"].body == (
        "The following documents require your attention:\n\n"
        "Bo Chen - Residence Card (Expires: 2024-07-01, 30 days left URGENT!)\n"
        "Cy Chenoweth - U.S. Passport (Expires: 2024-07-16, 45 days left)\n\n"
        "Please take action to renew these documents before they expire.")
    assert list(box["rivera@example.org"].document_ids) == [100, 101, 102]
    assert "Ana Rivera - Residence Card (Expires: 2024-05-29, -3 days left URGENT!)" in \
        box["rivera@example.org"].body
    assert "Luz Rivera - Driver's License (Expires: 2024-06-02, 1 days left URGENT!)" in \
        box["rivera@example.org"].body
    state = {r.document_id: r for r in spark.read.parquet(run.documents_path).collect()}
    kinds = {i: state[i].last_alert_type for i in (100, 101, 102, 104, 105, 106)}
    assert kinds == {100: 30, 101: 90, 102: 30, 104: 30, 105: 60, 106: 90}
    assert all(state[i].last_alert_sent == dt.date(2024, 6, 1) for i in kinds)
    assert not any(state[i].expired for i in kinds)
    assert state[103].last_alert_sent == dt.date(2024, 5, 29)


def test_four_tier_run_expired_and_rerun(spark):
    t = FX.tables(spark)
    folder = _folder(spark, "four")
    run = AL.alert_run(spark, t, AS_OF, folder)
    box = {r.email: r for r in spark.read.parquet(run.outbox_path).collect()}
    assert box["rivera@example.org"].subject.startswith("ACTION REQUIRED")
    assert "Ana Rivera - Residence Card (Expired: 2024-05-29, 3 days ago)" in \
        box["rivera@example.org"].body
    state = {r.document_id: r for r in spark.read.parquet(run.documents_path).collect()}
    assert state[100].expired is True and state[100].last_alert_type is None
    assert state[100].last_alert_sent == dt.date(2024, 6, 1)
    assert spark.read.parquet(run.documents_path).count() == len(FX.DOCUMENTS)
    # the same run again on the written state finds nothing
    assert AL.rerun_due(spark, t, run, AS_OF).count() == 0
    # a retry of the first run yields the same message ids
    again = AL.alert_run(spark, t, AS_OF, _folder(spark, "four-retry"))
    def ids(path):
        return sorted(r.message_id for r in spark.read.parquet(path).collect())
    assert ids(run.outbox_path) == ids(again.outbox_path)


def test_rejects_are_not_sent_or_stamped(spark):
    docs = FX.DOCUMENTS + [(110, 40, None, dt.date(2024, 6, 10), None, None, False)]
    t = FX.tables(spark, documents=docs)
    run = AL.alert_run(spark, t, AS_OF, _folder(spark, "rejects"))
    rejects = [r.document_id for r in spark.read.parquet(run.rejects_path).collect()]
    assert rejects == [110]
    box = spark.read.parquet(run.outbox_path)
    assert box.filter(F.array_contains("document_ids", 110)).count() == 0
    state = {r.document_id: r for r in spark.read.parquet(run.documents_path).collect()}
    assert state[110].last_alert_sent is None
    rerun = AL.rerun_due(spark, t, run, AS_OF)
    assert [r.document_id for r in rerun.collect()] == [110]


def test_nothing_due_writes_nothing(spark):
    docs = [(1, 10, "Passport", dt.date(2030, 1, 1), None, None, False)]
    run = AL.alert_run(spark, FX.tables(spark, documents=docs), AS_OF,
                       _folder(spark, "empty"))
    assert not run.wrote and run.outbox_path is None


def test_delivered_stamps_only_delivered(spark):
    t = FX.tables(spark)
    run = AL.alert_run(spark, t, AS_OF, _folder(spark, "send"), stamp="delivered")
    assert run.documents_path is None
    receipts = spark.createDataFrame(
        [(1, dt.date(2024, 6, 1), "chen@example.org", 1, dt.datetime(2024, 6, 1, 1), False, "x"),
         (2, dt.date(2024, 6, 1), "rivera@example.org", 1, dt.datetime(2024, 6, 1, 1), True, None),
         (3, dt.date(2024, 6, 1), "okafor@example.org", 1, dt.datetime(2024, 6, 1, 1), None, None)],
        "receipt_id long, as_of date, email string, attempt int, attempted_at timestamp, "
        "delivered boolean, error string")
    path = AL.confirm_deliveries(spark, t, run, receipts, AS_OF, _folder(spark, "confirm"))
    state = TB.scan_documents(spark, path=path)
    stamped = sorted(r.document_id for r in state.filter(
        F.col("last_alert_sent") == F.lit(dt.date(2024, 6, 1))).collect())
    assert stamped == [100, 101, 102]
    # the next run retries the failed recipient's documents
    nxt = SEL.due_alerts(state, t.persons, t.contacts, AS_OF)
    assert {104, 105, 106} <= {r.document_id for r in nxt.collect()}


def _brute_backfill(spark, t, days, profile):
    """Day loop of due_alerts and stamp_alerts on the full tables."""
    docs = t.documents
    out = []
    for day in days:
        due = ST.stampable(SEL.due_alerts(docs, t.persons, t.contacts, day, profile))
        rows = due.select("document_id", "email", R.alert_window(F.col("days_left"))
                          .alias("tier")).collect()
        out += [(day, r.document_id, r.tier, r.email) for r in rows]
        docs = spark.createDataFrame(ST.stamp_alerts(docs, due, day, profile).collect(), docs.schema)
    return sorted(out), sorted(tuple(r) for r in docs.collect())


@pytest.mark.parametrize("profile", R.PROFILES)
def test_backfill_matches_day_loop_and_resumes(spark, profile):
    docs = FX.DOCUMENTS + [(111, 20, "Work Permit", dt.date(2024, 8, 20), None, None, None),
                           (112, 30, "Visa", dt.date(2024, 9, 5), None, None, False),
                           (113, 40, None, dt.date(2024, 6, 3), None, None, False)]
    t = FX.tables(spark, documents=docs)
    days = [dt.date(2024, 6, 1) + dt.timedelta(days=i) for i in range(20 if profile == R.FOUR_TIER else 9)]
    start, end = days[0], days[-1]
    want_alerts, want_docs = _brute_backfill(spark, t, days, profile)
    folder = _folder(spark, "backfill")
    alerts_path, docs_path = AL.alert_backfill(spark, t, start, end, folder, profile=profile)
    got = sorted((r.run_date, r.document_id, r.tier, r.email)
                 for r in spark.read.parquet(alerts_path).collect())
    assert got == want_alerts
    assert sorted(tuple(r) for r in TB.scan_documents(spark, path=docs_path).collect()) == want_docs
    # weekly repeats in the urgent windows, once for 60 and 90
    per_doc = {}
    for day, doc, tier, _ in got:
        per_doc.setdefault((doc, tier), []).append(day)
    for (doc, tier), seen in per_doc.items():
        if tier in ("60", "90"):
            assert len(seen) == 1
        else:
            assert all((b - a).days >= 7 for a, b in zip(seen, seen[1:]))
    # a second call on the same folder resumes from committed days
    alerts2, _ = AL.alert_backfill(spark, t, start, end, folder, profile=profile)
    assert alerts2 == alerts_path
    assert sorted(tuple(r) for r in spark.read.parquet(alerts2).collect()) == \
        sorted(tuple(r) for r in spark.read.parquet(alerts_path).collect())


def test_backfill_goes_on_after_a_stop_midway(spark, monkeypatch):
    t = FX.tables(spark)
    start, end, folder = dt.date(2024, 6, 1), dt.date(2024, 6, 18), _folder(spark, "stopped")
    fresh = AL._fresh

    def stopping(session, base, name):
        if name == "from_day_0008":
            raise InterruptedError(name)
        return fresh(session, base, name)

    with monkeypatch.context() as patch:
        patch.setattr(AL, "_fresh", stopping)
        with pytest.raises(InterruptedError):
            AL.alert_backfill(spark, t, start, end, folder)
    resumed = AL.alert_backfill(spark, t, start, end, folder)
    whole = AL.alert_backfill(spark, t, start, end, _folder(spark, "whole"))
    for got, want in zip(resumed, whole):
        assert sorted(map(str, spark.read.parquet(got).collect())) == \
            sorted(map(str, spark.read.parquet(want).collect()))
    with pytest.raises(ValueError):
        AL.alert_backfill(spark, t, start, end + dt.timedelta(days=1), folder)


@pytest.mark.parametrize("page_lines", [1, 3, 50])
def test_outbox_pages_hold_the_whole_outbox(spark, sf001, page_lines):
    t = TB.scan_tables(spark, sf001)
    run = AL.alert_run(spark, t, AS_OF, _folder(spark, "outbox"))
    whole = {r.email: r for r in spark.read.parquet(run.outbox_path).collect()}
    path = AL.alert_outbox_pages(spark, t, AS_OF, _folder(spark, "pages"), page_lines=page_lines)
    pages = {}
    for row in spark.read.parquet(path).orderBy("email", "page").collect():
        pages.setdefault(row.email, []).append(row)
    assert pages.keys() == whole.keys()
    for email, parts in pages.items():
        assert [i for p in parts for i in p.document_ids] == whole[email].document_ids
        assert [p.page for p in parts] == list(range(1, parts[0].pages + 1))
        assert all(p.lines == page_lines for p in parts[:-1])
        if len(parts) == 1:
            assert (parts[0].subject, parts[0].body) == (whole[email].subject, whole[email].body)
        else:
            assert parts[0].subject.endswith(f" (1/{len(parts)})")
    ids = [p.message_id for parts in pages.values() for p in parts]
    assert len(set(ids)) == len(ids)


def test_a_run_in_pages_sends_and_stamps_the_same_documents(spark):
    t = FX.tables(spark)
    whole = AL.alert_run(spark, t, AS_OF, _folder(spark, "whole"))
    paged = AL.alert_run(spark, t, AS_OF, _folder(spark, "paged"), page_lines=1)
    sent = [[r.document_ids for r in spark.read.parquet(run.outbox_path).collect()] for run in (whole, paged)]
    assert max(map(len, sent[0])) > 1 and all(len(ids) == 1 for ids in sent[1])
    assert sorted(sum(sent[0], [])) == sorted(sum(sent[1], []))
    after = [sorted(map(str, spark.read.parquet(run.documents_path).collect())) for run in (whole, paged)]
    assert after[0] == after[1]
