"""Integrity counts kept up from changes against the report over whole tables."""

import datetime as dt

from pyspark.sql import functions as F

from lapsewatch import jobs
from lapsewatch.operators import integrity_changes as IC
from lapsewatch.operators import quality as Q
from lapsewatch.sources import schemas as S
from lapsewatch.sources import tables as TB
from tests import fixtures as FX

DAY = dt.date(2025, 1, 1)
NOON = dt.datetime(2024, 5, 1, 12)


def counts(df):
    return {(r.table_name, r.rule): r.violations for r in df.collect()}


def line(number, person, date):
    """A form line, made up for the test."""
    return (1, number, NOON, NOON, "Ana Rivera", "Rivera", "rivera@example.org", person, "Passport", date, None, None)


def test_equals_the_report_after_each_change(spark, tmp_path):
    contacts, persons, documents = list(FX.CONTACTS), list(FX.PERSONS), list(FX.DOCUMENTS)
    lines = [line(1, "Ana", "2025-01-01"), line(2, None, "2025-01-01"), line(2, None, "2025-01-01")]

    def state():
        t = FX.tables(spark, contacts, persons, documents)
        return {"contacts": t.contacts, "persons": t.persons, "documents": t.documents,
                "lines": spark.createDataFrame(lines, S.SUBMISSIONS)}

    def load():
        pass

    def lose_a_household():
        contacts.remove(FX.CONTACTS[0])
        contacts.extend([(6, None, None), (None, "No Id", None)])

    def repeat_people():
        persons.extend([FX.PERSONS[0], FX.PERSONS[0], (60, None, 99), (60, None, 99), (None, "No Id", 99)])

    def repeat_documents():
        documents.extend([(120, 999, "Passport", DAY, None, None, False), (100, 10, "Residence Card", DAY, None, None, None),
                          (None, 999, "Passport", DAY, None, None, False)])
        lines.append(line(3, "Luz", "2025-13-01"))

    def mend():
        contacts.append(FX.CONTACTS[0])
        persons.remove(FX.PERSONS[0])
        persons.remove((60, None, 99))
        persons.append((999, "Found", None))
        del documents[-1], lines[1]

    def mend_the_rest():
        persons.remove(FX.PERSONS[0])
        persons.remove((60, None, 99))
        del documents[-1], lines[1]
        lines[-1] = line(3, "Luz", "2025-12-01")

    store, before, seen = str(tmp_path / "store"), {}, []
    for step in (load, lose_a_household, repeat_people, repeat_documents, mend, mend_the_rest):
        step()
        after = state()
        changed = {name: IC.signed_changes(rows, before.get(name)) for name, rows in after.items()}
        assert IC.commit_changes(spark, store, step.__name__, **changed)
        assert not IC.commit_changes(spark, store, step.__name__, **changed)
        seen.append(counts(IC.report(spark, store)))
        assert seen[-1] == counts(Q.integrity_report(**after)), step.__name__
        before = after
    assert len({tuple(sorted(s.items())) for s in seen}) == len(seen)


def test_an_empty_store_and_an_empty_batch_have_no_violations(spark, tmp_path):
    store = str(tmp_path / "store")
    assert set(counts(IC.report(spark, store)).values()) == {0}
    IC.commit_changes(spark, store, "none", contacts=IC.signed_changes(FX.tables(spark).contacts.limit(0)))
    assert set(counts(IC.report(spark, store)).values()) == {0}


def test_follows_loaded_forms(spark, odd):
    t = TB.scan_tables(spark, odd)
    want = Q.integrity_report(t.contacts, t.persons, jobs.upsert_documents(spark, odd),
                              TB.read_raw_submissions(spark, TB.submissions_path(odd)))
    assert counts(jobs.integrity_changes(spark, odd)) == counts(want)


def test_more_rows_are_summed_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(IC, "ROWS_PER_TASK", 100)
    people = spark.range(1000).selectExpr("id AS personal_id", "'Ana' AS name", "id AS household_contact_id")
    counts_of = IC.key_counts(persons=IC.signed_changes(people))
    sizes = counts_of.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 3000 and max(r["count"] for r in sizes) < 300
