"""Integrity checks and form reading against their expected-result SQL."""

import datetime as dt

import pytest

from lapsewatch import jobs
from lapsewatch.operators import quality as Q
from lapsewatch.sources import tables as TB
from tests import fixtures as FX
from tests.compare import assert_same
from tests.conftest import duck

CASES = {
    "check_not_null": Q.CHECK_NOT_NULL_SQL,
    "check_primary_keys": Q.CHECK_PRIMARY_KEYS_SQL,
    "check_foreign_keys": Q.CHECK_FOREIGN_KEYS_SQL,
    "check_unique_documents": Q.CHECK_UNIQUE_DOCUMENTS_SQL,
    "check_submissions": Q.CHECK_SUBMISSIONS_SQL,
    "integrity_report": Q.INTEGRITY_REPORT_SQL,
    "read_submissions": TB.READ_SUBMISSIONS_SQL,
    "scan_documents": TB.SCAN_DOCUMENTS_SQL,
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, scale, name):
    tables_dir = request.getfixturevalue(scale)
    n = assert_same(getattr(jobs, name)(spark, tables_dir), duck(tables_dir), CASES[name])
    assert n > 0


def test_invalid_rows_are_reported(spark):
    contacts = FX.CONTACTS + [(6, "No Mail", None)]
    persons = FX.PERSONS + [(10, "Ana Again", 1)]
    docs = FX.DOCUMENTS + [(120, 999, "Passport", dt.date(2025, 1, 1), None, None, False),
                           (121, 10, "Residence Card", dt.date(2026, 1, 1), None, None, False)]
    t = FX.tables(spark, contacts, persons, docs)
    assert [tuple(r) for r in Q.check_not_null(t.contacts, t.persons).collect()] == \
        [("household_contacts", "email", 6)]
    assert [tuple(r) for r in Q.check_primary_keys(t.contacts, t.persons, t.documents)
            .collect()] == [("staff_and_dep", 10, 2)]
    fk = {tuple(r) for r in Q.check_foreign_keys(t.contacts, t.persons, t.documents).collect()}
    assert fk == {("tracked_documents", 120, 999)}
    uniq = [tuple(r) for r in Q.check_unique_documents(t.documents).collect()]
    assert uniq == [(10, "Residence Card", 2, [100, 121])]


def test_scan_defaults_missing_expired_column(spark, tmp_path):
    old = FX.tables(spark).documents.drop("expired")
    path = str(tmp_path / "old.parquet")
    old.write.parquet(path)
    got = TB.scan_documents(spark, path=path)
    assert got.columns[-1] == "expired"
    assert {r.expired for r in got.collect()} == {False}


def test_form_dates(spark):
    # made-up typed dates covering each layout the form receives
    texts = [" 2025-01-09 ", "2023-02-30", "01/09/2025", "09.01.2025", "", None, "2024-13-01",
             "2024-02-29", "\t2024-06-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from lapsewatch.functions.text import parse_form_date
    got = [r[0] for r in df.select(parse_form_date(df.t)).collect()]
    assert got == [dt.date(2025, 1, 9), None, None, None, None, None, None,
                   dt.date(2024, 2, 29), dt.date(2024, 6, 1)]
