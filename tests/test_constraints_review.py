"""Schema enforcement, stamp repair and the review queue."""

import uuid

import pytest
from lapsewatch.operators import quality as Q
from lapsewatch.operators import selection as SEL
from lapsewatch.plans import constraints as CO
from lapsewatch.session import checkpoint_root
from lapsewatch.sources import tables as TB


def test_enforced_tables_pass_every_check(spark, odd):
    folder = f"{checkpoint_root(spark)}/tests/enforced/{uuid.uuid4().hex}"
    before = TB.scan_tables(spark, odd)
    refused = CO.enforce_schema(spark, before, folder)
    t = TB.scan_tables(spark, folder)
    assert Q.check_not_null(t.contacts, t.persons).isEmpty()
    assert Q.check_primary_keys(t.contacts, t.persons, t.documents).isEmpty()
    assert Q.check_foreign_keys(t.contacts, t.persons, t.documents).isEmpty()
    assert Q.check_unique_documents(t.documents).isEmpty()
    kept = t.contacts.count() + t.persons.count() + t.documents.count()
    assert kept + refused.count() == (before.contacts.count() + before.documents.count()
                                      + SEL.unique_persons(before.persons).count())
