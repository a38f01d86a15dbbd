"""Recognising households: misspelt forms, old addresses and duplicate records."""

import re
from collections import defaultdict

import pytest

from lapsewatch import jobs
from lapsewatch.operators import quality as Q
from lapsewatch.operators import recipients as RC
from lapsewatch.operators.similar import match_similar_contacts
from lapsewatch.plans import merging as MG
from lapsewatch.plans.households import valid_lines
from lapsewatch.sources import schemas as S
from lapsewatch.sources import tables as TB
from tests.compare import assert_same
from tests.conftest import data_dir, duck


def folded(text):
    return None if text is None else re.sub(r"^\s+|\s+$", "", text, flags=re.A).lower()


def one_apart(a, b):
    if not a or not b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_similar_contacts_equal_all_pairs(spark):
    contacts = TB.scan_contacts(spark, data_dir("sf0.001"))
    lines = TB.read_raw_submissions(spark, TB.submissions_path(data_dir("sf0.001")))
    found = {tuple(r) for r in match_similar_contacts(contacts, lines).collect()}
    pairs = {(folded(r.contact_name), folded(r.contact_email)) for r in lines.collect()}
    expected = {(n, e, *c, one_apart(n, folded(c.name)), one_apart(e, folded(c.email)))
                for c in contacts.collect() for n, e in pairs
                if one_apart(n, folded(c.name)) or one_apart(e, folded(c.email))}
    assert found == expected


def test_similar_contacts_by_kind_of_error(spark):
    names = ["Okafor", "Okafar", "Okafr", "Okaffor", "okafor ", "Okafro", "Ŏkafor", "", " ", None, "O", "X"]
    contacts = spark.createDataFrame([(i, n, None) for i, n in enumerate(names)], S.CONTACTS)
    lines = spark.createDataFrame([("OKAFOR", None), (" okafor", None), ("", "a"), ("p", "")],
                                  "contact_name string, contact_email string")
    hits = sorted((r.probe_name, r.household_contact_id) for r in
                  match_similar_contacts(contacts, lines).collect())
    assert hits == [("okafor", 1), ("okafor", 2), ("okafor", 3), ("okafor", 6), ("p", 10), ("p", 11)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recipient_history(spark, scale):
    folder = data_dir(scale)
    assert assert_same(jobs.alert_recipient_history(spark, folder), duck(folder),
                       RC.expected_sql(Q.CHECK_SUBMISSIONS_SQL)) > 0


def plain_households(contacts, persons, lines):
    """Records by household, from every pair of texts that two records share."""
    def same(text):
        return re.sub(r"\s+", " ", folded(text) or "", flags=re.A)

    facts = defaultdict(lambda: (set(), set(), set()))
    for c in contacts:
        facts["contact", c.household_contact_id][0].add(same(c.name))
        facts["contact", c.household_contact_id][1].add(same(c.email))
    for p in persons:
        if ("contact", p.household_contact_id) in facts:
            facts["contact", p.household_contact_id][2].add(same(p.name))
    for r in lines:
        for kept, text in zip(facts["submission", r.submission_id],
                              (r.contact_name, r.contact_email, r.person_name)):
            kept.add(same(text))
    group, holders = {r: r for r in facts}, {}

    def root(record):
        while group[record] != record:
            record = group[record]
        return record

    for record, (names, emails, members) in facts.items():
        for name in names - {""}:
            for key in [*((name, 0, e) for e in emails - {""}), *((name, 1, m) for m in members - {"", name})]:
                group[root(record)] = root(holders.setdefault(key, record))
    together = defaultdict(list)
    for record in facts:
        together[root(record)].append(record)
    return {(*record, *(min((i for kind, i in records if kind == k), default=None) for k in MG.KINDS))
            for records in together.values() for record in records}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_households(spark, tmp_path, scale):
    t = TB.scan_tables(spark, data_dir(scale))
    raw = TB.read_raw_submissions(spark, TB.submissions_path(data_dir(scale)))
    records = MG.merge_households(t, raw, str(tmp_path / "next"))
    found = [tuple(r) for r in records.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_households(t.contacts.collect(), t.persons.collect(),
                                          valid_lines(raw).collect())
    contacts = TB.scan_contacts(spark, str(tmp_path / "next"))
    persons = TB.scan_persons(spark, str(tmp_path / "next"))
    merged = {r[1]: r[2] for r in found if r[0] == "contact"}
    assert {c.household_contact_id for c in contacts.collect()} == set(merged.values())
    people = t.persons.select("personal_id", "name", "household_contact_id").collect()
    assert sorted(map(str, map(tuple, persons.collect()))) == sorted(
        str((i, name, merged.get(home, home))) for i, name, home in people)
