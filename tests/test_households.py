"""Moves to new households and renewal timing against their expected-result SQL."""

import pytest

from lapsewatch import jobs
from lapsewatch.plans import households as HH
from tests.compare import assert_same
from tests.conftest import duck


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_renewal_timing(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert assert_same(jobs.renewal_timing(spark, folder), duck(folder), HH.RENEWAL_TIMING_SQL) > 0


def test_renewal_timing_counts_days_in_utc(spark, odd):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert_same(jobs.renewal_timing(spark, odd), duck(odd), HH.RENEWAL_TIMING_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_moves(spark, request, scale):
    folder = request.getfixturevalue(scale)
    moves = jobs.move_to_new_household(spark, folder).cache()
    assert_same(moves.drop("household_contact_id"), duck(folder), HH.NEW_HOUSEHOLD_MOVES_SQL)
    stored = spark.read.parquet(f"{folder}/household_contacts.parquet")
    assert moves.join(stored, "household_contact_id").count() == 0
    assert moves.select("email").distinct().count() == \
        moves.select("email", "household_contact_id").distinct().count() == \
        moves.select("household_contact_id").distinct().count()
