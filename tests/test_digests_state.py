"""Line, digest, counter and state jobs against their expected-result SQL."""

import pytest

from lapsewatch import jobs
from lapsewatch.operators import digest as D
from lapsewatch.operators import selection as S
from lapsewatch.operators import state as ST
from lapsewatch.plans import alerts as AL
from tests.compare import assert_same
from tests.conftest import duck

SQL = {**D.expected_sql(S.DUE_ALERTS_SQL, S.DUE_ALERTS_THREE_TIER_SQL),
       **ST.expected_sql(S.DUE_ALERTS_SQL, S.DUE_ALERTS_THREE_TIER_SQL),
       **AL.expected_sql(S.DUE_ALERTS_SQL)}

NAMES = ["alert_lines", "alert_lines_three_tier", "digests", "digests_three_tier",
         "order_digests", "stamp_alerts", "stamp_alerts_three_tier", "mark_expired",
         "delivered_alerts", "undelivered_digests", "run_summary", "due_tier_counts"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, scale, name):
    tables_dir = request.getfixturevalue(scale)
    n = assert_same(getattr(jobs, name)(spark, tables_dir), duck(tables_dir), SQL[name])
    assert n > 0
