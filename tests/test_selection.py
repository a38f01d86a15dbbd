"""Selection jobs against their expected-result SQL, on the sf0.01 and odd tables."""

import pytest

from lapsewatch import jobs
from lapsewatch.operators import selection as S
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (jobs.due_alerts, S.DUE_ALERTS_SQL),
    (jobs.due_alerts_three_tier, S.DUE_ALERTS_THREE_TIER_SQL),
    (jobs.due_documents, S.DUE_DOCUMENTS_SQL),
    (jobs.due_expired, S.DUE_EXPIRED_SQL),
    (jobs.due_30, S.DUE_30_SQL),
    (jobs.due_urgent, S.DUE_URGENT_SQL),
    (jobs.due_60, S.DUE_60_SQL),
    (jobs.due_90, S.DUE_90_SQL),
    (jobs.cooldown_elapsed, S.COOLDOWN_ELAPSED_SQL),
    (jobs.alert_tiers, S.ALERT_TIERS_SQL),
    (jobs.attach_recipients, S.ATTACH_RECIPIENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, scale, job, sql):
    tables_dir = request.getfixturevalue(scale)
    n = assert_same(job(spark, tables_dir), duck(tables_dir), sql)
    assert n > 0
