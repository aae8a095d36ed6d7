"""Member jobs against their check SQL at the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from quarry.plans import members as m

from .oracle import assert_same, duck

CASES = [
    (m.member_current_view, m.MEMBER_CURRENT_VIEW_SQL),
    (m.member_tier_as_of, m.MEMBER_TIER_AS_OF_SQL),
    (m.member_tier_monthly_changes, m.MEMBER_TIER_MONTHLY_CHANGES_SQL),
    (m.member_history_open_split, m.MEMBER_HISTORY_OPEN_SPLIT_SQL),
    (m.member_history_chain_check, m.MEMBER_HISTORY_CHAIN_CHECK_SQL),
    (m.member_snapshot_audit, m.MEMBER_SNAPSHOT_AUDIT_SQL),
    (m.merged_member_history, m.MERGED_HISTORY_SQL),
    (m.member_history_rebuild, m.MEMBER_HISTORY_REBUILD_SQL),
    (m.member_tier_stays, m.MEMBER_TIER_STAYS_SQL),
    (m.member_history_deliveries, m.MEMBER_HISTORY_DELIVERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_member_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)
