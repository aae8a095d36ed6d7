"""Log, listening-count and record-linkage jobs against their check SQL."""

from __future__ import annotations

import pytest

from quarry.plans import linkage as k
from quarry.plans import logs as lg
from quarry.plans import music as mu

from .oracle import assert_same, duck

CASES = [
    (lg.log_time_level, lg.LOG_TIME_LEVEL_SQL),
    (lg.log_level_hourly_counts, lg.LOG_LEVEL_HOURLY_COUNTS_SQL),
    (lg.log_malformed_quarantine, lg.LOG_MALFORMED_QUARANTINE_SQL),
    (lg.log_ingest_parsed, lg.LOG_INGEST_PARSED_SQL),
    (lg.log_error_rate_by_component, lg.LOG_ERROR_RATE_BY_COMPONENT_SQL),
    (mu.plays_parse, mu.PLAYS_PARSE_SQL),
    (mu.artist_alias_parse, mu.ALIAS_PARSE_SQL),
    (mu.artist_names_parse, mu.ARTIST_NAMES_PARSE_SQL),
    (mu.artist_lines_quarantine, mu.ARTIST_LINES_QUARANTINE_SQL),
    (mu.plays_canonical, mu.PLAYS_CANONICAL_SQL),
    (mu.user_play_totals, mu.USER_PLAY_TOTALS_SQL),
    (mu.artist_top_plays, mu.ARTIST_TOP_PLAYS_SQL),
    (mu.artist_name_conflicts, mu.ARTIST_NAME_CONFLICTS_SQL),
    (mu.plays_describe, mu.PLAYS_DESCRIBE_SQL),
    (mu.artist_alias_closure, mu.ARTIST_ALIAS_CLOSURE_SQL),
    (k.match_scores_profile, k.MATCH_SCORES_PROFILE_SQL),
    (k.match_scores_profile_by_label, k.MATCH_SCORES_PROFILE_BY_LABEL_SQL),
    (k.match_scores_unpivot, k.MATCH_SCORES_UNPIVOT_SQL),
    (k.match_rule_confusion, k.MATCH_RULE_CONFUSION_SQL),
    (k.match_feature_delta, k.MATCH_FEATURE_DELTA_SQL),
    (k.match_entity_clusters, k.MATCH_ENTITY_CLUSTERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_text_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)
