"""Ranking jobs against their reference SQL over the stored tables."""

from __future__ import annotations

import pytest

from moodrank.plans import profiling as PP
from moodrank.plans import ranking as R
from moodrank.plans import ranking_sql as RS
from tests.conftest import assert_matches_sql

CASES = [
    (R.relevance_label, RS.RELEVANCE_LABEL_SQL, ["srch_id", "prop_id"]),
    (R.unlog_price, RS.UNLOG_PRICE_SQL, ["srch_id", "prop_id"]),
    (R.fill_from_column, RS.FILL_FROM_COLUMN_SQL, ["srch_id", "prop_id"]),
    (R.row_totals, RS.ROW_TOTALS_SQL, ["srch_id", "prop_id"]),
    (R.calendar_features, RS.CALENDAR_FEATURES_SQL, ["srch_id"]),
    (R.group_stats, RS.GROUP_STATS_SQL, ["prop_id"]),
    (R.attach_group_stats, RS.ATTACH_GROUP_STATS_SQL, ["srch_id", "prop_id"]),
    (R.group_relative_price, RS.GROUP_RELATIVE_PRICE_SQL, ["srch_id", "prop_id"]),
    (R.rank_within_query, RS.RANK_WITHIN_QUERY_SQL, ["srch_id", "rank"]),
    (R.ndcg_per_query, RS.NDCG_PER_QUERY_SQL, ["srch_id"]),
    (R.preference_pairs, RS.PREFERENCE_PAIRS_SQL, ["srch_id", "prop_u", "prop_v"]),
    (R.lambda_gradients, RS.LAMBDA_GRADIENTS_SQL, ["srch_id", "prop_id"]),
    (PP.missing_profile, RS.MISSING_PROFILE_SQL, ["column"]),
    (R.holdout_split, RS.HOLDOUT_SPLIT_SQL, ["srch_id", "prop_id", "split"]),
    (R.sample_searches, RS.SAMPLE_SEARCHES_SQL, ["srch_id", "prop_id"]),
    (R.attach_features, RS.ATTACH_FEATURES_SQL, ["srch_id", "prop_id"]),
    (R.target_rate_encode, RS.TARGET_RATE_ENCODE_SQL, ["srch_id", "prop_id"]),
    (R.fill_nulls, RS.FILL_NULLS_SQL, ["srch_id", "prop_id", "split"]),
    (R.standardize, RS.STANDARDIZE_SQL, ["srch_id", "prop_id", "split"]),
    (R.click_rate_ranking, RS.CLICK_RATE_RANKING_SQL, ["srch_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, sf001, job, sql, key):
    assert_matches_sql(job(spark, sf001), duck, sql, key)
