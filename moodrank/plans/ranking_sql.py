"""Reference SQL (DuckDB dialect) for the ranking jobs.

Each constant computes the same table as the job of the same name in
:mod:`moodrank.plans.ranking`, written as plain SQL over the stored
``impressions`` table.  The holdout split orders searches by
``md5('<seed>:<srch_id>')``, the same seeded order the job uses, so split
membership agrees exactly.  They are used as test oracles.
"""

from __future__ import annotations

from moodrank.sources.tables import IMPRESSION_SCHEMA

SEED = 42

_UNIQUE = """
imp AS (
  SELECT * FROM impressions
  QUALIFY row_number() OVER (PARTITION BY srch_id, prop_id ORDER BY srch_id) = 1
)"""

_RELEVANCE = "greatest(click_bool, 5 * booking_bool)"

# Test, train and train_sample rows of the 10/90 split, historical price unlogged.
_SPLIT = f"""
{_UNIQUE},
keys AS (SELECT DISTINCT srch_id FROM imp),
ranked AS (
  SELECT srch_id, row_number() OVER (ORDER BY md5('{SEED}:' || CAST(srch_id AS VARCHAR)), srch_id) AS rn,
         count(*) OVER () AS g
  FROM keys
),
test_keys AS (SELECT srch_id FROM ranked WHERE rn <= floor(0.1 * g)),
train_keys AS (SELECT srch_id FROM keys WHERE srch_id NOT IN (SELECT srch_id FROM test_keys)),
sample_ranked AS (
  SELECT srch_id, row_number() OVER (ORDER BY md5('{SEED}:sample:' || CAST(srch_id AS VARCHAR)), srch_id) AS rn,
         count(*) OVER () AS t
  FROM train_keys
),
sample_keys AS (SELECT srch_id FROM sample_ranked WHERE rn <= floor(0.1 * t)),
unlogged AS (
  SELECT * REPLACE (CASE WHEN prop_log_historical_price = 0 THEN 0.0 ELSE exp(prop_log_historical_price) END AS prop_log_historical_price)
  FROM imp
),
split AS (
  SELECT *, 'test' AS split FROM unlogged WHERE srch_id IN (SELECT srch_id FROM test_keys)
  UNION ALL
  SELECT *, 'train' AS split FROM unlogged WHERE srch_id IN (SELECT srch_id FROM train_keys)
  UNION ALL
  SELECT *, 'train_sample' AS split FROM unlogged WHERE srch_id IN (SELECT srch_id FROM sample_keys)
),
train AS (SELECT * FROM split WHERE split = 'train'),
test AS (SELECT * FROM split WHERE split = 'test')"""

RELEVANCE_LABEL_SQL = f"""
WITH {_UNIQUE}
SELECT srch_id, prop_id, {_RELEVANCE} AS relevance FROM imp
"""

UNLOG_PRICE_SQL = f"""
WITH {_UNIQUE}
SELECT srch_id, prop_id,
       CASE WHEN prop_log_historical_price = 0 THEN 0.0 ELSE exp(prop_log_historical_price) END AS prop_log_historical_price
FROM imp
"""

FILL_FROM_COLUMN_SQL = f"""
WITH {_UNIQUE}
SELECT srch_id, prop_id,
       CASE WHEN prop_log_historical_price = 0 THEN price_usd ELSE exp(prop_log_historical_price) END AS hist
FROM imp
"""

ROW_TOTALS_SQL = f"""
WITH {_UNIQUE}
SELECT srch_id, prop_id,
  {" + ".join(f"coalesce(comp{i}_rate, 0)" for i in range(1, 9))} AS comp_rate_sum,
  {" + ".join(f"coalesce(comp{i}_inv, 0)" for i in range(1, 9))} AS comp_inv_sum,
  {" + ".join(f"coalesce(comp{i}_rate_percent_diff, 0)" for i in range(1, 9))} AS comp_diff_sum
FROM imp
"""

CALENDAR_FEATURES_SQL = f"""
WITH {_UNIQUE}
SELECT srch_id, hour(min(date_time)) AS hour, isodow(min(date_time)) - 1 AS weekday, CAST(min(date_time) AS DATE) AS date
FROM imp GROUP BY srch_id
"""


def _stats(value: str, key: str, minimum: int) -> str:
    big = f"count(*) > {minimum}"
    return (
        f"CASE WHEN {big} THEN avg({value}) END AS {value}_mean_by_{key}, "
        f"CASE WHEN {big} THEN stddev_pop({value}) END AS {value}_std_by_{key}, "
        f"CASE WHEN {big} THEN quantile_cont({value}, 0.5) END AS {value}_median_by_{key}"
    )


GROUP_STATS_SQL = f"""
WITH {_UNIQUE}
SELECT prop_id, {_stats("prop_location_score2", "prop_id", 10)}, {_stats("price_usd", "prop_id", 10)},
       {_stats("prop_starrating", "prop_id", 10)}
FROM imp GROUP BY prop_id
"""

ATTACH_GROUP_STATS_SQL = f"""
WITH {_UNIQUE},
s AS (SELECT srch_id, {_stats("price_usd", "srch_id", 10)} FROM imp GROUP BY srch_id)
SELECT imp.srch_id, prop_id, price_usd, price_usd_mean_by_srch_id, price_usd_std_by_srch_id, price_usd_median_by_srch_id
FROM imp JOIN s USING (srch_id)
"""

GROUP_RELATIVE_PRICE_SQL = f"""
WITH {_UNIQUE},
s AS (
  SELECT srch_id, avg(price_usd) AS m, quantile_cont(price_usd, 0.5) AS d, stddev_pop(price_usd) AS sd
  FROM imp GROUP BY srch_id
),
r AS (
  SELECT imp.srch_id, prop_id, price_usd AS p,
         CASE WHEN prop_log_historical_price = 0 THEN 0.0 ELSE exp(prop_log_historical_price) END AS h, m, d, sd
  FROM imp JOIN s USING (srch_id)
)
SELECT srch_id, prop_id,
  p / nullif(m, 0) AS price_div_mean, p / nullif(d, 0) AS price_div_median, (p - m) / nullif(sd, 0) AS price_z,
  h / nullif(m, 0) AS hist_div_mean, h / nullif(d, 0) AS hist_div_median, (h - m) / nullif(sd, 0) AS hist_z
FROM r
"""

_DEFAULT_SCORE = "coalesce(prop_review_score, 0) + prop_location_score1"

RANK_WITHIN_QUERY_SQL = f"""
WITH {_UNIQUE},
r AS (
  SELECT srch_id, prop_id, {_DEFAULT_SCORE} AS score,
         row_number() OVER (PARTITION BY srch_id ORDER BY {_DEFAULT_SCORE} DESC, prop_id) AS rank
  FROM imp
)
SELECT srch_id, CAST(rank AS INTEGER) AS rank, prop_id, score FROM r WHERE rank <= 5
"""


def _ndcg(rows: str, score: str, k: int) -> str:
    """Per-search DCG, ideal DCG and NDCG@k of ``rows`` (with ``rel``) under ``score``."""
    return f"""
ndcg_ranked AS (
  SELECT srch_id, rel,
         row_number() OVER (PARTITION BY srch_id ORDER BY {score} DESC, prop_id) AS r,
         row_number() OVER (PARTITION BY srch_id ORDER BY rel DESC, prop_id) AS ir
  FROM {rows}
),
dcgs AS (
  SELECT srch_id,
         sum(CASE WHEN r <= {k} THEN (power(2, rel) - 1) / log2(r + 1) ELSE 0 END) AS dcg,
         sum(CASE WHEN ir <= {k} THEN (power(2, rel) - 1) / log2(ir + 1) ELSE 0 END) AS idcg
  FROM ndcg_ranked GROUP BY srch_id
)"""


NDCG_PER_QUERY_SQL = f"""
WITH {_UNIQUE},
scored AS (SELECT srch_id, prop_id, {_RELEVANCE} AS rel, {_DEFAULT_SCORE} AS score FROM imp),
{_ndcg("scored", "score", 38)}
SELECT srch_id, dcg, idcg, CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0 END AS ndcg FROM dcgs
"""

_PAIRS = f"""
rel AS (
  SELECT srch_id, prop_id, {_RELEVANCE} AS rel,
         row_number() OVER (PARTITION BY srch_id ORDER BY prop_id) - 1 AS pos
  FROM imp
),
ideal AS (
  SELECT srch_id, sum((power(2, rel) - 1) / log2(r + 1)) AS idcg
  FROM (SELECT srch_id, rel, row_number() OVER (PARTITION BY srch_id ORDER BY rel DESC) AS r FROM rel)
  GROUP BY srch_id
),
pairs AS (
  SELECT u.srch_id, u.prop_id AS prop_u, v.prop_id AS prop_v, u.rel AS rel_u, v.rel AS rel_v,
         u.pos AS pos_u, v.pos AS pos_v, i.idcg
  FROM rel u JOIN rel v ON u.srch_id = v.srch_id AND u.rel > v.rel
  JOIN ideal i ON i.srch_id = u.srch_id
)"""

PREFERENCE_PAIRS_SQL = f"""
WITH {_UNIQUE},
{_PAIRS}
SELECT srch_id, prop_u, prop_v, rel_u, rel_v, 1 AS sign, idcg FROM pairs
"""

LAMBDA_GRADIENTS_SQL = f"""
WITH {_UNIQUE},
{_PAIRS},
terms AS (
  SELECT srch_id, prop_u, prop_v, -0.5 AS g,
         CASE WHEN idcg > 0 THEN -0.5 * 100 * abs((power(2, rel_u - 1) - power(2, rel_v - 1))
              * (1 / log2(2 + pos_u) - 1 / log2(2 + pos_v))) / idcg ELSE 0 END AS l
  FROM pairs
),
ends AS (
  SELECT srch_id, prop_u AS prop_id, g, l FROM terms
  UNION ALL
  SELECT srch_id, prop_v AS prop_id, -g, -l FROM terms
),
sums AS (SELECT srch_id, prop_id, sum(g) AS ranknet, sum(l) AS lambdarank FROM ends GROUP BY srch_id, prop_id)
SELECT r.srch_id, r.prop_id, coalesce(s.ranknet, 0) AS ranknet, coalesce(s.lambdarank, 0) AS lambdarank
FROM rel r LEFT JOIN sums s ON r.srch_id = s.srch_id AND r.prop_id = s.prop_id
"""


def _missing_profile() -> str:
    numeric = {"double", "integer", "long"}
    parts = []
    for f in IMPRESSION_SCHEMA.fields:
        zero = f"count_if({f.name} = 0)" if f.dataType.typeName() in numeric else "0"
        parts.append(
            f"SELECT '{f.name}' AS column, count(*) AS rows, count_if({f.name} IS NULL) / count(*) AS null_share, "
            f"{zero} / count(*) AS zero_share FROM d"
        )
    return "WITH d AS (SELECT DISTINCT * FROM impressions)\n" + "\nUNION ALL\n".join(parts)


MISSING_PROFILE_SQL = _missing_profile()

HOLDOUT_SPLIT_SQL = f"""
WITH {_SPLIT}
SELECT srch_id, prop_id, split, prop_log_historical_price AS hist_price FROM split
"""

SAMPLE_SEARCHES_SQL = f"""
WITH {_UNIQUE},
keys AS (SELECT DISTINCT srch_id FROM imp),
ranked AS (
  SELECT srch_id, row_number() OVER (ORDER BY md5('{SEED}:' || CAST(srch_id AS VARCHAR)), srch_id) AS rn,
         count(*) OVER () AS g
  FROM keys
)
SELECT srch_id, prop_id FROM imp WHERE srch_id IN (SELECT srch_id FROM ranked WHERE rn <= floor(0.1 * g))
"""

ATTACH_FEATURES_SQL = f"""
WITH {_SPLIT},
by_prop AS (
  SELECT prop_id,
         CASE WHEN count(*) > 5 THEN avg(click_bool) END AS click_bool_mean_by_prop_id,
         CASE WHEN count(*) > 5 THEN avg(booking_bool) END AS booking_bool_mean_by_prop_id
  FROM train GROUP BY prop_id
),
by_dest AS (
  SELECT srch_destination_id, prop_id,
         CASE WHEN count(*) > 5 THEN avg(position) END AS position_mean_by_srch_destination_id_and_prop_id
  FROM train GROUP BY srch_destination_id, prop_id
)
SELECT t.srch_id, t.prop_id, p.click_bool_mean_by_prop_id, p.booking_bool_mean_by_prop_id,
       d.position_mean_by_srch_destination_id_and_prop_id
FROM test t
LEFT JOIN by_prop p ON p.prop_id = t.prop_id
LEFT JOIN by_dest d ON d.srch_destination_id = t.srch_destination_id AND d.prop_id = t.prop_id
"""

TARGET_RATE_ENCODE_SQL = f"""
WITH {_SPLIT},
rates AS (SELECT site_id, avg(click_bool) AS site_id_ctr, avg(booking_bool) AS site_id_btr FROM train GROUP BY site_id)
SELECT t.srch_id, t.prop_id, t.site_id, r.site_id_ctr, r.site_id_btr
FROM test t LEFT JOIN rates r ON r.site_id = t.site_id
"""

FILL_NULLS_SQL = f"""
WITH {_SPLIT},
m AS (SELECT avg(prop_location_score2) AS m FROM train)
SELECT srch_id, prop_id, split, coalesce(prop_location_score2, m.m) AS value
FROM split, m WHERE split IN ('train', 'test')
"""

STANDARDIZE_SQL = f"""
WITH {_SPLIT},
m AS (SELECT avg(price_usd) AS m, stddev_pop(price_usd) AS s FROM train)
SELECT srch_id, prop_id, split, (price_usd - m) / nullif(s, 0) AS z, m + s * ((price_usd - m) / nullif(s, 0)) AS back
FROM split, m WHERE split IN ('train', 'test')
"""

CLICK_RATE_RANKING_SQL = f"""
WITH {_SPLIT},
rates AS (SELECT prop_id, CASE WHEN count(*) > 5 THEN avg(click_bool) END AS rate FROM train GROUP BY prop_id),
scored AS (
  SELECT t.srch_id, t.prop_id, greatest(t.click_bool, 5 * t.booking_bool) AS rel, coalesce(r.rate, 0) AS score
  FROM test t LEFT JOIN rates r ON r.prop_id = t.prop_id
),
{_ndcg("scored", "score", 38)}
SELECT srch_id, CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0 END AS ndcg FROM dcgs
"""
