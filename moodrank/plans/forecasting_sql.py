"""Reference SQL (DuckDB dialect) for the forecasting jobs.

Each constant computes the same table as the job of the same name in
:mod:`moodrank.plans.forecasting`, written independently as plain SQL over
the stored tables registered as views (``readings``, ``forecast_files``).
They are used as test oracles.
"""

from __future__ import annotations

# Readings with re-sent copies removed, nulls dropped.
_UNIQUE_READINGS = """
unique_readings AS (
  SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1
),
valued AS (SELECT * FROM unique_readings WHERE value IS NOT NULL)"""


def _daily_mood_span(k: int, max_crop: int = 100) -> str:
    """Daily mood means, their core span and the gap-filled daily grid."""
    return f"""
daily_mood AS (
  SELECT subject_id, CAST(time AS DATE) AS day, avg(value) AS mood
  FROM valued WHERE variable = 'mood' GROUP BY 1, 2
),
numbered AS (
  SELECT subject_id, day, min(day) OVER (PARTITION BY subject_id) AS first_day FROM daily_mood
),
gaps AS (
  SELECT subject_id, first_day, (day - first_day) AS i,
         lead(day - first_day) OVER (PARTITION BY subject_id ORDER BY day) AS ni
  FROM numbered
),
gap_runs AS (
  SELECT *, coalesce(ni - i - 1 >= {k}, false) AS is_long,
         sum(CASE WHEN coalesce(ni - i - 1 >= {k}, false) THEN 1 ELSE 0 END)
           OVER (PARTITION BY subject_id ORDER BY i ROWS UNBOUNDED PRECEDING) AS gap_no
  FROM gaps
),
span_parts AS (
  SELECT subject_id, min(first_day) AS first_day, max(i) AS last_i,
         min(CASE WHEN is_long AND gap_no = 1 THEN i + 1 END) AS a1,
         min(CASE WHEN is_long AND gap_no = 1 THEN ni - 1 END) AS b1,
         min(CASE WHEN is_long AND gap_no = 2 THEN i + 1 END) AS a2
  FROM gap_runs GROUP BY subject_id
),
spans AS (
  SELECT subject_id, first_day,
         CASE WHEN a1 IS NULL OR a1 >= {max_crop} THEN 0 ELSE least(b1 + 1, {max_crop - 1 + k}) END AS s,
         CASE WHEN a1 IS NULL OR a1 >= {max_crop} THEN last_i ELSE coalesce(a2 - 1, last_i) END AS e
  FROM span_parts
),
grid AS (
  SELECT subject_id, CAST(first_day + CAST(g AS INTEGER) AS DATE) AS day, g - s AS slot
  FROM (SELECT subject_id, first_day, s, unnest(range(s, e + 1)) AS g FROM spans WHERE s <= e)
),
grid_mood AS (
  SELECT g.subject_id, g.day, g.slot, d.mood
  FROM grid g LEFT JOIN daily_mood d ON g.subject_id = d.subject_id AND g.day = d.day
),
known AS (
  SELECT *,
    last_value(CASE WHEN mood IS NOT NULL THEN slot END IGNORE NULLS)
      OVER (PARTITION BY subject_id ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_slot,
    last_value(mood IGNORE NULLS)
      OVER (PARTITION BY subject_id ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_val,
    first_value(CASE WHEN mood IS NOT NULL THEN slot END IGNORE NULLS)
      OVER (PARTITION BY subject_id ORDER BY slot ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_slot,
    first_value(mood IGNORE NULLS)
      OVER (PARTITION BY subject_id ORDER BY slot ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_val
  FROM grid_mood
),
filled_mood AS (
  SELECT subject_id, day, slot,
    coalesce(mood,
             CASE WHEN p_val IS NOT NULL AND n_val IS NOT NULL
                  THEN p_val + (n_val - p_val) * CAST(slot - p_slot AS DOUBLE) / CAST(n_slot - p_slot AS DOUBLE) END,
             p_val) AS mood
  FROM known
)"""


# One-lag mood rows of the daily mood panel and their 70/30 split.
_MOOD_SPLIT = """
kept AS (SELECT subject_id, day, mood FROM filled_mood WHERE mood IS NOT NULL),
lagged AS (
  SELECT subject_id, day, mood AS label,
         lag(mood) OVER (PARTITION BY subject_id ORDER BY day) AS mood_lag1,
         row_number() OVER (PARTITION BY subject_id ORDER BY day) - 1 AS r
  FROM kept
),
rows1 AS (SELECT * FROM lagged WHERE r >= 1),
positioned AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY day) - 1 AS position,
         count(*) OVER (PARTITION BY subject_id) AS n
  FROM rows1
),
split_rows AS (
  SELECT *, CASE WHEN position < round_even(0.7::DOUBLE * n, 0) THEN 'train' ELSE 'test' END AS split
  FROM positioned
),
train_mean AS (
  SELECT subject_id, avg(label) AS m FROM split_rows WHERE split = 'train' GROUP BY subject_id
)"""

BASELINE_FORECAST_RUN_SQL = f"""
WITH {_UNIQUE_READINGS},
{_daily_mood_span(5)},
{_MOOD_SPLIT}
SELECT subject_id, model, count(*) AS n_test, sqrt(avg(power(label - prediction, 2))) AS rmse
FROM (
  SELECT s.subject_id, 'mean' AS model, s.label, t.m AS prediction
  FROM split_rows s JOIN train_mean t USING (subject_id) WHERE s.split = 'test'
  UNION ALL
  SELECT subject_id, 'previous' AS model, label, mood_lag1 AS prediction
  FROM split_rows WHERE split = 'test'
)
GROUP BY subject_id, model
"""

EXTERNAL_FORECAST_SCORING_SQL = f"""
WITH {_UNIQUE_READINGS},
{_daily_mood_span(5)},
{_MOOD_SPLIT},
forecasts AS (
  SELECT * FROM forecast_files
  QUALIFY row_number() OVER (PARTITION BY subject_id, model, step ORDER BY day) = 1
),
matched AS (
  SELECT s.subject_id, f.model, s.label, f.forecast, s.mood_lag1
  FROM split_rows s JOIN forecasts f ON s.subject_id = f.subject_id AND s.day = f.day
  WHERE s.split = 'test'
)
SELECT subject_id, model, count(*) AS n, sqrt(avg(power(label - prediction, 2))) AS rmse
FROM (
  SELECT subject_id, model, label, forecast AS prediction FROM matched
  UNION ALL
  SELECT subject_id, 'blend_' || model, label, (forecast + mood_lag1) / 2 FROM matched
)
GROUP BY subject_id, model
"""

INTERPOLATE_GAPS_SQL = f"""
WITH {_UNIQUE_READINGS},
daily_mood AS (
  SELECT subject_id, CAST(time AS DATE) AS day, avg(value) AS mood
  FROM valued WHERE variable = 'mood' GROUP BY 1, 2
),
ends AS (SELECT subject_id, min(day) AS d0, max(day) AS d1 FROM daily_mood GROUP BY subject_id),
grid AS (
  SELECT subject_id, CAST(d0 + CAST(g AS INTEGER) AS DATE) AS day, g AS slot
  FROM (SELECT subject_id, d0, unnest(range(0, d1 - d0 + 1)) AS g FROM ends)
),
grid_mood AS (
  SELECT g.subject_id, g.day, g.slot, d.mood
  FROM grid g LEFT JOIN daily_mood d ON g.subject_id = d.subject_id AND g.day = d.day
),
known AS (
  SELECT *,
    last_value(CASE WHEN mood IS NOT NULL THEN slot END IGNORE NULLS)
      OVER (PARTITION BY subject_id ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_slot,
    last_value(mood IGNORE NULLS)
      OVER (PARTITION BY subject_id ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_val,
    first_value(CASE WHEN mood IS NOT NULL THEN slot END IGNORE NULLS)
      OVER (PARTITION BY subject_id ORDER BY slot ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_slot,
    first_value(mood IGNORE NULLS)
      OVER (PARTITION BY subject_id ORDER BY slot ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_val
  FROM grid_mood
)
SELECT subject_id, day, mood AS observed,
  coalesce(mood,
           CASE WHEN p_val IS NOT NULL AND n_val IS NOT NULL
                THEN p_val + (n_val - p_val) * CAST(slot - p_slot AS DOUBLE) / CAST(n_slot - p_slot AS DOUBLE) END,
           p_val) AS filled
FROM known
"""

RESAMPLE_READINGS_SQL = f"""
WITH {_UNIQUE_READINGS}
SELECT subject_id, variable, CAST(CAST(time AS DATE) AS TIMESTAMP) AS bucket,
       CASE WHEN variable IN ('mood', 'circumplex.arousal', 'circumplex.valence') THEN avg(value) ELSE sum(value) END AS value,
       count(*) AS n
FROM valued GROUP BY 1, 2, 3
"""

CORE_SPAN_SQL = f"""
WITH {_UNIQUE_READINGS},
{_daily_mood_span(5)}
SELECT subject_id, CAST(s AS INTEGER) AS start_idx, CAST(e AS INTEGER) AS end_idx,
       CAST(first_day + CAST(s AS INTEGER) AS TIMESTAMP) AS start_bucket,
       CAST(first_day + CAST(e AS INTEGER) AS TIMESTAMP) AS end_bucket
FROM spans
"""

MOMENTS_SQL = f"""
WITH {_UNIQUE_READINGS},
c AS (
  SELECT variable, value, avg(value) OVER (PARTITION BY variable) AS m FROM valued
),
mom AS (
  SELECT variable, count(*) AS n, avg(value) AS mean,
         avg(power(value - m, 2)) AS m2, avg(power(value - m, 3)) AS m3, avg(power(value - m, 4)) AS m4
  FROM c GROUP BY variable
)
SELECT variable, n, mean,
       CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / power(m2, 2) - 3 END AS kurtosis
FROM mom
"""

READING_HISTOGRAM_SQL = f"""
WITH {_UNIQUE_READINGS},
x AS (SELECT value FROM valued WHERE variable = 'mood'),
edges AS (SELECT 0.0::DOUBLE AS lo, 10.0::DOUBLE AS hi),
binned AS (
  SELECT least(CAST(floor((value - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) AS bin
  FROM x, edges WHERE value >= lo AND value <= hi
),
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 11) t(b))
SELECT b.bin, lo + (b.bin - 1) * (hi - lo) / 10 AS lo, lo + b.bin * (hi - lo) / 10 AS hi,
       count(binned.bin) AS count
FROM bins b CROSS JOIN edges LEFT JOIN binned ON binned.bin = b.bin
GROUP BY b.bin, edges.lo, edges.hi
"""

CIRCUMPLEX_JOINT_FREQUENCY_SQL = f"""
WITH {_UNIQUE_READINGS},
a AS (
  SELECT subject_id, time, avg(value) AS v FROM unique_readings
  WHERE variable = 'circumplex.arousal' GROUP BY 1, 2
),
v AS (
  SELECT subject_id, time, avg(value) AS v FROM unique_readings
  WHERE variable = 'circumplex.valence' GROUP BY 1, 2
),
pairs AS (
  SELECT greatest(-2, least(2, CAST(round(coalesce(a.v, 0)) AS INTEGER))) AS arousal,
         greatest(-2, least(2, CAST(round(coalesce(v.v, 0)) AS INTEGER))) AS valence
  FROM a JOIN v ON a.subject_id = v.subject_id AND a.time = v.time
),
levels AS (SELECT CAST(l AS INTEGER) AS l FROM range(-2, 3) t(l))
SELECT x.l AS arousal, y.l AS valence, count(p.arousal) AS count
FROM levels x CROSS JOIN levels y
LEFT JOIN pairs p ON p.arousal = x.l AND p.valence = y.l
GROUP BY x.l, y.l
"""
