"""DuckDB reference queries for the jobs in :mod:`duelrank.plans.increments`."""

from duelrank.plans.common_sql import (
    ALL_PAIRS,
    ALL_POSITIVES,
    entities,
    latest_per_pair_sql,
)

MERGE_NEW_RATINGS = f"""
WITH everything AS (FROM ratings UNION ALL BY NAME FROM new_ratings)
SELECT merged.*, CASE
    WHEN target.user_id IS NULL THEN 'inserted'
    WHEN merged.rating IS DISTINCT FROM target.rating
        OR merged.rating_timestamp IS DISTINCT FROM target.rating_timestamp THEN 'updated'
    ELSE 'unchanged'
END AS change
FROM ({latest_per_pair_sql("everything")}) merged
LEFT JOIN ({latest_per_pair_sql("ratings")}) target USING (user_id, movie_id)
"""

MERGE_MOVIE_SUPPORT = f"""
WITH {ALL_PAIRS}
SELECT movie_id, count(pairs.user_id) AS old_support, count(*) - old_support AS added,
    count(*) AS support, old_support <= 1 AND support > 1 AS newly_kept
FROM all_pairs LEFT JOIN pairs USING (user_id, movie_id)
GROUP BY movie_id
"""

REFRESH_POSITIVES = f"""
WITH {ALL_POSITIVES}
SELECT added.*, IF(pairs.user_id IS NULL, 'new_pair', 'now_supported') AS reason,
    added.user_id NOT IN (SELECT user_id FROM positives) AS new_user
FROM (FROM all_positives EXCEPT FROM positives) added LEFT JOIN pairs USING (user_id, movie_id)
"""

EXTEND_ID_MAPPINGS = f"""
WITH {ALL_POSITIVES},
known AS (SELECT DISTINCT *, true AS is_old FROM ({entities("positives")}))
SELECT kind, entity_id,
    row_number() OVER (PARTITION BY kind ORDER BY is_old NULLS LAST, entity_id) AS dense_id,
    is_old IS NULL AS is_new
FROM (SELECT DISTINCT * FROM ({entities("all_positives")})) LEFT JOIN known USING (kind, entity_id)
"""
