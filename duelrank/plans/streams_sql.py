"""DuckDB SQL reference queries for the final results of :mod:`duelrank.plans.streams` jobs."""

from duelrank.plans.common_sql import (
    ALL_PAIRS,
    HAS_IDS,
    PARSED_LINES,
    POSITIVES,
    SCORES,
    latest_per_pair_sql,
    top_ten_sql,
)

STREAM_INGEST_RATING_LINES = f"""
WITH {PARSED_LINES}
SELECT file_name, count(*) FILTER (accepted) AS loaded, count(*) FILTER (NOT accepted) AS rejected,
    max(rating_timestamp) AS newest_rating
FROM parsed GROUP BY file_name
"""

STREAM_LATEST_RATINGS = latest_per_pair_sql("ratings")

STREAM_POSITIVES = f"WITH {POSITIVES} SELECT user_id, movie_id FROM positives"

STREAM_TRIPLE_QUEUE = """
WITH queued AS (
    SELECT triple_id, row_number() OVER (ORDER BY triple_id) - 1 AS place
    FROM train_triples t ANTI JOIN ratings r ON r.user_id = t.user_id AND movie_id = neg_movie_id
)
SELECT triple_id, place // 1000 + 1 AS queue_batch, (place % 1000 + 1)::INT AS position,
    count(*) OVER (PARTITION BY place // 1000) < 1000 AS waiting
FROM queued
"""

STREAM_DAILY_MODEL_MONITOR = f"""
SELECT rating_timestamp::DATE AS event_day, count(*) AS events,
    count(*) FILTER (u.v IS NULL) AS unknown_user, count(*) FILTER (m.v IS NULL) AS unknown_movie,
    count(*) FILTER (u.v IS NOT NULL AND m.v IS NOT NULL) AS scored,
    avg(list_dot_product(u.v, m.v) + b) AS mean_score
FROM (
    SELECT DISTINCT user_id, movie_id, rating_timestamp FROM new_ratings
    WHERE {HAS_IDS} AND rating_timestamp IS NOT NULL
)
LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
GROUP BY event_day
"""

STREAM_RECOMMENDATIONS = f"""
WITH {ALL_PAIRS}, {SCORES}, refreshed AS (FROM scores SEMI JOIN new_pairs USING (user_id))
{top_ten_sql("refreshed", "all_pairs")}
"""
