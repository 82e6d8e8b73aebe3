"""DuckDB reference queries for the jobs in :mod:`duelrank.plans.ingest`."""

from duelrank.plans.common_sql import HAS_IDS, PARSED_LINES, POSITIVES

LOAD_RATINGS = f"SELECT * FROM ratings WHERE {HAS_IDS}"

LOAD_RATING_LINES = f"WITH {PARSED_LINES} SELECT * EXCLUDE (file_name) FROM parsed"

VALIDATE_RATINGS = f"""
WITH {POSITIVES},
newest_rows AS (
    FROM ratings WHERE {HAS_IDS}
    QUALIFY rating_timestamp = max(rating_timestamp) OVER (PARTITION BY user_id, movie_id)
),
tied AS (SELECT 1 FROM newest_rows GROUP BY user_id, movie_id HAVING count(DISTINCT rating) > 1)
SELECT 'all' AS check_name, count(*) AS row_count FROM ratings
UNION ALL SELECT 'null_id', count(*) FROM ratings WHERE NOT ({HAS_IDS})
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'null_timestamp', count(*) FROM ratings WHERE rating_timestamp IS NULL
UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
    FROM ratings
UNION ALL SELECT 'superseded', count(*) - (SELECT count(*) FROM pairs) FROM ratings WHERE {HAS_IDS}
UNION ALL SELECT 'low_support', count(*) FROM (FROM pairs EXCEPT FROM positives)
UNION ALL SELECT 'kept', count(*) FROM positives
UNION ALL SELECT 'tied_newest', count(*) FROM tied
"""

COMBINE_RATING_SOURCES = """
SELECT coalesce(strftime(rating_timestamp, '%Y-%m'), 'unknown') AS month, count(*) AS row_count,
    count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
FROM (FROM ratings UNION ALL BY NAME FROM new_ratings)
GROUP BY 1
"""
