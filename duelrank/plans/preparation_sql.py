"""DuckDB reference queries for the jobs in :mod:`duelrank.plans.preparation`."""

from duelrank.plans.common_sql import HAS_IDS, PAIRS, POSITIVES, latest_per_pair_sql

LATEST_RATINGS = f"""
SELECT * FROM ({latest_per_pair_sql("ratings")})
JOIN (SELECT user_id, movie_id, count(*) AS row_count FROM ratings GROUP BY ALL)
    USING (user_id, movie_id)
"""

AVERAGE_REPEATED_RATINGS = f"""
SELECT user_id, movie_id, count(*) AS events,
    avg(rating) FILTER (isfinite(rating)) AS mean_rating, max(rating_timestamp) AS last_rated
FROM (SELECT DISTINCT user_id, movie_id, rating, rating_timestamp FROM ratings WHERE {HAS_IDS})
GROUP BY user_id, movie_id
"""

MOVIE_SUPPORT = f"""
SELECT movie_id, count(*) AS row_count, count(DISTINCT user_id) AS support, support > 1 AS kept
FROM ratings WHERE {HAS_IDS}
GROUP BY movie_id
"""

SUPPORT_THRESHOLD_SWEEP = f"""
WITH {PAIRS}, counted AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS support FROM pairs)
SELECT min_rating, count(DISTINCT movie_id) AS movies, count(DISTINCT user_id) AS users,
    count(movie_id) AS positives
FROM unnest([0, 1, 2, 5, 10, 20, 50, 100]) t(min_rating) LEFT JOIN counted ON support > min_rating
GROUP BY min_rating
"""

TRAINING_SET_SUMMARY = f"""
WITH {POSITIVES},
activity AS (SELECT count(*) AS rated FROM positives GROUP BY user_id),
sizes AS (
    SELECT count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
        count(*) AS positives
    FROM positives
)
SELECT *,
    (ceil(floor(100 * sqrt(users)) / 1000) * 1000)::BIGINT AS test_size,
    (SELECT count(*) FROM activity WHERE rated = movies) AS saturated_users,
    1 - (SELECT sum(rated * rated) FROM activity) / (positives * movies) AS acceptance_rate
FROM sizes
"""

USER_MOVIE_SETS = f"""
WITH {POSITIVES}
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids, count(*) AS movie_count
FROM positives GROUP BY user_id
"""

PREPARE_INTERACTIONS = f"""
SELECT user_id, movie_id, rating,
    dense_rank() OVER (ORDER BY user_id) AS user_idx,
    dense_rank() OVER (ORDER BY movie_id) AS movie_idx,
    row_number() OVER (ORDER BY user_id, movie_id) AS positive_id
FROM (FROM ({latest_per_pair_sql("ratings")}) QUALIFY count(*) OVER (PARTITION BY movie_id) > 1)
"""

PREPARE_PURCHASES = f"""
WITH purchases AS (
    SELECT o_custkey AS user_id, l_partkey AS movie_id, l_quantity AS rating,
        o_orderdate AS rating_timestamp
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
)
SELECT user_id, movie_id AS item_id, rating,
    dense_rank() OVER (ORDER BY user_id) AS user_idx,
    dense_rank() OVER (ORDER BY movie_id) AS item_idx
FROM (FROM ({latest_per_pair_sql("purchases")}) QUALIFY count(*) OVER (PARTITION BY movie_id) > 30)
"""
