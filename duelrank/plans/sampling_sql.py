"""DuckDB SQL reference queries for the jobs in :mod:`duelrank.plans.sampling`."""

from duelrank.plans.common_sql import POSITIVES, margins

REPLAY_DRAWS = f"""
WITH {POSITIVES},
numbered AS (SELECT *, row_number() OVER (ORDER BY user_id, movie_id) AS e FROM positives),
movies AS (SELECT movie_id, row_number() OVER (ORDER BY movie_id) AS m FROM positives GROUP BY 1),
picks AS (
    SELECT draw_id, floor(pos_rand * (SELECT count(*) FROM numbered)) + 1 AS e,
        floor(neg_rand * (SELECT count(*) FROM movies)) + 1 AS m
    FROM draws
),
judged AS (
    SELECT draw_id, numbered.user_id, numbered.movie_id AS pos_movie_id,
        movies.movie_id AS neg_movie_id, rated.user_id IS NULL AS accepted
    FROM picks JOIN numbered USING (e) JOIN movies USING (m)
    LEFT JOIN positives rated
        ON rated.user_id = numbered.user_id AND rated.movie_id = movies.movie_id
),
queued AS (
    SELECT *,
        IF(accepted, row_number() OVER (PARTITION BY accepted ORDER BY draw_id) - 1, NULL) AS place
    FROM judged
)
SELECT * EXCLUDE (place), place // 1000 + 1 AS batch_no, (place % 1000 + 1)::INT AS position,
    accepted AND count(*) OVER (PARTITION BY place // 1000) < 1000 AS leftover
FROM queued
"""

SCREEN_TRIPLES = f"""
WITH {POSITIVES}
SELECT triple_id, batch_no, CASE
    WHEN NOT EXISTS (FROM positives p WHERE p.user_id = t.user_id AND movie_id = pos_movie_id)
        THEN 'not_positive'
    WHEN neg_movie_id NOT IN (SELECT movie_id FROM positives) THEN 'unknown_negative'
    WHEN EXISTS (FROM positives p WHERE p.user_id = t.user_id AND movie_id = neg_movie_id)
        THEN 'rated_negative'
    ELSE 'ok'
END AS status
FROM train_triples t
"""

SAMPLING_BALANCE = f"""
WITH {POSITIVES},
movies AS (SELECT DISTINCT movie_id FROM positives),
users AS (
    SELECT user_id, count(*) AS rated, (SELECT count(*) FROM movies) - count(*) AS unrated
    FROM positives GROUP BY user_id
),
roles AS (
    SELECT movie_id, sum(IF(p.user_id IS NULL, 0, unrated)) AS as_pos,
        sum(IF(p.user_id IS NULL, rated, 0)) AS as_neg
    FROM (FROM users, movies) LEFT JOIN positives p USING (user_id, movie_id)
    GROUP BY movie_id
)
SELECT movie_id,
    as_pos / nullif(sum(as_pos) OVER (), 0) AS expected_pos_share,
    as_neg / nullif(sum(as_neg) OVER (), 0) AS expected_neg_share,
    (SELECT count(*) FROM train_triples WHERE pos_movie_id = movie_id) AS pos_count,
    (SELECT count(*) FROM train_triples WHERE neg_movie_id = movie_id) AS neg_count
FROM roles
"""

BATCH_COVERAGE = f"""
WITH used AS ({margins("train_triples")}),
used_movies AS (SELECT batch_no, unnest([pos_movie_id, neg_movie_id]) AS movie_id FROM used)
SELECT batch_no, triples,
    (SELECT count(*) FROM used WHERE batch_no = b.batch_no) AS usable,
    (SELECT count(DISTINCT user_id) FROM used WHERE batch_no = b.batch_no) AS users,
    (SELECT count(DISTINCT movie_id) FROM used_movies WHERE batch_no = b.batch_no) AS movies,
    (SELECT count(*) FROM user_factors)
        - (SELECT count(DISTINCT user_id) FROM used WHERE batch_no <= b.batch_no)
        AS untouched_users,
    (SELECT count(*) FROM movie_factors)
        - (SELECT count(DISTINCT movie_id) FROM used_movies WHERE batch_no <= b.batch_no)
        AS untouched_movies
FROM (SELECT batch_no, count(*) AS triples FROM train_triples GROUP BY batch_no) b
"""
