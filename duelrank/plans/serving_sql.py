"""DuckDB SQL reference queries for the jobs in :mod:`duelrank.plans.serving`."""

from duelrank.plans.common_sql import ALL_PAIRS, NEW_PAIRS, PAIRS, SCORES, top_ten_sql

SCORE_PAIRS = f"""
WITH {NEW_PAIRS}
SELECT user_id, movie_id, list_dot_product(u.v, m.v) + b AS score, CASE
    WHEN u.v IS NULL AND m.v IS NULL THEN 'unknown_both'
    WHEN u.v IS NULL THEN 'unknown_user'
    WHEN m.v IS NULL THEN 'unknown_movie'
    ELSE 'scored'
END AS status
FROM new_pairs LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
"""

RECOMMEND_TOP_MOVIES = f"WITH {SCORES} {top_ten_sql('scores', 'ratings')}"

EXPLAIN_RECOMMENDATIONS = f"""
WITH {SCORES}, {PAIRS},
lists AS ({top_ten_sql("scores", "ratings")}),
movies AS (SELECT *, sqrt(list_dot_product(v, v)) AS norm FROM movie_factors WHERE norm > 0),
reasons AS (
    SELECT user_id, rank, b.movie_id AS because_movie_id,
        list_dot_product(a.v, b.v) / (a.norm * b.norm) AS cosine
    FROM lists JOIN pairs USING (user_id)
    JOIN movies a ON a.movie_id = lists.movie_id
    JOIN movies b ON b.movie_id = pairs.movie_id
    QUALIFY row_number() OVER (PARTITION BY user_id, rank ORDER BY cosine DESC, b.movie_id) = 1
)
SELECT user_id, rank, movie_id, because_movie_id, cosine
FROM lists LEFT JOIN reasons USING (user_id, rank)
"""

RECOMMEND_COLD_START = f"""
WITH {ALL_PAIRS},
cold AS (
    SELECT user_id FROM new_ratings WHERE user_id IS NOT NULL
    EXCEPT SELECT user_id FROM user_factors
),
biases AS (SELECT user_id, movie_id, b AS score FROM cold, movie_factors)
{top_ten_sql("biases", "all_pairs")}
"""

MOVIE_AUDIENCE = f"""
WITH {SCORES}
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id)::INT AS rank,
    user_id, score
FROM scores ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 20
"""

SIMILAR_MOVIES = """
WITH movies AS (SELECT *, sqrt(list_dot_product(v, v)) AS norm FROM movie_factors WHERE norm > 0),
cosines AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id,
        list_dot_product(a.v, b.v) / (a.norm * b.norm) AS cosine
    FROM movies a JOIN movies b ON a.movie_id != b.movie_id
)
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY cosine DESC, similar_movie_id)::INT AS rank,
    similar_movie_id, cosine
FROM cosines
QUALIFY rank <= 10
"""

NEW_MOVIE_VECTORS = f"""
WITH {ALL_PAIRS}
SELECT movie_id, factor_idx, count(*) AS raters, avg(element) AS value
FROM (
    SELECT movie_id, (generate_subscripts(v, 1) - 1)::INT AS factor_idx, unnest(v) AS element
    FROM all_pairs JOIN user_factors USING (user_id)
    WHERE movie_id NOT IN (SELECT movie_id FROM movie_factors)
)
GROUP BY movie_id, factor_idx
"""
