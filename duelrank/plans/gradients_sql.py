"""DuckDB reference queries for the jobs in :mod:`duelrank.plans.gradients`."""

from duelrank.plans.common_sql import margins, model_long_form_sql

_UPDATES = f"""used AS ({margins("train_triples")}),
updates AS (
    SELECT triple_id, user_id, pos_movie_id, neg_movie_id, (f - 1)::INT AS factor_idx,
        0.05 * (z * (i - j) - 0.005 * u) AS user_update,
        0.05 * (z * u - 0.003 * i) AS pos_update,
        0.05 * (-z * u - 0.0003 * j) AS neg_update
    FROM (
        SELECT * EXCLUDE (u, i, j), generate_subscripts(used.u, 1) AS f,
            unnest(used.u) AS u, unnest(used.i) AS i, unnest(used.j) AS j
        FROM used
    )
    UNION ALL
    SELECT triple_id, user_id, pos_movie_id, neg_movie_id, -1,
        NULL, 0.05 * (z - 0.002 * bi), 0.05 * (-z - 0.002 * bj)
    FROM used
)"""

TRIPLE_WEIGHTS = f"""
SELECT triple_id, list_dot_product(u, i) + bi AS pos_score,
    list_dot_product(u, j) + bj AS neg_score, margin, z
FROM ({margins("train_triples")})
"""

TRIPLE_UPDATES = f"""
WITH {_UPDATES}
SELECT triple_id, factor_idx, user_update, pos_update, neg_update FROM updates
"""

USER_MEAN_UPDATES = f"""
WITH {_UPDATES}
SELECT user_id, factor_idx, count(*) AS triples, avg(user_update) AS delta
FROM updates WHERE factor_idx >= 0
GROUP BY user_id, factor_idx
"""

MOVIE_MEAN_UPDATES = f"""
WITH {_UPDATES}
SELECT movie_id, factor_idx, count(*) FILTER (is_pos) AS pos_count,
    count(*) FILTER (NOT is_pos) AS neg_count, avg(change) AS delta
FROM (
    SELECT pos_movie_id AS movie_id, factor_idx, true AS is_pos, pos_update AS change FROM updates
    UNION ALL SELECT neg_movie_id, factor_idx, false, neg_update FROM updates
)
GROUP BY movie_id, factor_idx
"""

TRAIN_STEP = f"""
SELECT kind, entity_id, factor_idx, value + coalesce(delta, 0) AS value
FROM ({model_long_form_sql()})
LEFT JOIN (
    SELECT 'user' AS kind, user_id AS entity_id, factor_idx, delta FROM ({USER_MEAN_UPDATES})
    UNION ALL SELECT 'movie', movie_id, factor_idx, delta FROM ({MOVIE_MEAN_UPDATES})
) USING (kind, entity_id, factor_idx)
"""
