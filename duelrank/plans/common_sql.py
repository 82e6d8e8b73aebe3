"""Common table expressions shared by the reference queries of several jobs (DuckDB dialect).

The queries are simple definitions for verifying results on small data and are not meant to scale.
"""

HAS_IDS = "user_id IS NOT NULL AND movie_id IS NOT NULL"

PAIRS = f"pairs AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE {HAS_IDS})"

NEW_PAIRS = (
    f"new_pairs AS (SELECT DISTINCT user_id, movie_id FROM new_ratings WHERE {HAS_IDS})"
)

ALL_PAIRS = f"{PAIRS}, {NEW_PAIRS}, all_pairs AS (FROM pairs UNION FROM new_pairs)"

_SUPPORTED = "QUALIFY count(*) OVER (PARTITION BY movie_id) > 1"

POSITIVES = f"{PAIRS}, positives AS (FROM pairs {_SUPPORTED})"

ALL_POSITIVES = f"""{ALL_PAIRS},
positives AS (FROM pairs {_SUPPORTED}),
all_positives AS (FROM all_pairs {_SUPPORTED})"""

SCORES = """scores AS NOT MATERIALIZED (
    SELECT user_id, movie_id, list_dot_product(u.v, m.v) + b AS score
    FROM user_factors u, movie_factors m
)"""

PARSED_LINES = r"""fields AS (
    SELECT line_id, file_name, string_split(regexp_replace(line, '\r$', ''), ',') AS f
    FROM rating_lines
), judged AS (
    SELECT *, coalesce(
        len(f) = 5
        AND regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{1,18}')
        AND regexp_full_match(f[3], '(-?[0-9]+(\.[0-9]+)?)?')
        AND (f[5] = '' OR (
            regexp_full_match(f[5], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
            AND f[5] >= '0001'
            AND strftime(try_cast(f[5] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = left(f[5], 19)
        )), false) AS accepted
    FROM fields
), parsed AS (
    SELECT line_id, file_name, accepted,
        IF(accepted, try_cast(f[1] AS BIGINT), NULL) AS user_id,
        IF(accepted, try_cast(f[2] AS BIGINT), NULL) AS movie_id,
        IF(accepted, try_cast(f[3] AS DOUBLE), NULL) AS rating,
        IF(accepted, nullif(f[4], ''), NULL) AS type,
        IF(accepted, try_cast(f[5] AS TIMESTAMP), NULL) AS rating_timestamp
    FROM judged
)"""


def latest_per_pair_sql(table: str) -> str:
    """Build a query for the latest row of each user-movie pair in a table."""
    return f"""
    SELECT user_id, movie_id, rating, rating_timestamp FROM {table} WHERE {HAS_IDS}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id
        ORDER BY rating_timestamp DESC NULLS LAST, rating DESC NULLS LAST
    ) = 1"""


def entities(table: str) -> str:
    """Build a query that unpivots each row's user and movie ids into ``kind`` and ``entity_id``."""
    return f"""
    SELECT 'user' AS kind, user_id AS entity_id FROM {table}
    UNION ALL SELECT 'movie', movie_id FROM {table}"""


def top_ten_sql(scores: str, rated_pairs: str) -> str:
    """Build a query for each user's top ten rows of ``scores``, excluding ``rated_pairs``."""
    return f"""
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
        movie_id, score
    FROM {scores} ANTI JOIN {rated_pairs} USING (user_id, movie_id)
    QUALIFY rank <= 10"""


def margins(
    triples: str, users: str = "user_factors", movies: str = "movie_factors"
) -> str:
    """Build a query for the triples covered by a model, with their vectors, ``margin`` and ``z``."""
    return f"""
    SELECT *, 1 / (1 + exp(margin)) AS z FROM (
        SELECT *,
            list_dot_product(u, list_transform(i, lambda x, f: x - j[f])) + bi - bj AS margin,
            0.005 * list_dot_product(u, u) + 0.003 * list_dot_product(i, i)
                + 0.0003 * list_dot_product(j, j) + 0.002 * (bi * bi + bj * bj) AS penalty
        FROM (
            SELECT t.*, us.v AS u, pos.v AS i, neg.v AS j, pos.b AS bi, neg.b AS bj
            FROM {triples} t
            JOIN {users} us USING (user_id)
            JOIN {movies} pos ON pos.movie_id = t.pos_movie_id
            JOIN {movies} neg ON neg.movie_id = t.neg_movie_id
        )
    )"""


def model_long_form_sql(
    users: str = "user_factors", movies: str = "movie_factors"
) -> str:
    """Build a query that unpivots a model into long format."""
    return f"""
    SELECT 'user' AS kind, user_id AS entity_id,
        (generate_subscripts(v, 1) - 1)::INT AS factor_idx, unnest(v) AS value
    FROM {users}
    UNION ALL
    SELECT 'movie', movie_id, (generate_subscripts(v, 1) - 1)::INT, unnest(v) FROM {movies}
    UNION ALL
    SELECT 'movie', movie_id, -1, b FROM {movies}"""
