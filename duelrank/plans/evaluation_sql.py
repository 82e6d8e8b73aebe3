"""DuckDB reference queries for the jobs in :mod:`duelrank.plans.evaluation`."""

from duelrank.plans.common_sql import ALL_PAIRS, HAS_IDS, SCORES, margins, top_ten_sql

_HELD_OUT = f"""{ALL_PAIRS},
held AS (
    FROM (FROM new_pairs EXCEPT FROM pairs)
    SEMI JOIN user_factors USING (user_id) SEMI JOIN movie_factors USING (movie_id)
),
wanted AS (SELECT user_id, count(*) AS h FROM held GROUP BY user_id)"""

_SUPPORT = """popularity AS (
    SELECT movie_id, count(DISTINCT user_id) AS support
    FROM movie_factors LEFT JOIN ratings USING (movie_id) GROUP BY movie_id
)"""

MODEL_LOSS = f"""
SELECT count(*) AS triples_used, (SELECT count(*) FROM test_triples) - count(*) AS triples_skipped,
    coalesce(sum(z), 0) AS ranking_loss, coalesce(sum(penalty), 0) AS regularization,
    ranking_loss + regularization / 2 AS loss
FROM ({margins("test_triples")})
"""

LOSS_BY_USER_ACTIVITY = f"""
WITH activity AS (SELECT user_id, count(DISTINCT movie_id) AS n FROM ratings GROUP BY user_id)
SELECT CASE WHEN n > 0 THEN pow(2, floor(log2(n)))::BIGINT ELSE 0 END AS band,
    count(DISTINCT user_id) AS users, count(*) AS triples, avg(z) AS mean_z,
    avg((margin > 0)::INT) AS correct_share
FROM ({margins("test_triples")}) LEFT JOIN activity USING (user_id)
GROUP BY band
"""

SPLIT_LEAVE_LAST_OUT = f"""
SELECT user_id, movie_id, min(rating_timestamp) AS first_rated,
    count(*) OVER (PARTITION BY user_id) - 1 AS other_movies
FROM ratings WHERE {HAS_IDS}
GROUP BY user_id, movie_id
QUALIFY other_movies > 0 AND row_number() OVER (
    PARTITION BY user_id ORDER BY first_rated DESC NULLS LAST, movie_id DESC
) = 1
"""

HOLDOUT_AUC = f"""
WITH {_HELD_OUT}, {SCORES},
rivals AS (
    FROM scores SEMI JOIN wanted USING (user_id) ANTI JOIN all_pairs USING (user_id, movie_id)
),
duels AS (
    SELECT user_id, avg((sign(mine.score - rivals.score) + 1) / 2) AS auc
    FROM (FROM scores SEMI JOIN held USING (user_id, movie_id)) mine JOIN rivals USING (user_id)
    GROUP BY user_id
)
SELECT user_id, h AS held_out,
    (SELECT count(*) FROM rivals WHERE rivals.user_id = wanted.user_id) AS negatives, auc
FROM wanted LEFT JOIN duels USING (user_id)
"""

HOLDOUT_RANKING_METRICS = f"""
WITH {_HELD_OUT}, {SCORES}, {_SUPPORT},
by_model AS (FROM scores SEMI JOIN wanted USING (user_id)),
by_popularity AS (SELECT user_id, movie_id, support AS score FROM wanted, popularity),
lists AS (
    SELECT 'model' AS ranker, * FROM ({top_ten_sql("by_model", "pairs")})
    UNION ALL SELECT 'popularity', * FROM ({top_ten_sql("by_popularity", "pairs")})
),
hits AS (
    SELECT *, row_number() OVER (PARTITION BY ranker, user_id ORDER BY rank) AS so_far
    FROM lists SEMI JOIN held USING (user_id, movie_id)
),
rankers AS (SELECT unnest(['model', 'popularity']) AS ranker),
by_user AS (
    SELECT ranker, user_id, count(rank) / 10 AS p, count(rank) / h AS r,
        coalesce(sum(so_far / rank), 0) / least(h, 10) AS ap,
        coalesce(sum(1 / log2(rank + 1)), 0)
            / list_sum(list_transform(range(least(h, 10)), lambda n: 1 / log2(n + 2))) AS ndcg
    FROM (FROM rankers, wanted) LEFT JOIN hits USING (ranker, user_id)
    GROUP BY ranker, user_id, h
)
SELECT ranker, count(user_id) AS users, avg(p) AS precision_at_10, avg(r) AS recall_at_10,
    avg(ap) AS map_at_10, avg(ndcg) AS ndcg_at_10
FROM rankers LEFT JOIN by_user USING (ranker)
GROUP BY ranker
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {SCORES}, {_SUPPORT}
SELECT movie_id, count(rank) AS lists, avg(rank) AS mean_rank, support
FROM popularity LEFT JOIN ({top_ten_sql("scores", "ratings")}) USING (movie_id)
GROUP BY movie_id, support
"""
