"""DuckDB SQL reference queries for the jobs in :mod:`duelrank.plans.publishing`."""

from duelrank.plans.common_sql import POSITIVES, entities, model_long_form_sql

_SAVED_VALUES = """objects AS (
    SELECT DISTINCT doc_id, saved_at, body FROM saved_factors
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
factors AS (
    SELECT doc_id, saved_at, f.key AS factor, f.value AS by_id, f.type AS factor_type
    FROM objects, json_each(body) f
),
cells AS (
    SELECT doc_id, saved_at, factor, c.key AS id, c.type AS cell_type,
        try_cast(c.value AS DOUBLE) AS value
    FROM factors, json_each(by_id) c
),
bad AS (
    SELECT doc_id FROM factors
    WHERE factor_type != 'OBJECT' OR NOT regexp_full_match(factor, '1?[0-9]|2[0-4]')
    UNION
    SELECT doc_id FROM cells
    WHERE cell_type NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT') OR NOT isfinite(value)
        OR NOT regexp_full_match(id, '0|[1-9][0-9]{0,17}')
),
saved AS (
    SELECT try_cast(id AS BIGINT) AS user_id, try_cast(factor AS INT) AS factor_idx, value,
        doc_id, saved_at
    FROM cells ANTI JOIN bad USING (doc_id)
    WHERE value IS NOT NULL
)"""

FACTOR_STATISTICS = f"""
SELECT kind, factor_idx, count(*) AS entities, avg(value) AS mean_value,
    stddev_pop(value) AS std_value, min(value) AS min_value, max(value) AS max_value
FROM ({model_long_form_sql()})
GROUP BY kind, factor_idx
"""

MODEL_COVERAGE = f"""
WITH {POSITIVES},
counted AS (SELECT kind, entity_id, count(*) AS n FROM ({entities("positives")}) GROUP BY ALL),
stored AS (SELECT DISTINCT kind, entity_id, true AS has_vector FROM ({model_long_form_sql()}))
SELECT kind, entity_id, coalesce(n, 0) AS positives,
    CASE WHEN n IS NULL THEN 'stale' WHEN has_vector THEN 'covered' ELSE 'missing' END AS status
FROM counted FULL JOIN stored USING (kind, entity_id)
"""

EXPORT_MODEL = model_long_form_sql()

IMPORT_SAVED_FACTORS = f"""
WITH {_SAVED_VALUES}
FROM saved
QUALIFY row_number() OVER (PARTITION BY user_id, factor_idx ORDER BY saved_at DESC, doc_id DESC) = 1
"""

USER_FACTOR_DRIFT = f"""
WITH {_SAVED_VALUES},
earlier AS (
    SELECT doc_id, user_id, saved_at, list(value ORDER BY factor_idx) AS w
    FROM saved GROUP BY ALL HAVING count(*) = 25
)
SELECT doc_id, user_id, saved_at, list_distance(v, w) AS distance,
    list_dot_product(v, w) / nullif(sqrt(list_dot_product(v, v) * list_dot_product(w, w)), 0)
        AS cosine
FROM earlier JOIN user_factors USING (user_id)
"""
