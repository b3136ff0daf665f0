"""DuckDB SQL fragments shared by the ``*_sql`` modules.

These queries favour obvious correctness over performance: they use cross joins and sort entire
groups, which the Spark jobs deliberately avoid.
"""

VALID_RATINGS_CTE = """usable AS (
    SELECT *, ('0x' || substr(md5(uid || ':' || mid || ':0'), 1, 8))::BIGINT % 100 AS bucket
    FROM ratings WHERE uid IS NOT NULL AND mid IS NOT NULL AND rating BETWEEN 0.5 AND 5)"""

LATEST_RATINGS_CTE = f"""{VALID_RATINGS_CTE},
latest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY uid, mid ORDER BY rated_at DESC NULLS LAST, rating_id DESC) = 1)"""

SCORES_CTE = """scores AS (
    SELECT uid, mid, list_dot_product(u.features, m.features) AS score
    FROM user_factors u, movie_factors m)"""


def parse_number_sql(
    field: str, pattern: str = "[+-]?[0-9]+", data_type: str = "BIGINT"
) -> str:
    """Return SQL that casts ``field`` to a number, or null unless it fully matches ``pattern``."""
    matches = f"regexp_full_match({field}, '{pattern}')"
    return f"CASE WHEN {matches} THEN TRY_CAST({field} AS {data_type}) END"


def place(partition_key: str, score: str, tie_breaker: str) -> str:
    """Return SQL ranking each partition by descending ``score`` (nine decimals), then ``tie_breaker``."""
    order = f"round({score}, 9) DESC, {tie_breaker}"
    return f"(row_number() OVER (PARTITION BY {partition_key} ORDER BY {order}))::INT"


def build_cosines_cte(table: str, key: str, other_key: str) -> str:
    """Build a ``cosines (key, other_key, similarity)`` CTE over all vector pairs in ``table``."""
    return f"""cosines AS (
    SELECT a.{key}, b.{key} AS {other_key},
        coalesce(list_dot_product(a.features, b.features) / nullif(
            sqrt(list_dot_product(a.features, a.features))
            * sqrt(list_dot_product(b.features, b.features)), 0), -1) AS similarity
    FROM {table} a, {table} b)"""


MOVIE_COSINES_CTE = build_cosines_cte("movie_factors", "mid", "sim_id")

USER_RANKINGS_CTE = f"""{SCORES_CTE},
user_lists AS (SELECT uid, {place("uid", "score", "mid")} AS place, mid, score FROM scores)"""

OTHER_MOVIE_RANKINGS_CTE = f"""{MOVIE_COSINES_CTE},
other_movie_lists AS (
    SELECT mid, {place("mid", "similarity", "sim_id")} AS place, sim_id, similarity
    FROM cosines WHERE mid <> sim_id)"""

MESSAGES_CTE = f"""fields AS (SELECT *, string_split(msg_value, '::') AS f FROM rating_messages),
numbers AS (
    SELECT *, {parse_number_sql("f[1]")} AS uid, {parse_number_sql("f[2]")} AS mid,
        ({parse_number_sql("f[3]")})::DOUBLE AS rating, date_trunc('minute', received_at) AS batch_start
    FROM fields),
parsed AS (
    SELECT *, CASE WHEN msg_value IS NULL OR len(f) < 2 THEN 'ignored'
        WHEN len(f) = 2 THEN 'too_short' WHEN uid IS NULL THEN 'bad_uid'
        WHEN mid IS NULL THEN 'bad_mid' WHEN rating IS NULL THEN 'bad_rating'
        ELSE 'ok' END AS status
    FROM numbers),
live AS (SELECT * EXCLUDE (f) FROM parsed WHERE status = 'ok'),
minute_best AS (
    SELECT * FROM live QUALIFY rating = max(rating) OVER (PARTITION BY batch_start, uid))"""

NEAREST_CTE = """nearest AS (
    SELECT * FROM sim_movies QUALIFY similarity = max(similarity) OVER (PARTITION BY mid))"""

NEAREST_OTHER_CTE = """nearest_other AS (
    SELECT * FROM sim_movies WHERE mid <> sim_id
    QUALIFY row_number() OVER (PARTITION BY mid ORDER BY similarity DESC, sim_id) = 1)"""
