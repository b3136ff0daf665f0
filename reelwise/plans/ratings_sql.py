"""DuckDB reference queries for the rating jobs."""

from reelwise.plans.common_sql import VALID_RATINGS_CTE, parse_number_sql

RATING_STATUSES = """
SELECT *, CASE WHEN uid IS NULL THEN 'no_user' WHEN mid IS NULL THEN 'no_movie'
    WHEN rating IS NULL OR isnan(rating) THEN 'no_rating'
    WHEN rating < 0.5 OR rating > 5 THEN 'out_of_range' ELSE 'ok' END AS status
FROM ratings"""

IMPORTED_RATINGS = f"""
WITH {VALID_RATINGS_CTE},
fields AS (
    SELECT line_id, list_transform(string_split(line_text, '::'),
        lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS f
    FROM rating_dump_lines),
lines AS (
    SELECT {parse_number_sql("f[1]", "[0-9]+")} AS uid, {parse_number_sql("f[2]", "[0-9]+")} AS mid,
        {parse_number_sql("f[3]", "[0-9]+([.][0-9]+)?", "DOUBLE")} AS rating,
        to_timestamp({parse_number_sql("f[4]", "[0-9]{1,10}")}) AS rated_at, false AS is_stored, line_id AS id
    FROM fields WHERE len(f) = 4),
contenders AS (
    SELECT * FROM lines
    WHERE uid IS NOT NULL AND mid IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rated_at IS NOT NULL
    UNION ALL SELECT uid, mid, rating, rated_at, true, rating_id FROM usable)
SELECT uid, mid, rating, rated_at,
    CASE WHEN NOT bool_or(is_stored) OVER (PARTITION BY uid, mid) THEN 'inserted'
        WHEN is_stored THEN 'kept' ELSE 'updated' END AS outcome
FROM contenders
QUALIFY row_number() OVER (
    PARTITION BY uid, mid ORDER BY rated_at DESC NULLS LAST, is_stored DESC, id DESC) = 1"""

ALL_RATINGS = "SELECT * FROM ratings"

RATING_PROFILE = f"""
WITH {VALID_RATINGS_CTE}
SELECT (SELECT count(*) FROM ratings) AS total_rows, count(*) AS valid_rows,
    count(DISTINCT uid) AS user_count, count(DISTINCT mid) AS movie_count,
    count(DISTINCT (uid, mid)) AS pair_count, min(rating) AS min_rating, max(rating) AS max_rating,
    avg(rating) AS mean_rating, pair_count / nullif(user_count * movie_count, 0) AS density
FROM usable"""

EXACT_MONTHLY_GROWTH = f"""
WITH {VALID_RATINGS_CTE},
dated AS (
    SELECT *, date_trunc('month', rated_at AT TIME ZONE 'UTC')::DATE AS month_start FROM usable)
SELECT month_start, count(*) AS rating_rows,
    count(DISTINCT uid) AS user_count, count(DISTINCT mid) AS movie_count,
    (SELECT count(DISTINCT uid) FROM dated e WHERE e.month_start <= d.month_start) AS users_so_far,
    (SELECT count(DISTINCT mid) FROM dated e WHERE e.month_start <= d.month_start) AS movies_so_far
FROM dated d WHERE month_start IS NOT NULL GROUP BY month_start"""

MOVIE_RATING_STATS = f"""
WITH {VALID_RATINGS_CTE}
SELECT mid, count(uid) AS rating_count, count(DISTINCT uid) AS rater_count,
    avg(rating) AS mean_rating, max(rated_at) AS last_rated_at, count(features) > 0 AS in_model
FROM usable FULL JOIN movie_factors USING (mid) GROUP BY mid"""

USER_TOP_MOVIES = f"""
WITH {VALID_RATINGS_CTE}
SELECT rating_id, uid, mid, rating FROM usable
QUALIFY rating = max(rating) OVER (PARTITION BY uid)"""

LATEST_PER_PAIR = f"""
WITH {VALID_RATINGS_CTE}
SELECT uid, mid, rating_id, rating, rated_at, count(*) OVER (PARTITION BY uid, mid) AS versions,
    lead(rating) OVER newest AS previous_rating
FROM usable
WINDOW newest AS (PARTITION BY uid, mid ORDER BY rated_at DESC NULLS LAST, rating_id DESC)
QUALIFY row_number() OVER newest = 1"""

DENSE_IDS = f"""
WITH {VALID_RATINGS_CTE},
ids AS (SELECT 'user' AS side, uid AS entity_id FROM usable UNION SELECT 'movie', mid FROM usable)
SELECT *, (row_number() OVER (PARTITION BY side ORDER BY entity_id) - 1)::INT AS dense_id
FROM ids"""

THREE_WAY_SPLIT = f"""
WITH {VALID_RATINGS_CTE}
SELECT rating_id, uid, mid, rating, bucket::INT AS bucket,
    CASE WHEN bucket < 60 THEN 'train' WHEN bucket < 80 THEN 'validation' ELSE 'test' END
        AS split_name
FROM usable"""

TIME_SPLIT = f"""
WITH {VALID_RATINGS_CTE},
counted AS (
    SELECT rated_at, count(*) OVER (ORDER BY rated_at) AS so_far, count(*) OVER () AS timed
    FROM usable WHERE rated_at IS NOT NULL),
cut AS (SELECT min(rated_at) AS cutoff FROM counted WHERE 5 * so_far >= 4 * timed)
SELECT rating_id, uid, mid, rating, rated_at,
    CASE WHEN rated_at > cutoff THEN 'test' ELSE 'train' END AS split_name, cutoff
FROM usable, cut"""
