"""DuckDB reference queries for the recommendation jobs."""

from reelwise.plans.common_sql import (
    LATEST_RATINGS_CTE,
    MOVIE_COSINES_CTE,
    NEAREST_CTE,
    OTHER_MOVIE_RANKINGS_CTE,
    SCORES_CTE,
    VALID_RATINGS_CTE,
    USER_RANKINGS_CTE,
    place,
)
from reelwise.plans.similarity_sql import build_item_neighbours_cte

MOVIE_AUDIENCES_CTE = f"""{SCORES_CTE},
audiences AS (SELECT mid, {place("mid", "score", "uid")} AS place, uid, score FROM scores)"""

BEST_MOVIES = f"WITH {USER_RANKINGS_CTE} SELECT * FROM user_lists WHERE place <= 5"

BEST_UNSEEN_MOVIES = f"""
WITH {SCORES_CTE}
SELECT uid, {place("uid", "score", "mid")} AS place, mid, score
FROM scores ANTI JOIN ratings USING (uid, mid) QUALIFY place <= 10"""

BEST_AUDIENCES = f"WITH {MOVIE_AUDIENCES_CTE} SELECT * FROM audiences WHERE place <= 10"

REQUESTED_PREDICTIONS = """
SELECT request_id, uid, mid, list_dot_product(u.features, m.features) AS prediction
FROM model_requests JOIN user_factors u USING (uid) JOIN movie_factors m USING (mid)
WHERE kind = 'predict'"""

REQUESTED_MOVIES = f"""
WITH {USER_RANKINGS_CTE}
SELECT request_id, place, uid, l.mid, score FROM model_requests JOIN user_lists l USING (uid)
WHERE kind = 'movies' AND place <= num"""

REQUESTED_AUDIENCES = f"""
WITH {MOVIE_AUDIENCES_CTE}
SELECT request_id, place, mid, l.uid, score FROM model_requests JOIN audiences l USING (mid)
WHERE kind = 'audience' AND place <= num"""

REQUESTED_SIMILAR_MOVIES = f"""
WITH {OTHER_MOVIE_RANKINGS_CTE}
SELECT request_id, place, l.mid, sim_id, similarity, title
FROM model_requests r JOIN other_movie_lists l ON l.mid = r.mid LEFT JOIN movies m ON m.mid = sim_id
WHERE kind = 'similar' AND place <= num"""

REQUEST_STATUSES = """
WITH arguments AS (
    SELECT *, kind IN ('predict', 'movies') AS by_user, kind <> 'movies' AS by_movie,
        kind <> 'predict' AS for_list
    FROM model_requests)
SELECT request_id, kind, CASE
    WHEN coalesce(kind, '') NOT IN ('predict', 'movies', 'audience', 'similar') THEN 'unknown_kind'
    WHEN by_user AND uid IS NULL OR by_movie AND mid IS NULL OR for_list AND num IS NULL
        THEN 'missing_argument'
    WHEN for_list AND num < 1 THEN 'bad_length'
    WHEN by_user AND uid NOT IN (SELECT uid FROM user_factors) THEN 'unknown_user'
    WHEN by_movie AND mid NOT IN (SELECT mid FROM movie_factors) THEN 'unknown_movie'
    ELSE 'ok' END AS status
FROM arguments"""

CLOSEST_LIKED_MOVIES = f"""
WITH {VALID_RATINGS_CTE}, {MOVIE_COSINES_CTE},
lists AS (SELECT * FROM ({BEST_UNSEEN_MOVIES}) WHERE place <= 5),
reasons AS (
    SELECT l.uid, l.mid, sim_id AS because_mid, similarity
    FROM lists l JOIN usable u ON u.uid = l.uid AND rating >= 4
    JOIN cosines c ON c.mid = l.mid AND sim_id = u.mid
    QUALIFY {place("l.uid, l.mid", "similarity", "sim_id")} = 1)
SELECT * FROM lists LEFT JOIN reasons USING (uid, mid)"""

POPULAR_FOR_COLD_USERS = f"""
WITH {VALID_RATINGS_CTE},
cold AS (SELECT uid FROM usable EXCEPT SELECT uid FROM user_factors),
chart AS (SELECT mid, count(DISTINCT uid) AS rater_count FROM usable GROUP BY mid)
SELECT uid, {place("uid", "rater_count", "mid")} AS place, mid, rater_count
FROM (SELECT * FROM cold, chart) ANTI JOIN usable USING (uid, mid) QUALIFY place <= 5"""

RERANKED_NEIGHBOURS = f"""
WITH {VALID_RATINGS_CTE},
favourites AS (SELECT * FROM usable QUALIFY rating = max(rating) OVER (PARTITION BY uid)),
candidates AS (
    SELECT uid, sim_id AS mid, count(DISTINCT f.mid) AS favourite_count
    FROM favourites f JOIN sim_movies s ON s.mid = f.mid GROUP BY uid, sim_id),
scored AS (
    SELECT uid, mid, list_dot_product(u.features, m.features) AS score, favourite_count
    FROM candidates ANTI JOIN usable USING (uid, mid)
    JOIN user_factors u USING (uid) JOIN movie_factors m USING (mid))
SELECT uid, {place("uid", "score", "mid")} AS place, mid, score, favourite_count
FROM scored QUALIFY place <= 5"""

ITEM_CF_LISTS = f"""
WITH {LATEST_RATINGS_CTE}, {build_item_neighbours_cte("latest")},
candidates AS (
    SELECT uid, sim_id AS mid, sum(similarity * rating) AS score
    FROM latest JOIN neighbours USING (mid) GROUP BY uid, sim_id)
SELECT uid, {place("uid", "score", "mid")} AS place, mid, score
FROM candidates ANTI JOIN latest USING (uid, mid)"""

ITEM_CF_RECOMMENDATIONS = f"{ITEM_CF_LISTS} QUALIFY place <= 5"

BLENDED_LISTS = f"""
WITH by_model AS ({BEST_UNSEEN_MOVIES}), by_items AS ({ITEM_CF_LISTS} QUALIFY place <= 10),
fused AS (
    SELECT uid, mid, m.place AS model_place, i.place AS itemcf_place,
        coalesce(1 / (60 + m.place), 0) + coalesce(1 / (60 + i.place), 0) AS score
    FROM by_model m FULL JOIN by_items i USING (uid, mid))
SELECT uid, {place("uid", "score", "mid")} AS place, mid, score, model_place, itemcf_place
FROM fused QUALIFY place <= 10"""

USER_FEEDS = """
WITH pairs AS (
    SELECT uid, mid, max(rating) AS weight, CASE count(*) FILTER (rating = 0)
        WHEN 0 THEN 'realtime' WHEN count(*) THEN 'offline' ELSE 'both' END AS origin
    FROM recommend WHERE mid IS NOT NULL GROUP BY uid, mid)
SELECT uid, (row_number() OVER (PARTITION BY uid ORDER BY weight DESC, mid))::INT AS place,
    mid, weight, origin
FROM pairs QUALIFY place <= 10"""

REFRESHED_RECOMMENDATIONS = f"""
WITH {USER_RANKINGS_CTE}
SELECT *, 'realtime' AS origin FROM recommend WHERE rating <> 0
UNION ALL SELECT uid, mid, 0, 'offline' FROM user_lists WHERE place <= 5"""

OFFLINE_CHURN = f"""
WITH {USER_RANKINGS_CTE},
sides AS (
    SELECT uid, mid, 1 AS side FROM recommend WHERE rating = 0 AND mid IS NOT NULL
    UNION SELECT uid, mid, 2 FROM user_lists WHERE place <= 5)
SELECT uid, count(*) FILTER (found = 3) AS kept, count(*) FILTER (found = 1) AS dropped,
    count(*) FILTER (found = 2) AS added
FROM (SELECT uid, mid, sum(side) AS found FROM sides GROUP BY uid, mid) GROUP BY uid"""

PRUNING_DECISIONS = """
SELECT *, CASE WHEN mid IS NULL THEN 'empty'
    WHEN mid NOT IN (SELECT mid FROM movies) THEN 'not_in_catalog'
    WHEN EXISTS (SELECT 1 FROM ratings r WHERE r.uid = p.uid AND r.mid = p.mid) THEN 'already_rated'
    ELSE 'kept' END AS verdict
FROM (SELECT uid, mid, max(rating) AS rating, count(*) AS copies FROM recommend GROUP BY ALL) p"""

DAILY_RECOMMENDATIONS = f"""
WITH {VALID_RATINGS_CTE}, {NEAREST_CTE},
best AS (
    SELECT *, (rated_at AT TIME ZONE 'UTC')::DATE AS rated_day FROM usable
    WHERE rated_at IS NOT NULL QUALIFY rating = max(rating) OVER (PARTITION BY rated_day, uid))
SELECT rated_day, uid, sim_id AS mid, rating FROM best LEFT JOIN nearest USING (mid)"""
