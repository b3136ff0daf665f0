"""DuckDB reference queries for the similarity jobs."""

from reelwise.plans.common_sql import (
    LATEST_RATINGS_CTE,
    MOVIE_COSINES_CTE,
    NEAREST_CTE,
    OTHER_MOVIE_RANKINGS_CTE,
    build_cosines_cte,
    place,
)


def build_item_neighbours_cte(ratings_table: str) -> str:
    """Build a ``neighbours`` CTE of each movie's top 10 by cosine similarity of rating vectors."""
    return f"""
norms AS (SELECT mid, sqrt(sum(rating * rating)) AS norm FROM {ratings_table} GROUP BY mid),
products AS (
    SELECT a.mid, b.mid AS sim_id, sum(a.rating * b.rating) AS product, count(*) AS shared_raters
    FROM {ratings_table} a JOIN {ratings_table} b ON a.uid = b.uid AND a.mid <> b.mid
    GROUP BY a.mid, b.mid HAVING count(*) >= 2),
related AS (
    SELECT p.mid, sim_id, product / (a.norm * b.norm) AS similarity, shared_raters
    FROM products p JOIN norms a ON a.mid = p.mid JOIN norms b ON b.mid = sim_id),
neighbours AS (
    SELECT mid, {place("mid", "similarity", "sim_id")} AS place, sim_id, similarity, shared_raters
    FROM related QUALIFY place <= 10)"""


CLOSEST_MOVIES = f"""
WITH {MOVIE_COSINES_CTE}
SELECT mid, {place("mid", "similarity", "sim_id")} AS place, sim_id, similarity
FROM cosines QUALIFY place <= 10"""

LEGACY_SIMILARITIES = f"""
WITH lists AS ({CLOSEST_MOVIES})
SELECT mid, sim_id AS simId, similarity FROM lists
UNION ALL SELECT mid, sim_id, similarity FROM lists
WHERE place = 1 AND mid = (SELECT min(mid) FROM movie_factors)"""

CLOSEST_OTHER_MOVIES = (
    f"WITH {OTHER_MOVIE_RANKINGS_CTE} SELECT * FROM other_movie_lists WHERE place <= 10"
)

CLOSEST_USERS = f"""
WITH {build_cosines_cte("user_factors", "uid", "other_uid")},
lists AS (
    SELECT uid, {place("uid", "similarity", "other_uid")} AS place, other_uid, similarity
    FROM cosines WHERE uid <> other_uid QUALIFY place <= 10)
SELECT *, EXISTS (SELECT 1 FROM lists r WHERE r.uid = l.other_uid AND r.other_uid = l.uid) AS mutual
FROM lists l"""

ITEM_CF_NEIGHBOURS = f"WITH {LATEST_RATINGS_CTE}, {build_item_neighbours_cte('latest')} SELECT * FROM neighbours"

NEAREST_STORED = (
    f"WITH {NEAREST_CTE} SELECT *, count(*) AS copies FROM nearest GROUP BY ALL"
)

STORED_PAIR_COSINES = """
WITH pairs AS (
    SELECT mid, sim_id, max(similarity) AS stored_similarity FROM sim_movies GROUP BY ALL)
SELECT p.*, sqrt(list_dot_product(a.features, a.features)) AS mid_norm,
    sqrt(list_dot_product(b.features, b.features)) AS sim_norm,
    list_dot_product(a.features, b.features) AS dot_product,
    CASE WHEN mid_norm * sim_norm = 0 THEN -1 ELSE dot_product / (mid_norm * sim_norm) END AS cosine
FROM pairs p
LEFT JOIN movie_factors a ON a.mid = p.mid LEFT JOIN movie_factors b ON b.mid = sim_id"""

SIMILARITY_CHANGES = f"""
WITH fresh AS ({CLOSEST_OTHER_MOVIES}),
previous AS (SELECT mid, sim_id, max(similarity) AS similarity FROM sim_movies GROUP BY ALL)
SELECT mid, sim_id, CASE WHEN o.mid IS NULL THEN 'insert' WHEN n.mid IS NULL THEN 'delete'
    ELSE 'update' END AS change_type, o.similarity AS old_similarity, n.similarity AS new_similarity
FROM previous o FULL JOIN fresh n USING (mid, sim_id)"""

ALL_SIMILARITIES = "SELECT * FROM sim_movies"

MOVIE_GROUPS = """
WITH RECURSIVE links AS (
    SELECT mid AS a, sim_id AS b FROM sim_movies WHERE similarity >= 0.95
    UNION SELECT sim_id, mid FROM sim_movies WHERE similarity >= 0.95),
reached (mid, other) AS (
    SELECT mid, mid FROM (SELECT mid FROM sim_movies UNION SELECT sim_id FROM sim_movies)
    UNION SELECT mid, b FROM reached JOIN links ON a = other)
SELECT mid, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY mid"""
