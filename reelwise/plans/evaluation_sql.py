"""DuckDB reference queries for the evaluation reports."""

from reelwise.plans.common_sql import (
    LATEST_RATINGS_CTE,
    MESSAGES_CTE,
    VALID_RATINGS_CTE,
    USER_RANKINGS_CTE,
)
from reelwise.plans.similarity_sql import build_item_neighbours_cte

PREDICTIONS_CTE = f"""{VALID_RATINGS_CTE},
predicted AS (
    SELECT usable.*, u.features IS NULL AS cold_user, m.features IS NULL AS cold_movie,
        list_dot_product(u.features, m.features) AS prediction, (prediction - rating) ** 2 AS miss
    FROM usable LEFT JOIN user_factors u USING (uid) LEFT JOIN movie_factors m USING (mid))"""

MODEL_ERROR = f"""
WITH {PREDICTIONS_CTE}
SELECT count(*) AS rating_rows, count(miss) AS scored_rows,
    count(*) FILTER (cold_user) AS cold_user_rows, count(*) FILTER (cold_movie) AS cold_movie_rows,
    sqrt(avg(miss)) AS rmse_scored, sqrt(sum(miss) / count(*)) AS rmse_all,
    sqrt(sum(miss * repeats) / count(*)) AS rmse_legacy
FROM (SELECT *, count(*) OVER (PARTITION BY uid, mid) AS repeats FROM predicted)"""

BASELINE_COMPARISON = f"""
WITH {PREDICTIONS_CTE},
known AS (SELECT * FROM usable WHERE bucket < 80),
test AS (SELECT *, (SELECT avg(rating) FROM known) AS overall FROM predicted WHERE bucket >= 80),
predictors (predictor) AS (VALUES ('global_mean'), ('movie_mean'), ('user_mean'), ('stored_model')),
guesses AS (
    SELECT predictor, rating, overall, CASE predictor WHEN 'global_mean' THEN overall
        WHEN 'movie_mean' THEN (SELECT avg(rating) FROM known k WHERE k.mid = test.mid)
        WHEN 'user_mean' THEN (SELECT avg(rating) FROM known k WHERE k.uid = test.uid)
        ELSE prediction END AS guess
    FROM predictors LEFT JOIN test ON true),
errors AS (
    SELECT predictor, count(rating) AS test_rows,
        count(rating) FILTER (guess IS NULL AND predictor <> 'global_mean') AS fallback_rows,
        sqrt(avg((coalesce(guess, overall) - rating) ** 2) FILTER (overall IS NOT NULL)) AS rmse
    FROM guesses GROUP BY predictor)
SELECT e.*, 100 * (b.rmse - e.rmse) / nullif(b.rmse, 0) AS improvement_pct
FROM errors e, errors b WHERE b.predictor = 'global_mean'"""

ERROR_BY_ACTIVITY = f"""
WITH {PREDICTIONS_CTE}
SELECT (2 ** floor(log2(activity)))::BIGINT AS activity_band, count(DISTINCT uid) AS user_count,
    count(*) AS rating_rows, count(miss) AS scored_rows, sqrt(avg(miss)) AS rmse
FROM (SELECT *, count(*) OVER (PARTITION BY uid) AS activity FROM predicted) GROUP BY ALL"""

ITEM_CF_ERROR = f"""
WITH {LATEST_RATINGS_CTE}, train AS (SELECT * FROM latest WHERE bucket < 80), {build_item_neighbours_cte("train")},
predicted AS (
    SELECT v.rating, (
        SELECT sum(similarity * t.rating) / sum(similarity)
        FROM neighbours n JOIN train t ON t.mid = n.sim_id WHERE n.mid = v.mid AND t.uid = v.uid
    ) AS prediction
    FROM latest v WHERE bucket >= 80)
SELECT count(*) AS validation_rows, count(prediction) AS scored_rows,
    sqrt(avg((prediction - rating) ** 2)) AS rmse
FROM predicted"""

RANKING_METRICS = f"""
WITH {MESSAGES_CTE}, {USER_RANKINGS_CTE},
liked AS (
    SELECT DISTINCT uid, mid FROM live SEMI JOIN user_factors USING (uid) WHERE rating IN (4, 5)),
judged AS (
    SELECT uid, count(*) AS liked_count, count(place) AS hits,
        coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM liked LEFT JOIN (SELECT * FROM user_lists WHERE place <= 10) USING (uid, mid) GROUP BY uid)
SELECT uid, liked_count, hits, hits / 10 AS precision_at_10, hits / liked_count AS recall_at_10,
    gain / list_sum([1 / log2(p + 2) FOR p IN range(least(10, liked_count))]) AS ndcg_at_10
FROM judged"""

HOURLY_HIT_RATE = f"""
WITH {MESSAGES_CTE},
nearest AS (
    SELECT * FROM sim_movies WHERE mid <> sim_id
    QUALIFY similarity = max(similarity) OVER (PARTITION BY mid)),
offered AS (SELECT DISTINCT batch_start, uid, sim_id FROM minute_best JOIN nearest USING (mid)),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM live l WHERE l.uid = o.uid AND l.mid = o.sim_id
            AND epoch(l.batch_start) - epoch(o.batch_start) BETWEEN 60 AND 3600) AS is_hit
    FROM offered o)
SELECT to_timestamp(floor(epoch(batch_start) / 3600) * 3600) AS hour_start, count(*) AS offers,
    count(*) FILTER (is_hit) AS hits, hits / offers AS hit_rate
FROM judged GROUP BY hour_start"""

RECOMMENDATION_COVERAGE = """
SELECT CASE WHEN rating = 0 THEN 'offline' ELSE 'realtime' END AS origin, count(*) AS row_count,
    count(DISTINCT uid) AS user_count, count(*) FILTER (mid IS NULL) AS empty_rows,
    count(is_rated) AS already_rated_rows, count(DISTINCT film_code) AS movie_count,
    count(DISTINCT film_code) / nullif((SELECT count(*) FROM movies), 0) AS catalog_share
FROM recommend
LEFT JOIN (SELECT DISTINCT uid, mid, true AS is_rated FROM ratings) USING (uid, mid)
LEFT JOIN movies USING (mid) GROUP BY origin"""
