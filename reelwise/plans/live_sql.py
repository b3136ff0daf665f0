"""DuckDB reference queries for the jobs that process the message log."""

from reelwise.plans.common_sql import (
    MESSAGES_CTE,
    NEAREST_CTE,
    NEAREST_OTHER_CTE,
    OTHER_MOVIE_RANKINGS_CTE,
    VALID_RATINGS_CTE,
    USER_RANKINGS_CTE,
    parse_number_sql,
)

PARSED_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT msg_id, status, uid, mid, rating FROM live
UNION SELECT msg_id, status, NULL, NULL, NULL FROM parsed WHERE status <> 'ok'"""

RECOVERED_MESSAGES = f"""
WITH {MESSAGES_CTE},
trimmed AS (
    SELECT msg_id, list_transform(f, lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13))) AS f
    FROM parsed WHERE status <> 'ok'),
lenient AS (
    SELECT msg_id, {parse_number_sql("f[1]")} AS uid, {parse_number_sql("f[2]")} AS mid,
        {parse_number_sql("f[3]", "[+-]?[0-9]+([.][0-9]+)?", "DOUBLE")} AS rating,
        CASE WHEN contains(f[3], '.') THEN 'fraction' ELSE 'white_space' END AS fault
    FROM trimmed WHERE {parse_number_sql("split_part(f[3], '.', 1)")} IS NOT NULL)
SELECT DISTINCT * FROM lenient WHERE uid IS NOT NULL AND mid IS NOT NULL AND rating IS NOT NULL"""

MESSAGE_DELAYS = """
WITH delays AS (
    SELECT DISTINCT *, coalesce(epoch_us(received_at) - epoch_us(sent_at), 0) / 1e6 AS delay
    FROM rating_messages)
SELECT date_trunc('hour', received_at) AS hour_start, topic, count(*) AS messages,
    count(*) FILTER (sent_at IS NULL) AS undated, count(*) FILTER (delay < 0) AS clock_ahead,
    count(*) FILTER (delay > 60) AS over_a_minute,
    count(*) FILTER (delay > 600) AS over_ten_minutes,
    count(*) FILTER (delay > 3600) AS over_an_hour, max(delay) AS max_delay_seconds
FROM delays GROUP BY hour_start, topic"""

MINUTE_RECOMMENDATIONS = f"""
WITH {MESSAGES_CTE}, {NEAREST_CTE}
SELECT batch_start, uid, sim_id AS mid, rating FROM minute_best LEFT JOIN nearest USING (mid)"""

BACKLOG_RECOMMENDATIONS = f"""
WITH positions AS (
    SELECT topic, partition_no, arg_max(next_offset, commit_id) AS next_offset
    FROM broker_commits WHERE group_name = 'recommender' GROUP BY ALL),
rating_messages AS (
    SELECT record_value::VARCHAR AS msg_value, appended_at AS received_at
    FROM broker_records LEFT JOIN positions USING (topic, partition_no)
    WHERE topic IN ('log_web', 'log_app', 'log_wap')
        AND (next_offset IS NULL OR record_offset >= next_offset))
FROM ({MINUTE_RECOMMENDATIONS})"""

OFFLINE_AND_LIVE_RECOMMENDATIONS = f"""
WITH {MESSAGES_CTE}, {USER_RANKINGS_CTE}, {OTHER_MOVIE_RANKINGS_CTE}
SELECT 'offline' AS origin, uid, mid, 0::DOUBLE AS rating FROM user_lists WHERE place <= 5
UNION ALL SELECT 'realtime', uid, sim_id, rating
FROM minute_best LEFT JOIN (SELECT * FROM other_movie_lists WHERE place = 1) USING (mid)"""

FIVE_MINUTE_TOP_RATINGS = f"""
WITH {MESSAGES_CTE},
timed AS (SELECT *, coalesce(sent_at, received_at) AS event_time FROM live)
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, uid, max(rating) AS rating
FROM timed WHERE received_at <= event_time + INTERVAL 10 MINUTE GROUP BY ALL"""

FIVE_MINUTE_RECOMMENDATIONS = f"""
WITH {MESSAGES_CTE}, {NEAREST_OTHER_CTE},
timed AS (SELECT *, coalesce(sent_at, received_at) AS event_time FROM live),
best AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start FROM timed
    WHERE received_at <= event_time + INTERVAL 10 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY window_start, uid ORDER BY rating DESC, event_time DESC, msg_id DESC) = 1)
SELECT window_start, uid, best.mid AS rated_mid, rating, sim_id AS mid
FROM best LEFT JOIN nearest_other USING (mid)"""

UPSERTED_RECOMMENDATIONS = f"""
WITH offered AS (SELECT uid, mid, max(rating) AS weight FROM ({MINUTE_RECOMMENDATIONS}) GROUP BY ALL),
kept AS (SELECT uid, mid, max(rating) AS weight FROM recommend GROUP BY ALL)
SELECT uid, mid, greatest(o.weight, k.weight) AS rating, CASE WHEN k.weight IS NULL THEN 'inserted'
    WHEN o.weight > k.weight THEN 'raised' ELSE 'kept' END AS outcome
FROM offered o FULL JOIN kept k USING (uid, mid) WHERE mid IS NOT NULL"""

UNSEEN_RECOMMENDATIONS = f"""
WITH {MESSAGES_CTE}
SELECT batch_start, uid, sim_id AS mid, similarity, rating
FROM minute_best b JOIN sim_movies s ON s.mid = b.mid
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.uid = b.uid AND r.mid = sim_id)
    AND NOT EXISTS (
        SELECT 1 FROM live l
        WHERE l.uid = b.uid AND l.mid = sim_id AND l.batch_start <= b.batch_start)
QUALIFY row_number() OVER (PARTITION BY batch_start, uid ORDER BY similarity DESC, sim_id) = 1"""

ARCHIVED_MESSAGES = """
SELECT DISTINCT *, (received_at AT TIME ZONE 'UTC')::DATE AS received_date,
    hour(received_at AT TIME ZONE 'UTC')::INT AS received_hour
FROM rating_messages"""

UPSERTED_RATINGS = f"""
WITH {MESSAGES_CTE}, {VALID_RATINGS_CTE},
contenders AS (
    SELECT uid, mid, rating, rated_at, 'stored' AS origin, rating_id AS id FROM usable
    UNION ALL SELECT uid, mid, rating, coalesce(sent_at, received_at), 'stream', msg_id
    FROM live WHERE rating BETWEEN 1 AND 5)
SELECT * EXCLUDE (id) FROM contenders
QUALIFY row_number() OVER (
    PARTITION BY uid, mid ORDER BY rated_at DESC NULLS LAST, origin = 'stream' DESC, id DESC) = 1"""

MINUTE_TRAFFIC = f"""
WITH {MESSAGES_CTE}
SELECT batch_start, topic, count(*) AS deliveries, count(DISTINCT msg_id) AS messages,
    count(DISTINCT msg_id) FILTER (status = 'ok') AS good,
    count(DISTINCT msg_id) FILTER (status = 'ignored') AS ignored,
    messages - good - ignored AS rejected
FROM parsed GROUP BY batch_start, topic"""

LIVE_ERROR = f"""
WITH {MESSAGES_CTE},
scored AS (
    SELECT DISTINCT msg_id, received_at, list_dot_product(u.features, m.features) - rating AS miss
    FROM live LEFT JOIN user_factors u USING (uid) LEFT JOIN movie_factors m USING (mid)
    WHERE rating BETWEEN 1 AND 5)
SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start, count(*) AS rating_count,
    count(miss) AS scored_count, sqrt(avg(miss * miss)) AS rmse
FROM scored GROUP BY window_start"""
