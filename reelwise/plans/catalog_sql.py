"""DuckDB reference queries for the catalogue jobs."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def _normalize_text_sql(text_expr: str) -> str:
    return f"nullif(trim(regexp_replace(nfc_normalize({text_expr}), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' '), '')"


def _build_posters_cte(film_code_expr: str) -> str:
    return f"""fetches AS (SELECT * REPLACE (lower({film_code_expr}) AS film_code) FROM poster_fetches),
posters AS (
    SELECT film_code, poster_url, fetched_at FROM fetches
    WHERE http_status = 200 AND NOT regexp_full_match(poster_url, '{WHITESPACE_PATTERN}*')
    QUALIFY row_number() OVER (
        PARTITION BY film_code ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC) = 1)"""


POSTERS_CTE = _build_posters_cte(
    f"regexp_replace(film_code, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"
)

UPDATES_CTE = f"""pieces AS (
    SELECT DISTINCT *, list_filter(
        list_transform(string_split(actors_text, '|'), lambda x: {_normalize_text_sql("x")}),
        lambda x: x IS NOT NULL) AS cast_list
    FROM movie_updates),
typed AS (
    SELECT update_id, lower({_normalize_text_sql("film_code")}) AS film_code, {_normalize_text_sql("title")} AS title,
        list_filter(regexp_extract_all(year_text, '[0-9]+'), lambda x: len(x) = 4)[1]::INT
            AS release_year,
        {_normalize_text_sql("director")} AS director,
        nullif(list_filter(cast_list, lambda x, i: list_position(cast_list, x) = i), []) AS actors,
        collected_at
    FROM pieces),
updates AS (
    SELECT * EXCLUDE (collected_at), CASE WHEN film_code IS NULL THEN 'no_code'
        WHEN row_number() OVER (
            PARTITION BY film_code ORDER BY collected_at DESC NULLS LAST, update_id DESC) = 1
        THEN 'current' ELSE 'superseded' END AS status
    FROM typed)"""

CLEAN_UPDATES = f"WITH {UPDATES_CTE} SELECT * FROM updates"

MERGED_CATALOG = f"""
WITH {UPDATES_CTE}, {_build_posters_cte(_normalize_text_sql("film_code"))}
SELECT film_code, mid, coalesce(u.title, m.title) AS title,
    coalesce(u.release_year, m.release_year) AS release_year,
    coalesce(u.director, m.director) AS director, coalesce(u.actors, m.actors) AS actors, poster_url
FROM movies m FULL JOIN (SELECT * FROM updates WHERE status = 'current') u USING (film_code)
LEFT JOIN posters USING (film_code)"""

LATEST_POSTERS = f"""
WITH {POSTERS_CTE},
tries AS (SELECT film_code, count(DISTINCT fetch_id) AS n FROM fetches GROUP BY film_code)
SELECT mid, film_code, coalesce(n, 0) AS attempts, poster_url, fetched_at,
    CASE WHEN poster_url IS NOT NULL THEN 'found' WHEN n > 0 THEN 'failed' ELSE 'never_tried' END
        AS status
FROM movies LEFT JOIN tries USING (film_code) LEFT JOIN posters USING (film_code)"""

ENRICHED_RECOMMENDATIONS = f"""
WITH {POSTERS_CTE}
SELECT uid, mid, rating, film_code, title, release_year, director, actors, poster_url
FROM recommend LEFT JOIN movies USING (mid) LEFT JOIN posters USING (film_code)"""

DANGLING_MOVIES = """
WITH used AS (
    SELECT mid FROM ratings UNION SELECT mid FROM movie_factors UNION SELECT mid FROM sim_movies
    UNION SELECT sim_id FROM sim_movies UNION SELECT mid FROM recommend
    EXCEPT SELECT mid FROM movies)
SELECT mid, (SELECT count(*) FROM ratings r WHERE r.mid = u.mid) AS rating_rows,
    EXISTS (SELECT 1 FROM movie_factors f WHERE f.mid = u.mid) AS in_model,
    (SELECT count(*) FROM sim_movies s WHERE u.mid IN (s.mid, s.sim_id)) AS similarity_rows,
    (SELECT count(*) FROM recommend r WHERE r.mid = u.mid) AS recommend_rows,
    (SELECT count(DISTINCT uid) FROM recommend r WHERE r.mid = u.mid) AS affected_users
FROM used u WHERE mid IS NOT NULL"""
