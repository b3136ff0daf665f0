"""Build the movie catalogue from registry records and the poster fetch log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.text import (
    normalize_whitespace,
    compose_accents,
    extract_first_year,
    is_not_blank,
    parse_name_list,
    trim_whitespace,
)
from reelwise.operators.ranking import first_per_key, latest_first

DETAIL_COLUMNS = ["title", "release_year", "director", "actors"]
HTTP_OK = 200


def normalize_film_codes(records: DataFrame) -> DataFrame:
    """Normalise ``film_code``: compose accents, collapse whitespace, lowercase; null if blank."""
    code = F.lower(normalize_whitespace(compose_accents("film_code")))
    return records.withColumn("film_code", code)


def trim_film_codes(records: DataFrame) -> DataFrame:
    """Trim and lowercase ``film_code`` without using a Python worker."""
    return records.withColumn("film_code", F.lower(trim_whitespace("film_code")))


def parse_updates(updates: DataFrame) -> DataFrame:
    """Parse raw registry records into typed columns, deduplicated by ``update_id``."""
    return normalize_film_codes(updates.dropDuplicates(["update_id"])).select(
        "update_id",
        "film_code",
        normalize_whitespace(compose_accents("title")).alias("title"),
        extract_first_year("year_text").alias("release_year"),
        normalize_whitespace(compose_accents("director")).alias("director"),
        parse_name_list(compose_accents("actors_text")).alias("actors"),
        "collected_at",
    )


def get_latest_updates(parsed_updates: DataFrame) -> DataFrame:
    """Return the latest parsed record for each film."""
    valid_updates = parsed_updates.filter(F.col("film_code").isNotNull())
    return first_per_key(
        valid_updates, ["film_code"], latest_first("collected_at", "update_id")
    )


def with_update_status(parsed_updates: DataFrame) -> DataFrame:
    """Add ``status``: 'current', 'superseded' or 'no_code'."""
    current = get_latest_updates(parsed_updates).select(
        "update_id", F.lit("current").alias("status")
    )
    fallback_status = F.when(F.col("film_code").isNull(), "no_code").otherwise(
        "superseded"
    )
    joined = parsed_updates.join(current, "update_id", "left")
    return joined.withColumn("status", F.coalesce("status", fallback_status))


def upsert_movies(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert one update per film code. Non-null values overwrite; new films get a null ``mid``."""
    changes = updates.select("film_code", F.struct(*DETAIL_COLUMNS).alias("change"))
    return movies.join(changes, "film_code", "full").select(
        "film_code",
        "mid",
        *[F.coalesce(f"change.{name}", name).alias(name) for name in DETAIL_COLUMNS],
    )


def get_latest_posters(fetches: DataFrame) -> DataFrame:
    """Return ``(film_code, poster_url, fetched_at)`` for each film's latest successful fetch."""
    successful_fetches = fetches.filter(
        F.col("film_code").isNotNull()
        & (F.col("http_status") == HTTP_OK)
        & is_not_blank("poster_url")
    )
    latest = first_per_key(
        successful_fetches, ["film_code"], latest_first("fetched_at", "fetch_id")
    )
    return latest.select("film_code", "poster_url", "fetched_at")


def poster_status(movies: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each movie's poster, ``attempts`` and status: 'found', 'failed' or 'never_tried'."""
    attempts = fetches.groupBy("film_code").agg(
        F.count_distinct("fetch_id").alias("attempts")
    )
    status = (
        F.when(F.col("poster_url").isNotNull(), "found")
        .when(F.col("attempts").isNull(), "never_tried")
        .otherwise("failed")
    )
    return (
        movies.join(attempts, "film_code", "left")
        .join(get_latest_posters(fetches), "film_code", "left")
        .select(
            "mid",
            "film_code",
            F.zeroifnull("attempts").alias("attempts"),
            "poster_url",
            "fetched_at",
            status.alias("status"),
        )
    )


def with_posters(movies: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add each film's current ``poster_url``."""
    posters = get_latest_posters(fetches)
    return movies.join(posters, "film_code", "left").select(
        *movies.columns, "poster_url"
    )


def require_unique(df: DataFrame, column: str) -> None:
    """Raise ``ValueError`` with an example value if ``column`` contains duplicates."""
    if duplicate := df.groupBy(column).count().filter(F.col("count") > 1).first():
        raise ValueError(
            f"{column} must be unique, but {duplicate[0]!r} occurs {duplicate[1]} times"
        )


def find_orphaned_movie_ids(
    movies: DataFrame,
    ratings: DataFrame,
    movie_factors: DataFrame,
    sim_movies: DataFrame,
    recommend: DataFrame,
) -> DataFrame:
    """Return movie ids in other tables but missing from the catalogue, with reference counts."""
    similarity_mid = F.explode(F.array_distinct(F.array("mid", "sim_id"))).alias("mid")
    references = [
        ratings.groupBy("mid").agg(F.count("*").alias("rating_rows")),
        movie_factors.select("mid", F.lit(True).alias("in_model")),
        sim_movies.select(similarity_mid)
        .groupBy("mid")
        .agg(F.count("*").alias("similarity_rows")),
        recommend.groupBy("mid").agg(
            F.count("*").alias("recommend_rows"),
            F.count_distinct("uid").alias("affected_users"),
        ),
    ]
    combined = movies.select("mid", F.lit(True).alias("in_catalog"))
    for reference_df in references:
        combined = combined.unionByName(reference_df, allowMissingColumns=True)
    return (
        combined.groupBy("mid")
        .agg(*[F.max(name).alias(name) for name in combined.columns[1:]])
        .filter(F.col("mid").isNotNull() & F.col("in_catalog").isNull())
        .drop("in_catalog")
        .fillna(0)
        .fillna(False)
    )
