"""Jobs that build the movie catalogue and check referential integrity against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.operators import catalog
from reelwise.operators.skew import salted_join
from reelwise.runtime import materialize, run_concurrently
from reelwise.sources.store import get_output_store, read_table

__all__ = [
    "movie_catalog_job",
    "movie_updates_clean",
    "movie_posters_latest",
    "enrich_recommendations",
    "dangling_movie_audit",
]


def movie_catalog_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each movie's latest registry record into the catalogue and attach its poster.

    Writes ``catalog`` after checking that its film codes are unique. Raw records without a film
    code are written to ``rejected_updates``.
    """
    output_store = get_output_store(spark, out_dir, "catalog")
    updates = read_table(spark, data_dir, "movie_updates")
    parsed = materialize(catalog.parse_updates(updates))
    movies = catalog.upsert_movies(
        read_table(spark, data_dir, "movies"), catalog.get_latest_updates(parsed)
    )
    fetches = catalog.normalize_film_codes(
        read_table(spark, data_dir, "poster_fetches")
    )
    rejected_updates = updates.join(
        parsed.filter(F.isnull("film_code")), "update_id", "left_semi"
    )
    merged, _ = run_concurrently(
        spark,
        lambda: materialize(catalog.with_posters(movies, fetches)),
        lambda: output_store.publish("rejected_updates", rejected_updates.distinct()),
    )
    catalog.require_unique(merged, "film_code")
    return output_store.publish("catalog", merged)


def movie_updates_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse registry records into typed columns and flag them as current, superseded or missing a code."""
    parsed = catalog.parse_updates(read_table(spark, data_dir, "movie_updates"))
    return catalog.with_update_status(materialize(parsed)).drop("collected_at")


def movie_posters_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's latest poster and its fetch status: found, failed or never tried."""
    fetches = catalog.trim_film_codes(read_table(spark, data_dir, "poster_fetches"))
    return catalog.poster_status(read_table(spark, data_dir, "movies"), fetches)


def enrich_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich stored recommendations with movie details and poster URLs for display."""
    fetches = catalog.trim_film_codes(read_table(spark, data_dir, "poster_fetches"))
    movies = catalog.with_posters(read_table(spark, data_dir, "movies"), fetches)
    enriched = salted_join(
        read_table(spark, data_dir, "recommend"), movies, ["mid"], "left"
    )
    return enriched.select(
        "uid", "mid", "rating", "film_code", *catalog.DETAIL_COLUMNS, "poster_url"
    )


def dangling_movie_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie ids in the ratings, model, similarities or recommendations but not in the catalogue."""
    table_names = ("movies", "ratings", "movie_factors", "sim_movies", "recommend")
    return catalog.find_orphaned_movie_ids(
        **{name: read_table(spark, data_dir, name) for name in table_names}
    )
