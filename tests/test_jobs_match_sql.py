"""Every job whose result SQL can state gives exactly that result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelwise.plans import (
    catalog,
    catalog_sql,
    ratings,
    ratings_sql,
    recommendations,
    recommendations_sql,
    similarity,
    similarity_sql,
)
from tests.comparing import assert_matches_sql, get_physical_plan

SQL_BY_JOB = {
    ratings.ratings_validate_load: ratings_sql.RATING_STATUSES,
    ratings.rating_import_job: ratings_sql.IMPORTED_RATINGS,
    ratings.ratings_database_roundtrip: ratings_sql.ALL_RATINGS,
    ratings.rating_profile: ratings_sql.RATING_PROFILE,
    ratings.movie_rating_stats: ratings_sql.MOVIE_RATING_STATS,
    ratings.user_top_movies: ratings_sql.USER_TOP_MOVIES,
    ratings.ratings_latest_per_pair: ratings_sql.LATEST_PER_PAIR,
    ratings.dense_id_dictionary: ratings_sql.DENSE_IDS,
    ratings.split_three_way: ratings_sql.THREE_WAY_SPLIT,
    ratings.split_by_time: ratings_sql.TIME_SPLIT,
    catalog.movie_catalog_job: catalog_sql.MERGED_CATALOG,
    catalog.movie_updates_clean: catalog_sql.CLEAN_UPDATES,
    catalog.movie_posters_latest: catalog_sql.LATEST_POSTERS,
    catalog.enrich_recommendations: catalog_sql.ENRICHED_RECOMMENDATIONS,
    catalog.dangling_movie_audit: catalog_sql.DANGLING_MOVIES,
    recommendations.recommend_all_users: recommendations_sql.BEST_MOVIES,
    recommendations.recommend_unseen_movies: recommendations_sql.BEST_UNSEEN_MOVIES,
    recommendations.audience_all_movies: recommendations_sql.BEST_AUDIENCES,
    recommendations.predict_requested_pairs: recommendations_sql.REQUESTED_PREDICTIONS,
    recommendations.recommend_requested_users: recommendations_sql.REQUESTED_MOVIES,
    recommendations.audience_requested_movies: recommendations_sql.REQUESTED_AUDIENCES,
    recommendations.similar_requested_movies: recommendations_sql.REQUESTED_SIMILAR_MOVIES,
    recommendations.model_request_audit: recommendations_sql.REQUEST_STATUSES,
    recommendations.recommend_cold_users: recommendations_sql.POPULAR_FOR_COLD_USERS,
    recommendations.recommendation_reasons: recommendations_sql.CLOSEST_LIKED_MOVIES,
    recommendations.neighbour_candidates_rerank: recommendations_sql.RERANKED_NEIGHBOURS,
    recommendations.itemcf_recommend: recommendations_sql.ITEM_CF_RECOMMENDATIONS,
    recommendations.recommend_blended: recommendations_sql.BLENDED_LISTS,
    recommendations.recommend_user_feed: recommendations_sql.USER_FEEDS,
    recommendations.offline_list_churn: recommendations_sql.OFFLINE_CHURN,
    recommendations.recommend_table_refresh: recommendations_sql.REFRESHED_RECOMMENDATIONS,
    recommendations.recommend_table_prune: recommendations_sql.PRUNING_DECISIONS,
    recommendations.history_recommend_backfill: recommendations_sql.DAILY_RECOMMENDATIONS,
    similarity.movie_similarity_top10: similarity_sql.CLOSEST_MOVIES,
    similarity.movie_similarity_legacy: similarity_sql.LEGACY_SIMILARITIES,
    similarity.similar_users_top10: similarity_sql.CLOSEST_USERS,
    similarity.itemcf_similarity: similarity_sql.ITEM_CF_NEIGHBOURS,
    similarity.movie_nearest_stored: similarity_sql.NEAREST_STORED,
    similarity.stored_pair_cosines: similarity_sql.STORED_PAIR_COSINES,
    similarity.similarity_table_refresh: similarity_sql.SIMILARITY_CHANGES,
    similarity.similarity_csv_export: similarity_sql.ALL_SIMILARITIES,
    similarity.similar_movie_groups: similarity_sql.MOVIE_GROUPS,
}


@pytest.fixture(scope="module", params=SQL_BY_JOB, ids=lambda job: job.__name__)
def checks(request, spark, site, odd_site, empty_site) -> dict:
    """One job's finished checks. They run side by side, because tiny jobs mostly wait."""
    job = request.param
    folders = {"generated": site, "odd": odd_site, "empty": empty_site}

    def check(data_dir: str) -> None:
        result = job(spark, data_dir)
        assert_matches_sql(result, SQL_BY_JOB[job], data_dir)
        plan = get_physical_plan(result)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan

    with ThreadPoolExecutor() as pool:
        return {name: pool.submit(check, folder) for name, folder in folders.items()}


@pytest.mark.parametrize("tables", ["generated", "odd", "empty"])
def test_job_matches_sql_without_forming_all_pairs(checks, tables):
    checks[tables].result()
