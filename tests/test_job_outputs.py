"""Test batch job outputs, rerun behaviour and manually computed examples."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from reelwise.operators.dense_ids import IdDictionary
from reelwise.plans import catalog, ratings, recommendations, similarity
from reelwise.plans.ratings_sql import EXACT_MONTHLY_GROWTH
from reelwise.sources.schemas import schema_of
from reelwise.sources.store import FolderStore
from tests.building import parse_utc, with_row_ids, write_tables
from tests.comparing import assert_rows_equal, to_sorted_rows, run_sql
from tests.odd_tables import EDGE_CASE_TABLES


def test_validation_separates_valid_and_rejected_rows(spark, odd_site, tmp_path):
    ratings.ratings_validate_load(spark, odd_site, str(tmp_path))
    output_store = FolderStore(spark, tmp_path)
    assert_rows_equal(
        output_store.read("ratings"), ratings.read_valid_ratings(spark, odd_site)
    )
    assert_rows_equal(
        output_store.read("rejected_ratings").groupBy("status").count(),
        [("no_user", 2), ("no_movie", 1), ("no_rating", 8), ("out_of_range", 5)],
    )


def test_import_reads_text_files_in_order_and_is_idempotent(spark, tmp_path):
    existing_rows = [
        (1, 1, 1, 2.0, parse_utc("1970-01-01T00:00:10")),
        (2, 1, 2, 2.0, None),
    ]
    data_dir = write_tables(tmp_path / "data", ratings=existing_rows)
    import_dir = tmp_path / "files"
    import_dir.mkdir()
    # Synthetic test lines; some are intentionally malformed.
    (import_dir / "b.dat").write_text("2::1::1::5\n2::1::4.5::5\r\n\n1::1::5::10\n")
    (import_dir / "a.dat").write_text(
        "head\n1::2::3::0\n2::1::9::6\n2::1::2::5\n2::1::2::5\n2::1::2::5"
    )

    for _ in range(2):
        merged_df = ratings.rating_import_job(
            spark, data_dir, f"{tmp_path}/out", str(import_dir)
        )
        assert_rows_equal(
            merged_df.drop("rated_at"),
            [(1, 1, 2.0, "kept"), (1, 2, 3.0, "updated"), (2, 1, 4.5, "inserted")],
        )
    assert_rows_equal(
        FolderStore(spark, tmp_path / "out").read("rejected_lines"),
        [
            (1, "a.dat", "head", "wrong_field_count"),
            (3, "a.dat", "2::1::9::6", "out_of_range"),
        ],
    )


def test_dense_ratings_decode_to_original_ids(spark, odd_site, tmp_path):
    ratings.dense_id_dictionary(spark, odd_site, str(tmp_path))
    output_store = FolderStore(spark, tmp_path)
    dense_df = output_store.read("dense_ratings")
    assert dict(dense_df.dtypes)["uid"] == dict(dense_df.dtypes)["mid"] == "int"
    decoded_df = IdDictionary(output_store.read("id_dictionary")).decode(dense_df)
    assert_rows_equal(decoded_df, ratings.read_valid_ratings(spark, odd_site))


def test_split_output_is_partitioned_by_split_name(spark, site, tmp_path):
    split_df = ratings.split_three_way(spark, site, str(tmp_path))
    partition_df = spark.read.parquet(
        f"{tmp_path}/rating_splits.parquet/split_name=test"
    )
    assert_rows_equal(
        partition_df, split_df.filter("split_name = 'test'").drop("split_name")
    )


def test_random_split_is_complete_unbiased_and_deterministic_per_seed(
    spark, larger_site
):
    split_df = ratings.split_random_rows(spark, larger_site)
    valid_df = ratings.read_valid_ratings(spark, larger_site)
    assert_rows_equal(split_df.drop("split_name"), valid_df.drop("rated_at"))
    count_exprs = F.count("*"), F.count_if(split_df.split_name == "train")
    for grouped in (
        split_df.groupBy(),
        split_df.groupBy("rating"),
        split_df.filter("uid = 1").groupBy(),
    ):
        for *_, row_count, train_count in grouped.agg(*count_exprs).collect():
            assert abs(train_count - 0.8 * row_count) <= 1 + 2 * math.sqrt(row_count)
    assert split_df.exceptAll(ratings.split_random_rows(spark, larger_site)).isEmpty()
    assert not split_df.exceptAll(
        ratings.split_random_rows(spark, larger_site, seed=1)
    ).isEmpty()


@pytest.mark.parametrize("tables", ["site", "odd_site", "empty_site"])
def test_growth_estimates_are_exact_at_low_cardinality(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates_df = ratings.rating_profile_approx(spark, data_dir)
    assert_rows_equal(estimates_df, run_sql(EXACT_MONTHLY_GROWTH, data_dir))


def test_growth_estimates_at_high_cardinality_are_close_and_ignore_duplicates(
    spark, tmp_path
):
    ratings_df = spark.range(200_000).selectExpr(
        "id AS rating_id",
        "id * 7 AS uid",
        "id % 70001 AS mid",
        "3D AS rating",
        "timestamp_seconds(id % 3 * 31 * 86400) AS rated_at",
    )
    FolderStore(spark, tmp_path / "once").create("ratings", ratings_df.coalesce(1))
    FolderStore(spark, tmp_path / "twice").create(
        "ratings", ratings_df.union(ratings_df).repartition(7)
    )

    profile_df = ratings.rating_profile_approx(spark, f"{tmp_path}/once")
    profile_with_duplicates_df = ratings.rating_profile_approx(
        spark, f"{tmp_path}/twice"
    )

    assert_rows_equal(
        profile_df.drop("rating_rows"), profile_with_duplicates_df.drop("rating_rows")
    )
    exact_rows = to_sorted_rows(run_sql(EXACT_MONTHLY_GROWTH, f"{tmp_path}/once"))
    for estimated, exact in zip(to_sorted_rows(profile_df), exact_rows, strict=True):
        assert estimated[:2] == exact[:2] and estimated[2:] == pytest.approx(
            exact[2:], rel=0.05
        )


def test_catalog_job_cleans_quarantines_and_is_idempotent(spark, odd_site, tmp_path):
    first_run_df = catalog.movie_catalog_job(spark, odd_site, f"{tmp_path}/out")
    movies = to_sorted_rows(first_run_df.select(schema_of("movies").names))
    rerun_data_dir = write_tables(
        tmp_path / "again", **EDGE_CASE_TABLES | {"movies": movies}
    )

    assert (10, "fc10", "Amélie Two", 1999, "Old Hand", ["Bo", "Al", "al"]) in movies
    assert (11, "fc11", "Kept", 1997, "Di Rector", []) in movies
    rejected_df = FolderStore(spark, tmp_path / "out").read("rejected_updates")
    assert_rows_equal(rejected_df.select("title"), [("No code",), ("Blank code",)])
    assert_rows_equal(catalog.movie_catalog_job(spark, rerun_data_dir), first_run_df)


def test_catalog_with_duplicate_film_code_is_not_published(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **EDGE_CASE_TABLES | {"movies": EDGE_CASE_TABLES["movies"][:1] * 2}
    )
    with pytest.raises(ValueError, match="'fc10' occurs 2 times"):
        catalog.movie_catalog_job(spark, data_dir, f"{tmp_path}/out")
    assert not FolderStore(spark, tmp_path / "out").exists("catalog")


def test_recommendation_refresh_is_idempotent(spark, odd_site, tmp_path):
    results = [
        recommendations.recommend_table_refresh(spark, odd_site, str(tmp_path))
        for _ in "12"
    ]
    assert_rows_equal(*results)


def test_second_similarity_refresh_yields_only_updates(spark, odd_site, tmp_path):
    first_run_df = similarity.similarity_table_refresh(spark, odd_site, str(tmp_path))
    second_run_df = similarity.similarity_table_refresh(spark, odd_site, str(tmp_path))
    upserts_df = first_run_df.filter("change_type != 'delete'")
    assert_rows_equal(
        second_run_df,
        upserts_df.select("mid", "sim_id", F.lit("update"), *["new_similarity"] * 2),
    )


def test_csv_export_fails_if_output_dir_exists(spark, odd_site, tmp_path):
    similarity.similarity_csv_export(spark, odd_site, str(tmp_path))
    text = next((tmp_path / "sim_movies.csv").glob("*.csv")).read_text()
    assert (
        text.startswith("mid,sim_id,similarity\n")
        and "11,11,1.0000000000000002" in text
    )
    with pytest.raises(FileExistsError):
        similarity.similarity_csv_export(spark, odd_site, str(tmp_path))


def test_backfill_overwrites_only_requested_date_range(spark, tmp_path):
    timestamps = [
        "2025-01-01T23:59:59",
        "2025-01-02T00:00",
        "2025-01-02T23:59:59",
        "2025-01-03T00:00",
    ]
    history = with_row_ids(
        [(1, 1, 4.0, parse_utc(timestamp)) for timestamp in timestamps]
    )
    old_data_dir, new_data_dir = (
        write_tables(tmp_path / f"{n}", ratings=history, sim_movies=[(1, n, 0.5)])
        for n in (10, 20)
    )
    backfill_date = date(2025, 1, 2)

    recommendations.history_recommend_backfill(spark, old_data_dir, f"{tmp_path}/out")
    result_df = recommendations.history_recommend_backfill(
        spark, new_data_dir, f"{tmp_path}/out", backfill_date, backfill_date
    )

    assert_rows_equal(
        result_df.select(F.day("rated_day"), "mid"),
        [(1, 10), (2, 20), (2, 20), (3, 10)],
    )
