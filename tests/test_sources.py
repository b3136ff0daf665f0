"""Tests for the folder store, versioned tables, schema conformance and model persistence."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelwise.operators.factor_model import FactorModel
from reelwise.runtime import create_small_dataframe
from reelwise.sources.models import InvalidModelError, load_model, save_model
from reelwise.sources.schemas import SchemaError, conform_to_schema
from reelwise.sources.store import FolderStore
from tests.building import parse_utc, make_vector_df, write_tables
from tests.comparing import assert_rows_equal


def make_numbers_df(spark, *values):
    return create_small_dataframe(spark, [(value,) for value in values], "n bigint")


def test_column_names_can_contain_dots_and_backticks(spark, tmp_path):
    df = spark.range(2).select("id", "id").toDF("a.b", "c`d")
    assert_rows_equal(FolderStore(spark, tmp_path).create("things", df), df)


def test_table_snapshot_is_unaffected_by_later_writes(spark, tmp_path):
    store = FolderStore(spark, tmp_path)
    snapshot_df = store.publish("things", make_numbers_df(spark, 1))
    store.publish("things", snapshot_df.withColumn("n", F.col("n") + 1))
    store.append_once("things", make_numbers_df(spark, 3), "later")
    assert_rows_equal(snapshot_df, [(1,)])
    assert_rows_equal(store.read("things"), [(2,), (3,)])


def test_conform_to_schema_widens_types_and_treats_timestamp_ntz_as_utc(spark):
    source_df = create_small_dataframe(
        spark,
        [(1, 2, 3, 4.5, datetime(2025, 1, 1, 12), "extra")],
        "RATING_ID int, uid smallint, mid int, rating float, rated_at timestamp_ntz, note string",
    )
    assert_rows_equal(
        conform_to_schema(source_df, "ratings"),
        [(1, 2, 3, 4.5, parse_utc("2025-01-01T12:00"))],
    )
    with pytest.raises(SchemaError, match="uid is double, expected bigint"):
        conform_to_schema(source_df.withColumn("uid", F.lit(1.5)), "ratings")


def test_load_model_rejects_incomplete_or_inconsistent_model(spark, tmp_path):
    with pytest.raises(InvalidModelError, match="lacks movie_factors"):
        load_model(spark, write_tables(tmp_path / "half", user_factors=[(1, [1.0])]))
    users_df = make_vector_df(spark, {7: [1.0]}, "uid")
    movies_df = make_vector_df(spark, {1: [1, 2]}, "mid")
    path = str(Path(tmp_path, "uneven"))
    save_model(FactorModel(users_df, movies_df), path)
    with pytest.raises(
        InvalidModelError, match="rank 2, but the vector of user 7 has length 1"
    ):
        load_model(spark, path)
    with pytest.raises(FileExistsError):
        save_model(FactorModel(users_df, movies_df), path)
