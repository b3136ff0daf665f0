"""Test cluster performance and reliability: scans, shuffles, broadcasts and checkpoints."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelwise import runtime
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.ranking import top_with_ties, first_per_key, number_rows
from reelwise.operators.skew import adaptive_join, salted_join
from tests.building import session_settings
from tests.comparing import assert_rows_equal, get_physical_plan

NO_AUTOMATIC_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def skewed_df(spark):
    """Return a skewed DataFrame in which every third row has key 0 and the same value."""
    keyed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    return keyed_df.withColumn("value", F.col("key") % 5)


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def make_cluster_session_stub(conf: dict) -> SimpleNamespace:
    """Return a minimal cluster SparkSession stub for resolving the shared checkpoint directory."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master="yarn",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


@pytest.fixture
def no_shortcuts(spark, monkeypatch):
    """Disable broadcast joins and adaptive query execution (AQE)."""
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    with session_settings(
        spark, NO_AUTOMATIC_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}
    ):
        yield


def test_first_per_key_applies_group_limit_before_shuffle(spark):
    plan = get_physical_plan(first_per_key(skewed_df(spark), ["key"], ["id"]))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_top_with_ties_avoids_partition_skew_with_aqe(spark):
    aggressive_skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, NO_AUTOMATIC_BROADCASTS | aggressive_skew_conf):
        top_df = runtime.materialize(
            top_with_ties(skewed_df(spark), ["key"], "value", adaptive_join)
        )
    assert top_df.count() == 30_000
    assert max_partition_rows(top_df) < 5000


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_distributes_hot_key_without_aqe(spark, how):
    right_df = spark.range(600).selectExpr("id DIV 2 AS key", "id AS other")
    with session_settings(
        spark, NO_AUTOMATIC_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = runtime.materialize(
            salted_join(skewed_df(spark), right_df, ["key"], how)
        )
    assert_rows_equal(joined_df, skewed_df(spark).join(right_df, "key", how))
    assert max_partition_rows(joined_df) < 10_000


def test_salted_join_matches_int_and_bigint_keys(spark):
    right_df = spark.range(9).selectExpr("INT(id) AS key", "id AS other")
    assert_rows_equal(
        salted_join(skewed_df(spark), right_df, ["key"]),
        skewed_df(spark).join(right_df, "key"),
    )


def test_top_with_ties_avoids_partition_skew_without_aqe(spark, no_shortcuts):
    top_df = runtime.materialize(top_with_ties(skewed_df(spark), ["key"], "value"))
    assert_rows_equal(top_df, skewed_df(spark))
    assert max_partition_rows(top_df) < 7500


def test_predict_avoids_partition_skew_without_aqe(spark, no_shortcuts):
    vectors_df = spark.range(30_000).selectExpr("id", "array(DOUBLE(id)) AS features")
    model = FactorModel(
        vectors_df.toDF("uid", "features"), vectors_df.toDF("mid", "features")
    )
    pairs_df = skewed_df(spark).selectExpr(
        "IF(id % 2 = 0, 7, id) AS uid", "key + 1 AS mid"
    )
    predictions_df = runtime.materialize(model.predict(pairs_df))
    assert_rows_equal(
        predictions_df,
        pairs_df.selectExpr("*", "IF(mid < 30000, DOUBLE(uid * mid), NULL)"),
    )
    assert max_partition_rows(predictions_df) < 7500


def test_hot_key_rows_are_numbered_across_partitions(spark):
    df = skewed_df(spark)
    numbered_df = number_rows(df, ["key"], ["id"], "number")
    assert_rows_equal(numbered_df, df.selectExpr("*", "IF(key = 0, id DIV 3, 0) + 1"))


@pytest.mark.parametrize(("rows", "is_broadcast"), [(100, True), (101, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, monkeypatch, rows, is_broadcast
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 100)
    with session_settings(spark, NO_AUTOMATIC_BROADCASTS):
        plan = get_physical_plan(
            skewed_df(spark).join(runtime.prepare_lookup_table(spark.range(rows)), "id")
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_materialize_step_truncates_lineage(spark, tmp_path):
    spark.range(9).write.parquet(f"{tmp_path}/source")
    materialized_df = runtime.materialize_step(
        spark.read.parquet(f"{tmp_path}/source").repartition(3)
    )
    spark.range(0).write.mode("overwrite").parquet(f"{tmp_path}/source")
    assert_rows_equal(materialized_df, spark.range(9))


def test_cluster_requires_checkpoint_dir():
    session = make_cluster_session_stub({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.new_scratch_path(session, "job").startswith(
        "hdfs:///shared/reelwise/job-"
    )
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_path(make_cluster_session_stub({}), "job")
