"""Tests that query results stay correct after executors lose all shuffle files and cached blocks."""

import pytest

from gatelag.catalog import QUERIES
from tests.comparing import assert_matches_sql
from tests.test_queries_match_sql import SQL_BY_QUERY


def simulate_executor_storage_loss(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["roc_curve", "rank_correlations", "error_by_segment", "delivery_merge"]
)
def test_query_survives_executor_loss_after_every_checkpoint(
    spark, tiny_dir, monkeypatch, name
):
    dataframe_cls = type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint
    checkpointed_dfs = []

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_storage_loss(spark)
        checkpointed_dfs.append(checkpointed_df)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
    assert_matches_sql(QUERIES[name](spark, tiny_dir), SQL_BY_QUERY[name], tiny_dir)
    assert checkpointed_dfs
