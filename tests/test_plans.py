"""Tests for the physical plan properties that queries need to scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from gatelag.catalog import QUERIES
from gatelag.operators.cumulative import running_totals
from gatelag.operators.lookup import broadcast_if_small
from gatelag.sources import deliveries
from gatelag.sources.tables import read_table
from tests.building import session_settings
from tests.comparing import values

# Queries that scan their table once, mapped to the expected column count after pruning.
SINGLE_SCAN_QUERIES = {
    "missing_profile": 56,
    "describe_numeric": 24,
    "approx_measure_quantiles": 24,
    "approx_distinct_profile": 56,
    "delay_by_carrier": 3,
    "top_delayed_origins": 2,
    "delay_cause_ranking": 5,
    "weather_correlations": 9,
    "weather_correlations_by_origin": 10,
    "delay_cube": 6,
    "disruption_spells": 3,
    "cause_share_by_carrier": 6,
    "row_funnel": 22,
    "category_index": 22,
    "classifier_accuracy_f1": 3,
    "regression_errors": 3,
    "approx_roc_auc": 4,
    "paired_model_comparison": 4,
}


@pytest.fixture
def plan(spark, capsys):
    def explain(df) -> str:
        with session_settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan_text: str) -> list[str]:
    """Return the operator names in a formatted plan, starting from the scan."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def largest_partition_share(df) -> float:
    sizes = values(
        df.groupBy(F.spark_partition_id()).agg(F.count(df.columns[-1]).alias("n")), "n"
    )
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_single_pruned_scan_is_aggregated_before_shuffle(spark, tiny_dir, plan, name):
    plan_text = plan(QUERIES[name](spark, tiny_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert len(read_schema.split(",")) == SINGLE_SCAN_QUERIES[name]
    operators = parse_plan_operators(plan_text)
    assert operators[operators.index("Exchange") - 1].endswith("HashAggregate")
    assert not re.search("Python|Pandas|Arrow|Join|Cartesian", " ".join(operators))


@pytest.mark.parametrize(
    "name", ["flight_delay_flags", "model_table", "train_test_split", "feature_vectors"]
)
def test_row_level_queries_do_not_shuffle(spark, tiny_dir, plan, name):
    assert "Exchange" not in parse_plan_operators(plan(QUERIES[name](spark, tiny_dir)))


def test_csv_lines_are_parsed_once_despite_downstream_filters(spark, tiny_dir, plan):
    valid_df = deliveries.select_valid_rows(
        deliveries.validate_lines(read_table(spark, tiny_dir, "flight_lines"))
    )
    plan_text = plan(valid_df.where((F.col("month") > 1) & (F.col("distance") > 1)))
    assert plan_text.count("from_csv(") == 1 and "Exchange" not in parse_plan_operators(
        plan_text
    )


def test_table_is_broadcast_only_within_size_limit(spark, plan):
    df = spark.range(1000)
    lookup_df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 1000))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in parse_plan_operators(
            plan(df.join(broadcast_if_small(lookup_df), "id"))
        )
        assert "SortMergeJoin" in parse_plan_operators(
            plan(df.join(broadcast_if_small(lookup_df, max_bytes=5000), "id"))
        )


def test_running_totals_spread_skewed_key_across_partitions(spark):
    skewed_df = spark.range(50_000).select(
        F.lit("m").alias("k"), (0.5 + F.col("id") * 1e-15).alias("x"), "id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            largest_partition_share(
                running_totals(skewed_df, ["k"], "x", ["id"]).select("id_so_far")
            )
            < 0.3
        )
