"""Tests for feature encoding, scaling and model fitting on small synthetic datasets with known signals."""

import math
import threading

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from gatelag.functions.draws import seeded_random_int
from gatelag.models.additive import fit_additive_classifier
from gatelag.models.clustering import cluster_rows
from gatelag.models.encoding import (
    FLIGHT_FEATURES,
    FeatureSet,
    fit_encoder,
    fit_indexer,
    fit_scaler,
    index_categories,
    scale_columns,
)
from gatelag.models.rows import split_train_test
from gatelag.plans.features import scaled_feature_vectors
from gatelag.sources.tables import read_flights
from tests.building import table
from tests.comparing import assert_same_rows, values

TOY_FEATURES = FeatureSet(("x", "noise"), ("code",))


@pytest.fixture(scope="module")
def toy(spark):
    """Return synthetic flights whose delay is x, plus 100 for code "b". The noise column has no effect."""
    df = spark.range(3000).select(
        F.col("id").alias("flight_id"),
        seeded_random_int(40, "id", purpose="x").alias("x"),
        seeded_random_int(40, "id", purpose="noise").alias("noise"),
        F.lit(["a", "b", "c", ""])[seeded_random_int(4, "id", purpose="code")].alias(
            "code"
        ),
    )
    delay = F.col("x") + F.when(F.col("code") == "b", 100.0).otherwise(0.0)
    return df.withColumns({"arr_delay": delay, "label": (delay >= 30).cast("double")})


def test_unseen_and_null_categories_share_last_index(spark):
    train_df = table(
        spark,
        "a string, b string",
        [("y", "k"), ("x", "k"), ("z", "k"), ("z", "k"), (None, "k")],
    )
    df = table(
        spark,
        "a string, b string",
        [("z", "k"), ("x", "new"), ("y", None), ("new", "k"), (None, "k")],
    )
    expected = [
        ("z", 0.0, 0.0),
        ("x", 1.0, 1.0),
        ("y", 2.0, 1.0),
        ("new", 3.0, 0.0),
        (None, 3.0, 0.0),
    ]
    for indexed_df in (
        fit_indexer(train_df, ["a", "b"]).transform(df),
        index_categories(df, train_df, ["a", "b"]),
    ):
        assert_same_rows(indexed_df.select("a", "a_idx", "b_idx"), expected)


def test_additive_model_one_hot_encodes_categories(toy):
    model = fit_additive_classifier(toy, TOY_FEATURES)
    df = toy.withColumns(
        {
            "x": F.lit(0),
            "noise": F.lit(0),
            "code": F.when(F.col("flight_id") > 0, F.col("code")),
        }
    )
    vectors = values(
        model.transform(df).dropDuplicates(["code"]), vector_to_array(F.col("features"))
    )
    assert sorted(np.flatnonzero(vector).tolist() for vector in vectors) == [
        [2],
        [3],
        [4],
        [5],
        [6],
    ]


def test_scaling_skips_centring_and_zeroes_constant_columns(spark):
    df = table(spark, "y double, k double", [(2.0, 0.1), (4.0, 0.1), (6.0, 0.1)])
    assert_same_rows(
        scale_columns(df, df, ["y", "k"]), [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0)]
    )
    assert values(scale_columns(df, df.limit(1), ["y"]), "y") == [0, 0, 0]


def test_model_input_vectors_match_scaled_feature_columns(spark, awkward_dir):
    train_df, test_df = split_train_test(read_flights(spark, awkward_dir))
    encoder = fit_encoder(train_df)
    encoded_df = fit_scaler(encoder.transform(train_df)).transform(
        encoder.transform(test_df)
    )
    nominal_attrs = encoded_df.schema["features"].metadata["ml_attr"]["attrs"][
        "nominal"
    ]
    assert [attr["idx"] for attr in nominal_attrs] == [16, 17, 18, 19, 20]
    feature_columns = [
        vector_to_array(F.col("scaled_features"))[i]
        for i in range(len(FLIGHT_FEATURES.slots))
    ]
    expected_df = (
        scaled_feature_vectors(spark, awkward_dir)
        .filter(F.col("split_name") == "test")
        .drop("split_name")
    )
    assert_same_rows(encoded_df.select("flight_id", *feature_columns), expected_df)


def test_clustering_is_scale_invariant_and_ignores_constant_columns(spark):
    rows = [
        (i, 0.001 * (i >= 30), 0.001 * (i >= 30), 1000 * math.sin(i), 0.1)
        for i in range(60)
    ]
    df = table(spark, "id int, a double, b double, loud double, flat double", rows)
    clusters = values(
        cluster_rows(df, ["id"], df.columns[1:], 2, "cluster").orderBy("id"), "cluster"
    )
    assert (
        len(set(clusters[:30])) == len(set(clusters[30:])) == 1
        and clusters[0] != clusters[-1]
    )
    assert values(
        cluster_rows(df.limit(1), ["id"], ["a"], 6, "cluster"), "cluster"
    ) == [0]
