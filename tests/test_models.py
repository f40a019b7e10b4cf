"""Tests for saving, loading and scoring random forest models."""

import math
import random
import shutil

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from airshed.jobs import dashboard
from airshed.models import store
from airshed.models.features import feature_array
from airshed.models.forest import SMALL_FOREST, CorruptModelError, ForestSettings
from airshed.models.growing import TrainingShard, split_open_nodes, init_forest
from airshed.models.scoring import (
    contributions,
    get_feature_names,
    with_forecast,
    with_prediction,
)
from airshed.models.training import (
    _repartition_deterministically,
    fit_forest,
    train_forest,
)
from airshed.schema import (
    FEATURES,
    FOREST_NODES_SCHEMA,
    LANDED_FILES_SCHEMA,
    OBSERVATIONS_SCHEMA,
)
from tests.made_up import MIDNIGHT_EPOCH, frame, make_observation, make_tree_nodes

NODES = [
    *make_tree_nodes(
        "tiny", 0, (2.0, "pm2_5", 10.0, 1.0, (3.0, "cloudiness", 50.0, 2.5, 5.0))
    ),
    *make_tree_nodes("tiny", 1, 3.0),
]


def load_deployed_forest(spark, nodes=NODES, name="tiny"):
    return store.load_deployed_model(
        frame(spark, FOREST_NODES_SCHEMA, reversed(nodes)), name
    )


def collect_predictions(rows, model):
    return [
        row.pred_aqi
        for row in with_prediction(rows, model).orderBy("file_id").collect()
    ]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(6)
    samples = [{name: rng.randrange(100) for name in FEATURES} for _ in range(400)]
    records = (
        make_observation(n, 1, MIDNIGHT_EPOCH + 10 * n, aqi=1 + v["pm10"] // 20, **v)
        for n, v in enumerate(samples)
    )
    return frame(spark, OBSERVATIONS_SCHEMA, records)


@pytest.fixture(scope="module")
def fitted(rows):
    return fit_forest(rows, SMALL_FOREST, features=FEATURES[::-1])


def test_threshold_value_goes_left_and_infinity_is_scored(spark):
    pm2_5_values = [10.0, math.nextafter(10, 11), -math.inf, math.inf, math.nan, None]
    df = frame(
        spark,
        OBSERVATIONS_SCHEMA,
        (make_observation(i, pm2_5=value) for i, value in enumerate(pm2_5_values)),
    )
    assert collect_predictions(df, load_deployed_forest(spark)) == [
        2.0,
        2.75,
        2.0,
        2.75,
        None,
        None,
    ]


def test_contributions_are_attributed_to_split_features(spark):
    forest = load_deployed_forest(spark)
    df = frame(spark, OBSERVATIONS_SCHEMA, [make_observation(1, cloudiness=80)])
    feature_contributions = dict(
        zip(FEATURES, df.select(contributions(forest)).first()[0])
    )
    assert feature_contributions == dict.fromkeys(FEATURES, 0.0) | {
        "pm2_5": 0.5,
        "cloudiness": 1.0,
    }
    assert [
        forest.base_value + sum(feature_contributions.values())
    ] == collect_predictions(df, forest)


def test_loading_missing_model_returns_none(spark, tmp_path):
    assert load_deployed_forest(spark, name="pending") is None
    assert store.load_model(spark, str(tmp_path / "nothing")) is None


@pytest.mark.parametrize(
    "nodes",
    [
        pytest.param(NODES[1:], id="no root"),
        pytest.param(NODES[:4], id="missing child"),
        pytest.param([*NODES, NODES[1]], id="node twice"),
        pytest.param([NODES[0] | {"feature": "so2"}, *NODES[1:]], id="unknown feature"),
        pytest.param(
            [NODES[0] | {"threshold": math.nan}, *NODES[1:]], id="not a number"
        ),
        pytest.param([NODES[0] | {"left_no": None}, *NODES[1:]], id="null"),
        pytest.param([NODES[0] | {"left_no": 0}, *NODES[1:]], id="loop"),
        pytest.param(
            [
                NODES[0] | {"right_no": 3},
                NODES[1],
                NODES[2] | {"left_no": 2},
                *NODES[3:],
            ],
            id="stray loop",
        ),
    ],
)
def test_rejects_corrupt_node_table(spark, nodes):
    with pytest.raises(CorruptModelError):
        load_deployed_forest(spark, nodes)


def test_rejects_oversized_node_table(spark, monkeypatch):
    monkeypatch.setattr(store, "MAX_NODES", len(NODES) - 1)
    with pytest.raises(CorruptModelError, match="more than"):
        load_deployed_forest(spark)


@pytest.mark.parametrize("lost", ["data", "*.parquet", "metadata", "1_*"])
def test_rejects_saved_model_with_missing_files(spark, fitted, tmp_path, lost):
    fitted.save(str(tmp_path / "whole"))
    shutil.copytree(
        tmp_path / "whole", tmp_path / "damaged", ignore=shutil.ignore_patterns(lost)
    )
    with pytest.raises(CorruptModelError):
        store.load_model(spark, str(tmp_path / "damaged"))


def test_fitted_loaded_and_deployed_predictions_match(spark, rows, fitted, tmp_path):
    model_path = store.save_model(spark, fitted, str(tmp_path))
    expected = [
        row.prediction for row in fitted.transform(rows).orderBy("file_id").collect()
    ]
    loaded_model = store.load_model(spark, str(tmp_path))
    assert get_feature_names(loaded_model) == FEATURES[::-1]
    assert collect_predictions(rows, loaded_model) == pytest.approx(expected)
    assert collect_predictions(
        rows,
        store.load_deployed_model(
            store.export_model_nodes(spark, model_path, "x"), "x"
        ),
    ) == pytest.approx(expected)
    assert PipelineModel.load(model_path).stages[-1].getNumTrees == SMALL_FOREST.trees


def test_saving_supersedes_previous_model_version(spark, rows, tmp_path):
    for aqi in (1, 5):
        train_forest(rows.withColumn("aqi", F.lit(aqi)), str(tmp_path), SMALL_FOREST)
    assert set(collect_predictions(rows, store.load_model(spark, str(tmp_path)))) == {
        5.0
    }
    assert set(
        collect_predictions(rows, store.load_model(spark, str(tmp_path), version=1))
    ) == {1.0}


def test_training_is_independent_of_partitioning_and_row_order(rows, fitted):
    refitted = fit_forest(
        rows.repartition(5).sortWithinPartitions("temp"),
        SMALL_FOREST,
        features=FEATURES[::-1],
    )
    assert refitted.transform(rows).collect() == fitted.transform(rows).collect()


def test_training_is_independent_of_core_count(spark, monkeypatch):
    def fit_trees(num_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        df = spark.range(40_000, numPartitions=num_cores).selectExpr(
            "id % 97 AS x", "hash(id) % 5 AS aqi"
        )
        return (
            fit_forest(df, ForestSettings(3, 3), ["x"])
            .stages[-1]
            .toDebugString.splitlines()[1:]
        )

    assert fit_trees(4) == fit_trees(8)


def test_pipeline_scores_in_jvm_and_returns_null_for_missing_feature(spark, fitted):
    df = frame(
        spark,
        OBSERVATIONS_SCHEMA,
        (make_observation(n, co=value) for n, value in enumerate([1, None, math.nan])),
    )
    assert [value is None for value in collect_predictions(df, fitted)] == [
        False,
        True,
        True,
    ]
    scored_df = with_prediction(df, fitted)
    assert scored_df.dtypes == [*df.dtypes, ("pred_aqi", "double")]
    assert "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()


def test_training_repartition_preserves_duplicates_and_avoids_skew(spark):
    df = spark.range(200_000).selectExpr("if(id < 199000, -1, id DIV 3) AS value")
    repartitioned_df = _repartition_deterministically(df, tasks=8)
    assert (
        repartitioned_df.exceptAll(df).union(df.exceptAll(repartitioned_df)).isEmpty()
    )
    assert (
        repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 50_000
    )


def test_forecast_differs_from_prediction_only_with_time_feature(spark, rows, tmp_path):
    train_df = rows.withColumn(
        "aqi", F.when(F.col("time_epoch") < MIDNIGHT_EPOCH + 2000, 1).otherwise(5)
    )
    time_model = train_forest(
        train_df, str(tmp_path), SMALL_FOREST, features=["time_epoch"]
    )
    test_df = rows.filter(F.col("time_epoch") == MIDNIGHT_EPOCH + 1700)
    output_cols = ["time_epoch", "pred_aqi", "forecast_10min"]
    assert tuple(with_forecast(test_df, time_model).select(output_cols).first()) == (
        MIDNIGHT_EPOCH + 1700,
        1.0,
        5.0,
    )
    assert (
        with_forecast(rows, load_deployed_forest(spark))
        .filter("pred_aqi = forecast_10min")
        .count()
        == rows.count()
    )


@pytest.mark.parametrize("value", [None, math.nan])
def test_feature_array_raises_on_missing_feature(spark, value):
    with pytest.raises(Exception, match="a feature is null or NaN"):
        frame(spark, OBSERVATIONS_SCHEMA, [make_observation(1, co=value)]).select(
            feature_array()
        ).collect()


def test_serving_without_landed_files_returns_no_rows(spark):
    assert dashboard.score_latest_files(
        frame(spark, LANDED_FILES_SCHEMA, []), load_deployed_forest(spark)
    ).isEmpty()


def test_trees_built_from_merged_histograms_fit_step_function():
    settings = ForestSettings(trees=3, depth=3, bins=8)
    features = (np.arange(800.0) % 8)[:, None]
    bin_edges = np.arange(7.0)[None]
    labels = np.array([1.0, 1, 1, 4, 4, 2, 2, 2])[features[:, 0].astype(int)]
    shards = [
        TrainingShard(
            np.arange(i, 800, 2), features[i::2], labels[i::2], bin_edges, settings
        )
        for i in (0, 1)
    ]
    forest = init_forest(("x",), settings)
    for _ in range(settings.depth):
        forest = split_open_nodes(
            forest,
            sum(shard.histogram(forest) for shard in shards),
            bin_edges,
            settings,
        )
    assert (forest.predict(features) == labels).all()
