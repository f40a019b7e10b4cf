"""Test random forests on tables too large for row-by-row tree traversal. All data is synthetic."""

import math

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import functions as F

from airshed.jobs.training import evaluate_holdout, train_on_history, tune
from airshed.models import large_forest, store, training
from airshed.models.forest import Forest, ForestSettings
from airshed.models.growing import TrainingShard, split_open_nodes, init_forest
from airshed.models.large_forest import (
    BinnedTable,
    _bin_edges,
    _BinnedBlock,
    counted_rows,
)
from airshed.models.scoring import sort_for_scoring, with_prediction
from airshed.models.training import fit_forest
from airshed.plans.training import train_aqi_forest
from airshed.schema import OBSERVATIONS_SCHEMA, POLLUTANTS
from airshed.sources.dataset import stream_landed_files, table_path
from airshed.streaming.scoring import read_scored_history, serve_saved_model
from tests.made_up import (
    DAY,
    MIDNIGHT_EPOCH,
    envelope,
    frame,
    make_landed_file,
    make_observation,
    write_tables,
)


@pytest.fixture
def no_row_by_row_fit(monkeypatch):
    monkeypatch.setattr(
        RandomForestRegressor, "_fit", lambda *_: pytest.fail("fitted row by row")
    )


@pytest.fixture
def every_table_is_large(monkeypatch, no_row_by_row_fit):
    monkeypatch.setattr(training, "MOST_MLLIB_ROWS", 0)


def test_pipeline_fitted_on_large_table_can_be_saved_and_deployed(
    spark, no_row_by_row_fit, tmp_path
):
    df = spark.range(600_000).selectExpr("id % 20 AS x", "1 + id % 20 DIV 7 AS aqi")
    fitted_model = fit_forest(df, ForestSettings(4, 3), ["x"])
    model_path = store.save_model(spark, fitted_model, str(tmp_path))
    for model in (fitted_model, store.load_model(spark, model_path)):
        assert all(
            row.pred_aqi == row.aqi
            for row in with_prediction(df.limit(20), model).collect()
        )
    assert [tree.numNodes for tree in fitted_model.stages[-1].trees] == [5] * 4
    splits = store.export_model_nodes(spark, model_path, "x").where("left_no > 0")
    assert {row.threshold for row in splits.collect()} == {6.5, 13.5}


def test_block_histograms_match_tree_traversal():
    rng = np.random.default_rng(1)
    settings = ForestSettings(trees=5, depth=6, bins=8)
    bins = rng.integers(8, size=(5, 1001), dtype=np.uint8)
    edges = np.tile(np.arange(7), (5, 1))
    labels = np.where(bins[0] < 4, 1.0, bins[1] + bins[2])
    row_counts = rng.choice([1, 1, 1, 5, 400], 1001)
    packed = {
        "key": -3,
        "copies": row_counts.tobytes(),
        "labels": labels.tobytes(),
        "bins": bins.tobytes(),
    }
    block = _BinnedBlock(packed, settings)
    reference_shard = TrainingShard(
        np.arange(1001), bins.T.astype(float, order="C"), labels, edges, settings
    )
    reference_shard._weights = np.column_stack(list(block._draws()))
    forest = init_forest(tuple("abcde"), settings)
    for _ in range(settings.depth):
        histogram = np.stack(list(block.histograms(forest)), axis=1).reshape(2, -1)
        assert (histogram == reference_shard.histogram(forest)).all()
        forest = split_open_nodes(forest, histogram, edges, settings)


def test_bootstrap_samples_duplicate_rows_independently(spark):
    expected_counts = [12, 3000]
    df = spark.range(sum(expected_counts)).selectExpr(
        f"int(id >= {expected_counts[0]}) AS x", "x AS aqi"
    )
    forest, totals = BinnedTable(
        counted_rows(df, ["x"], "aqi"), ["x"], 32, tasks=3
    ).fit(ForestSettings(2000, 1))
    for child, count in enumerate(expected_counts, 1):
        weights, _, _, row_counts = totals[:, forest.roots + child]
        assert set(row_counts) == {count}
        assert weights.mean() == pytest.approx(count, rel=0.02)
        assert weights.var() == pytest.approx(count, rel=0.1)


def test_equal_frequency_binning_wastes_no_bins_on_frequent_values(spark):
    df = spark.range(800).selectExpr(
        "id AS even", "greatest(id, 700) AS tied", "id % 2 AS few", "1 AS aqi"
    )
    edges = _bin_edges(counted_rows(df, ["even", "tied", "few"], "aqi"), 4)
    assert edges.tolist() == [[199.5, 399.5, 599.5], [700.5, 701.5, 702.5], [0.5, 1, 1]]


def test_large_forest_is_independent_of_partitioning(spark, every_table_is_large):
    def fit_and_describe_trees(num_partitions):
        df = spark.range(80_000, numPartitions=num_partitions).selectExpr(
            "id % 9973 AS x", "hash(id) / 7 AS aqi"
        )
        return (
            fit_forest(df, ForestSettings(3, 2), ["x"])
            .stages[-1]
            .toDebugString.splitlines()[1:]
        )

    assert fit_and_describe_trees(3) == fit_and_describe_trees(7)


@pytest.mark.parametrize("value", [None, math.inf])
def test_large_forest_rejects_null_or_infinite_features(
    spark, every_table_is_large, value
):
    df = spark.range(9).select(
        F.when(F.col("id") > 0, 1.0).otherwise(value).alias("x"), F.lit(1).alias("aqi")
    )
    with pytest.raises(Exception, match="null, NaN or infinite"):
        fit_forest(df, ForestSettings(1, 1), ["x"])


def test_tuning_bins_rows_once_per_fold_and_once_for_refit(
    spark, every_table_is_large, monkeypatch, tmp_path
):
    calls = []
    monkeypatch.setattr(
        training,
        "counted_rows",
        lambda *args: calls.append(args) or counted_rows(*args),
    )
    history = frame(
        spark,
        OBSERVATIONS_SCHEMA,
        (make_observation(n, station_id=n % 2) for n in range(60)),
    )
    results = tune(history, str(tmp_path), [ForestSettings(2, 1), ForestSettings(1, 1)])
    assert results.select("num_trees", "fold", "rmse", "chosen").collect() == [
        (num_trees, fold, 0.0, num_trees == 1)
        for num_trees in (2, 1)
        for fold in (0, 1)
    ]
    assert len(calls) == 3


def make_pollutant_history(count):
    return [
        make_observation(
            n, aqi=1 + n % 5, **dict.fromkeys(POLLUTANTS, n % 5 * 30.0 + n % 7)
        )
        for n in range(count)
    ]


def test_history_is_sorted_for_scoring_and_predictions_match_saved_model(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "airshed.plans.training.scratch_path",
        lambda _, purpose: str(tmp_path / purpose),
    )
    scored = train_aqi_forest(
        spark,
        write_tables(tmp_path / "tables", observations=make_pollutant_history(70)),
    )
    assert "Sort [round(" in scored._jdf.queryExecution().executedPlan().toString()
    saved_model = store.load_model(spark, str(tmp_path / "model"))
    expected = [
        row.prediction
        for row in saved_model.transform(
            frame(spark, OBSERVATIONS_SCHEMA, make_pollutant_history(70))
        ).collect()
    ]
    assert [row.pred_aqi for row in sorted(scored.collect())] == pytest.approx(
        expected, rel=1e-12
    )


def test_aqi_forest_fits_large_history_with_duplicates(
    spark, every_table_is_large, tmp_path
):
    scored = (
        train_aqi_forest(
            spark, write_tables(tmp_path, observations=make_pollutant_history(600) * 2)
        )
        .toArrow()
        .to_pandas()
    )
    assert (
        sorted(scored.file_id) == list(range(600))
        and scored.pred_aqi.between(1, 5).all()
    )
    assert math.sqrt(
        ((scored.pred_aqi - scored.aqi) ** 2).mean()
    ) < 0.4 * scored.aqi.std(ddof=0)


def test_large_forest_is_served_from_saved_model_path(
    spark, every_table_is_large, tmp_path
):
    history = [
        make_observation(n, aqi=1 + n % 2 * 4, pm2_5=n % 2 * 90.0, pm10=n % 2 * 90.0)
        for n in range(200)
    ]
    files = [
        make_landed_file(n, envelope(pm2_5=pm, pm10=pm))
        for n, pm in enumerate((0.0, 44.0, 46.0))
    ]
    data_dir = write_tables(
        tmp_path / "tables", observations=history, landed_files=files
    )
    model_path = str(tmp_path / "model")
    scored_path = str(tmp_path / "scored")
    train_on_history(
        spark, table_path(data_dir, "observations"), model_path, ForestSettings(10, 1)
    )
    serve_saved_model(
        stream_landed_files(spark, data_dir), model_path, scored_path, drain=True
    ).awaitTermination()
    low_pm_aqi, mid_pm_aqi, high_pm_aqi = (
        row.pred_aqi
        for row in sorted(read_scored_history(spark, scored_path).collect())
    )
    assert low_pm_aqi == mid_pm_aqi < 3 < high_pm_aqi


def test_large_forest_feature_importances_match_variance_reduction(
    spark, every_table_is_large
):
    df = spark.range(40_000).selectExpr(
        "id % 2 AS x", "id DIV 2 % 2 AS y", "2 * x + y AS aqi"
    )
    trees = fit_forest(df, ForestSettings(30, 2), ["x", "y"]).stages[-1].trees
    importances = [
        tree.featureImportances.toArray() for tree in trees if tree.numNodes == 7
    ]
    assert importances and np.allclose(importances, [0.8, 0.2], atol=0.02)


def test_holdout_data_does_not_leak_into_large_forest(
    spark, every_table_is_large, tmp_path
):
    epochs = range(MIDNIGHT_EPOCH - DAY, MIDNIGHT_EPOCH + 2 * DAY, 600)
    history = frame(
        spark,
        OBSERVATIONS_SCHEMA,
        (make_observation(t, 1, t, aqi=1 if t < MIDNIGHT_EPOCH else 5) for t in epochs),
    )
    holdout = evaluate_holdout(history, str(tmp_path / "report"), ForestSettings(3, 1))
    assert holdout.groupBy("aqi", "baseline", "pred_aqi").count().collect() == [
        (5, 1.0, 1.0, 288)
    ]


def test_large_pipeline_batch_scoring_matches_mllib(spark, monkeypatch):
    train_df = spark.range(4000).selectExpr(
        "id", "id % 61 AS x", "hash(id) / 1e14 AS y", "id % 61 + id % 7 AS aqi"
    )
    model = fit_forest(train_df, ForestSettings(40, 7), ["y", "x"])
    test_df = train_df.selectExpr(
        "id", "x / 2 AS x", "if(id = 0, double('inf'), y) AS y"
    )
    expected = [row.prediction for row in sorted(model.transform(test_df).collect())]
    monkeypatch.setattr(
        RandomForestRegressionModel,
        "_transform",
        lambda *_: pytest.fail("scored row by row"),
    )
    missing_df = spark.range(4000, 4002).selectExpr(
        "id", "if(id = 4000, NULL, double('NaN')) AS x", "0D AS y"
    )
    predictions = [
        row.pred_aqi
        for row in sorted(with_prediction(test_df.union(missing_df), model).collect())
    ]
    assert predictions[:-2] == pytest.approx(expected, rel=1e-12) and predictions[
        -2:
    ] == [None, None]


def test_sort_for_scoring_orders_readings_by_precomputed_key(spark):
    df = frame(spark, OBSERVATIONS_SCHEMA, make_pollutant_history(35)).coalesce(1)
    sorted_df = sort_for_scoring(df)
    assert sorted_df.columns == df.columns
    assert [row.pm10 for row in sorted_df.collect()] == sorted(
        row.pm10 for row in df.collect()
    )
    sort_nodes = [
        line
        for line in sorted_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
        if "Sort [" in line
    ]
    assert sort_nodes and not any("pm2_5#" in line for line in sort_nodes)


def test_histogram_subtraction_produces_identical_forest(spark, monkeypatch):
    features = list("abcde")
    feature_exprs = (
        f"pmod(hash(id, {seed}), 50) AS {name}" for seed, name in enumerate(features)
    )
    df = spark.range(3000).selectExpr(
        *feature_exprs, "if(a < 20, -1, (b + e) DIV 20) AS aqi"
    )
    table = BinnedTable(counted_rows(df, features, "aqi"), features, 32, tasks=2)
    settings = ForestSettings(6, 5)
    with monkeypatch.context() as patch:
        patch.setattr(_BinnedBlock, "histograms", None)
        forest, totals = table.fit(settings)
    table._is_exact = False
    expected, expected_totals = table.fit(settings)
    assert np.array_equal(totals, expected_totals)
    for name in ("tested", "thresholds", "children", "values"):
        assert np.array_equal(getattr(forest, name), getattr(expected, name))


def test_large_forest_scores_holdout_in_batches(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        RandomForestRegressionModel,
        "_transform",
        lambda *_: pytest.fail("scored row by row"),
    )
    concentrations = (
        np.random.default_rng(2).uniform(0, 30, (3000, len(POLLUTANTS)))
        + np.arange(3000)[:, None] % 5 * 15
    )
    history = (
        make_observation(
            n,
            1,
            MIDNIGHT_EPOCH + n * DAY // 500,
            aqi=1 + n % 5,
            **dict(zip(POLLUTANTS, values)),
        )
        for n, values in enumerate(concentrations.tolist())
    )
    holdout = (
        evaluate_holdout(
            frame(spark, OBSERVATIONS_SCHEMA, history), str(tmp_path / "report")
        )
        .toArrow()
        .to_pandas()
    )
    assert sorted(holdout.file_id) == list(range(2000, 3000))
    assert np.linalg.norm(holdout.pred_aqi - holdout.aqi) < 0.6 * np.linalg.norm(
        holdout.baseline - holdout.aqi
    )


def train_forest_on_block(count_choices, settings):
    """Train a forest on a block of 2,000 rows whose occurrence counts are sampled from `count_choices`.

    Return the block and snapshots of the forest before each level and after the last.
    """
    rng = np.random.default_rng(4)
    bins = rng.integers(8, size=(5, 2000), dtype=np.uint8)
    edges = np.tile(np.arange(7), (5, 1))
    labels = np.where(bins[0] < 2, -9.0, bins[1] + bins[2])
    row_counts = rng.choice(count_choices, 2000)
    block = _BinnedBlock(
        {
            "key": 7,
            "copies": row_counts.tobytes(),
            "labels": labels.tobytes(),
            "bins": bins.tobytes(),
        },
        settings,
    )
    forests = [init_forest(tuple("abcde"), settings)]
    for _ in range(settings.depth):
        forests.append(
            split_open_nodes(
                forests[-1],
                np.stack(list(block.histograms(forests[-1])), axis=1),
                edges,
                settings,
            )
        )
    return block, forests


@pytest.mark.parametrize("most_copies", [400, 10**10])
def test_side_histograms_look_up_weights_only_for_selected_child(
    monkeypatch, most_copies
):
    block, (_, forest) = train_forest_on_block(
        [1, 1, 5, 17, most_copies], ForestSettings(trees=1, depth=1, bins=8)
    )
    weights = next(block._draws()) * (
        block._bins[forest.tested[0]] > forest.thresholds[0]
    )
    lookup_sizes = []
    original_pick = large_forest._pick
    monkeypatch.setattr(
        large_forest,
        "_pick",
        lambda values, indices: lookup_sizes.append(len(indices))
        or original_pick(values, indices),
    )
    (sums,) = block.side_histograms(forest, np.array([[True]]))
    expected = [
        [np.bincount(bins, statistic, 8) for bins in block._bins]
        for statistic in (weights, weights * block._labels)
    ]
    assert np.array_equal(sums, expected)
    assert max(lookup_sizes) == np.count_nonzero(weights)


@pytest.mark.parametrize("depth", [0, 1, 8])
def test_large_batch_prediction_skips_tree_traversal_with_identical_results(
    monkeypatch, depth
):
    forest = train_forest_on_block(
        [1, 3], ForestSettings(trees=20, depth=depth, bins=8)
    )[1][-1]
    matrix = np.random.default_rng(5).choice(
        [*range(8), 2.5, math.inf, -math.inf, math.nan], (2501, 5)
    )
    expected = forest.values[forest.leaves(matrix)].mean(axis=1)
    monkeypatch.setattr(Forest, "leaves", lambda *_: pytest.fail("walked node by node"))
    assert np.array_equal(forest.predict(matrix), expected)
