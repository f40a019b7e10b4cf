"""Tests for training jobs: check deterministic columns against SQL and predictions against a baseline."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.jobs import training as jobs
from airshed.models.forest import SMALL_FOREST, ForestSettings
from airshed.models.scoring import get_feature_names, with_prediction
from airshed.models.station_forests import load_station_forest
from airshed.models.store import load_deployed_model, load_model
from airshed.models.training import fit_forest
from airshed.operators.series import plausible_points
from airshed.plans import legacy, steps, streams, training
from airshed.plans.monitoring_sql import OUTCOMES_CTE
from airshed.plans.shared_sql import (
    ANSWERED_POLLS,
    FEATURES,
    HISTORY_CTES,
    LANDED_CTES,
    LEGACY_CTES,
    each,
    parsed,
)
from airshed.schema import OBSERVATIONS_SCHEMA, POLLUTANTS
from airshed.sources import dataset
from airshed.sources.workspace import materialize
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import DAY, MIDNIGHT_EPOCH, frame, make_observation

IS_FINITE = each(FEATURES, "isfinite({0}::DOUBLE)", " AND ")
CUTOFF_EPOCH_SQL = "(SELECT 86400 * (max(time_epoch) // 86400 - 1) FROM plausible)"


def validate_against_sql(result_df, sql, data_dir):
    """Assert that the result matches `sql` on the query's columns, then return it as a pandas DataFrame."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    return actual.to_pandas()


def rmse(predicted, actual):
    return np.sqrt(((predicted - actual) ** 2).mean(skipna=False))


def get_forest_size(model):
    return len(model.stages[-1].trees), max(
        tree.depth for tree in model.stages[-1].trees
    )


def test_main_forest_fits_history(spark, small_tables):
    sql = f"SELECT DISTINCT file_id, air_pos, station_id, aqi FROM observations WHERE {IS_FINITE}"
    pdf = validate_against_sql(
        training.train_aqi_forest(spark, small_tables), sql, small_tables
    )
    assert pdf.pred_aqi.between(pdf.aqi.min(), pdf.aqi.max()).all()
    assert rmse(pdf.pred_aqi, pdf.aqi) < 0.4 * pdf.aqi.std(ddof=0)


def test_saved_forest_has_documented_size(spark, awkward_tables, tmp_path):
    forest = jobs.train_on_history(
        spark, dataset.table_path(awkward_tables, "observations"), str(tmp_path)
    )
    assert (*get_forest_size(forest), ", ".join(get_feature_names(forest))) == (
        100,
        7,
        FEATURES,
    )


def test_saved_model_can_be_deployed(spark, awkward_tables):
    forest = load_deployed_model(steps.model_save(spark, awkward_tables), "small")
    assert (len(forest.roots), forest.depth) == (20, 5)


def test_loaded_model_scores_landed_points(spark, small_tables):
    sql = f"WITH {LANDED_CTES} SELECT file_id, station_id, time_epoch, aqi FROM landed"
    pdf = validate_against_sql(steps.model_load(spark, small_tables), sql, small_tables)
    assert rmse(pdf.pred_aqi, pdf.aqi) < 0.6 * pdf.aqi.std(ddof=0)


def test_forest_beats_baseline_on_holdout_days(spark, medium_tables, tmp_path):
    sql = f"""
        WITH {HISTORY_CTES}
        SELECT file_id, station_id, aqi, (SELECT avg(aqi) FROM plausible WHERE time_epoch < {CUTOFF_EPOCH_SQL}) AS baseline
        FROM plausible WHERE time_epoch >= {CUTOFF_EPOCH_SQL}"""
    path = str(tmp_path / "report")
    pdf = validate_against_sql(
        jobs.evaluate_holdout(dataset.history(spark, medium_tables), path),
        sql,
        medium_tables,
    )
    assert rmse(pdf.pred_aqi, pdf.aqi) < 0.6 * rmse(pdf.baseline, pdf.aqi)
    report = {row.predictor: row for row in spark.read.parquet(path).collect()}
    for predictor, predicted in (("forest", pdf.pred_aqi), ("baseline", pdf.baseline)):
        assert report[predictor].rmse == pytest.approx(rmse(predicted, pdf.aqi))
        assert report[predictor].mae == pytest.approx(
            (predicted - pdf.aqi).abs().mean()
        )
        assert report[predictor].class_agreement == pytest.approx(
            (predicted.round() == pdf.aqi).mean()
        )


def test_holdout_days_do_not_leak_into_training(spark, tmp_path):
    times = range(MIDNIGHT_EPOCH - DAY, MIDNIGHT_EPOCH + 2 * DAY, 600)
    history_df = frame(
        spark,
        OBSERVATIONS_SCHEMA,
        (make_observation(t, 1, t, aqi=1 if t < MIDNIGHT_EPOCH else 5) for t in times),
    )
    holdout_df = jobs.evaluate_holdout(
        history_df, str(tmp_path / "report"), SMALL_FOREST
    )
    forecast_df = jobs.train_horizon_forecast(
        history_df, str(tmp_path / "model"), SMALL_FOREST
    )
    assert holdout_df.groupBy("aqi", "baseline", "pred_aqi").count().collect() == [
        (5, 1.0, 1.0, 288)
    ]
    assert forecast_df.groupBy(
        "outcome_aqi", "baseline", "forecast_10min"
    ).count().collect() == [(5, 1.0, 1.0, 287)]
    assert get_feature_names(load_model(spark, str(tmp_path / "model")))[-1] == "aqi"


def test_two_day_history_yields_empty_training_set(spark, tmp_path):
    history_df = frame(
        spark,
        OBSERVATIONS_SCHEMA,
        [make_observation(1), make_observation(2, time_epoch=MIDNIGHT_EPOCH + 600)],
    )
    holdout_df = jobs.evaluate_holdout(history_df, str(tmp_path / "report"))
    assert holdout_df.select("baseline", "pred_aqi").collect() == [(None, None)] * 2
    assert jobs.train_horizon_forecast(history_df, str(tmp_path / "model")).isEmpty()
    assert jobs.tune(history_df, str(tmp_path / "model")).isEmpty()


def test_horizon_forecast_beats_baseline(spark, medium_tables):
    sql = f"""
        WITH {HISTORY_CTES}, {OUTCOMES_CTE}
        SELECT file_id, aqi, outcome_aqi,
               (SELECT avg(outcome_aqi) FROM outcomes WHERE outcome_epoch < {CUTOFF_EPOCH_SQL}) AS baseline
        FROM plausible JOIN outcomes USING (file_id) WHERE time_epoch >= {CUTOFF_EPOCH_SQL}"""
    pdf = validate_against_sql(
        training.train_horizon_forecast(spark, medium_tables), sql, medium_tables
    )
    assert rmse(pdf.forecast_10min, pdf.outcome_aqi) < 0.7 * rmse(
        pdf.baseline, pdf.outcome_aqi
    )


def test_tuning_selects_and_saves_model_with_lowest_rmse(
    spark, medium_tables, tmp_path
):
    sql = f"""
        WITH {HISTORY_CTES},
        sides AS (SELECT aqi, unnest([0, 1, 2]) AS fold, station_id % 3 AS own FROM plausible),
        means AS (SELECT *, avg(aqi) FILTER (own <> fold) OVER (PARTITION BY fold) AS mean FROM sides)
        SELECT unnest([20, 20, 100, 100]) AS num_trees, unnest([5, 7, 5, 7]) AS max_depth, fold,
               count(*) FILTER (own <> fold) AS train_points, count(*) FILTER (own = fold) AS test_points,
               sqrt(avg((aqi - mean) ** 2) FILTER (own = fold)) AS baseline_rmse
        FROM means GROUP BY fold"""
    cv_results = validate_against_sql(
        jobs.tune(dataset.history(spark, medium_tables), str(tmp_path)),
        sql,
        medium_tables,
    )
    assert (cv_results.rmse < 0.6 * cv_results.baseline_rmse).all()
    assert cv_results.rmse.is_unique
    best_params = cv_results.groupby(["num_trees", "max_depth"]).rmse.mean().idxmin()
    assert (
        cv_results.chosen
        == (
            (cv_results.num_trees == best_params[0])
            & (cv_results.max_depth == best_params[1])
        )
    ).all()
    assert get_forest_size(load_model(spark, str(tmp_path))) == best_params

    points_df = materialize(plausible_points(dataset.history(spark, medium_tables)))

    def compute_refit_rmse(cv_result):
        is_test_fold = F.expr(f"pmod(station_id, 3) = {cv_result.fold}")
        model = fit_forest(
            points_df.where(~is_test_fold),
            ForestSettings(cv_result.num_trees, cv_result.max_depth),
        )
        pdf = (
            model.transform(points_df.where(is_test_fold))
            .select("prediction", "aqi")
            .toArrow()
            .to_pandas()
        )
        return rmse(pdf.prediction, pdf.aqi)

    with ThreadPoolExecutor(4) as pool:
        assert list(cv_results.rmse) == pytest.approx(
            list(pool.map(compute_refit_rmse, cv_results.itertuples()))
        )


def test_tuning_breaks_ties_by_fewer_trees_then_lower_depth(spark, tmp_path):
    history_df = frame(
        spark,
        OBSERVATIONS_SCHEMA,
        (make_observation(i, station_id=-(i % 2)) for i in range(100)),
    )
    param_grid = [ForestSettings(4, 1), ForestSettings(2, 3), ForestSettings(2, 2)]
    chosen_df = (
        jobs.tune(history_df, str(tmp_path), param_grid)
        .where("chosen")
        .select("num_trees", "max_depth", "fold")
    )
    assert sorted(chosen_df.collect()) == [(2, 2, 0), (2, 2, 2)]


def test_pollutants_dominate_feature_importance(spark, small_tables):
    sql = f"""
        WITH {HISTORY_CTES}
        SELECT unnest(string_split('{FEATURES}', ', ')) AS feature, unnest(range(10))::INTEGER AS feature_no,
               count(*) AS points
        FROM plausible"""
    pdf = validate_against_sql(
        training.forest_feature_importance(spark, small_tables), sql, small_tables
    ).sort_values("rank_no")
    assert list(pdf.rank_no) == list(range(1, 11))
    assert pdf.importance.is_monotonic_decreasing and pdf.importance.min() >= 0
    assert pdf.importance.sum() == pytest.approx(1)
    assert pdf.importance[pdf.feature.isin(POLLUTANTS)].sum() > 0.7


def test_feature_importance_is_zero_for_constant_aqi(spark):
    history_df = frame(
        spark, OBSERVATIONS_SCHEMA, (make_observation(i, temp=i) for i in range(30))
    )
    rows = jobs.feature_importance(history_df, SMALL_FOREST).collect()
    assert [(row.importance, row.rank_no - row.feature_no) for row in rows] == [
        (0.0, 1)
    ] * 10


def test_station_forests_beat_station_mean_and_are_independent_of_shard_size(
    spark, medium_tables, tmp_path
):
    sql = f"""
        WITH {HISTORY_CTES}
        SELECT file_id, station_id, aqi, avg(aqi) OVER (PARTITION BY station_id) AS station_mean FROM plausible"""
    history_df = dataset.history(spark, medium_tables)
    results = (
        jobs.train_station_forests(history_df, str(tmp_path), points_per_shard=size)
        for size in (100_000, 300)
    )
    pdf, sharded_pdf = (
        validate_against_sql(df, sql, medium_tables).sort_values(
            "file_id", ignore_index=True
        )
        for df in results
    )
    assert pdf.pred_aqi.equals(sharded_pdf.pred_aqi)
    assert (
        pdf.pred_aqi.isna() == (pdf.groupby("station_id").aqi.transform("size") < 50)
    ).all()
    pdf = pdf.dropna()
    assert rmse(pdf.pred_aqi, pdf.aqi) <= 0.5 * rmse(pdf.station_mean, pdf.aqi)

    top_station_id = int(pdf.station_id.mode()[0])
    station_df = (
        plausible_points(history_df)
        .where(F.col("station_id") == top_station_id)
        .orderBy("file_id")
    )
    scored_df = with_prediction(
        station_df, load_station_forest(spark, str(tmp_path), top_station_id)
    )
    assert [row.pred_aqi for row in scored_df.collect()] == list(
        pdf.pred_aqi[pdf.station_id == top_station_id]
    )


def test_station_forests_train_independently_and_require_fifty_points(spark, tmp_path):
    point_counts = {1: 49, 2: 50, 5: 60}
    rows = (
        make_observation(100 * aqi + n, station_id=aqi, aqi=aqi)
        for aqi in point_counts
        for n in range(point_counts[aqi])
    )
    scored_df = jobs.train_station_forests(
        frame(spark, OBSERVATIONS_SCHEMA, rows), str(tmp_path)
    )
    assert set(scored_df.select("station_id", "pred_aqi").collect()) == {
        (1, None),
        (2, 2.0),
        (5, 5.0),
    }
    assert load_station_forest(spark, str(tmp_path), 1) is None


def test_cold_start_forest_scores_every_file(spark, awkward_tables):
    sql = f"""
        WITH {LEGACY_CTES}, firsts AS (SELECT station_id, min(file_name) AS first_name FROM envelopes GROUP BY 1)
        SELECT write_id, station_id, time_epoch, aqi, file_name = first_name AS is_first_file
        FROM complete JOIN firsts USING (station_id) WHERE {IS_FINITE}
        QUALIFY air_pos = min(air_pos) OVER (PARTITION BY write_id)"""
    pdf = validate_against_sql(
        legacy.legacy_cold_start_monitor(spark, awkward_tables), sql, awkward_tables
    )
    assert (pdf.prediction.round() == pdf.prediction_int).all()


def test_cold_start_forest_generalises_given_enough_initial_files(spark, large_tables):
    pdf = legacy.legacy_cold_start_monitor(spark, large_tables).toArrow().to_pandas()
    assert rmse(pdf.prediction, pdf.aqi) < 0.6 * pdf.aqi.std(ddof=0)


def test_end_to_end_run_scores_latest_row_per_station(spark, medium_tables):
    sql = f"""
        WITH {parsed(ANSWERED_POLLS, file_id="poll_id")}
        SELECT station_id, count(*) OVER (PARTITION BY station_id) AS history_rows, poll_id, time_epoch, aqi
        FROM complete WHERE {IS_FINITE}
        QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY time_epoch DESC, poll_id DESC, air_pos) = 1"""
    pdf = validate_against_sql(
        training.run_end_to_end(spark, medium_tables), sql, medium_tables
    )
    assert (pdf.forecast_10min == pdf.pred_aqi).all()
    assert (pdf.pred_aqi.round() == pdf.aqi).mean() >= 0.75


def test_offline_trained_forest_scores_stream(spark, medium_tables):
    sql = f"WITH {LANDED_CTES} SELECT file_id, station_id, time_epoch, aqi, {IS_FINITE} AS is_scored FROM landed"
    scored_df = streams.stream_score_trained_model(spark, medium_tables)
    pdf = validate_against_sql(
        scored_df.withColumn("is_scored", F.isnotnull("pred_aqi")), sql, medium_tables
    )
    assert pdf.forecast_10min.equals(pdf.pred_aqi)
    pdf = pdf.dropna()
    mean_aqi = dataset.history(spark, medium_tables).agg(F.avg("aqi")).first()[0]
    assert rmse(pdf.pred_aqi, pdf.aqi) < 0.6 * rmse(mean_aqi, pdf.aqi)
