"""Tests for query plan properties that affect performance on large tables."""

import pytest
from pyspark.sql import DataFrameWriter

from airshed.plans import dashboard, legacy, monitoring, quality, reports, steps, trends
from airshed.sources import dataset


def get_physical_plan(spark, query, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return query(spark, data_dir)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        steps.flatten_observations,
        steps.scored_history,
        dashboard.dashboard_weather_trend,
    ],
)
def test_files_are_parsed_once_and_not_shuffled(spark, small_tables, query):
    plan = get_physical_plan(spark, query, small_tables)
    assert plan.count("(allowNonNumericNumbers,false)") == 1
    assert "Exchange" not in plan
    assert "StringEndsWith(file_name,.json)" in plan


def test_repartitions_only_tables_with_too_few_splits(spark, large_tables, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    assert "Exchange" in get_physical_plan(spark, dataset.landed_files, large_tables)
    monkeypatch.setattr(dataset.HadoopPath, "size", lambda _: 10**14)
    assert "Exchange" not in get_physical_plan(
        spark, dataset.landed_files, large_tables
    )


@pytest.mark.parametrize(
    "query", [monitoring.forecast_backtest, trends.rolling_pollutant_means]
)
def test_results_that_scale_with_history_are_not_broadcast(spark, small_tables, query):
    assert "Broadcast" not in get_physical_plan(spark, query, small_tables)


def test_rolling_mean_windows_share_one_shuffle_and_two_narrow_sorts(
    spark, small_tables
):
    nodes = get_physical_plan(
        spark, trends.rolling_pollutant_means, small_tables
    ).splitlines()
    block_nodes = [node for node in nodes if "_block#" in node]
    assert sum("Exchange" in node for node in block_nodes) == 1
    sort_indices = [i for i, node in enumerate(block_nodes) if "Sort [" in node]
    assert len(sort_indices) == 2
    assert not any("CASE WHEN" in node for node in block_nodes[sort_indices[-1] :])


def test_backtest_scores_each_point_once_and_drops_features_before_join(
    spark, small_tables
):
    downstream, upstream = get_physical_plan(
        spark, monitoring.forecast_backtest, small_tables
    ).split("ArrowEvalPython")
    assert "SortMergeJoin" in downstream and "humidity" not in downstream
    assert "partial_min_by(humidity" in upstream


def test_response_pairing_uses_one_shuffle(spark, small_tables):
    assert (
        get_physical_plan(spark, steps.assemble_envelope, small_tables).count(
            "Exchange"
        )
        == 1
    )


def test_latest_air_quality_prunes_unused_columns(spark, small_tables):
    plan = get_physical_plan(spark, reports.latest_air_quality, small_tables)
    assert "pm2_5" in plan and "humidity" not in plan
    assert "partial_max_by" in plan and "Window" not in plan


@pytest.mark.parametrize(
    "query", [dashboard.dashboard_recent_rows, reports.worst_stations_by_country]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_tables, query):
    assert "row_number(), 10, Partial" in get_physical_plan(spark, query, small_tables)


@pytest.fixture
def all_plans(spark, small_tables, monkeypatch):
    """Return a function that captures the physical plans of a query's result and intermediate Parquet writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args):
        plans.append(get_physical_plan(spark, lambda *_: writer._df, small_tables))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return lambda query: "\n".join(
        [get_physical_plan(spark, query, small_tables), *plans]
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboard.dashboard_snapshot,
        dashboard.dashboard_aqi_trend,
        monitoring.prediction_error_by_day,
    ],
)
def test_rows_are_scored_once_in_arrow_batches(all_plans, query):
    plans = all_plans(query)
    assert plans.count("predict_aqi(") == plans.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "query",
    [dashboard.dashboard_aqi_trend, legacy.legacy_trends, steps.min_history_gate],
)
def test_trends_read_and_parse_files_once(all_plans, query):
    plans = all_plans(query)
    assert (
        plans.count("(allowNonNumericNumbers,false)")
        == plans.count("content:string")
        == 1
    )


def test_latest_file_is_selected_without_sorting_or_shuffling_content(all_plans):
    nodes = all_plans(dashboard.serve_newest_file).splitlines()
    sort_and_agg_nodes = [
        node for node in nodes if "Sort" in node or "Aggregate" in node
    ]
    assert sort_and_agg_nodes and not any(
        "content#" in node for node in sort_and_agg_nodes
    )


def test_lineage_tracing_scans_landed_files_once_to_index_and_once_to_parse(all_plans):
    plans = all_plans(quality.trace_polls)
    assert plans.count("FileScan text") == 2
    assert plans.count("(allowNonNumericNumbers,false)") == 1
