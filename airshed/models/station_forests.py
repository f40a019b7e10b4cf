"""Parallel training of one small forest per station.

MLlib fits one model at a time, which does not scale to millions of stations. Instead, Spark groups the points into
shards of bounded size. A single-shard station is trained in one task. Multi-shard stations are trained together,
one tree level per pass: each shard emits histograms, which Spark aggregates. Both paths produce the same forest.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from airshed.models.forest import Forest, ForestSettings
from airshed.models.growing import (
    TrainingShard,
    exact_bin_edges,
    split_open_nodes,
    histogram_size,
    init_forest,
)
from airshed.models.scoring import feature_matrix
from airshed.operators.ranks import unpivot_columns, rank_values
from airshed.schema import DOUBLE, FEATURES, LONG, make_struct, extend_struct
from airshed.sources.folders import HadoopPath
from airshed.sources.tables import create_empty_df, read_parquet
from airshed.sources.workspace import materialize

# The working arrays for a shard of this size use less than 100 MB.
POINTS_PER_SHARD = 25_000

_FOREST_ARRAY_TYPES = {
    "roots": LONG,
    "tested": LONG,
    "thresholds": DOUBLE,
    "children": LONG,
    "values": DOUBLE,
}

STATION_FORESTS_SCHEMA = make_struct(
    station_id=LONG,
    shards=LONG,
    depth=LONG,
    edges=ArrayType(DOUBLE),
    **{
        name: ArrayType(element_type)
        for name, element_type in _FOREST_ARRAY_TYPES.items()
    },
)

_SHARD_KEY = ("station_id", "shard")
_COPIES_PER_TASK = 1024


def with_shards(
    points_df: DataFrame, points_per_shard: int = POINTS_PER_SHARD
) -> DataFrame:
    """Add the station's shard count (`shards`) and each point's `shard`. Requires a `station_points` column."""
    num_shards = F.ceil(F.col("station_points") / points_per_shard)
    return points_df.withColumns(
        {"shards": num_shards, "shard": F.pmod(F.xxhash64("file_id"), num_shards)}
    )


def fit_station_forests(points_df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Fit a forest that predicts `aqi` from all of each station's sharded points, and return one row per station."""

    def fit_station(table: pa.Table) -> pa.Table:
        file_ids, matrix, labels = _training_arrays(table)
        edges = exact_bin_edges(matrix, settings)
        shard = TrainingShard(file_ids, matrix, labels, edges, settings)
        forest = init_forest(FEATURES, settings)
        for _ in range(settings.depth):
            forest = split_open_nodes(forest, shard.histogram(forest), edges, settings)
        return _to_row(table, forest, edges)

    points_df = points_df.select(*_SHARD_KEY, "shards", "file_id", "aqi", *FEATURES)
    forests_df = (
        points_df.where("shards = 1")
        .groupBy("station_id")
        .applyInArrow(fit_station, STATION_FORESTS_SCHEMA)
    )
    multi_shard_df = points_df.where("shards > 1")
    return (
        forests_df
        if multi_shard_df.isEmpty()
        else forests_df.unionByName(_fit_across_shards(multi_shard_df, settings))
    )


def predict_by_station(points_df: DataFrame, forests_df: DataFrame) -> DataFrame:
    """Score sharded points, replacing their features with `pred_aqi`, which is null if the station has no forest."""
    passthrough_schema = points_df.drop("shard", "shards", *FEATURES).schema
    passthrough_cols = passthrough_schema.names

    def predict_shard(table: pa.Table, model: pa.Table) -> pa.Table:
        predictions = pa.nulls(table.num_rows, pa.float64())
        if model.num_rows and table.num_rows:
            predictions = pa.array(
                _to_forest(model).predict(
                    feature_matrix(table.select(FEATURES).columns)
                )
            )
        return table.select(passthrough_cols).append_column("pred_aqi", predictions)

    return _cogroup_with_forests(points_df, forests_df).applyInArrow(
        predict_shard, extend_struct(passthrough_schema, pred_aqi=DOUBLE)
    )


def save_station_forests(forests_df: DataFrame, path: str) -> None:
    """Write the forests as a new version at `path`, sorted by station so that lookups can skip most of each file."""
    root = HadoopPath(forests_df.sparkSession, path)
    version = max(map(int, root.names()), default=0) + 1
    root.publish(
        f"{version:06d}", forests_df.sortWithinPartitions("station_id").write.parquet
    )


def read_station_forests(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the forests at `path`."""
    versions = HadoopPath(spark, path).names()
    if not versions:
        return create_empty_df(spark, STATION_FORESTS_SCHEMA)
    return read_parquet(spark, f"{path}/{versions[-1]}", STATION_FORESTS_SCHEMA)


def load_station_forest(
    spark: SparkSession, path: str, station_id: int
) -> Forest | None:
    """Load a station's model as a regular `Forest`, or return `None` if the station has no model."""
    model = (
        read_station_forests(spark, path)
        .where(F.col("station_id") == station_id)
        .toArrow()
    )
    return _to_forest(model) if model.num_rows else None


def _fit_across_shards(points_df: DataFrame, settings: ForestSettings) -> DataFrame:
    def init_model(station: pa.Table) -> pa.Table:
        return _to_row(station, init_forest(FEATURES, settings), _to_bin_edges(station))

    def compute_histogram(
        key: tuple[pa.Scalar, ...], table: pa.Table, model: pa.Table
    ) -> pa.Table:
        shard = TrainingShard(*_training_arrays(table), _to_bin_edges(model), settings)
        weights, sums = shard.histogram(_to_forest(model)).astype(float)
        cells = np.flatnonzero(weights)
        station_ids = np.full(len(cells), key[0].as_py())
        return pa.table(
            {
                "station_id": station_ids,
                "cell": cells,
                "weight": weights[cells],
                "sum": sums[cells],
            }
        )

    def split_nodes(totals: pa.Table, model: pa.Table) -> pa.Table:
        forest = _to_forest(model)
        edges = _to_bin_edges(model)
        histogram = np.zeros((2, histogram_size(forest, settings)))
        histogram[:, totals["cell"].to_numpy()] = (
            totals["weight"].to_numpy(),
            totals["sum"].to_numpy(),
        )
        return _to_row(
            model, split_open_nodes(forest, histogram, edges, settings), edges
        )

    forests_df = (
        _bin_edges_across_shards(points_df, settings.bins)
        .groupBy("station_id")
        .applyInArrow(init_model, STATION_FORESTS_SCHEMA)
    )
    for _ in range(settings.depth):
        forests_df = materialize(forests_df)
        totals_df = (
            _cogroup_with_forests(points_df, forests_df)
            .applyInArrow(
                compute_histogram,
                make_struct(station_id=LONG, cell=LONG, weight=DOUBLE, sum=DOUBLE),
            )
            .groupBy("station_id", "cell")
            .agg(F.sum("weight").alias("weight"), F.sum("sum").alias("sum"))
        )
        cogrouped = totals_df.groupBy("station_id").cogroup(
            forests_df.groupBy("station_id")
        )
        forests_df = cogrouped.applyInArrow(split_nodes, STATION_FORESTS_SCHEMA)
    return forests_df


def _bin_edges_across_shards(points_df: DataFrame, bins: int) -> DataFrame:
    """Compute each station's `exact_bin_edges` by ranking its distinct values, avoiding a single-task sort."""
    group_cols = ["station_id", "shards", "feature"]
    counts_df = materialize(
        unpivot_columns(points_df, group_cols[:2], FEATURES, "feature")
        .groupBy(*group_cols, "value")
        .count()
    )
    edge_predicate = f"edge -> edge * (total - 1) DIV {bins} BETWEEN last_rank - count AND last_rank - 1"
    edges_df = rank_values(counts_df, group_cols).selectExpr(
        "*", f"explode(filter(sequence(1, {bins - 1}), {edge_predicate})) AS edge"
    )
    sort_struct = F.struct(
        F.array_position(F.lit(list(FEATURES)), F.col("feature")), "edge", "value"
    )
    return edges_df.groupBy(*group_cols[:2]).agg(
        F.sort_array(F.collect_list(sort_struct))["value"].alias("edges")
    )


def _cogroup_with_forests(
    points_df: DataFrame, forests_df: DataFrame
) -> PandasCogroupedOps:
    """Cogroup each shard with its station's forest, replicated in two stages to spread the work across tasks."""
    first_shard = F.col("shard")
    last_shard = F.col("shards") - 1
    replicated_df = (
        forests_df.withColumn(
            "shard",
            F.explode(F.sequence(F.lit(0), last_shard, F.lit(_COPIES_PER_TASK))),
        )
        .repartition(*_SHARD_KEY)
        .withColumn(
            "shard",
            F.explode(
                F.sequence(
                    first_shard, F.least(first_shard + _COPIES_PER_TASK - 1, last_shard)
                )
            ),
        )
    )
    return points_df.groupBy(*_SHARD_KEY).cogroup(replicated_df.groupBy(*_SHARD_KEY))


def _training_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    matrix = feature_matrix(table.select(FEATURES).columns)
    return table["file_id"].to_numpy(), matrix, table["aqi"].to_numpy().astype(float)


def _to_row(station: pa.Table, forest: Forest, edges: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "station_id": station["station_id"][:1],
            "shards": station["shards"][:1],
            "depth": [forest.depth],
            "edges": [edges.ravel()],
            **{name: [getattr(forest, name)] for name in _FOREST_ARRAY_TYPES},
        }
    )


def _to_forest(model: pa.Table) -> Forest:
    arrays = {name: model[name][0].values.to_numpy() for name in _FOREST_ARRAY_TYPES}
    return Forest(FEATURES, depth=model["depth"][0].as_py(), **arrays)


def _to_bin_edges(model: pa.Table) -> np.ndarray:
    return model["edges"][0].values.to_numpy().reshape(len(FEATURES), -1)
