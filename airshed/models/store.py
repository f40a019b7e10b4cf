"""Saving and loading models.

Trained models are MLlib pipelines, and deployed models are rows of a node table. Loading a missing model returns
`None`; loading a corrupt one raises an error.
"""

import functools
import json
import re

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.models.forest import CorruptModelError, Forest
from airshed.schema import FEATURES
from airshed.sources.folders import HadoopPath
from airshed.sources.workspace import scratch_path

MAIN_MODEL = "main"
SMALL_MODEL = "small"

# A forest is sent to every task. Its size depends on its settings, not on the data: 100 trees of depth 7
# have at most 25,500 nodes. This limit (about 40 MB) guards against loading a table that is not a model.
MAX_NODES = 1_000_000

_VERSION_PREFIX = "version-"
_TREE_PARAMETERS = ("labelCol", "impurity", "maxDepth", "maxBins", "seed")

_DESCRIBED_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def load_deployed_model(forest_nodes: DataFrame, name: str) -> Forest | None:
    """Load the named model from a node table."""
    table = (
        forest_nodes.filter(F.col("model_name") == name)
        .drop("model_name")
        .limit(MAX_NODES + 1)
        .toArrow()
    )
    if table.num_rows == 0:
        return None
    if table.num_rows > MAX_NODES:
        raise CorruptModelError(f"the model has more than {MAX_NODES} nodes")
    if any(column.null_count for column in table.columns):
        raise CorruptModelError("a node has a missing value")
    return Forest.from_nodes(
        {name: table[name].to_numpy() for name in table.column_names}, FEATURES
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> str:
    """Save `model` as a new version at `path` and return its directory (see `resolve_model_dir`).

    The version is published atomically, so a concurrent reader always loads either the previous model or
    the new one.
    """
    version = (get_latest_version(spark, path) or 0) + 1
    HadoopPath(spark, path).publish(f"{_VERSION_PREFIX}{version}", model.save)
    return resolve_model_dir(spark, path, version)


def get_latest_version(spark: SparkSession, path: str) -> int | None:
    """Return the latest version written by `save_model` at `path`. Versions start at 1."""
    names = HadoopPath(spark, path).names()
    versions = [
        int(name.removeprefix(_VERSION_PREFIX))
        for name in names
        if name.startswith(_VERSION_PREFIX)
    ]
    return max(versions, default=None)


def resolve_model_dir(
    spark: SparkSession, path: str, version: int | None = None
) -> str:
    """Return the `PipelineModel.load` directory for `version` (default: latest), or `path` if it is unversioned."""
    version = version or get_latest_version(spark, path)
    return f"{path.rstrip('/')}/{_VERSION_PREFIX}{version}" if version else path


def load_model(
    spark: SparkSession, path: str, version: int | None = None
) -> PipelineModel | None:
    """Load the pipeline (an assembler and a forest) from the directory given by `resolve_model_dir`."""
    if HadoopPath(spark, path).is_empty():
        return None
    try:
        return PipelineModel.load(resolve_model_dir(spark, path, version))
    except (PySparkException, Py4JJavaError) as error:
        raise CorruptModelError(f"the model at {path} cannot be loaded") from error


def export_model_nodes(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Export the latest model at `path` as rows of a node table, ready to be deployed under `name`.

    PySpark exposes tree nodes only through the Parquet table that MLlib saves them in.
    """
    model_dir = resolve_model_dir(spark, path)
    assembler, forest = PipelineModel.load(model_dir).stages
    return spark.read.parquet(f"{model_dir}/stages/1_{forest.uid}/data").select(
        F.lit(name).alias("model_name"),
        F.col("treeID").alias("tree_no"),
        F.col("nodeData.id").alias("node_no"),
        F.coalesce(
            F.get(F.lit(assembler.getInputCols()), "nodeData.split.featureIndex"),
            F.lit(""),
        ).alias("feature"),
        F.zeroifnull(F.get("nodeData.split.leftCategoriesOrThreshold", 0)).alias(
            "threshold"
        ),
        F.col("nodeData.leftChild").alias("left_no"),
        F.col("nodeData.rightChild").alias("right_no"),
        F.col("nodeData.prediction").alias("node_value"),
    )


@functools.lru_cache(maxsize=1)
def as_forest(model: PipelineModel) -> Forest | None:
    """Convert a pipeline to a `Forest`. Return `None` unless it is an assembler and a forest with numeric splits.

    Nodes are parsed from `toDebugString`, which has full precision and needs no Spark job. It omits the values of
    internal nodes, so the result supports predictions but not feature contributions.
    """
    if list(map(type, model.stages)) != [VectorAssembler, RandomForestRegressionModel]:
        return None
    features = model.stages[0].getInputCols()
    rf_model = model.stages[1]
    if rf_model.totalNumNodes > MAX_NODES or rf_model.numFeatures != len(features):
        return None
    parsed_nodes = _DESCRIBED_NODE.findall(rf_model.toDebugString)
    if len(parsed_nodes) != rf_model.totalNumNodes:
        return None
    # Nodes are listed in preorder: node, left subtree, right subtree.
    parent_stack, root = [], 0
    roots, left, right = np.full((3, len(parsed_nodes)), -1)
    for node_idx, (feature, _, _) in enumerate(parsed_nodes):
        roots[node_idx] = root
        if feature:
            left[node_idx] = node_idx + 1 - root
            parent_stack.append(node_idx)
        elif parent_stack:
            right[parent_stack.pop()] = node_idx + 1 - root
        else:
            root = node_idx + 1
    nodes = {
        "tree_no": roots,
        "node_no": np.arange(len(parsed_nodes)) - roots,
        "feature": [
            feature and features[int(feature)] for feature, _, _ in parsed_nodes
        ],
        "threshold": np.array(
            [float(threshold or 0) for _, threshold, _ in parsed_nodes]
        ),
        "left_no": left,
        "right_no": right,
        "node_value": np.array([float(value or 0) for _, _, value in parsed_nodes]),
    }
    is_finite = (
        np.isfinite(nodes["threshold"]).all() and np.isfinite(nodes["node_value"]).all()
    )
    return Forest.from_nodes(nodes, features) if is_finite else None


def to_mllib_model(
    spark: SparkSession,
    forest: Forest,
    totals: np.ndarray,
    regressor: RandomForestRegressor,
) -> RandomForestRegressionModel:
    """Convert the output of `BinnedTable.fit` to an MLlib model with the parameters of `regressor`.

    PySpark can load tree nodes only from the Parquet table that MLlib saves them in.
    """
    model_dir = scratch_path(spark, "forest")
    num_trees = len(forest.roots)

    def build_metadata(class_name: str, params: dict) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        sizes = {"numFeatures": len(forest.features), "numTrees": num_trees}
        return json.dumps(
            header
            | sizes
            | {"uid": regressor.uid, "paramMap": params, "defaultParamMap": {}}
        )

    params = {param.name: value for param, value in regressor.extractParamMap().items()}
    forest_metadata = build_metadata("RandomForestRegressionModel", params)
    tree_metadata = build_metadata(
        "DecisionTreeRegressionModel", {name: params[name] for name in _TREE_PARAMETERS}
    )
    spark.range(1, numPartitions=1).select(F.lit(forest_metadata)).write.text(
        f"{model_dir}/metadata"
    )
    spark.range(num_trees, numPartitions=1).select(
        F.col("id").cast("int").alias("treeID"),
        F.lit(tree_metadata).alias("metadata"),
        F.lit(1.0).alias("weights"),
    ).write.parquet(f"{model_dir}/treesMetadata")
    node_sql = """struct(
        int(node_no) AS id, prediction, impurity, array(draws, labels, squares) AS impurityStats,
        bigint(row_count) AS rawCount, gain, int(left_no) AS leftChild, int(right_no) AS rightChild,
        struct(
            int(feature) AS featureIndex, if(feature < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
            -1 AS numCategories
        ) AS split
    )"""
    nodes_df = spark.createDataFrame(_reachable_nodes(forest, totals)).coalesce(1)
    nodes_df.selectExpr(
        "int(tree_no) AS treeID", f"{node_sql} AS nodeData"
    ).write.parquet(f"{model_dir}/data")
    return RandomForestRegressionModel.load(model_dir)


def _reachable_nodes(forest: Forest, totals: np.ndarray) -> pa.Table:
    """Return the reachable nodes, numbered consecutively from each tree's root. Split fields are -1 for leaves."""
    nodes, (left, right) = (
        np.arange(len(forest.values)),
        forest.children.reshape(-1, 2).T,
    )
    is_internal = left != nodes
    tree_ids = np.searchsorted(forest.roots, nodes, side="right") - 1
    is_reachable = np.isin(
        nodes, np.concatenate([forest.roots, left[is_internal], right[is_internal]])
    )
    node_ids = is_reachable.cumsum()
    node_ids -= node_ids[forest.roots[tree_ids]]
    weights, label_sums, squared_label_sums, row_count = totals
    safe_weights = np.maximum(weights, 1)
    means = forest.values
    gain = (
        weights[left]
        * weights[right]
        * ((means[left] - means[right]) / safe_weights) ** 2
    )
    splits = {
        "gain": gain,
        "left_no": node_ids[left],
        "right_no": node_ids[right],
        "feature": forest.tested,
    }
    columns = {
        "tree_no": tree_ids,
        "node_no": node_ids,
        "prediction": means,
        "impurity": np.maximum(squared_label_sums / safe_weights - means**2, 0),
        "draws": weights,
        "labels": label_sums,
        "squares": squared_label_sums,
        "row_count": row_count,
        "threshold": forest.thresholds,
    }
    return pa.table(
        columns
        | {name: np.where(is_internal, values, -1) for name, values in splits.items()}
    ).filter(is_reachable)
