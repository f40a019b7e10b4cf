"""Random forest training on a distributed table. The result is an MLlib pipeline."""

import functools
import math
from collections.abc import Iterable, Iterator, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.models.forest import MAIN_FOREST, ForestSettings
from airshed.models.large_forest import BinnedTable, counted_rows
from airshed.models.store import to_mllib_model, load_model, save_model
from airshed.schema import FEATURES
from airshed.sources.workspace import checkpoint_df

# Each task emits statistics for every open tree node, so a task with few rows is mostly overhead.
_LEAST_ROWS_PER_TASK = 2_000
_MOST_ROWS_PER_TASK = 1_000_000

# MLlib traverses every tree one row at a time, which is too slow beyond this many rows.
MOST_MLLIB_ROWS = 500_000

# `BinnedTable` allocates space for every possible node, so forests with more possible leaves fall back to MLlib.
_MOST_BINNED_LEAVES = 1 << 16


def fit_forest(
    df: DataFrame,
    settings: ForestSettings = MAIN_FOREST,
    features: Sequence[str] = FEATURES,
    label: str = "aqi",
) -> PipelineModel | None:
    """Fit a forest that predicts `label` from `features` on all of `df`. Return `None` if `df` is empty.

    Trees are trained on bootstrap samples and choose each split by variance reduction among a third of the features.
    The model depends only on the data and settings, not on the cluster or the storage layout.

    MLlib is used for up to `MOST_MLLIB_ROWS` rows. Larger inputs use `BinnedTable`, which runs the same algorithm
    with its own random number generator.
    """
    return next(fit_forests(df, [settings], features, label))


def fit_forests(
    df: DataFrame,
    sizes: Iterable[ForestSettings],
    features: Sequence[str] = FEATURES,
    label: str = "aqi",
) -> Iterator[PipelineModel | None]:
    """Yield the `fit_forest` result for each of `sizes`. Fits are independent, but the data is prepared only once."""
    row_count = df.count()

    @functools.cache
    def get_training_df() -> DataFrame:
        return checkpoint_df(
            _repartition_deterministically(
                df.select(label, *features), _task_count(row_count)
            )
        )

    @functools.cache
    def get_binned_table(bins: int) -> BinnedTable:
        counts_df = counted_rows(df, features, label)
        return BinnedTable(counts_df, features, bins, _task_count(counts_df.count()))

    for settings in sizes:
        assembler = VectorAssembler(
            inputCols=list(features), outputCol="features", handleInvalid="error"
        )
        if row_count == 0:
            yield None
        elif (
            row_count > MOST_MLLIB_ROWS
            and settings.trees << settings.depth <= _MOST_BINNED_LEAVES
        ):
            forest = to_mllib_model(
                df.sparkSession,
                *get_binned_table(settings.bins).fit(settings),
                _build_regressor(settings, label),
            )
            yield PipelineModel([assembler, forest])
        else:
            yield Pipeline(stages=[assembler, _build_regressor(settings, label)]).fit(
                get_training_df()
            )


def train_forest(
    df: DataFrame,
    model_path: str,
    settings: ForestSettings = MAIN_FOREST,
    features: Sequence[str] = FEATURES,
    label: str = "aqi",
) -> PipelineModel | None:
    """Fit and save a forest, then return the reloaded model. Nothing is saved if `df` is empty."""
    model = fit_forest(df, settings, features, label)
    if model is None:
        return None
    return load_model(df.sparkSession, save_model(df.sparkSession, model, model_path))


def _build_regressor(settings: ForestSettings, label: str) -> RandomForestRegressor:
    return RandomForestRegressor(
        labelCol=label,
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=settings.bins,
        seed=settings.seed,
        bootstrap=True,
        impurity="variance",
        featureSubsetStrategy="onethird",
        cacheNodeIds=True,
    )


def _task_count(row_count: int) -> int:
    """Return a power of two near the square root of the maximum useful task count, or more to cap rows per task."""
    sqrt_max_tasks = math.isqrt(row_count // _LEAST_ROWS_PER_TASK) or 1
    return max(
        2 ** (sqrt_max_tasks.bit_length() - 1),
        math.ceil(row_count / _MOST_ROWS_PER_TASK),
    )


def _repartition_deterministically(df: DataFrame, tasks: int) -> DataFrame:
    """Repartition and sort `df` so that row order depends only on row values.

    MLlib's bootstrap sampling depends on partition and position, so a seed alone does not make training reproducible.
    Sorting also places similar rows together, which speeds up tree traversal. Duplicates are shuffled as
    one row with a count, and large groups of duplicates are salted to spread them across tasks.
    """
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    salted_df = (
        counts_df.withColumn("_shares", F.ceil(F.sqrt("_copies") / 8))
        .withColumn("_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)))
        .repartition(tasks, *df.columns, "_share")
        .sortWithinPartitions(*df.columns)
    )
    copies_per_salt = F.expr("(_copies + _share) DIV _shares").cast("int")
    return salted_df.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), copies_per_salt))
    ).select(*df.columns)
