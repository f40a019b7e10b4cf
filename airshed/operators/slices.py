"""Window functions and joins that stay balanced under key skew.

`Window.partitionBy("station_id")` sends all rows of a station to one task. Here the rows of a hot key are
range-partitioned into slices of roughly equal size. The window is evaluated within each slice, and one summary
row per slice carries state to the next. Results are exact and match those of a regular window.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from airshed.schema import STRING, make_struct
from airshed.sources.tables import create_literal_df

SLICE = "_slice"

# Limits everything collected or broadcast here: the range boundaries (cuts) and two summary rows per boundary.
MAX_CUTS = 20_000

_CUTS_PER_PARTITION = 8
_PROBES_PER_CUT = 10

_UP_TO_HERE = (Window.unboundedPreceding, Window.currentRow)
_BEFORE_HERE = (Window.unboundedPreceding, -1)
_THROUGHOUT = (Window.unboundedPreceding, Window.unboundedFollowing)


class RangeSlices:
    """A range partitioning of rows into slices, ordered by `keys` and then `order`. Keys must not be null.

    Boundaries are chosen by sampling `like`, as in `repartitionByRange`. They affect load balance but never
    results, so `like` can be any cheap DataFrame with a similar distribution to the input, such as its source.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys, self._order = list(keys), list(order)
        self._within = Window.partitionBy(*keys, SLICE).orderBy(*order)
        self._across = Window.partitionBy(*keys).orderBy(SLICE)
        positions = like.select(*keys, *order)
        boundaries_json, key_hashes = _choose_range_boundaries(positions, keys)
        # Use scalar subqueries: a literal would be repeated for every binary search step in every plan string.
        boundaries_df = create_literal_df(
            like.sparkSession, make_struct(cuts=STRING), [(boundaries_json,)]
        )
        self._cuts = boundaries_df.select(
            F.from_json("cuts", ArrayType(positions.schema))
        ).scalar()
        self._cut_keys = boundaries_df.select(
            F.from_json("cuts", ArrayType(positions.schema[: len(keys)]))
        ).scalar()
        self._strides = [
            2**bit for bit in reversed(range(len(key_hashes).bit_length()))
        ]
        hashes_sql = ", ".join(map(str, sorted(set(key_hashes))))
        self._is_cut = (
            f"xxhash64({', '.join(keys)}) IN ({hashes_sql})" if key_hashes else "false"
        )

    def running_total(
        self, df: DataFrame, amount: Column, name: str, total: str = "total"
    ) -> DataFrame:
        """Add the inclusive running sum of `amount` per key as `name`, and the key's overall sum as `total`."""
        df = self._assign(df)
        carry = self._summarize(df, F.sum(amount).alias("_sum")).withColumns(
            {
                "_earlier": F.sum("_sum").over(self._across.rowsBetween(*_BEFORE_HERE)),
                "_total": F.sum("_sum").over(self._across.rowsBetween(*_THROUGHOUT)),
            }
        )
        running_sum = F.sum(amount).over(
            self._within.rowsBetween(*_UP_TO_HERE)
        ) + F.zeroifnull("_earlier")
        key_total = F.coalesce(
            "_total", F.sum(amount).over(self._within.rowsBetween(*_THROUGHOUT))
        )
        return self._finish(df, carry, {name: running_sum, total: key_total})

    def greatest_before(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the maximum `value` over the key's preceding rows as `name`, which is null for its first row."""
        df = self._assign(df)
        carry = self._summarize(df, F.max(value).alias("_max")).withColumn(
            "_earlier", F.max("_max").over(self._across.rowsBetween(*_BEFORE_HERE))
        )
        local_max = F.max(value).over(self._within.rowsBetween(*_BEFORE_HERE))
        return self._finish(df, carry, {name: F.greatest(local_max, "_earlier")})

    def extremes(
        self, df: DataFrame, value: Column, min_col: str, max_col: str
    ) -> DataFrame:
        """Add the minimum and maximum `value` per key as `min_col` and `max_col`."""
        df = self._assign(df)
        key_window = self._across.rowsBetween(*_THROUGHOUT)
        slice_window = Window.partitionBy(*self._keys, SLICE)
        carry = self._summarize(
            df, F.min(value).alias("_min"), F.max(value).alias("_max")
        ).withColumns(
            {
                "_min": F.min("_min").over(key_window),
                "_max": F.max("_max").over(key_window),
            }
        )
        output_cols = {
            min_col: F.coalesce("_min", F.min(value).over(slice_window)),
            max_col: F.coalesce("_max", F.max(value).over(slice_window)),
        }
        return self._finish(df, carry, output_cols)

    def count_changes(
        self,
        df: DataFrame,
        state: Column,
        has_changed: Callable[[Column, Column], Column],
        name: str,
    ) -> DataFrame:
        """Add an `is_change` flag, and the inclusive running count of changes per key as `name`.

        A row is a change if `has_changed(previous_state, current_state)` is true. `state` must not be null;
        the previous state is null for a key's first row.
        """

        def is_change(previous: Column, current: Column) -> Column:
            return F.coalesce(has_changed(previous, current), F.lit(False))

        df = self._assign(df).withColumn("_state", state)
        df = df.withColumn("_before", F.lag("_state").over(self._within))
        previous = F.col("_before")
        current = F.col("_state")
        sort_key = F.struct(*self._order)
        summary = self._summarize(
            df,
            F.count_if(previous.isNotNull() & is_change(previous, current)).alias(
                "_inner"
            ),
            F.min_by(current, sort_key).alias("_first"),
            F.max_by(current, sort_key).alias("_last"),
        ).withColumn("_handed_over", F.lag("_last").over(self._across))
        slice_changes = F.col("_inner") + is_change(
            F.col("_handed_over"), F.col("_first")
        ).cast("bigint")
        carry = summary.withColumn(
            "_earlier",
            F.sum(slice_changes).over(self._across.rowsBetween(*_BEFORE_HERE)),
        )
        change_flag = is_change(F.coalesce(previous, "_handed_over"), current)
        change_count = F.count_if(change_flag).over(
            self._within.rowsBetween(*_UP_TO_HERE)
        ) + F.zeroifnull("_earlier")
        return self._finish(
            df, carry, {"is_change": change_flag, name: change_count}
        ).drop("_state", "_before")

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join `lookup` on the keys (inner, left or semi), replicating its rows to each slice of their key."""
        join_key = f"struct({', '.join(self._keys)})"
        lookup = self._count_cuts(lookup, self._cut_keys, f"< {join_key}", "_first")
        lookup = self._count_cuts(lookup, self._cut_keys, f"<= {join_key}", "_last")
        replicated = lookup.withColumn(
            SLICE, F.explode(F.sequence("_first", "_last"))
        ).drop("_first", "_last")
        return self._assign(df).join(replicated, [*self._keys, SLICE], how).drop(SLICE)

    def _assign(self, df: DataFrame) -> DataFrame:
        return self._count_cuts(
            df, self._cuts, f"<= struct({', '.join(self._keys + self._order)})", SLICE
        )

    def _count_cuts(
        self, df: DataFrame, cuts: Column, comparison: str, name: str
    ) -> DataFrame:
        """Add the number of sorted boundaries in `cuts` that satisfy `comparison` as `name`, using binary search.

        Each step is a projection, which benefits from codegen. A loop in `aggregate` would be interpreted and
        many times slower.
        """
        df = df.withColumns({"_cuts": cuts, name: F.lit(0)})
        for stride in self._strides:
            condition = f"try_element_at(_cuts, {name} + {stride}) {comparison}"
            df = df.withColumn(name, F.expr(f"{name} + if({condition}, {stride}, 0)"))
        return df.drop("_cuts")

    def _summarize(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per slice for each key that is split across slices."""
        return df.filter(self._is_cut).groupBy(*self._keys, SLICE).agg(*aggregates)

    def _finish(
        self, df: DataFrame, carry: DataFrame, output_cols: dict[str, Column]
    ) -> DataFrame:
        passthrough_cols = [name for name in df.columns if name != SLICE]
        joined = df.join(F.broadcast(carry), [*self._keys, SLICE], "left")
        return joined.select(
            *passthrough_cols,
            *(column.alias(name) for name, column in output_cols.items()),
        )


def _choose_range_boundaries(
    positions: DataFrame, keys: Sequence[str]
) -> tuple[str, list[int]]:
    """Return evenly spaced boundaries within the hot keys as a JSON array, and each boundary's key hash.

    The boundaries become constants in the query plan, so they are stable across task retries.
    """
    num_partitions = int(
        positions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    target_count = min(num_partitions * _CUTS_PER_PARTITION, MAX_CUTS)
    fraction = min(1.0, target_count * _PROBES_PER_CUT / max(positions.count(), 1))
    sample_expr = f"struct(struct({', '.join(positions.columns)}) AS position, xxhash64({', '.join(keys)}) AS key)"
    is_boundary = "(probe, i) -> i % spacing = 0 AND probe.key = get(probes, int(i - spacing)).key"
    return (
        positions.sample(fraction, seed=0)
        .selectExpr(
            f"sort_array(collect_list({sample_expr})) AS probes",
            f"ceil(count(*) / {target_count}) AS spacing",
        )
        .selectExpr(f"filter(probes, {is_boundary}) AS cuts")
        .selectExpr("to_json(cuts.position)", "cuts.key")
        .first()
    )
