import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airshed.llm import queries
from airshed.llm.sharding import assign_shards, write_shards
from tests.llm.made_up import to_sorted_tuples


def validate_and_group_shards(rows, n_shards):
    """Group rows by shard, asserting that slots are contiguous and sizes are within one row of the target."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    target_size = sum(row.size for row in rows) / n_shards
    max_row_size = max(row.size for row in rows)
    assert set(shards) <= set(range(n_shards))
    for shard in range(n_shards):
        assert sorted(row.slot for row in shards[shard]) == list(
            range(len(shards[shard]))
        )
        assert abs(sum(row.size for row in shards[shard]) - target_size) <= max_row_size
    return shards


@pytest.mark.parametrize(
    "rows, folder", [("awkward", "awkward_corpus"), ("given", "medium_tables")]
)
def test_assigns_all_documents_to_balanced_shards(spark, request, rows, folder):
    assignments = queries.balanced_shards(
        spark, request.getfixturevalue(folder)
    ).collect()
    texts = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in request.getfixturevalue(rows)
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert to_sorted_tuples(
        (*row[:4], row.grown_shard) for row in assignments
    ) == to_sorted_tuples(expected)
    validate_and_group_shards(assignments, 24)


def test_splits_widest_dimension_into_axis_aligned_shards(spark):
    grid_df = spark.range(1600).selectExpr(
        "id % 40 AS x", "id DIV 40 * 1000 AS y", "'same' AS z", "10 AS size"
    )
    assignments = assign_shards(
        grid_df, F.col("size"), [F.col("z"), F.col("x"), F.col("y")], target_bytes=4000
    ).collect()
    shards = validate_and_group_shards(assignments, 4)
    quadrants = [
        {(row.x // 20, row.y // 20_000) for row in shards[shard]} for shard in range(4)
    ]
    assert quadrants == [{(0, 0)}, {(0, 1)}, {(1, 0)}, {(1, 1)}]


def test_balances_duplicate_rows_and_edge_case_coordinates(spark):
    edge_case_expr = "array(NULL, double('NaN'), double('-Infinity'), 1.7e308D, -1.7e308D)[int(id % 5)]"
    df = spark.range(9000).selectExpr(
        f"if(id < 6000, 1, {edge_case_expr}) AS value",
        "if(id < 6000, 5, id % 9 + 1) AS size",
    )
    validate_and_group_shards(
        assign_shards(df, F.col("size"), [F.col("value")], shards=7).collect(), 7
    )


def test_output_is_independent_of_input_partitioning_and_includes_extra_columns(
    spark, cluttered, tmp_path
):
    def assign(df):
        return assign_shards(
            df, F.length("text"), [F.col("lang"), F.col("doc_id")], shards=3
        )

    expected_df = assign(cluttered)
    write_shards(assign(cluttered.repartition(7)), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written_df.columns) == sorted(cluttered.columns)
    assert to_sorted_tuples(
        written_df.select("text", "row", "shard", "slot").collect()
    ) == to_sorted_tuples(
        expected_df.select("text", F.lit("extra"), "shard", "slot").collect()
    )


@pytest.mark.parametrize(
    "options", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 2}]
)
def test_requires_exactly_one_positive_sizing_option(cluttered, options):
    with pytest.raises(ValueError):
        assign_shards(cluttered, F.lit(1), [F.col("lang")], **options)
