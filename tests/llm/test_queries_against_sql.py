import pytest

from airshed.llm import queries
from tests.comparing import assert_same_rows, run_sql, get_reference_sql


@pytest.mark.parametrize(
    "query",
    [queries.repeated_passages, queries.nearest_embeddings, queries.rule_verdicts],
)
def test_query_matches_reference_sql(spark, medium_tables, query):
    expected = run_sql(
        get_reference_sql(query), medium_tables, ["documents", "embeddings"]
    )
    assert expected.num_rows > 0
    assert_same_rows(query(spark, medium_tables).toArrow(), expected)
