"""Check that the code paths for very large groups give the same results as the default paths.

The size thresholds are lowered to force small tables through the large-scale paths.
"""

import pytest

from airshed.operators import joins, proximity, ranks
from airshed.plans import quality, reports, trends
from tests.comparing import assert_same_rows, run_sql, get_reference_sql


@pytest.mark.parametrize(
    "query",
    [
        quality.polling_outages,
        reports.daily_station_report,
        reports.feature_correlations,
        reports.neighbour_comparison,
        reports.pollution_zones,
        trends.pollutant_spikes,
    ],
)
def test_large_scale_path_matches_reference_sql(
    spark, awkward_tables, monkeypatch, query
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(ranks, "MAX_POINTS_IN_MEMORY", 45)
    monkeypatch.setattr(proximity, "MAX_PAIRS_PER_CELL_PAIR", 1)
    assert_same_rows(
        query(spark, awkward_tables).toArrow(),
        run_sql(get_reference_sql(query), awkward_tables),
    )
