"""Check that the shared `assert_same_rows` helper detects differences between tables."""

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows

SAMPLE_TABLE = pa.table({"id": [1, 2], "value": [0.3, None]})


def test_ignores_row_order_and_floating_point_error():
    assert_same_rows(pa.table({"id": [2, 1], "value": [None, 0.1 + 0.2]}), SAMPLE_TABLE)


@pytest.mark.parametrize(
    "columns",
    [
        {"id": [1, 2], "value": [0.300001, None]},
        {"id": [1, 2], "value": [0.3, float("nan")]},
        {"id": [1, 2, 2], "value": [0.3, None, None]},
        {"id": [1, 2], "amount": [0.3, None]},
        {"id": pa.array([1, 2], pa.int32()), "value": [0.3, None]},
    ],
)
def test_fails_on_data_or_schema_mismatch(columns):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(columns), SAMPLE_TABLE)
