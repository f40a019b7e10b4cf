"""Tests for the data quality audits on deliberately extreme synthetic input."""

import pytest

from airshed.jobs import quality
from airshed.schema import LANDED_FILES_SCHEMA, RESPONSES_SCHEMA
from tests.made_up import (
    MIDNIGHT_EPOCH,
    envelope,
    frame,
    make_landed_file,
    make_response,
)


def profile_fields_at_depth(spark, depth):
    body = '{"cod":200,"deep":' + "[" * depth + "true" + "]" * depth + "}"
    response_dfs = frame(spark, RESPONSES_SCHEMA, [make_response(1, body)]), frame(
        spark, RESPONSES_SCHEMA, [make_response(1, "[" * 100_000)]
    )
    return sorted(
        quality.profile_response_fields(*response_dfs)
        .select("path", "json_type")
        .collect()
    )


def test_profiles_deeply_nested_body(spark):
    assert profile_fields_at_depth(spark, 1200) == [
        ("cod", "number"),
        ("deep" + "[]" * 1200, "boolean"),
    ]


def test_profiling_fails_when_nesting_exceeds_recursion_limit(spark):
    with pytest.raises(Exception, match="RecursionError"):
        profile_fields_at_depth(spark, 1_000_000)


def test_timestamp_audit_handles_out_of_range_values(spark):
    epochs = [MIDNIGHT_EPOCH + 5, -(2**63)]
    files_df = frame(
        spark,
        LANDED_FILES_SCHEMA,
        (
            make_landed_file(file_id, envelope(epoch))
            for file_id, epoch in enumerate(epochs)
        ),
    )
    assert quality.audit_timestamps(files_df).select(
        "envelopes", "mean_age", "max_age"
    ).collect() == [(2, 5.0, 5)]
