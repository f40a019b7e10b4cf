"""Feature column expressions for model input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.validity import all_present
from airshed.schema import FEATURES


def as_doubles(columns: Sequence[str] = FEATURES) -> list[Column]:
    """Cast the given columns to double, preserving their names."""
    return [F.expr(f"double({name}) AS {name}") for name in columns]


def feature_array(columns: Sequence[str] = FEATURES) -> Column:
    """Assemble the unscaled features into an array, in order. A null or NaN feature fails the job."""
    features = F.array(*as_doubles(columns))
    error_message = F.concat(
        F.lit("a feature is null or NaN: "), features.cast("string")
    )
    return F.when(F.expr(all_present(columns)), features).otherwise(
        F.raise_error(error_message)
    )
