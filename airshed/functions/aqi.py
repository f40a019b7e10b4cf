"""Air-quality index (AQI) classes and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels for the provider's five classes, and the fallback for any other value.
AQI_LABELS = {1: "Good", 2: "Fair", 3: "Moderate", 4: "Poor", 5: "Very Poor"}
UNKNOWN_LABEL = "Unknown"

POOR_CLASSES = (4, 5)


def aqi_class(value: Column) -> Column:
    """Round half to even to an integer class, without clamping. Return null for NaN and infinity."""
    return F.rint(value).try_cast("int")


def strict_aqi_label(value: Column) -> Column:
    """Return the label for an exact class match: 2.0 is Fair, 2.4 is Unknown."""
    labels = [
        F.when(value == class_id, label) for class_id, label in AQI_LABELS.items()
    ]
    return F.coalesce(*labels, F.lit(UNKNOWN_LABEL))


def aqi_label(value: Column) -> Column:
    """Return the label of the nearest class."""
    return strict_aqi_label(aqi_class(value))


def aqi_display(value: Column) -> Column:
    """Format the class with its label, such as `3 (Moderate)`. Return null if the class is null."""
    return F.concat(
        aqi_class(value).cast("string"), F.lit(" ("), aqi_label(value), F.lit(")")
    )


def residual(prediction: Column, actual: Column) -> Column:
    """Return the unrounded prediction minus the reported AQI."""
    return prediction - actual


def is_valid_aqi(aqi: Column) -> Column:
    """Check whether the AQI is within the range of the five classes."""
    return aqi.between(min(AQI_LABELS), max(AQI_LABELS))


def is_poor(aqi: Column) -> Column:
    """Check whether the AQI is Poor or Very Poor."""
    return aqi.isin(*POOR_CLASSES)
