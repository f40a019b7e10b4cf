"""Wind direction and sky condition categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
UNKNOWN = "unknown"


def wind_sector(degrees: Column) -> Column:
    """Map a direction in whole degrees to a 45-degree compass sector; north spans 338 to 22."""
    sector_index = F.floor(F.pmod(degrees.cast("bigint") + 22, F.lit(360)) / 45).cast(
        "int"
    )
    return F.coalesce(F.get(F.lit(list(COMPASS_SECTORS)), sector_index), F.lit(UNKNOWN))


def sky_condition(condition: Column) -> Column:
    """Trim and lowercase the reported condition, defaulting to `unknown` if it is null or blank."""
    return F.coalesce(F.nullif(F.lower(F.trim(condition)), F.lit("")), F.lit(UNKNOWN))
