"""SparkSession setup for the CLI. Jobs use whichever session the caller passes in."""

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session that defaults to UTC. If `master` is omitted, `spark-submit` sets it."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName("airshed").config(
        map=defaults | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
