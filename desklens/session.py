"""SparkSession setup for the CLI and tests. The library also works with any other session."""

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default, this type has statistics, so timestamp filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column takes longer than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a shared class loader, generated code is compiled once rather than per query.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create a new one.

    If ``master`` is omitted, the master set by ``spark-submit`` is used.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("desklens").config(
        map=_DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
