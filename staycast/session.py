"""SparkSession helpers for the CLI. The library also works with an externally created session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = (
        SparkSession.builder.appName("staycast")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=dict(conf or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply default values for config keys that are not set on the session."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, also the useful limit for splitting skewed groups."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
