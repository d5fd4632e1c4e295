"""SparkSession setup for the CLI and tests. Library functions use the caller's session."""

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to spark-submit is used."""
    builder = (
        SparkSession.builder.appName("pagesift")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Every sort and hash table allocates a full memory page (up to 64 MB by default) that must be zeroed first.
        .config("spark.buffer.pageSize", "2m")
        # A single search generates more classes than the default codegen cache holds, causing repeated compilation.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config(map=options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
