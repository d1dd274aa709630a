"""Helpers for creating a Spark session and running independent jobs on it concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(
    app_name: str,
    event_log_dir: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the UTC time zone and, if `event_log_dir` is given, event logging enabled.

    Master, memory and `spark.checkpoint.dir` are left to the cluster or to `settings`. The library
    works on any other session too: no result depends on the time zone.
    """
    options = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    if event_log_dir:
        options |= {
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": event_log_dir,
        }
    options |= settings or {}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    All jobs run to completion before the first failure, if any, is raised.
    """

    def run_in_session(job: Callable[[], T]) -> T:
        # New threads have no active session, and Spark needs one to resolve Python data sources.
        getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
            spark._jsparkSession
        )
        return job()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), job)
            for job in jobs
        ]
    return [future.result() for future in futures]
