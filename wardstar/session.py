"""Helpers for Spark session setup, the shared working directory and concurrent job execution."""

from __future__ import annotations

import contextvars
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from wardstar.errors import ConfigurationError

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Writes target at most three partition directories at once, so this limit avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A load generates more classes than the default cache size of 100, so each micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which are optional and do not affect results."""
    builder = SparkSession.builder.appName("wardstar").config(
        map=RECOMMENDED_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


@contextmanager
def concurrent_writers(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily let each task write to `folders` partition directories at once, avoiding a sort and spill."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_limit = int(spark.conf.get(key))
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(key, max(previous_limit, folders + 1))
    try:
        yield
    finally:
        spark.conf.set(key, previous_limit)


def get_shared_root(spark: SparkSession) -> str:
    """The library's working folder under `spark.checkpoint.dir`, which every executor can reach."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="wardstar-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/wardstar"


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared working directory."""
    return output_dir or f"{get_shared_root(spark)}/output/{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle.

    Results are returned in the order of `jobs`. Any exception is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
    return [future.result() for future in futures]
