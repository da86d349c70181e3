"""Helpers for configuring Spark sessions and running independent Spark actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillhouse.filesystem import get_java_class

Result = TypeVar("Result")

# Results do not depend on these settings, so the library also works with an externally created session.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default timestamp encoding has no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

_splits_lock = Lock()
_split_override_counts: Counter[SparkSession] = Counter()
_split_overrides: dict[SparkSession, ExitStack] = {}


def build_session(
    app_name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the cluster configured by ``spark-submit`` or the Spark defaults."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(settings={**local_settings, **(settings or {})})


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query keeps the settings it was started with."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def smaller_splits(spark: SparkSession, most_bytes: int) -> Iterator[None]:
    """Temporarily cap the input split size at ``most_bytes``, or at the session's current limit if that is lower.

    Blocks may overlap across threads. The first to enter sets the limit, and the last to exit restores the original.
    """
    with _splits_lock:
        if not _split_override_counts[spark]:
            java_utils = get_java_class(
                spark, "org.apache.spark.network.util.JavaUtils"
            )
            split_bytes = min(
                java_utils.byteStringAsBytes(spark.conf.get(SPLIT_SETTING)), most_bytes
            )
            _split_overrides[spark] = ExitStack()
            _split_overrides[spark].enter_context(
                changed_settings(spark, {SPLIT_SETTING: str(split_bytes)})
            )
        _split_override_counts[spark] += 1
    try:
        yield
    finally:
        with _splits_lock:
            _split_override_counts[spark] -= 1
            if not _split_override_counts[spark]:
                del _split_override_counts[spark]
                _split_overrides.pop(spark).close()


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, so that a small table does not leave the cluster idle.

    All steps finish before the first failure is raised, so none keeps writing in the background.
    """
    steps = list(steps)
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
    return [future.result() for future in futures]
