"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written as Parquet instead of being cached: they survive executor loss, truncate the
lineage of iterative jobs, and give the planner accurate sizes for choosing join strategies.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.filesystem import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# For data that is mostly random IDs, which Spark's default codec compresses poorly.
COMPRESSION = "zstd"
# Input split size for tasks that sort, since rows take about seven times as much space in memory as on disk.
SORTED_SPLIT_BYTES = 32 << 20
# A row group is the smallest unit that a task can scan.
ROW_GROUP_BYTES = SORTED_SPLIT_BYTES // 2

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory shared by all executors, deleted with the active scope or else on application exit."""
    scope_dir = _active_scope.get()
    scratch_dir = (
        f"{scope_dir}/{label}-{uuid4().hex}"
        if scope_dir
        else _generate_scratch_path(spark, label)
    )
    file_system, path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    if not scope_dir:
        file_system.deleteOnExit(path)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory path and delete it on exit. Within the block, :func:`materialize` writes there."""
    scope_dir = _generate_scratch_path(spark, "scope")
    token = _active_scope.set(scope_dir)
    try:
        yield scope_dir
    finally:
        _active_scope.reset(token)
        file_system, path = resolve_hadoop_path(spark, scope_dir)
        file_system.delete(path, True)


def materialize(
    df: DataFrame, label: str = "rows", compression: str | None = None
) -> DataFrame:
    """Write the DataFrame to scratch Parquet and read it back, using the session's compression codec by default.

    Pass ``compression`` for wide rows. This also writes small row groups, so the data can be read in small splits.
    """
    spark = df.sparkSession
    output_dir = (
        f"{_active_scope.get() or scratch_folder(spark, label)}/{label}-{uuid4().hex}"
    )
    options = (
        {"compression": compression, "parquet.block.size": ROW_GROUP_BYTES}
        if compression
        else {}
    )
    df.write.options(**options).parquet(output_dir)
    return spark.read.schema(df.schema).parquet(output_dir)


def _generate_scratch_path(spark: SparkSession, label: str) -> str:
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/tillhouse-{label}-{uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
