"""Helpers for applying Arrow functions to size-bounded batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import Context
from itertools import chain
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.filesystem import resolve_hadoop_path
from tillhouse.scratch import scratch_folder

# Target bytes of text per batch. Intermediate arrays use roughly 20x as much memory.
BATCH_BYTES = 4 << 20

_contexts_with_package = WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield dicts keyed by the column names in ``schema``."""
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [pa.array(columns[field.name], field.type) for field in arrow_schema],
                arrow_schema,
            )
        # The Python worker is reused, and its next task may need this memory for non-Arrow allocations.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of about ``max_bytes`` of text. Columns it does not return are passed through."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches_by_bytes(batches, column, max_bytes):
            yield dict(zip(batch.schema.names, batch.columns)) | func(batch)

    return map_partitions(df, process_partition, schema)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices of roughly equal size, measured in bytes of ``column``."""
    for batch in batches:
        for start, stop in balanced_ranges(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def balanced_ranges(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of roughly equal total weight. A range exceeds ``limit`` by at most its last item."""
    offsets = sizes_to_offsets(weights)
    target_offsets = np.linspace(
        0, offsets[-1], max(1, -(-offsets[-1] // limit)), endpoint=False
    )
    split_points = sorted(
        {*np.searchsorted(offsets, target_offsets).tolist(), len(weights)}
    )
    return zip(split_points, split_points[1:])


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete, sorted groups and their offsets. The caller must limit group size.

    Each call handles many groups, which avoids per-group overhead for small groups. Keys must be numeric.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pending_group = None
        for batch in chain.from_iterable(map(_slice_batch, batches)):
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            offsets = find_run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
            pending_group = batch.slice(offsets[-1])
            if offsets[-1]:
                yield func(batch.slice(0, offsets[-1]), offsets)
        if pending_group is not None:
            yield func(pending_group, np.array([0, pending_group.num_rows]))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    is_boundary = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.concatenate([[0], np.flatnonzero(is_boundary) + 1, [len(columns[0])]])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 if it is empty. The segments must cover all values."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array with one value per segment of ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows_per_slice = max(batch.num_rows * BATCH_BYTES // batch.nbytes, 1)
    return (
        batch.slice(start, rows_per_slice)
        for start in range(0, batch.num_rows, rows_per_slice)
    )


def _ship_package(spark: SparkSession) -> None:
    """Distribute the package source once per application, so executors do not need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source_file in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        # Write outside any scratch scope, because executors added later also need to fetch the archive.
        archive_uri = f"{Context().run(scratch_folder, spark, 'code')}/{package_dir.name}-source.zip"
        file_system, path = resolve_hadoop_path(spark, archive_uri)
        stream = file_system.create(path)
        stream.write(archive.getvalue())
        stream.close()
        spark.sparkContext.addPyFile(archive_uri)
    _contexts_with_package.add(spark.sparkContext)
