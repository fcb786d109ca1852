"""Helpers for running NumPy code over size-bounded Arrow batches.

A list column is represented as flat ``values`` and ``offsets``: row i contains
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_BYTES_PER_BATCH = 2**21
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[pa.RecordBatch], Mapping | Iterable[Mapping]]


def map_batches(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    cost_fn: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> DataFrame:
    """Apply ``batch_fn``, which returns columns or rows, to batches costing about ``limit`` each."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_cost(cost_fn(batch), limit):
                result = batch_fn(batch[row_slice])
                if isinstance(result, Mapping):
                    yield pa.RecordBatch.from_pydict(result, arrow_schema)
                else:
                    yield pa.RecordBatch.from_pylist(list(result), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(df: DataFrame, batch_fn: BatchFunction, schema: str) -> DataFrame:
    """Apply ``batch_fn`` to whole, non-null, valid UTF-8 texts in batches of a few megabytes."""
    return map_unchecked_texts(
        df.withColumn("text", F.make_valid_utf8("text")), batch_fn, schema
    )


def map_unchecked_texts(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    limit: int = TEXT_BYTES_PER_BATCH,
) -> DataFrame:
    """Apply ``batch_fn`` to whole, non-null texts in batches of about ``limit`` bytes.

    Texts may contain invalid UTF-8. Also lowers the session's Arrow batch size unless it is already
    configured, since both the JVM and Python hold each batch off-heap.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        conf.set(_ARROW_BATCH_CONFIG_KEY, 4 * TEXT_BYTES_PER_BATCH)
    filled_df = df.withColumn(
        "text", F.coalesce(F.col("text").cast("string"), F.lit(""))
    )
    return map_batches(filled_df, batch_fn, schema, _get_text_byte_lengths, limit)


def _get_text_byte_lengths(batch: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(batch["text"]).to_numpy()


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 in non-null texts, as a much cheaper in-task ``make_valid_utf8``."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array([text.decode(errors="replace") for text in encoded], texts.type)
    return texts


def reuse_freed_memory() -> None:
    """Make the allocator reuse freed memory between batches instead of requesting it from the OS.

    The C library keeps up to twice as much free memory as the largest block it has had to unmap.
    """
    np.empty(24 * 2**20, np.uint8)


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return a batch's columns keyed by name, for passing through to the output."""
    return dict(zip(batch.schema.names, batch.columns))


def slice_by_cost(costs: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices, each costing under ``limit`` excluding its last row."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(costs)[:-1] // limit, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(costs)])]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each flattened value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    offsets = sizes_to_offsets(ends - starts)
    range_indices = offsets_to_row_indices(offsets)
    return range_indices, starts[range_indices] + places(offsets)


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct label with the indices where it occurs."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, starts[1:]))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def group_values_by_row(
    values: np.ndarray, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into one list per row, given each value's row index."""
    sorted_values = values[np.argsort(row_indices, kind="stable")]
    return to_list_array(
        sorted_values, sizes_to_offsets(np.bincount(row_indices, minlength=row_count))
    )
