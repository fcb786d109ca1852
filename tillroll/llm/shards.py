"""Group and join large numbers of small entries, packed into short arrays for the shuffle.

Within a task, entries are equal-length NumPy columns. In a DataFrame, each row holds a ``shard``
ID and a chunk of each column as an array. Each shard is shuffled to its own partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.batches import batch_to_columns, map_batches, to_list_array

BYTES_PER_SHARD = 2**24
ENTRIES_PER_BATCH = 2**19
ENTRIES_PER_ROW = 2**10

EntryBatch = dict[str, np.ndarray]
BatchTransform = Callable[[EntryBatch], Mapping]


def packed_schema(**types: str) -> str:
    """Return the DDL schema for packed rows with the given entry column types."""
    return ", ".join(
        ["shard int", *(f"{name} array<{dtype}>" for name, dtype in types.items())]
    )


def summed(entries: EntryBatch, by: str = "key") -> EntryBatch:
    """Group entries by the ``by`` column and sum the other columns."""
    codes, unique_keys = pd.factorize(entries[by])
    return {
        name: (
            unique_keys if name == by else np.bincount(codes, values, len(unique_keys))
        )
        for name, values in entries.items()
    }


def select_entries(entries: EntryBatch, selector: np.ndarray) -> EntryBatch:
    """Select entries by index array or boolean mask."""
    return {name: values[selector] for name, values in entries.items()}


def map_entries(rows: DataFrame, func: BatchTransform, schema: str) -> DataFrame:
    """Apply ``func`` to bounded batches of entries, regardless of their shard."""
    return map_batches(
        rows.drop("shard"),
        lambda batch: func(_flatten_entries(batch)),
        schema,
        _get_list_lengths,
        ENTRIES_PER_BATCH,
    )


@dataclass(frozen=True)
class Shards:
    """Partitioner that assigns 64-bit hash keys to ``count`` shards by their low 32 bits."""

    count: int

    @classmethod
    def holding(
        cls, spark: SparkSession, size_bytes: int, min_shards: int = 1
    ) -> Shards:
        """Choose a shard count that uses all cores and splits ``size_bytes`` into bounded shards."""
        parallelism = spark.sparkContext.defaultParallelism
        return cls(max(size_bytes // BYTES_PER_SHARD + 1, parallelism, min_shards))

    def deal(self, entries: EntryBatch, keys: np.ndarray | None = None) -> dict:
        """Pack entries into rows, sharded by ``keys`` (the ``key`` column by default)."""
        shard_ids = (entries["key"] if keys is None else keys).astype(
            np.uint32
        ) % self.count
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(self.count)), kind="stable"
        )
        shard_ids = shard_ids[order].astype(np.int32)
        is_row_start = np.diff(shard_ids, prepend=-1) != 0
        is_row_start[::ENTRIES_PER_ROW] = True
        offsets = np.append(np.flatnonzero(is_row_start), len(shard_ids))
        list_columns = {
            name: to_list_array(values[order], offsets)
            for name, values in entries.items()
        }
        return {"shard": shard_ids[is_row_start]} | list_columns

    def pack(self, df: DataFrame, mask: int = -1) -> DataFrame:
        """Convert a flat DataFrame to packed rows, sharded by ``key & mask``."""

        def pack_batch(batch: pa.RecordBatch) -> dict:
            entries = {
                name: values.to_numpy()
                for name, values in batch_to_columns(batch).items()
            }
            return self.deal(entries, entries["key"] & mask)

        schema = packed_schema(**dict(df.dtypes))
        return map_batches(
            df,
            pack_batch,
            schema,
            lambda batch: np.ones(len(batch), np.int64),
            ENTRIES_PER_BATCH,
        )

    def gather(self, rows: DataFrame, func: BatchTransform, schema: str) -> DataFrame:
        """Shuffle by shard and apply ``func`` to each whole shard. Null arrays are read as zeros.

        Callers pre-aggregate each batch by key before packing it, which avoids skewed shards.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if shard_batches := list(batches):
                entries = _flatten_entries(pa.Table.from_batches(shard_batches))
                yield pa.RecordBatch.from_pydict(func(entries), arrow_schema)

        return self._shuffled(rows).mapInArrow(process_partition, schema)

    def join(
        self, rows: DataFrame, lookup: DataFrame, func: BatchTransform, schema: str
    ) -> DataFrame:
        """Inner join entries to the per-``key`` sums of ``lookup``, then apply ``func``.

        Each task buffers only its shard of the lookup table. Entries are streamed, so their number
        is not limited by memory.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        stream_columns, lookup_columns = (
            side.drop("shard").columns for side in (rows, lookup)
        )

        def join_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup_batches, index = [], None
            for batch in batches:
                if num_lookup_rows := batch["streams"].false_count:
                    lookup_batches.append(
                        batch[:num_lookup_rows].select(lookup_columns)
                    )
                if num_lookup_rows == len(batch) or not lookup_batches:
                    continue
                if index is None:
                    sums = summed(
                        _flatten_entries(pa.Table.from_batches(lookup_batches))
                    )
                    index = pd.Index(sums.pop("key"))
                entries = _flatten_entries(
                    batch[num_lookup_rows:].select(stream_columns)
                )
                lookup_indices = index.get_indexer(entries["key"])
                matched = np.flatnonzero(lookup_indices >= 0)
                joined = select_entries(entries, matched) | select_entries(
                    sums, lookup_indices[matched]
                )
                yield pa.RecordBatch.from_pydict(func(joined), arrow_schema)

        combined = lookup.withColumn("streams", F.lit(False)).unionByName(
            rows.withColumn("streams", F.lit(True)), allowMissingColumns=True
        )
        return (
            self._shuffled(combined)
            .sortWithinPartitions("streams")
            .mapInArrow(join_partition, schema)
        )

    def _shuffled(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.count, "shard").drop("shard")


def _get_list_lengths(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return pc.list_value_length(rows.column(0)).to_numpy()


def _flatten_entries(rows: pa.RecordBatch | pa.Table) -> EntryBatch:
    entries = {}
    for name, column in zip(rows.column_names, rows.columns):
        entries[name] = values = pc.list_flatten(column).to_numpy()
        if column.null_count:
            is_valid = np.repeat(
                column.is_valid().to_numpy(zero_copy_only=False),
                _get_list_lengths(rows),
            )
            entries[name] = np.zeros(len(is_valid), values.dtype)
            entries[name][is_valid] = values
    return entries
