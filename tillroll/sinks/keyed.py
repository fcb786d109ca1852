"""A Parquet table that supports upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.operators.rows import get_latest_per_key, union_all
from tillroll.session import cached
from tillroll.sinks.folders import Folder

DELETED_COLUMN = "_deleted"
COMPACT_AFTER = 16
_VERSION_PREFIX = "version-"


class KeyedTable:
    """A merge-on-read table: a snapshot plus deltas, each in a version folder and sorted by key.

    An upsert writes only the changed rows. Above ``COMPACT_AFTER`` active versions, the latest are
    compacted into one, adding older versions only while each is at most twice the size of those
    already selected. The snapshot is therefore rewritten only once the deltas reach half its size.
    A version becomes visible only when fully written, so an interrupted write leaves the table
    unchanged. Assumes a single writer.
    """

    def __init__(self, folder: Folder, keys: Sequence[str]):
        self._folder = folder
        self._keys = list(keys)
        versions = folder.numbers(_VERSION_PREFIX)
        self._number = max(versions, default=0)
        self._current: list[int] = []
        version = next(
            (v for v in versions if self._version(v).table_details() is not None), None
        )
        while version is not None:
            self._current.insert(0, version)
            version = self._version(version).table_details()["follows"]

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return bool(self._current)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, e.g. when replayed after a restart."""
        last_batch_id = self._last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame.

        ``key_filter`` must reference only key columns. It is pushed down to every version to
        skip files.
        """
        if not self.exists():
            raise FileNotFoundError(f"{self._folder.path} holds no table")
        snapshot_df, *deltas = (
            df if key_filter is None else df.filter(key_filter) for df in self._tables()
        )
        if not deltas:
            return snapshot_df
        changed_keys_df = union_all(deltas).select(*self._keys)
        unchanged_df = join_lookup(
            snapshot_df, changed_keys_df, self._keys, "left_anti"
        )
        return unchanged_df.unionByName(
            self._newest(deltas).filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        )

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, batch_id, on_top_of=[])

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert one row per key. A row whose ``DELETED_COLUMN`` is true deletes its key.

        Empty input writes nothing, unless the table does not exist yet.
        """
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in rows.columns else F.lit(False)
        )
        with cached(rows.withColumn(DELETED_COLUMN, is_deleted)) as changes_df:
            if not self.exists():
                self.replace(
                    changes_df.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN),
                    batch_id,
                )
            elif not changes_df.isEmpty():
                self._write(changes_df, batch_id, on_top_of=self._current)
        if len(self._current) > COMPACT_AFTER:
            self._fold_newest()

    def compact(self) -> str:
        """Compact the snapshot and all deltas into one plain Parquet table and return its path."""
        if len(self._current) != 1:
            self.replace(self.read(), self._last_batch())
        return self._version(self._current[0]).path

    def superseded(self) -> list[str]:
        """Return the paths of obsolete versions, which can be deleted once no reader uses them."""
        obsolete_versions = set(self._folder.numbers(_VERSION_PREFIX)) - set(
            self._current
        )
        return [self._version(version).path for version in sorted(obsolete_versions)]

    def _fold_newest(self) -> None:
        version_dfs = self._tables()
        row_counts = [df.count() for df in version_dfs]
        start_index = len(version_dfs) - 2
        while start_index and row_counts[start_index - 1] <= 2 * sum(
            row_counts[start_index:]
        ):
            start_index -= 1
        if start_index:
            self._write(
                self._newest(version_dfs[start_index:]),
                self._last_batch(),
                self._current[:start_index],
            )
        else:
            self.compact()

    def _tables(self) -> list[DataFrame]:
        return [self._version(version).read_table() for version in self._current]

    def _newest(self, deltas: Sequence[DataFrame]) -> DataFrame:
        combined_df = union_all(
            df.withColumn("_age", F.lit(index)) for index, df in enumerate(deltas)
        )
        return (
            get_latest_per_key(combined_df, self._keys, ["_age"])
            if len(deltas) > 1
            else combined_df
        ).drop("_age")

    def _last_batch(self) -> int | None:
        if not self.exists():
            return None
        return self._version(self._current[-1]).table_details()["batch_id"]

    def _version(self, number: int) -> Folder:
        return self._folder / f"{_VERSION_PREFIX}{number:08d}"

    def _write(
        self, rows: DataFrame, batch_id: int | None, on_top_of: list[int]
    ) -> None:
        self._number += 1
        sorted_df = rows.repartitionByRange(*self._keys).sortWithinPartitions(
            *self._keys
        )
        parent_version = max(on_top_of, default=None)
        self._version(self._number).write_table(
            sorted_df, follows=parent_version, batch_id=batch_id
        )
        self._current = [*on_top_of, self._number]
