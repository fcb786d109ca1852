"""Restartable runs of a batch job.

Each run writes plain Parquet tables to its own folder, ``<output_dir>/run-<number>``. Readers use
the latest finished run, so finishing a run atomically replaces all results of the previous one
without deleting any data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import resolve_output_dir
from tillroll.sinks.folders import Folder

_RUN_PREFIX = "run-"
_STARTED_MARKER = "_started.json"
_FINISHED_MARKER = "_finished.json"


class Run:
    """The output of one run. As a context manager, marks the run finished if the block succeeds."""

    def __init__(self, root: Folder, number: int):
        self.folder = root / f"{_RUN_PREFIX}{number:06d}"

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        output_dir: str | None,
        input_paths: Sequence[str] = (),
    ) -> Run:
        """Start a run, or resume the last one if it is unfinished and its inputs are unchanged.

        Without ``input_paths``, a new run is always started.
        """
        root = Folder(spark, resolve_output_dir(spark, output_dir))
        metadata = {
            "inputs": _fingerprint_files(spark, input_paths) if input_paths else None
        }
        number = max(root.numbers(_RUN_PREFIX), default=0)
        last_run = cls(root, number)
        if (
            input_paths
            and not last_run.is_finished()
            and last_run.folder.read_note(_STARTED_MARKER) == metadata
        ):
            return last_run
        run = cls(root, number + 1)
        run.folder.write_note(_STARTED_MARKER, metadata)
        return run

    @classmethod
    def latest(cls, spark: SparkSession, output_dir: str) -> Run:
        """Return the latest finished run, which holds the job's current results."""
        root = Folder(spark, output_dir)
        for number in root.numbers(_RUN_PREFIX):
            if (run := cls(root, number)).is_finished():
                return run
        raise FileNotFoundError(f"{output_dir} holds no finished run")

    def __enter__(self) -> Run:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.folder.write_note(_FINISHED_MARKER, {})

    def is_finished(self) -> bool:
        """Return whether this run finished successfully."""
        return self.folder.read_note(_FINISHED_MARKER) is not None

    def has(self, table_name: str) -> bool:
        """Return whether this run has fully written the given table."""
        return (self.folder / table_name).table_details() is not None

    def read(self, table_name: str) -> DataFrame:
        """Read a table written by this run."""
        return (self.folder / table_name).read_table()

    def save(
        self,
        table_name: str,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``build_fn()`` unless this run already has the table, then read it back."""
        table_folder = self.folder / table_name
        if table_folder.table_details() is None:
            table_folder.write_table(build_fn(), partition_by)
        return table_folder.read_table()


def _fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the path, size and mtime of every file under ``paths`` without reading its content."""
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def publish(df: DataFrame, output_dir: str | None, table_name: str) -> DataFrame:
    """Write a single table as a new run that supersedes the previous one, then read it back."""
    with Run.start(df.sparkSession, output_dir) as run:
        return run.save(table_name, lambda: df)
