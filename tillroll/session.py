"""Spark session configuration, checkpoint management and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_JOBS = 8
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_checkpoint_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_checkpoints: ContextVar[set[DataFrame]] = ContextVar("scratch")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying ``settings`` on top of the recommended defaults."""
    builder = SparkSession.builder.appName("tillroll").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, else a unique path in the application's checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return (
        output_dir
        or f"{get_checkpoint_dir(spark)}/tillroll-{app_id}/{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Eagerly materialize ``rows`` in the checkpoint directory so they survive executor loss.

    The data is written as Parquet because ``DataFrame.checkpoint`` retains Spark's size estimate,
    which compounds with every join in a loop and leads to poor broadcast decisions. The files are
    kept until they are released or the application exits. ``options`` are passed to the Parquet
    writer.
    """
    path = resolve_output_dir(rows.sparkSession, None)
    rows.write.options(**(options or {})).parquet(path)
    return _read_checkpoint(rows, path)


def checkpoint_partitions(
    rows: DataFrame,
    partition_col: str,
    count: int,
    options: Mapping[str, str] | None = None,
) -> list[DataFrame]:
    """Create a :func:`checkpoint` per ``partition_col`` value in ``range(count)``, in one pass."""
    path = resolve_output_dir(rows.sparkSession, None)
    rows.write.options(**(options or {})).partitionBy(partition_col).parquet(path)
    fs, hadoop_path = _get_hadoop_fs_and_path(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    partition_paths = [f"{path}/{partition_col}={index}" for index in range(count)]
    for partition_path in partition_paths:
        # Spark does not create directories for empty partitions.
        fs.mkdirs(_get_hadoop_fs_and_path(rows.sparkSession, partition_path)[1])
    return [
        _read_checkpoint(rows.drop(partition_col), partition_path)
        for partition_path in partition_paths
    ]


def _read_checkpoint(rows: DataFrame, path: str) -> DataFrame:
    """Read a newly written checkpoint and register its directory for cleanup."""
    checkpoint_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    fs, hadoop_path = _get_hadoop_fs_and_path(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    _checkpoint_folders[checkpoint_df] = path
    _scoped_checkpoints.get(set()).add(checkpoint_df)
    return checkpoint_df


def checkpoint_measuring(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Return a :func:`checkpoint` of ``rows`` and the ``aggregates`` observed in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpoint(rows.observe(observation, *metrics)), observation.get


def release(*checkpoints: DataFrame) -> None:
    """Delete the files backing :func:`checkpoint` results, which must not be read again.

    Only checkpoint directories created by this process are deleted. Other DataFrames are ignored.
    """
    for checkpoint_df in checkpoints:
        if path := _checkpoint_folders.pop(checkpoint_df, None):
            fs, hadoop_path = _get_hadoop_fs_and_path(checkpoint_df.sparkSession, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def _get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the checkpoint directory and delete it on exit."""
    path = resolve_output_dir(spark, None)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the checkpoints this thread creates within the context and release them on exit.

    Yields a function that retains a checkpoint by moving it to the parent scope, and returns it.
    """
    parent_scope = _scoped_checkpoints.get(set())
    current_scope = set()

    def retain(checkpoint_df: DataFrame) -> DataFrame:
        current_scope.discard(checkpoint_df)
        parent_scope.add(checkpoint_df)
        return checkpoint_df

    token = _scoped_checkpoints.set(current_scope)
    try:
        yield retain
    finally:
        _scoped_checkpoints.reset(token)
        release(*current_scope)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each query's shuffle files as soon as the query finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` and unpersist them on exit.

    Caching also gives Spark accurate size statistics for join planning.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run the independent Spark jobs ``func(item)`` concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
