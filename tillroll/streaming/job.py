"""Shared streaming infrastructure: file sources, triggers, checkpoints and exactly-once sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillroll.schema import TABLES
from tillroll.session import cached, resolve_output_dir
from tillroll.sinks.folders import Folder
from tillroll.sinks.keyed import KeyedTable
from tillroll.sources.shop import read_table, table_path

# State is never evicted, so store it on disk rather than on the heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """The sources, sinks and trigger of a streaming job.

    By default the job processes all available files and stops. Rerunning it with the same
    ``output_dir`` resumes from the checkpoint. Set ``every`` to a trigger interval, such as
    ``"1 minute"``, to keep polling for new files. ``files_per_batch`` limits the micro-batch size.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        every: str | None = None,
        files_per_batch: int = 10_000,
    ):
        self.spark = spark
        self.output = Folder(spark, resolve_output_dir(spark, output_dir))
        self._data_dir = data_dir
        self._files_per_batch = files_per_batch
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def stored(self, table_name: str) -> DataFrame:
        """Read a table's current contents as a static DataFrame."""
        return read_table(self.spark, self._data_dir, table_name)

    def stream(self, table_name: str) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        path = table_path(self._data_dir, table_name)
        if Folder(self.spark, path).is_file():
            # The streaming file source needs a folder or a glob, so use a glob for a single file.
            path = table_path(self._data_dir, f"{{{table_name}}}")
        return (
            self.spark.readStream.schema(TABLES[table_name].ddl)
            .option("maxFilesPerTrigger", self._files_per_batch)
            # By default Spark skips files more than a week older than the latest it has seen.
            .option("maxFileAge", "36500d")
            .parquet(path)
        )

    def upsert_into(
        self, table_name: str, aggregated_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert each micro-batch's updated groups into a keyed table and return that table."""
        table = KeyedTable(self.output / table_name, keys)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                # A replayed batch must still be computed, so that Spark commits its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_df, batch_id)

        self._run(
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )
        return (
            table.read()
            if table.exists()
            else self.spark.createDataFrame([], aggregated_df.schema)
        )

    def for_each_batch(
        self, stream_df: DataFrame, write_fn: Callable[[DataFrame, int], None]
    ) -> None:
        """Cache each micro-batch and pass it to ``write_fn``. A restart may replay the last one."""

        def write_cached(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                write_fn(batch_df, batch_id)

        self._run(stream_df.writeStream.foreachBatch(write_cached))

    def append_batch(self, table_name: str, df: DataFrame, batch_id: int) -> None:
        """Write a table's ``batch=<id>`` partition unless it is already committed."""
        partition = self.output / table_name / f"batch={batch_id}"
        if partition.table_details() is None:
            partition.write_table(df)

    def appended(self, table_name: str, schema: StructType) -> DataFrame:
        """Read all committed batches that :meth:`append_batch` has written to a table."""
        table_folder = self.output / table_name
        # Batches run sequentially, so all batches before a committed one are also committed.
        for batch_id in table_folder.numbers("batch="):
            if (table_folder / f"batch={batch_id}").table_details() is not None:
                batches_df = self.spark.read.schema(schema).parquet(table_folder.path)
                return batches_df.filter(F.col("batch") <= batch_id).drop("batch")
        return self.spark.createDataFrame([], schema)

    def _run(self, writer: DataStreamWriter) -> None:
        writer = writer.trigger(**self._trigger)
        with _apply_default_conf(self.spark, ROCKSDB_STATE_STORE_CONF):
            query = writer.start(checkpointLocation=(self.output / "checkpoint").path)
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings the user has not set. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
