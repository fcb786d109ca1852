"""Directory operations on any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMPLETE_MARKER = "_complete.json"


class Folder:
    """A directory that can hold a Parquet table and small JSON metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._java = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._java, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._files.isFile(self._hadoop_path)

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, highest first."""
        statuses = self._files.listStatus(self._hadoop_path) if self.exists() else []
        names = [status.getPath().getName() for status in statuses]
        suffixes = [
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        ]
        return sorted(
            (int(suffix) for suffix in suffixes if suffix.isdigit()), reverse=True
        )

    def read_note(self, name: str) -> dict | None:
        """Read a JSON metadata file, or return ``None`` if it does not exist."""
        path = self._hadoop_path.suffix(f"/{name}")
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, name: str, content: dict) -> None:
        """Atomically write a new JSON metadata file by renaming a temporary file."""
        temp_path = self._hadoop_path.suffix(f"/{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._hadoop_path.suffix(f"/{name}")):
            raise OSError(f"Could not write {self.path}/{name}")

    def table_details(self) -> dict | None:
        """Return the metadata in the table's completion marker, or ``None`` if it is missing."""
        return self.read_note(_COMPLETE_MARKER)

    def write_table(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **metadata
    ) -> None:
        """Write a Parquet table, followed by its completion marker.

        Existing data is never overwritten. Data without a marker, such as from an interrupted
        write, is moved to a sibling ``_unfinished-<id>`` directory, which Spark readers ignore.
        """
        if self.table_details() is not None:
            raise FileExistsError(f"{self.path} already holds a complete table")
        backup_path = self._hadoop_path.getParent().suffix(
            f"/_unfinished-{uuid.uuid4().hex}"
        )
        if self.exists() and not self._files.rename(self._hadoop_path, backup_path):
            raise OSError(f"Could not set aside the unfinished table in {self.path}")
        rows.write.parquet(self.path, partitionBy=list(partition_by) or None)
        self.write_note(
            _COMPLETE_MARKER, {"schema": rows.schema.jsonValue(), **metadata}
        )

    def read_table(self) -> DataFrame:
        """Read the completed table in this directory using its stored schema."""
        metadata = self.table_details()
        if metadata is None:
            raise FileNotFoundError(f"{self.path} holds no complete table")
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            self.path
        )
