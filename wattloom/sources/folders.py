"""Utilities for Hadoop-compatible file systems and shared scratch storage."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Location:
    """A file or folder path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._file_system.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def n_bytes(self) -> int:
        return self._file_system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(self.uri())

    def new_session_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder. Only that subfolder is deleted when the application exits."""
        folder = self._path.suffix(f"/{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(folder)
        self._file_system.deleteOnExit(folder)
        return self._file_system.makeQualified(folder).toString()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder under the checkpoint directory, accessible to all executors."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wattloom-")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir).new_session_folder(prefix)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so reusing it avoids recomputation.

    Unlike caching, this survives executor loss and truncates lineage.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, prefix)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
