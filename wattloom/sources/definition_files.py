"""Readers for a release in a repository: job definition folders, their SQL files, and a key list.

Spark's readers skip empty files and names that start with ``_`` or ``.``, which would let broken
files pass validation. Tasks therefore list and read files through Arrow's file systems, which support
shared mounts, S3, GCS and HDFS.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import (
    FileSelector,
    FileSystem,
    FileType,
    LocalFileSystem,
    SubTreeFileSystem,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.definitions import get_decoder
from wattloom.session import get_shuffle_partitions
from wattloom.sources.catalog import FLOW_FILES, KNOWN_NAMES
from wattloom.sources.folders import Location

SUFFIXES = {"json": (".json",), "yaml": (".yaml", ".yml")}
_FILE_BATCH_SIZE = 256

# Derives file_id, site_id and file_path from a file's relative path within the release.
Layout = Callable[[Column], dict[str, Column]]


class ReleaseError(ValueError):
    """Raised when a release can't be validated because one of its inputs is unusable."""


def folder_per_site(path: Column) -> dict[str, Column]:
    """Derive file metadata from a path, parsing site_id from a folder like ``site=42`` (default 0)."""
    site_id = F.regexp_extract(path, "(?:^|/)site=([0-9]+)/", 1).try_cast("long")
    return {
        "file_id": F.xxhash64(path),
        "site_id": F.coalesce(site_id, F.lit(0)),
        "file_path": path,
    }


def open_folder(spark: SparkSession, folder: str) -> FileSystem:
    """Return a serializable file system rooted at ``folder`` for use in tasks."""
    location = Location(spark, str(folder))
    if not location.exists() or location.is_file():
        raise FileNotFoundError(f"there is no folder at {folder}")
    scheme, _, path = location.uri().partition(":")
    if scheme == "file":
        return SubTreeFileSystem(path, LocalFileSystem())
    fs, root = FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}:{path}")
    return SubTreeFileSystem(root, fs)


def list_files(
    spark: SparkSession, fs: FileSystem, suffixes: tuple[str, ...] = ("",)
) -> DataFrame:
    """Recursively list the ``path`` of each file with a matching suffix, parallelizing over top-level folders."""

    def list_recursively(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (
            entry
            for batch in batches
            for entry in fs.get_file_info(batch["path"].to_pylist())
        ):
            is_folder = entry.type == FileType.Directory
            file_infos = (
                fs.get_file_info(FileSelector(entry.path, recursive=True))
                if is_folder
                else [entry]
            )
            if paths := [
                info.path
                for info in file_infos
                if info.is_file and info.path.endswith(suffixes)
            ]:
                yield pa.record_batch({"path": paths})

    root_paths = pa.array(
        [entry.path for entry in fs.get_file_info(FileSelector(""))], pa.string()
    )
    paths_df = spark.createDataFrame(pa.table({"path": root_paths})).repartition(
        get_shuffle_partitions(spark), "path"
    )
    return paths_df.mapInArrow(list_recursively, "path string")


def read_definition_files(
    spark: SparkSession,
    folder: str,
    syntax: str = "json",
    layout: Layout = folder_per_site,
) -> DataFrame:
    """Recursively read all files of the given syntax into a DataFrame with the ``FLOW_FILES`` schema."""
    fs = open_folder(spark, folder)

    def read_text(path: str) -> str:
        with fs.open_input_file(path) as file:
            return file.read().decode(errors="replace")

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FILE_BATCH_SIZE):
                paths = batch["path"][start : start + _FILE_BATCH_SIZE]
                yield pa.record_batch(
                    {"path": paths, "body": list(map(read_text, paths.to_pylist()))}
                )

    paths_df = list_files(spark, fs, SUFFIXES[syntax]).repartition(
        get_shuffle_partitions(spark), "path"
    )
    return FLOW_FILES.conform(
        paths_df.mapInArrow(read_batches, "path string, body string").withColumns(
            layout(F.col("path"))
        )
    )


def read_known_names(spark: SparkSession, sql_folder: str, key_file: str) -> DataFrame:
    """Read the names definitions may reference: paths in the SQL folder and ``kv_keys`` from a JSON or YAML file."""
    keys_df = spark.createDataFrame(
        pa.table(
            {"known_name": pa.array(_read_keys(spark, str(key_file)), pa.string())}
        )
    )
    files_df = list_files(spark, open_folder(spark, sql_folder)).toDF("known_name")
    names_df = files_df.withColumn("name_kind", F.lit("sql_file")).union(
        keys_df.withColumn("name_kind", F.lit("kv_key"))
    )
    return KNOWN_NAMES.conform(names_df.withColumn("is_required", F.lit(False)))


def _read_keys(spark: SparkSession, key_file: str) -> list[str]:
    location = Location(spark, key_file)
    if not location.is_file():
        raise FileNotFoundError(f"there is no key file at {key_file}")
    decode = get_decoder("yaml" if key_file.endswith(SUFFIXES["yaml"]) else "json")
    try:
        content = decode(location.read_text())
    except ValueError as error:
        raise ReleaseError(f"the key file {key_file} is malformed: {error}") from error
    match content:
        case {"kv_keys": list(keys)} if {type(key) for key in keys} <= {str}:
            return sorted(set(keys))
    raise ReleaseError(f"the key file {key_file} has no kv_keys list of strings")
