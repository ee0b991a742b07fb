"""Path and Parquet table utilities for any Hadoop-compatible file system."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` under ``base_dir``."""
    return posixpath.join(base_dir, f"{name}.parquet")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_files(spark: SparkSession, directory: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the relative path and size of each file, including hidden files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    pending = [("", hadoop_path)] if fs.exists(hadoop_path) else []
    while pending:
        prefix, hadoop_path = pending.pop()
        for status in fs.listStatus(hadoop_path):
            path = status.getPath()
            if status.isDirectory():
                pending.append((f"{prefix}{path.getName()}/", path))
            else:
                yield prefix + path.getName(), status.getLen()


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. This is atomic, even on object stores."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any existing or partial output, and read it back."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back, truncating its lineage.

    Unlike a cache, the copy survives executor loss and gives the planner accurate size statistics.
    It is deleted when the innermost ``releasing_intermediates`` block exits, or on application
    exit if there is no such block.
    """
    scratch_path = scratch_dir(df.sparkSession)
    if stack := _cleanup_stack.get():
        fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, scratch_path)
        stack.callback(fs.cancelDeleteOnExit, hadoop_path)
        stack.callback(fs.delete, hadoop_path, True)
    return write_table(df, table_path(scratch_path, label), partition_by)


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """On exit, delete everything ``materialize`` wrote within the block or decorated job.

    Any data needed afterwards must be written elsewhere first, for example by publishing it.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def scratch_dir(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    path = new_scratch_path(spark)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``."""
    return posixpath.join(_checkpoint_root(spark), f"shiplag-{uuid.uuid4().hex}")


def fingerprint(spark: SparkSession, path: str, *settings: object) -> str:
    """Return a short hash that changes when the settings or any file under ``path`` changes.

    Only file metadata is read: path, size and modification time.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(
        F.lower(F.hex(F.xxhash64(files_hash, F.lit(repr(settings)))))
    ).first()[0]


class ManagedFolders:
    """Tracks the directories this run created, so that only those are deleted on cleanup."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._created: set[str] = set()

    def create(self, path: str) -> None:
        """Create and track a directory. An existing directory is left untouched and untracked."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)
            self._created.add(path)

    def discard(self, path: str | None) -> None:
        """Delete a directory if this instance created it."""
        if path in self._created:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._created.remove(path)

    def discard_all(self) -> None:
        """Delete every directory this instance created."""
        for path in list(self._created):
            self.discard(path)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
