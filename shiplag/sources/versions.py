"""Publish multiple Parquet tables atomically.

A job writes its tables to a new version directory and then creates a single marker file::

    warehouse/v000007-<run id>/order_items.parquet/
    warehouse/v000007-<run id>/_PUBLISHED

Readers use the highest version with a marker, so they see all of a run's tables or none, and a job
can safely read from the directory it publishes to. Earlier versions are immutable.

A version can extend a table from an earlier version instead of copying it. It then stores the new
rows in ``<table>_added`` and a manifest of all the table's data directories in ``<table>_parts``.
"""

import logging
import posixpath
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiplag.operators.frames import literal_frame
from shiplag.schema import TABLES, TEXT
from shiplag.session import map_concurrently
from shiplag.sources import storage

logger = logging.getLogger(__name__)

PUBLISHED_MARKER = "_PUBLISHED"
VERSION_NAME_PATTERN = re.compile(r"v(\d+)-[\w.-]+")
PARTS_SCHEMA = StructType().add("part", TEXT)


class StaleDraftError(RuntimeError):
    """Raised when another run published to the same directory while this one was writing."""


@dataclass(frozen=True)
class TableFolder:
    """A directory of Parquet tables, accessed by name."""

    spark: SparkSession
    path: str

    def is_warehouse(self) -> bool:
        """Return whether this directory contains all seven warehouse tables."""
        return all(self.holds(name) or self.holds(f"{name}_parts") for name in TABLES)

    def holds(self, name: str) -> bool:
        """Return whether the named table exists in this directory."""
        return storage.exists(self.spark, storage.table_path(self.path, name))

    def paths(self, name: str) -> list[str]:
        """Return the data directories of a table."""
        if not self.holds(f"{name}_parts"):
            return [storage.table_path(self.path, name)]
        root = posixpath.dirname(self.path.rstrip("/"))
        return [
            posixpath.join(root, row.part)
            for row in self.read(f"{name}_parts").collect()
        ]

    def read(self, name: str) -> DataFrame:
        """Read the named table."""
        return self.spark.read.parquet(*self.paths(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back."""
        return storage.write_table(
            df, storage.table_path(self.path, name), partition_by
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple tables concurrently and read them back."""
        return map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def write_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build and write a table, or reuse it if a previous attempt completed the write."""
        success_marker = posixpath.join(storage.table_path(self.path, name), "_SUCCESS")
        if storage.exists(self.spark, success_marker):
            logger.info("Keeping %s from an earlier attempt in %s.", name, self.path)
            return self.read(name)
        return self.write(name, build())


@dataclass(frozen=True)
class Version(TableFolder):
    """The tables written by one run. A version is a draft, hidden from readers, until published."""

    number: int

    def extend(
        self, name: str, base: TableFolder, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Extend a table from ``base`` without copying its files, and return the new rows."""
        added_df = self.write_once(f"{name}_added", build)
        root = f"{posixpath.dirname(self.path)}/"
        paths = [*base.paths(name), *self.paths(f"{name}_added")]
        parts = [(path.removeprefix(root),) for path in paths]
        self.write(f"{name}_parts", literal_frame(self.spark, parts, PARTS_SCHEMA))
        return added_df

    def publish(self) -> None:
        """Make this the current version for readers. Only a warehouse may replace a warehouse."""
        root = posixpath.dirname(self.path)
        current = get_published_version(self.spark, root)
        if current and current.number >= self.number:
            raise StaleDraftError(
                f"{current.path} was published after {self.path} was begun."
            )
        if (
            current or TableFolder(self.spark, root)
        ).is_warehouse() and not self.is_warehouse():
            raise ValueError(
                f"{root} holds a warehouse. Publish other results somewhere else."
            )
        storage.write_marker(self.spark, posixpath.join(self.path, PUBLISHED_MARKER))
        logger.info("Published %s.", self.path)


def get_published_version(spark: SparkSession, root: str) -> Version | None:
    """Return the latest published version under ``root``, or ``None`` if there is none."""
    versions = [
        Version(spark, posixpath.join(root, name), int(match[1]))
        for name in storage.list_names(spark, root)
        if (match := VERSION_NAME_PATTERN.fullmatch(name))
    ]
    for version in sorted(versions, key=lambda v: (v.number, v.path), reverse=True):
        if storage.exists(spark, posixpath.join(version.path, PUBLISHED_MARKER)):
            return version
    return None


def current_tables(spark: SparkSession, root: str) -> TableFolder:
    """Return the latest published version, falling back to unversioned tables in ``root``."""
    return get_published_version(spark, root) or TableFolder(spark, root)


def require_published(spark: SparkSession, root: str) -> Version:
    """Return the latest published version under ``root``, or raise ``FileNotFoundError``."""
    version = get_published_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published in {root}.")
    return version


def open_draft_version(
    spark: SparkSession, root: str | None, run_id: str | None = None
) -> Version:
    """Open a draft of the next version under ``root``, which defaults to a new scratch directory.

    A run that stopped before publishing can resume its draft by passing the same ``run_id``.
    """
    root = root or storage.scratch_dir(spark)
    current = get_published_version(spark, root)
    version_number = current.number + 1 if current else 1
    name = f"v{version_number:06d}-{run_id or uuid.uuid4().hex}"
    if not VERSION_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"A run id may hold only letters, digits, '_', '.' and '-': {run_id!r}"
        )
    return Version(spark, posixpath.join(root, name), version_number)


def publish_tables(
    spark: SparkSession, root: str | None, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish tables as the next version under ``root`` and read them back."""
    draft = open_draft_version(spark, root)
    written_tables = draft.write_all(tables)
    draft.publish()
    return written_tables


def publish_table(df: DataFrame, root: str | None, name: str) -> DataFrame:
    """Publish a single table as the next version under ``root`` and read it back."""
    return publish_tables(df.sparkSession, root, {name: df})[name]


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``name`` from the latest published version under ``root``."""
    return require_published(spark, root).read(name)
