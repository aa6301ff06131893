"""Versioned Parquet tables with atomic commits.

Every write goes to a new directory under ``<table>/data``. It is committed by a numbered manifest
under ``<table>/versions`` that lists the table's data directories. A job that fails before the commit
leaves the previous version in place. This module never deletes data, so concurrent reads are safe;
``superseded_folders`` lists the directories that a retention job may remove.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from hearthledger.sources.files import Folder
from hearthledger.sources.scratch import new_location

PartitionValue = int | str

COMPACTION_FACTOR = 2


class Partitioning(NamedTuple):
    """Partition spec: one ``name=value`` directory per value of a SQL expression.

    The expression must return numbers or path-safe strings. Set ``gather`` when cardinality is high.
    It adds a rebalance shuffle, but prevents every task from writing a small file to every partition.
    Very large partitions are still written by several tasks.
    """

    name: str
    expression: str
    gather: bool = False

    @classmethod
    def by(cls, column: str) -> Partitioning:
        return cls(column, column)


@dataclass(frozen=True)
class Version:
    """A committed table version. ``label`` identifies the input it includes, and ``rules`` the settings used."""

    number: int
    label: str | int | None
    schema: dict
    partitioning: Partitioning | None
    folders: list[str]
    rules: Mapping[str, str] | None = None

    def folders_of(self, partitions: Iterable[PartitionValue]) -> list[str]:
        partition_values = {str(value) for value in partitions}
        return [
            folder
            for folder in self.folders
            if folder.rpartition("=")[2] in partition_values
        ]


def _version_file(number: int) -> str:
    return f"{number:012d}.json"


class StoredTable:
    """A versioned table at ``location`` that supports a single writer and concurrent readers."""

    def __init__(
        self, spark: SparkSession, location: str, rules: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.location = location
        self._rules = rules
        self._data = f"{location}/data"
        self._versions = Folder(spark, f"{location}/versions")

    def current(self) -> Version | None:
        """Return the latest committed version, or None before the first write."""
        number = self._latest_number()
        if number == 0:
            return None
        manifest = json.loads(self._versions.read_text(_version_file(number)))
        partitioning = manifest.pop("partitioning")
        return Version(
            partitioning=partitioning and Partitioning(*partitioning), **manifest
        )

    def exists(self) -> bool:
        return self.current() is not None

    def label(self) -> str | int | None:
        version = self.current()
        return version and version.label

    def folders(self) -> list[str]:
        """Return the data paths of the current version, for use by external readers."""
        return [f"{self._data}/{folder}" for folder in self._required().folders]

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes do not affect it."""
        version = self._required()
        return self._read(
            version,
            version.folders if partitions is None else version.folders_of(partitions),
        )

    def name_in_catalog(self, name: str) -> None:
        """Register the current snapshot as a view: persistent if ``name`` is schema-qualified, else temporary."""
        df = self.read()
        folders = self._required().folders
        if "." not in name:
            df.createOrReplaceTempView(name)
            return
        if folders:
            query = f"SELECT {', '.join(df.columns)} FROM parquet.`{self._data}/{{{','.join(folders)}}}`"
        else:
            query = f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {column}' for column, dtype in df.dtypes)} LIMIT 0"
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def replace(
        self,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        label: str | int | None = None,
        compression: str | None = None,
    ) -> StoredTable:
        """Overwrite the table with ``df``. ``compression`` defaults to the session's codec."""
        previous = self.current()
        return self._publish(
            previous,
            df,
            partitioning,
            self._write(df, partitioning, compression),
            label,
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[PartitionValue],
        label: str | int | None = None,
    ) -> StoredTable:
        """Overwrite ``partitions`` with ``df``. A listed partition with no rows in ``df`` is emptied."""
        previous = self._required(matching=df)
        if previous.partitioning is None:
            raise ValueError(f"{self.location} is not partitioned")
        partitions = {str(value) for value in partitions}
        new_folders = self._write(df, previous.partitioning)
        unexpected_partitions = {
            folder.rpartition("=")[2] for folder in new_folders
        } - partitions
        if unexpected_partitions:
            raise ValueError(
                f"rows belong to partitions that are not being replaced: {sorted(unexpected_partitions)}"
            )
        retained_folders = set(previous.folders) - set(previous.folders_of(partitions))
        return self._publish(
            previous,
            df,
            previous.partitioning,
            sorted(retained_folders) + new_folders,
            label,
        )

    def append(self, df: DataFrame, label: str | int | None = None) -> StoredTable:
        """Append ``df``, creating the table if it does not exist."""
        if not self.exists():
            return self.replace(df, label=label)
        previous = self._required(matching=df)
        folders = previous.folders + self._write(df, previous.partitioning)
        return self._publish(previous, df, previous.partitioning, folders, label)

    def confirm_rules(self) -> None:
        """Mark the current data as valid under this instance's rules, without rewriting it."""
        version = self._required()
        if version.rules != self._rules:
            self._publish(
                version,
                self.read(),
                version.partitioning,
                version.folders,
                version.label,
            )

    def compact(self, merge_fn: Callable[[DataFrame], DataFrame]) -> StoredTable:
        """Compact recent appends with ``merge_fn`` once their total size far exceeds that of the oldest of them.

        This keeps both the directory count and write amplification logarithmic.
        """
        version = self._required()
        sizes = [Folder(self.spark, folder).size() for folder in self.folders()]
        for start, size in enumerate(sizes):
            if sum(sizes[start + 1 :]) > COMPACTION_FACTOR * size:
                compacted_df = merge_fn(self._read(version, version.folders[start:]))
                folders = version.folders[:start] + self._write(
                    compacted_df, version.partitioning
                )
                return self._publish(
                    version, compacted_df, version.partitioning, folders, version.label
                )
        return self

    def superseded_folders(self) -> list[str]:
        """List data directories not referenced by the current version. Call only while no job is writing."""
        referenced = set(self._required().folders)
        partitioned_write_dirs = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        candidates = []
        for write_dir in Folder(self.spark, self._data).names():
            if write_dir in partitioned_write_dirs:
                partitions = Folder(self.spark, f"{self._data}/{write_dir}").names()
                candidates += [f"{write_dir}/{partition}" for partition in partitions]
            else:
                candidates.append(write_dir)
        return [
            f"{self._data}/{folder}"
            for folder in candidates
            if folder not in referenced
        ]

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search.

        Version numbers are contiguous, so there is no need to list the thousands of manifests a stream creates.
        """

        def is_uncommitted(number: int) -> bool:
            return not self._versions.holds(_version_file(number))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def _required(self, matching: DataFrame | None = None) -> Version:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no table has been stored at {self.location}")
        stored_schema = StructType.fromJson(version.schema).simpleString()
        if matching is not None and matching.schema.simpleString() != stored_schema:
            raise ValueError(
                f"{self.location} holds {stored_schema}, not {matching.schema.simpleString()}"
            )
        return version

    def _read(self, version: Version, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*(f"{self._data}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def _write(
        self,
        df: DataFrame,
        partitioning: Partitioning | None,
        compression: str | None = None,
    ) -> list[str]:
        write_dir = f"write=w{uuid4().hex}"
        output_path = f"{self._data}/{write_dir}"
        if partitioning is None:
            df.write.parquet(output_path, compression=compression)
            return [write_dir]
        output_df = df.withColumn(partitioning.name, expr(partitioning.expression))
        if partitioning.gather:
            output_df = output_df.hint("rebalance", partitioning.name)
        output_df.write.partitionBy(partitioning.name).parquet(
            output_path, compression=compression
        )
        return [
            f"{write_dir}/{partition}"
            for partition in Folder(self.spark, output_path).names()
        ]

    def _publish(
        self,
        previous: Version | None,
        df: DataFrame,
        partitioning: Partitioning | None,
        folders: list[str],
        label: str | int | None,
    ) -> StoredTable:
        number = previous.number + 1 if previous else 1
        version = Version(
            number, label, df.schema.jsonValue(), partitioning, folders, self._rules
        )
        self._versions.create_text(_version_file(number), json.dumps(asdict(version)))
        return self


class Warehouse:
    """A directory of stored tables. Defaults to a new directory in the shared scratch area.

    :param rules: the settings to record with every version written through this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        rules: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.location = (
            new_location(spark, "warehouse")
            if location is None
            else str(location).rstrip("/")
        )
        self._rules = rules

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.location}/{name}", self._rules)
