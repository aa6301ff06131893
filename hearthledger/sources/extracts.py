"""Batch and streaming readers for source extracts, by path or table name."""

from __future__ import annotations

import re
from collections.abc import Iterable
from copy import copy
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.files import Folder
from hearthledger.sources.schemas import SOURCE_SCHEMAS
from hearthledger.sources.warehouse import Warehouse


class SourceSchemaError(ValueError):
    """Raised when a source table or declared column is missing, or a column has the wrong type."""


class Sources:
    """Source tables, read from ``<folder>/<name>.parquet`` (file or directory) unless overridden in the settings."""

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        if unknown_sources := settings.source_tables.keys() - SOURCE_SCHEMAS.keys():
            raise SourceSchemaError(
                f"there is no source {', '.join(sorted(unknown_sources))}"
            )
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._names = settings.source_tables
        self._warehouse_dir = settings.warehouse_dir
        self._tables: dict[str, DataFrame] = {}
        self._originals: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Its files are listed once, on first access."""
        if name not in self._tables and name in self._names:
            self.check([name])
            self._tables[name] = self._as_found(name).select(
                *SOURCE_SCHEMAS[name].names
            )
        elif name not in self._tables:
            self._tables[name] = self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
                self.path(name)
            )
        return self._tables[name]

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the given tables overridden, for example by a micro-batch."""
        sources = copy(self)
        sources._tables = {**self._tables, **overrides}
        sources._originals = {
            name: df for name, df in self._originals.items() if name not in overrides
        }
        return sources

    def with_buckets(self, **bucketed_tables: DataFrame) -> Sources:
        """Return a copy with the given tables replaced by versions bucketed by gift."""
        sources = self.replacing(**bucketed_tables)
        sources._originals |= {name: self.original(name) for name in bucketed_tables}
        return sources

    @property
    def bucketed(self) -> bool:
        """Whether any table is read from a bucketed copy. This affects query plans but never results."""
        return bool(self._originals)

    def original(self, name: str) -> DataFrame:
        """Return the original table, which is clustered by gift session, rather than its bucketed copy."""
        return self._originals[name] if name in self._originals else self[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream with its declared schema."""
        # By default Spark skips files more than a week older than the newest file it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if name in self._names:
            self.check([name])
            return reader.table(self._names[name]).select(*SOURCE_SCHEMAS[name].names)
        if not Folder(self.spark, self.path(name)).exists():
            raise SourceSchemaError(f"{name} is missing")
        # A literal path must be a directory, whereas a glob pattern can also match a single file.
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.folder)
        return reader.schema(SOURCE_SCHEMAS[name]).parquet(
            f"{escaped_dir}/{{{name}.parquet}}"
        )

    def check(self, names: Iterable[str] = SOURCE_SCHEMAS) -> None:
        """Validate sources against their declared schemas, raising a single error that lists all mismatches.

        Reading with a declared schema would silently fill missing columns with nulls. Extra columns are allowed.
        """
        errors = [error for name in names for error in self._schema_faults(name)]
        if errors:
            raise SourceSchemaError("; ".join(errors))

    def _as_found(self, name: str) -> DataFrame | None:
        """Read a source with its actual schema, or return None if it does not exist."""
        if name not in self._names:
            return (
                self.spark.read.parquet(self.path(name))
                if Folder(self.spark, self.path(name)).exists()
                else None
            )
        if self.spark.catalog.tableExists(self._names[name]):
            return self.spark.table(self._names[name])
        stored_table = self._warehouse_dir and Warehouse(
            self.spark, self._warehouse_dir
        ).table(self._names[name])
        return stored_table.read() if stored_table and stored_table.exists() else None

    def _schema_faults(self, name: str) -> Iterable[str]:
        if (table := self._as_found(name)) is None:
            yield f"{self._names.get(name, name)} is missing"
            return
        actual_types = {field.name: field.dataType for field in table.schema}
        for field in SOURCE_SCHEMAS[name]:
            if field.name not in actual_types:
                yield f"{name}.{field.name} is missing"
            elif actual_types[field.name] != field.dataType:
                actual = actual_types[field.name].simpleString()
                declared = field.dataType.simpleString()
                yield f"{name}.{field.name} is {actual}, not {declared}"

    def fingerprint(self) -> int:
        """Return a hash that changes when a source file is added, removed or rewritten. Only metadata is read.

        Changes to sources read by table name cannot be detected, so a random value is returned if there are any.
        """
        if self._names:
            return uuid4().int
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([self.path(name) for name in SOURCE_SCHEMAS])
        return files.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
