"""Versioned table storage backed by plain Parquet folders.

A stored table starts from the source table of the same name, which is never copied or modified.
A job writes its changes to new folders, then commits a small JSON manifest listing the folders of
every table. Readers use the latest manifest, so commits are atomic and a failed job leaves the
previous version current. Committed data is never overwritten or deleted. A store supports one
writer at a time; a job fails at commit if another job has committed in the meantime.

Tables can be partitioned, for example by day, so that a job rewrites only affected partitions.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import cached_property
from itertools import count
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, ifnull, lit
from pyspark.sql.types import StructType

from sparestock.functions.dates import MIN_DATE
from sparestock.sources import files, scratch
from sparestock.sources.schemas import SOURCE_SCHEMAS
from sparestock.sources.tables import create_empty_df, read_table

log = logging.getLogger(__name__)

PART_FOLDER, NULL_PART = "part", "none"


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's columns or types do not match the target table."""


class Parts(NamedTuple):
    """A partition selection: the rows where the SQL expression ``by`` is in ``values``."""

    by: str
    values: Sequence[str] = ()

    @classmethod
    def of(cls, df: DataFrame, by: str) -> Parts:
        """Collect the partitions in ``df``. ``by`` must have low cardinality, such as a date."""
        return cls(
            by,
            sorted(
                partition
                for (partition,) in df.select(_partition_value(by)).distinct().collect()
            ),
        )

    def holds_row(self) -> Column:
        """Build a predicate for these partitions that can be pushed down and is never null."""
        partition_expr = expr(self.by)
        in_values = partition_expr.isin(
            [partition for partition in self.values if partition != NULL_PART]
        )
        return (
            partition_expr.isNull() | in_values
            if NULL_PART in self.values
            else partition_expr.isNotNull() & in_values
        )


@dataclass(frozen=True)
class Table:
    """Table metadata. Data is in ``folders``, plus the source table if ``with_source`` is set.

    Once ``part_by`` is set, each new folder holds one partition. Partitions listed in ``replaced``
    are filtered out when reading the source table and older, unpartitioned folders.
    """

    schema: str
    folders: list[str] = field(default_factory=list)
    with_source: bool = False
    part_by: str | None = None
    replaced: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Version:
    """The manifest of one commit. ``marks`` track job progress and carry over between versions."""

    number: int = 0
    job: str = ""
    tables: dict[str, Table] = field(default_factory=dict)
    marks: dict[str, object] = field(default_factory=dict)
    report: dict[str, object] = field(default_factory=dict)


class Store:
    """The source tables in ``data_dir`` combined with the changes committed to ``store_dir``.

    Without ``store_dir``, changes go to a new folder in the session's checkpoint directory, which
    makes any job a dry run.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._store_dir = store_dir
        self.version = Version()
        if store_dir:
            self.refresh()

    def refresh(self) -> None:
        """Load the latest version, picking up any commits by other jobs."""
        self.version = self._load(self._newest_number())

    @cached_property
    def root(self) -> str:
        """The folder that changes are written to."""
        return self._store_dir or scratch.new_scratch_path(self.spark, "store")

    def has(self, name: str) -> bool:
        """Return whether any job has written to the table."""
        return name in self.version.tables

    def read(
        self, name: str, version: int | None = None, parts: Parts | None = None
    ) -> DataFrame:
        """Read a table at the current or given version, optionally filtered by partition."""
        table = (self.version if version is None else self._load(version)).tables.get(
            name
        )
        if table is None:
            source_df = read_table(self.spark, self.data_dir, name)
            return source_df.filter(parts.holds_row()) if parts else source_df
        source_df = (
            read_table(self.spark, self.data_dir, name) if table.with_source else None
        )
        return self._rows(table, parts, source_df)

    def written(
        self, name: str, schema: str | None = None, parts: Parts | None = None
    ) -> DataFrame:
        """Read only the rows written by jobs, if any. Derived tables require ``schema``."""
        table = self.version.tables.get(name) or Table(schema or SOURCE_SCHEMAS[name])
        return self._rows(table, parts, None)

    def written_days(self, name: str) -> list[date]:
        """Return the sorted partition dates that jobs have written to a date-partitioned table."""
        table = self.version.tables.get(name) or Table("")
        return sorted(
            map(
                date.fromisoformat,
                set(map(_get_folder_partition, table.folders)) - {"", NULL_PART},
            )
        )

    def _rows(
        self, table: Table, parts: Parts | None, source_df: DataFrame | None
    ) -> DataFrame:
        unpartitioned_folders = [
            folder for folder in table.folders if not _get_folder_partition(folder)
        ]
        df = self.scan(replace(table, folders=unpartitioned_folders))
        if source_df is not None:
            df = source_df.unionByName(df) if unpartitioned_folders else source_df
        if table.replaced:
            df = df.filter(~Parts(table.part_by, table.replaced).holds_row())
        partition_folders = [
            folder for folder in table.folders if _get_folder_partition(folder)
        ]
        if parts:
            df = df.filter(parts.holds_row())
            selected_values = set(parts.values)
            partition_folders = [
                folder
                for folder in partition_folders
                if _get_folder_partition(folder) in selected_values
            ]
        return (
            df.unionByName(self.scan(replace(table, folders=partition_folders)))
            if partition_folders
            else df
        )

    def marked_date(self, mark: str) -> date:
        """Return a job's high-water mark date, or ``MIN_DATE`` if it has not run yet."""
        return date.fromisoformat(self.version.marks.get(mark, MIN_DATE.isoformat()))

    def scan(self, table: Table) -> DataFrame:
        """Read the table's folders, excluding the source table."""
        if not table.folders:
            return create_empty_df(self.spark, table.schema)
        paths = [f"{self.root}/{folder}" for folder in table.folders]
        return self.spark.read.schema(table.schema).parquet(*paths)

    def history(self) -> list[Version]:
        """Return all versions with their job names and reports, oldest first."""
        return [self._load(number) for number in range(1, self.version.number + 1)]

    @contextmanager
    def change(self, job: str) -> Iterator[Change]:
        """Open a transaction that commits a job's writes atomically, or rolls back on failure."""
        change = Change(self)
        try:
            yield change
        except Exception:
            change.discard()
            raise
        version = Version(
            self.version.number + 1, job, change.tables, change.marks, change.report
        )
        manifest_json = json.dumps(asdict(version), indent=1)
        files.create_text(
            self.spark,
            f"{self.root}/versions",
            _version_file_name(version.number),
            manifest_json,
        )
        self.version = version
        log.info("%s stored version %d: %s", job, version.number, version.report)

    def _newest_number(self) -> int:
        """Find the latest version. Numbers are contiguous, so exponential search avoids a listing."""

        def is_missing(number: int) -> bool:
            return not files.exists(
                self.spark, f"{self.root}/versions/{_version_file_name(number)}"
            )

        upper_bound = next(
            2**exponent for exponent in count() if is_missing(2**exponent)
        )
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _load(self, number: int) -> Version:
        if number == 0:
            return Version()
        path = f"{self.root}/versions/{_version_file_name(number)}"
        manifest = json.loads(files.read_text(self.spark, path))
        tables = {
            name: Table(**table) for name, table in manifest.pop("tables").items()
        }
        return Version(tables=tables, **manifest)


class Change:
    """One job's transaction. Each write returns a scan of the written rows for downstream steps.

    Different tables may be written concurrently.
    """

    def __init__(self, store: Store):
        self._store = store
        self._root = store.root
        self.tables = dict(store.version.tables)
        self.marks = dict(store.version.marks)
        self.report: dict[str, object] = {}
        self._own_folders: list[str] = []

    def discard(self) -> None:
        """Delete the folders created by this transaction, as no version will reference them."""
        for folder in self._own_folders:
            try:
                files.remove_own_folder(self._store.spark, f"{self._root}/{folder}")
            except (OSError, Py4JError):
                log.warning("the unused folder %s is left in the store", folder)

    def append(
        self,
        name: str,
        df: DataFrame,
        part_by: str | None = None,
        journal: str | None = None,
    ) -> DataFrame:
        """Append rows to a table. An empty batch is a no-op; a schema mismatch raises an error.

        The ``journal`` table references the same folders and retains them after later overwrites.
        """
        table = self._matching_table(name, df)
        part_by = table.part_by or part_by
        if folders := self._write_folders(name, df, part_by):
            self.tables[name] = replace(
                table, folders=table.folders + folders, part_by=part_by
            )
            if journal:
                journal_folders = (
                    self.tables[journal].folders if journal in self.tables else []
                )
                self.tables[journal] = Table(table.schema, journal_folders + folders)
        return self._store.scan(Table(table.schema, folders))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an entire table. A source table must keep its schema."""
        if name in SOURCE_SCHEMAS:
            self._matching_table(name, df)
        self.tables[name] = Table(_ddl(df.schema), [self._write(name, df)])
        return self._store.scan(self.tables[name])

    def replace_parts(self, name: str, df: DataFrame, parts: Parts) -> DataFrame:
        """Overwrite the given partitions and any other partitions present in ``df``."""
        table = self._matching_table(name, df)
        folders = self._write_folders(name, df, parts.by)
        overwritten = {*parts.values, *map(_get_folder_partition, folders)}
        retained_folders = [
            folder
            for folder in table.folders
            if _get_folder_partition(folder) not in overwritten
        ]
        has_unpartitioned_data = table.with_source or not all(
            map(_get_folder_partition, retained_folders)
        )
        replaced = (
            sorted(overwritten.union(table.replaced)) if has_unpartitioned_data else []
        )
        table = replace(table, part_by=parts.by, replaced=replaced)
        self.tables[name] = replace(table, folders=retained_folders + folders)
        return self._store.scan(Table(table.schema, folders))

    def _write_folders(
        self, name: str, df: DataFrame, part_by: str | None
    ) -> list[str]:
        """Write to one new folder, or one per partition. Empty input leaves no folders."""
        spark = self._store.spark
        if part_by:
            partitioned_df = df.withColumn(PART_FOLDER, _partition_value(part_by))
            parent = self._write(
                name, partitioned_df.hint("rebalance", PART_FOLDER), PART_FOLDER
            )
            entries = files.list_folder(spark, f"{self._root}/{parent}")
            folders = [f"{parent}/{entry.name}" for entry in entries]
        else:
            parent = self._write(name, df)
            is_empty = self._store.scan(Table(_ddl(df.schema), [parent])).isEmpty()
            folders = [] if is_empty else [parent]
        if not folders:
            files.remove_own_folder(spark, f"{self._root}/{parent}")
        return folders

    def _matching_table(self, name: str, df: DataFrame) -> Table:
        actual_ddl = _ddl(df.schema)
        table = self.tables.get(name) or Table(
            SOURCE_SCHEMAS.get(name, actual_ddl), with_source=name in SOURCE_SCHEMAS
        )
        expected_ddl = _ddl(StructType.fromDDL(table.schema))
        if actual_ddl != expected_ddl:
            raise SchemaMismatch(f"{name} holds ({expected_ddl}), not ({actual_ddl})")
        return replace(table, schema=expected_ddl)

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        folder = f"{name}/{uuid4().hex}"
        self._own_folders.append(folder)
        df.write.partitionBy(*partition_by).parquet(f"{self._root}/{folder}")
        return folder


def _ddl(schema: StructType) -> str:
    """Format column names and types as a DDL string, ignoring nullability."""
    return ", ".join(
        f"{column.name} {column.dataType.simpleString()}" for column in schema
    )


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _partition_value(by: str) -> Column:
    return ifnull(expr(by).cast("string"), lit(NULL_PART))


def _get_folder_partition(folder: str) -> str:
    """Return a folder's partition value, or '' if it is unpartitioned."""
    return folder.partition(f"/{PART_FOLDER}=")[2]
