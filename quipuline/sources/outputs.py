"""Output folders with atomic multi-table commits.

A transfer updates balances and a journal together, but plain Parquet has no multi-table transactions.
Every write therefore goes to a new folder, ``<table>/write=<id>``, and a job commits by creating one
small manifest, ``_published/<version>.json``, that lists each table's folders. Readers use the
latest manifest, so they never see uncommitted writes. Nothing is overwritten or deleted.
An output folder supports only one writer at a time.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from pathlib import PurePosixPath
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from quipuline.sources import files
from quipuline.sources.scratch import new_scratch_path, short_lived_scratch

REASON_COLUMN = "motivo"
MAX_CONCURRENT_WRITES = 4
STORED_FILE_PATTERN = r".*/(write=.*)"


def quarantine_table_name(table: str) -> str:
    return f"{table}_cuarentena"


def relative_file_path() -> Column:
    """Return the file path of each row in a published table, relative to the table's folder."""
    return regexp_extract("_metadata.file_path", STORED_FILE_PATTERN, 1)


@dataclass(frozen=True)
class StoredTable:
    """A manifest entry: a table's schema as DDL, and its Parquet folders or files under ``base``."""

    base: str
    schema: str
    folders: list[str]

    def without(self, partitions: Collection[str]) -> "StoredTable":
        """Return a copy excluding the given partitions, each specified as ``column=value``."""
        return replace(
            self,
            folders=[
                f for f in self.folders if set(partitions).isdisjoint(f.split("/"))
            ],
        )


class OutputSnapshot:
    """Read access to one version of an output folder."""

    def __init__(
        self, spark: SparkSession, path: str, version: int, tables: dict, notes: dict
    ):
        self.spark = spark
        self.path = path
        self.version = version
        self.notes = notes
        self._tables: dict[str, StoredTable] = tables

    def has(self, name: str) -> bool:
        return self._entry(name) is not None

    def read(self, name: str, without_writes: Collection[str] = ()) -> DataFrame:
        if not self.has(name):
            raise KeyError(f"{self.path} has no table {name}")
        return self._load(
            self._entry(name).without(
                [f"write={write_id}" for write_id in without_writes]
            )
        )

    def get(self, name: str) -> DataFrame | None:
        return self.read(name) if self.has(name) else None

    def read_or(self, name: str, default_df: DataFrame) -> DataFrame:
        """Read a job's stored state table, or return ``default_df`` on the first run."""
        return (
            self.read(name).select(*default_df.columns)
            if self.has(name)
            else default_df
        )

    def writes(self, name: str) -> list[str]:
        """Return the distinct IDs of the writes that make up the table, oldest first."""
        folders = self._entry(name).folders if self.has(name) else []
        return list(
            dict.fromkeys(
                folder.split("/")[0].removeprefix("write=") for folder in folders
            )
        )

    def _entry(self, name: str) -> StoredTable | None:
        return self._tables.get(name)

    def _load(self, table: StoredTable) -> DataFrame:
        base_path = f"{self.path}/{table.base}"
        schema = StructType.fromDDL(table.schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/{folder}" for folder in table.folders)
        ).select(*schema.names)


class OutputFolder(OutputSnapshot):
    """The published tables under ``path``, at the latest version unless ``version`` is given.

    If ``path`` is omitted, uses a new scratch folder that is deleted when the application exits.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, version: int | None = None
    ):
        super().__init__(
            spark, str(path or new_scratch_path(spark, "output")).rstrip("/"), 0, {}, {}
        )
        self.version = self._newest_version() if version is None else version
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._manifest_path(self.version))
            )
            self._tables = {
                name: StoredTable(**entry) for name, entry in manifest["tables"].items()
            }
            self.notes = manifest["notes"]

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    @contextmanager
    def publish(self) -> Iterator["Publication"]:
        """Stage writes and commit them atomically when the block exits without an error.

        Scratch tables created inside the block are dropped on exit.
        """
        with short_lived_scratch(), ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
            publication = Publication(self, pool)
            yield publication
            tables = publication.finish()
        manifest = {
            "tables": {name: asdict(t) for name, t in tables.items()},
            "notes": publication.notes,
        }
        files.create_text(
            self.spark, self._manifest_path(publication.version), json.dumps(manifest)
        )
        self.version, self._tables, self.notes = (
            publication.version,
            tables,
            publication.notes,
        )

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Publish ``rows`` as a new snapshot of one table, and return the stored table."""
        with self.publish() as out:
            out.replace(name, rows)
        return self.read(name)

    def unused_folders(self) -> list[str]:
        """List the data folders this version does not reference: replaced, expired, or never committed.

        They are safe to delete once no job is writing and no earlier version is needed.
        """
        referenced = {
            f"{table.base}/{folder}".rstrip("/")
            for table in self._tables.values()
            for folder in table.folders
        }
        ancestors = {
            str(parent)
            for folder in referenced
            for parent in PurePosixPath(folder).parents
        }

        def find_unused(parent: str) -> Iterator[str]:
            for name in files.list_partition_folders(
                self.spark, f"{self.path}/{parent}", depth=1
            ):
                if (folder := f"{parent}/{name}") in ancestors:
                    yield from find_unused(folder)
                elif folder not in referenced:
                    yield f"{self.path}/{folder}"

        return [
            path
            for base in sorted({t.base for t in self._tables.values()})
            for path in find_unused(base)
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_published/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by binary search.

        Versions are contiguous, so there is no need to list every manifest of a long-running stream.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


class Publication(OutputSnapshot):
    """The next, uncommitted version of an output folder.

    Writes run concurrently. Reads block on a table's pending write and include its rows.
    """

    def __init__(self, folder: OutputFolder, pool: ThreadPoolExecutor):
        tables = dict(folder._tables)
        notes = dict(folder.notes)
        super().__init__(folder.spark, folder.path, folder.version + 1, tables, notes)
        self._pool = pool
        self._running: dict[str, Future[dict[str, StoredTable]]] = {}
        self._last_write: dict[str, StoredTable] = {}

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        quarantine: bool = False,
        **parquet_options: str,
    ) -> None:
        """Append rows to a table.

        With ``quarantine``, rows with a non-null ``motivo`` go to the quarantine table in the same pass.
        """
        targets = [name, quarantine_table_name(name)] if quarantine else [name]
        for target in targets:
            self._entry(target)
        write_fn = inheritable_thread_target(self.spark)(self._write)
        future = self._pool.submit(
            write_fn, name, rows, list(partition_by), quarantine, parquet_options
        )
        self._running.update(dict.fromkeys(targets, future))

    def append_new(
        self, name: str, rows: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Append only rows whose key is not already in the table, so reruns are idempotent."""
        self.append(
            name,
            (
                rows.join(self.read(name), list(key_columns), "left_anti")
                if self.has(name)
                else rows
            ),
        )

    def replace(
        self, name: str, rows: DataFrame, quarantine: bool = False, **options
    ) -> None:
        """Replace the table's contents with ``rows``. Accepts the same options as ``append``."""
        for target in [name, quarantine_table_name(name)] if quarantine else [name]:
            if self.has(target):
                del self._tables[target]
        self.append(name, rows, quarantine=quarantine, **options)

    def drop_partitions(self, name: str, column: str, values: Collection[str]) -> None:
        """Drop partitions from a table. Their files are retained for readers of earlier versions."""
        if self.has(name):
            self._tables[name] = self._tables[name].without(
                [f"{column}={value}" for value in values]
            )

    def drop_files(self, name: str, paths: Collection[str]) -> None:
        """Drop files from a table, given paths as returned by ``relative_file_path``.

        The manifest then lists the remaining files of each affected folder individually.
        """
        table = self._entry(name)
        affected_folders = {str(PurePosixPath(path).parent) for path in paths}
        input_files = self._load(
            replace(table, folders=sorted(affected_folders.intersection(table.folders)))
        ).inputFiles()
        remaining_files = sorted(
            {
                re.search(STORED_FILE_PATTERN, path)[1] for path in input_files
            }.difference(paths)
        )
        unaffected_entries = [
            entry
            for entry in table.folders
            if entry not in affected_folders and entry not in paths
        ]
        self._tables[name] = replace(
            table, folders=unaffected_entries + remaining_files
        )

    def empty(self, name: str) -> None:
        """Truncate a table."""
        self._tables[name] = replace(self._entry(name), folders=[])

    def written(self, name: str) -> DataFrame:
        """Read back the rows of the last write to a table, avoiding recomputation."""
        self._entry(name)
        return self._load(self._last_write[name])

    def finish(self) -> dict[str, StoredTable]:
        """Wait for all pending writes and return the manifest entries."""
        return {name: self._entry(name) for name in [*self._tables, *self._running]}

    def _entry(self, name: str) -> StoredTable | None:
        if name in self._running:
            new_entry = self._last_write[name] = self._running[name].result()[name]
            del self._running[name]
            existing_folders = (
                self._tables[name].folders if name in self._tables else []
            )
            self._tables[name] = replace(
                new_entry, folders=existing_folders + new_entry.folders
            )
        return self._tables.get(name)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: list[str],
        quarantine: bool,
        options: dict,
    ) -> dict[str, StoredTable]:
        write_id = f"write=v{self.version}-{uuid4().hex[:12]}"
        path = f"{self.path}/{name}/{write_id}"
        partition_columns = (
            ["cuarentena", *partition_by] if quarantine else partition_by
        )
        routed_df = (
            rows.withColumn("cuarentena", col(REASON_COLUMN).isNotNull())
            if quarantine
            else rows
        )
        routed_df.write.options(**options).partitionBy(*partition_columns).parquet(path)

        leaf_folders = (
            files.list_partition_folders(self.spark, path, len(partition_columns))
            if partition_columns
            else [""]
        )
        entry = StoredTable(
            name, _schema_ddl(rows), [f"{write_id}/{folder}" for folder in leaf_folders]
        )
        if not quarantine:
            return {name: entry}
        return {
            name: replace(
                entry.without(["cuarentena=true"]),
                schema=_schema_ddl(rows.drop(REASON_COLUMN)),
            ),
            quarantine_table_name(name): entry.without(["cuarentena=false"]),
        }


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)
