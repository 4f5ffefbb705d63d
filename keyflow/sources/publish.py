"""Atomic table publishing: readers never see a partial write.

Spark's ``overwrite`` mode deletes before it writes and covers only one table. Here, every write goes to a new
directory and becomes visible once a small manifest listing the current directories of all tables is committed::

    <location>/<table>/<random name>/part-*.<format>
    <location>/_published/<version>.json

An interrupted job leaves only orphan directories that no manifest references, so readers and reruns are unaffected.
Each location supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any, get_args

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyflow.sources.files import Folder, ManagedFolder
from keyflow.sources.formats import REREAD_OPTIONS, WRITE_OPTIONS, FileFormat
from keyflow.sources.scratch import new_scratch_path

MANIFEST_FOLDER = "_published"
WRITES_BEFORE_MERGE = 16
LISTED_KEYS = 1000


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Upsert ``rows`` by ``key``, which must be unique and non-null. Rows matching ``delete_if`` delete their key."""

    rows: DataFrame
    key: Sequence[str]
    delete_if: Column | None = None


WriteOperation = DataFrame | Append | Upsert
# Per-table manifest metadata: the schema, base directories, and recent append and upsert directories.
ManifestEntry = dict[str, Any]


class Publication:
    """A snapshot of the tables published at one location, loaded from the latest manifest when opened.

    If ``keep_versions`` is set, a version committed by this instance expires once that many newer versions exist.
    Nothing else is ever deleted. New and overwritten tables use ``file_format``; appends and upserts use
    the table's existing format.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        keep_versions: int | None = None,
        file_format: FileFormat = "parquet",
    ):
        if file_format not in get_args(FileFormat):
            raise ValueError(
                f"file_format must be one of {get_args(FileFormat)}, not {file_format!r}"
            )
        self.spark = spark
        self._keep_versions = keep_versions
        self.file_format = file_format
        self._own_folders: dict[str, ManagedFolder] = {}
        self._own_versions: deque[tuple[set[str], Callable[[], object]]] = deque()
        self.location = (location or new_scratch_path(spark)).rstrip("/")
        self._manifests = Folder(spark, f"{self.location}/{MANIFEST_FOLDER}")
        self._current: dict[str, Any] = {"version": 0, "tables": {}, "progress": {}}
        if manifest_files := [
            name for name in self._manifests.names() if name.endswith(".json")
        ]:
            self._current = json.loads(self._manifests.read_text(manifest_files[-1]))

    def __contains__(self, table: str) -> bool:
        return table in self._current["tables"]

    @property
    def progress(self) -> Mapping[str, Any]:
        """Progress metadata recorded with commits, such as the last micro-batch applied."""
        return self._current["progress"]

    def format_of(self, table: str) -> FileFormat:
        """Return the file format of ``table``, or the configured format if the table does not exist yet."""
        return (
            self._current["tables"][table].get("format", "parquet")
            if table in self
            else self.file_format
        )

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of ``table``. Later commits do not affect the returned DataFrame."""
        if table not in self:
            raise FileNotFoundError(
                f"No table '{table}' is published at {self.location}"
            )
        return self._rows(table, self._current["tables"][table])

    def lookup(self, table: str, keys: DataFrame) -> DataFrame:
        """Return the current rows of ``table`` matching a row in ``keys``, which should be cheap to evaluate twice.

        If the first key column has few distinct values, they are pushed down as an IN filter. For tables upserted by
        that column or written with ``cluster_by_key``, Parquet then skips files and pages that cannot match.
        """
        first_col = keys.columns[0]
        rows = self.read(table)
        key_values = (
            keys.select(first_col)
            .distinct()
            .limit(LISTED_KEYS + 1)
            .toArrow()[0]
            .to_pylist()
        )
        if len(key_values) <= LISTED_KEYS:
            rows = rows.filter(F.col(first_col).isin(key_values))
            if len(keys.columns) == 1:
                return rows
        return rows.join(keys.distinct(), keys.columns, "left_semi").select(
            *rows.columns
        )

    def commit(
        self, writes: Mapping[str, WriteOperation], **progress: Any
    ) -> Publication:
        """Commit all ``writes`` and ``progress`` atomically. A plain DataFrame overwrites its table."""
        version = self._current["version"] + 1
        with ThreadPoolExecutor() as pool:
            futures = {
                table: pool.submit(
                    inheritable_thread_target(self.spark)(self._write),
                    table,
                    operation,
                    version,
                )
                for table, operation in writes.items()
            }
        updated_entries = {table: future.result() for table, future in futures.items()}
        manifest = {
            "version": version,
            "tables": {**self._current["tables"], **updated_entries},
            "progress": {**self.progress, **progress},
        }
        remove_manifest = self._manifests.add_text(
            f"{version:012d}.json", json.dumps(manifest)
        )
        self._current = manifest
        if self._keep_versions:
            folders = {
                folder
                for table in manifest["tables"]
                for folder in self._folders(table)
            }
            self._own_versions.append((folders, remove_manifest))
            self._remove_superseded()
        return self

    def register(self, table: str, name: str) -> DataFrame:
        """Point the catalog table ``name`` at the latest overwrite of ``table`` in a single catalog update."""
        rows = self.read(table)
        folders = self._folders(table)
        file_format = self.format_of(table)
        if len(folders) != 1 or self._current["tables"][table]["upserts"]:
            raise ValueError(
                f"Table '{table}' was appended to or upserted; replace it before registering it"
            )
        path = Folder(self.spark, f"{self.location}/{table}/{folders[0]}").qualified()
        if not self.spark.catalog.tableExists(name):
            return self.spark.catalog.createTable(
                name, path, file_format, rows.schema, **REREAD_OPTIONS[file_format]
            )
        metadata = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": name}
        ).first()[0]
        if (
            self.spark.table(name).dtypes != rows.dtypes
            or json.loads(metadata).get("provider") != file_format
        ):
            raise ValueError(
                f"Catalog table {name} exists with other columns or another format than '{table}'"
            )
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{escaped_path}'",
            args={"name": name},
        )
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and aborted writes, for cleanup. Call only when no writer is active."""
        return [
            f"{self.location}/{table}/{folder}"
            for table in self._current["tables"]
            for folder in sorted(
                {*Folder(self.spark, f"{self.location}/{table}").names()}
                - {*self._folders(table)}
            )
        ]

    def _remove_superseded(self) -> None:
        if len(self._own_versions) > self._keep_versions:
            folders, remove_manifest = self._own_versions.popleft()
            remove_manifest()
            for name in (folders - self._own_versions[0][0]) & set(self._own_folders):
                self._own_folders.pop(name).remove()

    def _folders(self, table: str) -> list[str]:
        entry = self._current["tables"][table]
        return [*entry["folders"], *entry["appends"], *entry["upserts"]]

    def _write(
        self, table: str, operation: WriteOperation, version: int
    ) -> ManifestEntry:
        """Write the data files and return the table's entry for the next manifest."""
        rows = operation if isinstance(operation, DataFrame) else operation.rows
        metadata = {"schema": rows.schema.jsonValue(), "format": self.file_format}
        empty_entry = {**metadata, "folders": [], "appends": [], "upserts": []}
        if isinstance(operation, DataFrame):
            return {
                **empty_entry,
                "folders": [self._new_folder(table, rows, self.file_format)],
            }

        entry = self._current["tables"].get(table, empty_entry)
        stored_dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(entry["schema"])
        }
        if stored_dtypes != dict(rows.dtypes):
            raise ValueError(
                f"Table '{table}' has the columns {stored_dtypes}, not {dict(rows.dtypes)}"
            )
        if isinstance(operation, Append):
            return self._append(table, entry, rows)
        return self._upsert(table, entry, operation, version)

    def _append(
        self, table: str, entry: ManifestEntry, rows: DataFrame
    ) -> ManifestEntry:
        """Append ``rows``, periodically compacting recent appends so long-running streams leave few directories."""
        if len(entry["appends"]) < WRITES_BEFORE_MERGE:
            return {
                **entry,
                "appends": [*entry["appends"], self._new_folder(table, rows)],
            }
        compacted = self._scan(table, entry["appends"], rows.schema).unionByName(rows)
        return {
            **entry,
            "folders": [*entry["folders"], self._new_folder(table, compacted)],
            "appends": [],
        }

    def _upsert(
        self, table: str, entry: ManifestEntry, upsert: Upsert, version: int
    ) -> ManifestEntry:
        """Write only the changed rows, periodically compacting the most recent upserts.

        Compaction is size-tiered: an older directory is included only if it is not much larger than all newer ones
        combined, so a stream of small upserts does not rewrite a large table.
        """
        is_deleted = (
            F.lit(False)
            if upsert.delete_if is None
            else upsert.delete_if.eqNullSafe(True)
        )
        changes = upsert.rows.withColumns(
            {"_version": F.lit(version), "_deleted": is_deleted}
        )
        key, folders, upserts = (
            list(upsert.key),
            [*entry["folders"], *entry["appends"]],
            entry["upserts"],
        )
        if len(upserts) >= WRITES_BEFORE_MERGE:
            sizes = [
                self._size(table, folders),
                *[self._size(table, [folder]) for folder in upserts],
            ]
            num_skipped = max(
                (
                    i + 1
                    for i in range(len(sizes) - 2)
                    if sizes[i] > 2 * sum(sizes[i + 1 :])
                ),
                default=0,
            )
            if num_skipped:
                compacted = cluster_by_key(
                    self._newest(table, entry, upserts[num_skipped - 1 :]), *key
                )
                upserts = [
                    *upserts[: num_skipped - 1],
                    self._new_folder(table, compacted),
                ]
            else:
                folders, upserts = [
                    self._new_folder(
                        table, cluster_by_key(self._rows(table, entry), *key)
                    )
                ], []
        upserts = [
            *upserts,
            self._new_folder(table, changes.sortWithinPartitions(*key)),
        ]
        return {
            **entry,
            "key": key,
            "folders": folders,
            "appends": [],
            "upserts": upserts,
        }

    def _size(self, table: str, folders: Sequence[str]) -> int:
        return sum(
            Folder(self.spark, f"{self.location}/{table}/{folder}").size()
            for folder in folders
        )

    def _new_folder(
        self, table: str, rows: DataFrame, file_format: FileFormat | None = None
    ) -> str:
        folder = ManagedFolder(self.spark, f"{self.location}/{table}")
        file_format = file_format or self.format_of(table)
        rows.write.save(folder.location, file_format, **WRITE_OPTIONS[file_format])
        if self._keep_versions:
            self._own_folders[folder.name] = folder
        return folder.name

    def _scan(
        self, table: str, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        paths = [f"{self.location}/{table}/{folder}" for folder in folders]
        file_format = self.format_of(table)
        return self.spark.read.load(
            paths, file_format, schema, **REREAD_OPTIONS[file_format]
        )

    def _rows(self, table: str, entry: ManifestEntry) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        base_folders = [*entry["folders"], *entry["appends"]]
        if not entry["upserts"]:
            return self._scan(table, base_folders, schema)
        latest = self._newest(table, entry, entry["upserts"])
        upserted = latest.filter(~F.col("_deleted")).select(*schema.names)
        if not base_folders:
            return upserted
        changes = self._scan(table, entry["upserts"], schema)
        return upserted.unionByName(
            self._scan(table, base_folders, schema).join(
                changes, entry["key"], "left_anti"
            )
        )

    def _newest(
        self, table: str, entry: ManifestEntry, upserts: Sequence[str]
    ) -> DataFrame:
        """Return the latest upsert per key from the given directories. Key filters are pushed down to the scans."""
        change_schema = (
            StructType.fromJson(entry["schema"])
            .add("_version", "integer")
            .add("_deleted", "boolean")
        )
        value_struct = F.struct(
            *[name for name in change_schema.names if name not in entry["key"]]
        )
        grouped = self._scan(table, upserts, change_schema).groupBy(*entry["key"])
        latest = grouped.agg(F.max_by(value_struct, "_version").alias("_row"))
        return latest.select(*entry["key"], "_row.*")


def cluster_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Range-partition and sort ``rows`` by ``key`` before writing, so ``Publication.lookup`` can skip data."""
    return rows.repartitionByRange(*key).sortWithinPartitions(*key)


def write_table(
    rows: DataFrame,
    location: str | None,
    table: str,
    catalog_name: str | None = None,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Overwrite ``table`` at ``location`` with ``rows``, optionally register it in the catalog, and read it back."""
    publication = Publication(
        rows.sparkSession, location, file_format=file_format
    ).commit({table: rows})
    return (
        publication.register(table, catalog_name)
        if catalog_name
        else publication.read(table)
    )
