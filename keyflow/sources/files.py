"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import partial
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on a Hadoop file system. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __contains__(self, name: str) -> bool:
        return self._system.exists(self._path.suffix(f"/{name}"))

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        with closing(self._system.open(self._path.suffix(f"/{name}"))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def add_text(self, name: str, text: str) -> Callable[[], object]:
        """Write a small text file atomically and return a callback that deletes it."""
        with self._draft_of(name) as staging_path, closing(
            self._system.create(staging_path, False)
        ) as stream:
            stream.write(bytearray(text.encode()))
        return partial(self._system.delete, self._path.suffix(f"/{name}"), False)

    def add_parquet(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> Callable[[], object]:
        """Write a Parquet directory atomically and return a callback that deletes it."""
        with self._draft_of(name) as staging_path:
            df.write.parquet(staging_path.toString(), partitionBy=partition_by)
        return partial(self._system.delete, self._path.suffix(f"/{name}"), True)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if ``new_name`` already exists."""
        self._move(self._path.suffix(f"/{name}"), new_name)

    @contextmanager
    def _draft_of(self, name: str) -> Iterator[JavaObject]:
        """Yield a staging path and rename it to ``name`` on success. An existing entry is never overwritten."""
        staging_path = self._path.suffix(f"/draft-{uuid4().hex}")
        yield staging_path
        self._move(staging_path, name)

    def _move(self, source_path: JavaObject, name: str) -> None:
        target_path = self._path.suffix(f"/{name}")
        if self._system.exists(target_path) or not self._system.rename(
            source_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job"
            )


class ManagedFolder(Folder):
    """A new, randomly named directory under ``parent``. Unlike a plain ``Folder``, it can be deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = f"keyflow-{uuid4().hex}"
        self.location = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.location)

    def remove(self) -> None:
        self._system.delete(self._path, True)
