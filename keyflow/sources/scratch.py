"""Intermediate tables stored in the cluster's shared checkpoint directory.

Iterative operators truncate their lineage by writing Parquet there. The data survives executor loss, later steps
benefit from column pruning, and Spark plans joins from actual sizes rather than compounded estimates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import cache, wraps
from tempfile import TemporaryDirectory
from typing import Any, ParamSpec

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from keyflow.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Arguments = ParamSpec("Arguments")

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


@dataclass(frozen=True)
class MaterializedResult:
    """A DataFrame materialized in scratch space, with the metrics observed during the write."""

    rows: DataFrame
    measured: dict[str, Any]
    folder: ManagedFolder


@cache
def _get_local_temp_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="keyflow-", ignore_cleanup_errors=True)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{_get_local_temp_folder().name}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, for results with no explicit output location.

    The path lasts as long as that directory: in local mode without ``spark.checkpoint.dir``, until the process exits.
    """
    return ManagedFolder(spark, get_checkpoint_folder(spark)).location


def save(rows: DataFrame, *partition_by: str, **metrics: Column) -> MaterializedResult:
    """Write ``rows`` to scratch space, computing the aggregate ``metrics`` in the same job."""
    spark = rows.sparkSession
    folder = ManagedFolder(spark, get_checkpoint_folder(spark))
    if (tracked_folders := _scope.get()) is not None:
        tracked_folders.append(folder)
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    rows.write.parquet(folder.location, partitionBy=list(partition_by) or None)
    materialized = spark.read.schema(rows.schema).parquet(folder.location)
    return MaterializedResult(materialized, observation.get if metrics else {}, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space and read them back to avoid recomputation."""
    return save(rows).rows


def read_scratch_tables(results: Sequence[MaterializedResult]) -> DataFrame:
    """Read multiple scratch tables with the same schema in a single scan."""
    first_df = results[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *[result.folder.location for result in results]
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent ``steps`` concurrently in the caller's scratch scope and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(copy_context().run), step)
            for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def scratch_scope() -> Iterator[list[ManagedFolder]]:
    """Track scratch tables created in the block and delete them on exit. Write out any results before exiting."""
    tracked_folders: list[ManagedFolder] = []
    token = _scope.set(tracked_folders)
    try:
        yield tracked_folders
    finally:
        _scope.reset(token)
        for folder in tracked_folders:
            folder.remove()


def tidy(operator: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Decorate ``operator`` to delete the scratch tables it creates, except those the returned DataFrame reads."""

    @wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with scratch_scope() as tracked_folders:
            result = operator(*args, **kwargs)
            input_paths = _scanned_paths(result) if tracked_folders else ""
            referenced_folders = [
                folder for folder in tracked_folders if folder.name in input_paths
            ]
            tracked_folders[:] = [
                folder for folder in tracked_folders if folder not in referenced_folders
            ]
        if (outer_scope := _scope.get()) is not None:
            outer_scope.extend(referenced_folders)
        return result

    return wrapper


def _scanned_paths(rows: DataFrame) -> str:
    """Return the root paths ``rows`` scans, one per line. Avoids ``inputFiles``, which lists every input file."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves().iterator()
    paths = []
    while leaves.hasNext():
        leaf = leaves.next()
        if leaf.nodeName() == "DataSourceV2Relation":
            paths.append(leaf.options().values().toString())
        elif (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            paths.append(leaf.relation().location().rootPaths().mkString("\n"))
    return "\n".join(paths)
