"""Read input tables by catalog name or path."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sources.formats import READ_OPTIONS
from keyflow.sources.publish import Publication
from keyflow.sources.schemas import SCHEMAS

Source = str | Mapping[str, str]


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``MissingColumnError`` listing any ``columns`` missing from ``df``. Matching is case-insensitive."""
    existing_columns = {name.lower() for name in df.columns}
    if missing := [name for name in columns if name.lower() not in existing_columns]:
        raise MissingColumnError(
            f"{description} lacks the column(s) {missing}; it has {df.columns}"
        )


def read_table(
    spark: SparkSession, name_or_path: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a catalog table, a published table (``<location>/<table>``) or files.

    A value with a slash or a known file extension is treated as a path; paths without an extension default to Parquet.
    If ``columns`` (a name-to-type mapping) is given, return only those columns, with the given names and types.
    """
    df = _open(spark, name_or_path.rstrip("/"))
    if columns is None:
        return df
    require_columns(df, columns, name_or_path)
    return df.select(
        *[
            F.col(name).cast(data_type).alias(name)
            for name, data_type in columns.items()
        ]
    )


def _open(spark: SparkSession, name_or_path: str) -> DataFrame:
    parent, slash, name = name_or_path.rpartition("/")
    _, dot, suffix = name.rpartition(".")
    if dot and suffix in READ_OPTIONS:
        return spark.read.load(name_or_path, suffix, **READ_OPTIONS[suffix])
    if not slash:
        return spark.read.table(name)
    if parent and name in (publication := Publication(spark, parent)):
        return publication.read(name)
    return spark.read.parquet(name_or_path)


def resolve_table_location(source: Source, table: str) -> str:
    """Return the catalog name or path of the input ``table`` in ``source``."""
    if not isinstance(source, Mapping):
        return f"{source}/{table}.parquet"
    if table not in source:
        raise ValueError(
            f"The job reads '{table}', but only {sorted(source)} were given"
        )
    return source[table]


def load(spark: SparkSession, source: Source, table: str, *columns: str) -> DataFrame:
    """Load ``columns`` from an input table, cast to their declared types. Defaults to all columns in its schema."""
    schema = SCHEMAS[table]
    return read_table(
        spark,
        resolve_table_location(source, table),
        {name: schema[name] for name in columns or schema},
    )
