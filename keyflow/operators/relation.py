"""Parent and child tables linked by a foreign key. The default relation is groups and their users."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.relational import union_rows


@dataclass(frozen=True)
class TableSpec:
    """A table's name, primary key and non-key columns."""

    name: str
    key: str
    values: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.values)


class Tables(NamedTuple):
    """The parent and child DataFrames of a relation."""

    parent: DataFrame
    child: DataFrame


@dataclass(frozen=True)
class Relation:
    """A relationship in which the child's ``foreign_key`` column references the parent's primary key."""

    parent: TableSpec
    child: TableSpec
    foreign_key: str

    @property
    def specs(self) -> tuple[TableSpec, TableSpec]:
        return self.parent, self.child

    def by_name(self, tables: Tables) -> dict[str, DataFrame]:
        """Map each table name to its DataFrame so that the tables can be published together."""
        return {spec.name: df for spec, df in zip(self.specs, tables)}

    def stack(self, tables: Tables) -> DataFrame:
        """Union both tables, keyed by ``table_name`` and ``row_key``. Keys are cast to string if their types differ."""
        parent, child = (
            df.withColumnRenamed(spec.key, "row_key").select(
                F.lit(spec.name).alias("table_name"), "*"
            )
            for spec, df in zip(self.specs, tables)
        )
        if parent.schema["row_key"].dataType != child.schema["row_key"].dataType:
            parent, child = (
                df.withColumn("row_key", F.col("row_key").cast("string"))
                for df in (parent, child)
            )
        return union_rows(child, parent)

    def unstack(
        self, stacked_df: DataFrame, *extra_cols: str, like: Tables | None = None
    ) -> Tables:
        """Reverse ``stack``, keeping each table's columns plus ``extra_cols``. Key types follow ``like``, if given."""

        def extract_table(spec: TableSpec, reference_df: DataFrame | None) -> DataFrame:
            key = (
                F.col("row_key")
                if reference_df is None
                else F.col("row_key").try_cast(reference_df.schema[spec.key].dataType)
            )
            return stacked_df.filter(F.col("table_name") == spec.name).select(
                key.alias(spec.key), *spec.values, *extra_cols
            )

        return Tables(*map(extract_table, self.specs, like or (None, None)))


GROUPS = TableSpec("groups", "user_group", ("home_dir", "folder_names"))
USERS = TableSpec("users", "user_id", ("user_group",))
GROUPS_AND_USERS = Relation(GROUPS, USERS, foreign_key="user_group")
