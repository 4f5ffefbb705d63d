"""Column expressions for paths. A path is a non-empty array of the keys in a chain, in traversal order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_SEPARATOR = "->"


def format_path(path: Column | str) -> Column:
    """Format the path as a human-readable string."""
    return F.array_join(path, PATH_SEPARATOR)


def last_key(path: Column | str) -> Column:
    """Return the last key in the path."""
    return F.element_at(path, -1)


def hop_count(path: Column | str) -> Column:
    """Return the number of edges in the path."""
    return F.size(path) - 1


def drop_first_key(path: Column | str) -> Column:
    """Return the path without its first key."""
    return F.slice(path, 2, hop_count(path))


def ends_in_cycle(path: Column | str) -> Column:
    """Check whether the last key also occurs earlier in the path."""
    return F.array_position(path, last_key(path)) < F.size(path)


def truncate_at_first_repeat(path: Column) -> Column:
    """Return the path up to and including the first revisited key."""
    visited = F.array_distinct(path)
    # The first repeat is the first position where the path differs from its deduplicated version.
    first_repeat = F.array_position(
        F.zip_with(path, visited, lambda a, b: a.eqNullSafe(b)), False
    )
    return F.when(F.size(visited) == F.size(path), path).otherwise(
        F.slice(path, 1, first_repeat.cast("int"))
    )
