"""URL allowlist and blocklist filtering, using Bloom filter cascades to avoid shuffling the corpus."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.literals import collection_literal
from keyflow.llm.bloom_cascade import MAX_BYTES, BloomCascade

HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Safe as a key delimiter because it cannot appear in a host or path.
SEPARATOR = "#"
MAX_SHAPES = 100_000


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: Literal["allow", "block"] = "allow",
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, the matching ``rule`` and its ``verdict`` to ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host and all
    subdomains (ASCII case-insensitive) if its path is a prefix of the URL's. The longest rule takes precedence; ties
    go to the longer host, then to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.
    Rules without a host are ignored, and a null path matches every path.

    A URL that is null or lacks ``://`` has an empty host and path. Rows are classified independently, including
    duplicates and URLs of any length. The filters are exact only for these pages, so the input must not change before
    the result is read. Empty input gives empty output. Output columns overwrite input columns of the same name.
    """
    normalized_rules = rules.filter(F.col("host") != "").select(
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    shapes = (
        normalized_rules.select(F.size(F.split("host", r"\.")), F.length("path"))
        .distinct()
        .take(MAX_SHAPES + 1)
    )
    if len(shapes) > MAX_SHAPES:
        raise ValueError(
            f"The rules have over {MAX_SHAPES} combinations of host labels and path length"
        )
    normalized_rules = normalized_rules.withColumn(
        "key", F.concat_ws(SEPARATOR, "host", "path")
    )

    url = F.coalesce(F.col("url"), F.lit(""))
    parsed = pages.withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, HOST_AND_PATH, 2),
        }
    )
    candidate_keys = _keys(
        collection_literal([list(shape) for shape in shapes], "array<array<int>>")
    )
    rule_filter = BloomCascade.build(
        normalized_rules,
        parsed.select(F.explode(candidate_keys).alias("key")),
        max_bytes,
    )
    blocklist_filter = BloomCascade.build(
        normalized_rules.filter(F.col("verdict") == "block"),
        normalized_rules,
        max_bytes,
    )

    def precedence(key: Column) -> Column:
        return F.struct(F.length(key), F.instr(key, SEPARATOR), key.alias("key"))

    matched_rule = F.col("rule")
    verdict = (
        F.when(matched_rule.isNull(), default)
        .when(blocklist_filter.contains(matched_rule), "block")
        .otherwise("allow")
    )
    matching_keys = F.filter(candidate_keys, lambda key: rule_filter.contains(key))
    with_rule = parsed.withColumn(
        "rule", F.array_max(F.transform(matching_keys, precedence))["key"]
    )
    return with_rule.withColumn("verdict", verdict).withColumn(
        "rule", F.replace(matched_rule, F.lit(SEPARATOR))
    )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _keys(shapes: Column) -> Column:
    """Build a URL's candidate lookup keys, one per (host label count, path length) pair used by the rules."""

    def build_key(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        return F.concat_ws(SEPARATOR, host_suffix, F.left(F.col("path"), shape[1]))

    return F.transform(
        F.filter(shapes, lambda shape: shape[1] <= F.length("path")), build_key
    )
