"""Carrying findings about documents back to the documents themselves.

Findings name a document by its ``doc_id`` and a hash of its text. They thus reach the right row even where ids
are repeated or null, and rows that agree in both count as one document.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IDENTITY = ("doc_id", "text_key")


def texts_of(documents: DataFrame) -> DataFrame:
    """Just ``doc_id``, ``text_key`` and ``text``."""
    return documents.select(*_identity(), F.col("text").cast("string"))


def _identity() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_key"),
    ]


def unused_name() -> str:
    """A name for a working column that no input has."""
    return f"_{uuid4().hex}"


def attach(
    documents: DataFrame, findings: DataFrame, value: Column, name: str
) -> DataFrame:
    """``documents`` with the column ``name``: the aggregate ``value`` of each one's findings, or null."""
    key = unused_name()
    per_document = (
        findings.groupBy(*IDENTITY)
        .agg(value.alias(name))
        .select(F.struct(*IDENTITY).alias(key), name)
    )
    return documents.join(
        per_document, F.struct(*_identity()) == F.col(key), "left"
    ).drop(key)


def keep_listed(documents: DataFrame, listed: DataFrame) -> DataFrame:
    """One row of ``documents`` for each document that ``listed`` names. Of several, the other columns choose one."""
    key, copy = unused_name(), unused_name()
    keyed = documents.withColumn(key, F.struct(*_identity()))
    others = F.to_json(
        F.struct(
            *[f"`{name.replace('`', '``')}`" for name in documents.drop("text").columns]
        )
    )
    once = keyed.withColumn(
        copy, F.row_number().over(Window.partitionBy(key).orderBy(others))
    ).filter(F.col(copy) == 1)
    return once.join(
        listed.select(F.struct(*IDENTITY).alias(key)), key, "left_semi"
    ).drop(key, copy)
