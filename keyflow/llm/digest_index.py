"""Exact deduplication against a persistent index of the digests of all texts seen so far.

The index is a Parquet table, bucketed and sorted by digest. Each incoming batch (a *delivery*) is aggregated to one
row per digest and checked against the index with a sort-merge anti-join that shuffles only the batch. New digests
are appended.

An anti-join alone cannot tell which document a duplicate matches. The index is therefore joined once to fetch the
entries that also occur in the batch, and these identify both the new digests and the originals of the duplicates.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.documents import DOC_KEY_COLUMNS, select_documents_by_key, select_texts
from keyflow.llm.words import SPACE_PATTERN
from keyflow.operators.relational import union_rows
from keyflow.operators.skew import shuffle_partitions, skew_join
from keyflow.sources.files import Folder
from keyflow.sources.scratch import materialize

LAYOUT_FILE = "layout.json"


class DigestIndex:
    """A digest index in the directory ``location``, created if missing. Only one job may write to it at a time.

    ``buckets`` applies only to a new index and defaults to the number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self._spark = spark
        self._folder = Folder(spark, location)
        if LAYOUT_FILE not in self._folder.names():
            self._folder.add_text(
                LAYOUT_FILE,
                json.dumps({"buckets": buckets or shuffle_partitions(spark)}),
            )
        self.buckets = int(json.loads(self._folder.read_text(LAYOUT_FILE))["buckets"])

    def add(
        self, documents: DataFrame, delivery: str | None = None, portions: int = 1
    ) -> DataFrame:
        """Index ``documents``. Return ``doc_id``, ``text_key``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

        Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty.
        ``digest`` is the SHA-256 of that normalized text. A document indexed by an earlier batch takes precedence.
        Otherwise the row with the most code points is kept, with ties broken by smallest id, nulls last. Among
        identical rows, only one is kept. ``group_size`` counts the rows in this batch that share the digest. Other
        columns are not read, empty input returns no rows, and text length is limited only by Spark.

        ``portions`` splits a large backfill into that many chunks, longest texts first, without changing the result.
        Each chunk is deduplicated against the index as updated by the previous chunks.

        Adding a named ``delivery`` is idempotent: a rerun returns the same result and indexes nothing twice, even
        after a crash.
        """
        delivery = delivery or uuid4().hex
        normalized_text = F.regexp_replace(
            F.coalesce("text", F.lit("")), SPACE_PATTERN, ""
        )
        digests_df = materialize(
            select_texts(documents).select(
                *DOC_KEY_COLUMNS,
                F.unhex(F.sha2(normalized_text, 256)).alias("digest"),
                F.coalesce(F.length("text"), F.lit(0)).alias("length"),
                F.monotonically_increasing_id().alias("row"),
            )
        )
        probabilities = [i / portions for i in range(1, portions)]
        boundaries = (
            digests_df.approxQuantile("length", probabilities, 0.01)
            if probabilities
            else []
        )
        chunk_id = sum(
            ((F.col("length") < boundary).cast("int") for boundary in boundaries),
            F.lit(0),
        )
        with self.table() as table_name:
            chunk_dfs = [
                self._append(table_name, digests_df.filter(chunk_id == i), delivery)
                for i in range(len(boundaries) + 1)
            ]
        agg_exprs = [
            F.min("best"),
            F.sum("group_size"),
            F.min("keep_id"),
            F.min("delivery"),
        ]
        groups_df = (
            union_rows(*chunk_dfs)
            .groupBy("digest")
            .agg(*agg_exprs)
            .toDF(*chunk_dfs[0].columns)
        )

        is_kept = (F.col("delivery") == delivery) & (F.col("row") == F.col("best.row"))
        joined_df = skew_join(digests_df, materialize(groups_df), "digest")
        return joined_df.select(
            *DOC_KEY_COLUMNS, "digest", "keep_id", "group_size", is_kept.alias("kept")
        )

    def _append(
        self, table_name: str, digests_df: DataFrame, delivery: str
    ) -> DataFrame:
        """Append new digests to the index. Return each input digest's ``best`` row, row count and index entry."""
        sort_key = F.struct(
            -F.col("length"), F.col("doc_id").isNull(), *DOC_KEY_COLUMNS, "row"
        )
        incoming_df = digests_df.groupBy("digest").agg(
            F.min(sort_key).alias("best"), F.count("*").alias("group_size")
        )
        # Materialize first, or Spark may push the anti-join below the aggregate and send all duplicates to one task.
        incoming_df = materialize(incoming_df).repartition(self.buckets, "digest")
        existing_df = materialize(
            incoming_df.join(self._spark.table(table_name).hint("merge"), "digest")
        )
        new_df = incoming_df.join(existing_df.hint("merge"), "digest", "left_anti")
        new_df = materialize(
            new_df.withColumns(
                {"keep_id": F.col("best.doc_id"), "delivery": F.lit(delivery)}
            )
        )
        new_df.select("digest", "keep_id", "delivery").repartition(
            self.buckets, "digest"
        ).write.insertInto(table_name)
        return new_df.unionByName(existing_df)

    def compacted(self, location: str) -> DigestIndex:
        """Copy the index to an unused ``location``, compacting the per-batch files into one sorted file per bucket."""
        if Folder(self._spark, location).names():
            raise FileExistsError(f"{location} is in use")
        compacted_index = DigestIndex(self._spark, location, self.buckets)
        with self.table() as source_table, compacted_index.table() as target_table:
            # Spark would optimize away a plain repartition on the bucket column and then read the files individually.
            self._spark.table(source_table).repartitionById(
                self.buckets, F.hash("digest")
            ).write.insertInto(target_table)
        return compacted_index

    def new_documents(
        self, documents: DataFrame, delivery: str | None = None
    ) -> DataFrame:
        """Index ``documents`` and return the rows that ``add`` keeps, with all their columns."""
        return select_documents_by_key(
            documents, self.add(documents, delivery).filter("kept")
        )

    @contextmanager
    def table(self) -> Iterator[str]:
        """Yield a table name for the index, valid within the context. Spark gets bucketing only from its catalog."""
        table_name = f"digest_index_{uuid4().hex}"
        location = f"{self._folder.qualified()}/digests".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        self._spark.sql(
            f"CREATE EXTERNAL TABLE {table_name} (digest BINARY, keep_id BIGINT, delivery STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")
