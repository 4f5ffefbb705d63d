"""Ranked keyword search over a corpus, using BM25 with integer arithmetic.

The inverted index is partitioned by document into *shards* of bounded size, so building it needs no shuffle and
common terms do not become hot keys. A search sends each shard only the posting lists for the query terms. Each shard
finds its top documents with Block-Max MaxScore, and Spark merges the results. If the queries are too large to
broadcast, the joins that select the posting lists are salted, since a common term has a list in every shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.arrays import lengths_to_offsets, parent_indices
from keyflow.llm.blocks import Columns, arrow_schema, blocks, map_blocks, materialize
from keyflow.llm.max_score import top_k_documents
from keyflow.llm.postings import (
    DOCUMENT_BITS,
    MAX_DOCUMENTS,
    Impacts,
    PostingLists,
    compress,
)
from keyflow.llm.words import LETTERS_AND_DIGITS, Words
from keyflow.operators.skew import shuffle_partitions, skew_join
from keyflow.sources.publish import Publication
from keyflow.sources.scratch import tidy

SHARD_BYTES = 16 << 20
# Approximate total number of terms per query batch. A task holds one shard's posting lists for one batch.
BATCH_TERMS = 200_000
# One in PILOT_SHARE shards is searched first. The resulting score thresholds let the other shards prune more.
PILOT_SHARE = 16
# Each shard has one row with a null term that lists its documents, plus one row per term.
SHARD_SCHEMA = "shard bigint, term binary, holders int, headers binary, postings binary, doc_ids array<bigint>, sizes array<int>"


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring for a corpus with ``documents`` non-empty documents and ``terms`` total term occurrences.

    Everything but the logarithm uses integer arithmetic, so scores do not depend on the machine or evaluation order.
    """

    documents: int
    terms: int
    k1_tenths: int = 8
    b_percent: int = 90

    def weight(self, holders: Column) -> Column:
        """Return the inverse document frequency, in thousandths, of a term that occurs in ``holders`` documents."""
        return F.floor(1000 * F.log((2 * self.documents + 2) / (2 * holders + 1)))

    def impacts(self, sizes: np.ndarray) -> Impacts:
        """Return a function computing saturated term frequency, in millionths, for the document lengths ``sizes``."""
        relative_lengths = (
            self.b_percent * self.documents * sizes.astype(object) // self.terms
        )
        length_norms = self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )
        return (
            lambda doc_index, term_freq: 10**9
            * term_freq
            // (1000 * term_freq + length_norms[doc_index])
        )


class LexicalIndex:
    """An inverted index published at ``location`` by ``build``.

    A term is a run of digits, letters and non-ASCII characters, with A-Z lower-cased.
    """

    def __init__(self, spark: SparkSession, location: str):
        publication = Publication(spark, location)
        self.location = location
        self._shards = publication.read("shards")
        self.scoring = Bm25(**publication.progress)

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        location: str | None = None,
        shard_bytes: int = SHARD_BYTES,
        **bm25_params: int,
    ) -> LexicalIndex:
        """Index every term of ``documents`` (``doc_id``, ``text``). ``bm25_params`` are passed to ``Bm25``.

        Rows whose text is null or has no terms are ignored, and empty input produces an empty index. All other rows
        are counted and searchable, including duplicates and rows with null ids. Other columns are ignored. A task
        needs about 30 times ``shard_bytes``, or the size of its longest text, in memory.
        """
        texts_df = documents.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string")
        )
        counts_df = (
            map_blocks(
                texts_df.select("text"), _count_terms, "documents bigint, terms bigint"
            )
            .groupBy()
            .sum()
        )
        bm25 = Bm25(*[total or 0 for total in counts_df.first()], **bm25_params)
        build_index = partial(
            _build_inverted_index,
            bm25=bm25,
            shard_bytes=shard_bytes,
            types=arrow_schema(SHARD_SCHEMA),
        )
        publication = Publication(documents.sparkSession, location)
        publication.commit(
            {"shards": texts_df.mapInArrow(build_index, SHARD_SCHEMA)}, **asdict(bm25)
        )
        return cls(publication.spark, publication.location)

    @tidy
    def search(
        self, queries: DataFrame, k: int = 10, key: str = "query_id"
    ) -> DataFrame:
        """Return ``(key, rank, doc_id, score)`` for the top ``k`` documents with a positive score per query ``text``.

        Results are exact. Ties are broken by ascending ``doc_id``, nulls last. Each term counts once per query,
        regardless of query length. Rows that share a ``key``, including null, are combined into one query. A query
        whose text is null, empty or entirely out of vocabulary returns no rows. Other columns are ignored.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        texts_df = queries.select(
            F.col(key).alias("query"), F.col("text").cast("string")
        )
        key_type = texts_df.dtypes[0][1]
        query_terms = materialize(
            map_blocks(
                texts_df, _tokenize_queries, f"query {key_type}, term binary"
            ).distinct(),
            terms=F.count("*"),
        )
        num_batches = max(ceil(query_terms.measured["terms"] / BATCH_TERMS), 1)
        all_postings_df = self._shards.filter(F.isnotnull("term")).drop(
            "doc_ids", "sizes"
        )
        postings_df = materialize(
            skew_join(
                all_postings_df,
                query_terms.rows.select("term").distinct(),
                "term",
                "left_semi",
            )
        ).rows
        weights_df = postings_df.groupBy("term").agg(
            self.scoring.weight(F.sum("holders")).alias("weight")
        )
        batch_ids = F.explode(F.sequence(F.lit(0), F.lit(num_batches - 1))).alias(
            "batch"
        )
        shard_docs_df = self._shards.filter(F.isnull("term")).select(
            "shard", batch_ids, "doc_ids", "sizes"
        )
        schema = f"query {key_type}, doc_id bigint, score bigint"
        bm25 = self.scoring
        pa_schema = arrow_schema(schema)

        def search_shards(shard_filter: Column, terms_df: DataFrame) -> DataFrame:
            queries_by_term_df = terms_df.groupBy(
                F.pmod(F.hash("query"), F.lit(num_batches)).alias("batch"), "term"
            ).agg(F.collect_list(F.struct("query", "floor")).alias("askers"))
            matched_df = skew_join(
                postings_df.filter(shard_filter),
                materialize(queries_by_term_df.join(weights_df, "term")).rows,
                "term",
            )
            search_input_df = matched_df.unionByName(
                shard_docs_df.filter(shard_filter), allowMissingColumns=True
            )
            grouped = search_input_df.repartition(
                shuffle_partitions(search_input_df.sparkSession), "shard", "batch"
            ).groupBy("shard", "batch")
            return grouped.applyInArrow(
                lambda shard: pa.table(_search_shard(shard, bm25, k), pa_schema), schema
            )

        is_pilot = F.pmod(F.hash("shard"), F.lit(PILOT_SHARE)) == 0
        pilot_df = materialize(
            _merge_top_k(
                search_shards(is_pilot, query_terms.rows.withColumn("floor", F.lit(1))),
                k,
            )
        ).rows
        thresholds_df = pilot_df.filter(F.col("rank") == k).select(
            F.struct("query").alias("asker"), F.col("score").alias("floor")
        )
        terms_with_thresholds_df = skew_join(
            query_terms.rows.withColumn("asker", F.struct("query")),
            thresholds_df,
            "asker",
            "left",
        )
        top_k_df = _merge_top_k(
            search_shards(
                ~is_pilot, terms_with_thresholds_df.fillna(1, ["floor"])
            ).unionByName(pilot_df.drop("rank")),
            k,
        )
        return top_k_df.select(F.col("query").alias(key), "rank", "doc_id", "score")


def _merge_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per query with their ``rank``. Spark limits each partition before the shuffle."""
    rank_window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return candidates_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _tokenize_queries(block: pa.RecordBatch) -> Columns:
    words = Words.of(block["text"], LETTERS_AND_DIGITS)
    return {
        "query": block["query"].take(parent_indices(words.offsets)),
        "term": words.spelled(),
    }


def _count_terms(block: pa.RecordBatch) -> Columns:
    doc_lengths = np.diff(Words.of(block["text"], LETTERS_AND_DIGITS).offsets)
    return {"documents": [np.count_nonzero(doc_lengths)], "terms": [doc_lengths.sum()]}


def _build_inverted_index(
    batches: Iterable[pa.RecordBatch], bm25: Bm25, shard_bytes: int, types: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Build one partition's shards. A task retry replaces them all, so their boundaries need not be deterministic."""
    for shard_id, texts in enumerate(
        _gathered(batches, shard_bytes), TaskContext.get().partitionId() << 32
    ):
        for columns in _shard_rows(texts.sort_by("doc_id"), bm25):
            num_rows = len(next(iter(columns.values())))
            null_columns = {
                field.name: pa.nulls(num_rows, field.type) for field in types
            }
            yield from blocks(
                [
                    pa.record_batch(
                        {
                            **null_columns,
                            **columns,
                            "shard": np.full(num_rows, shard_id),
                        },
                        schema=types,
                    )
                ]
            )


def _gathered(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of at most ``shard_bytes`` plus one text, and at most ``MAX_DOCUMENTS`` rows."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        row_bytes = np.maximum(
            pc.binary_length(batch["text"]).fill_null(0),
            ceil(shard_bytes / MAX_DOCUMENTS),
        )
        cumulative_bytes = buffered_bytes + lengths_to_offsets(row_bytes)
        start = 0
        for end in np.flatnonzero(np.diff(cumulative_bytes // shard_bytes)) + 1:
            yield pa.concat_batches([*buffer, batch[start:end]])
            buffer, start = [], end
        buffer.append(batch[start:])
        buffered_bytes = cumulative_bytes[-1] % shard_bytes
    if any(buffer):
        yield pa.concat_batches(buffer)


def _shard_rows(texts: pa.RecordBatch, bm25: Bm25) -> Iterator[Columns]:
    """Yield a shard's document list, then its posting lists. Documents are numbered in ``doc_id`` order."""
    terms, doc_lengths, postings, term_freqs = _build_postings(texts["text"])
    if len(terms):
        yield {
            "doc_ids": pa.ListArray.from_arrays([0, len(texts)], texts["doc_id"]),
            "sizes": [doc_lengths],
        }
        doc_freqs = np.bincount(postings >> DOCUMENT_BITS)
        posting_lists = compress(
            lengths_to_offsets(doc_freqs),
            postings % MAX_DOCUMENTS,
            term_freqs,
            bm25.impacts(doc_lengths),
        )
        yield {"term": terms, "holders": doc_freqs, **posting_lists}


def _build_postings(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, the document lengths, and the sorted (term, document) pairs with their frequencies."""
    words = Words.of(texts, LETTERS_AND_DIGITS)
    encoded = words.spelled().dictionary_encode()
    pairs = encoded.indices.to_numpy().astype(
        np.int64
    ) << DOCUMENT_BITS | parent_indices(words.offsets)
    return (
        encoded.dictionary,
        np.diff(words.offsets),
        *np.unique(pairs, return_counts=True),
    )


def _search_shard(shard: pa.Table, bm25: Bm25, k: int) -> Columns:
    """Return one shard's top ``k`` documents for each query in a batch."""
    term_rows = shard.filter(shard["term"].is_valid())
    doc_metadata = shard.filter(shard["term"].is_null())
    if not term_rows:
        return dict.fromkeys(["query", "doc_id", "score"], [])
    headers, data, queries_by_term = (
        term_rows[name].combine_chunks() for name in ("headers", "postings", "askers")
    )
    doc_ids = doc_metadata["doc_ids"][0].values
    doc_lengths = doc_metadata["sizes"][0].values.to_numpy()
    postings = PostingLists(headers, data, bm25.impacts(doc_lengths))
    weights = term_rows["weight"].to_numpy()

    queries = queries_by_term.flatten().field("query").dictionary_encode("encode")
    order = np.argsort(queries.indices, kind="stable")
    term_indices = pc.list_parent_indices(queries_by_term).to_numpy()[order]
    thresholds = queries_by_term.flatten().field("floor").to_numpy()[order]
    results = [
        top_k_documents(
            postings,
            term_indices[start:end],
            weights[term_indices[start:end]],
            len(doc_lengths),
            k,
            thresholds[start],
        )
        for start, end in pairwise(lengths_to_offsets(np.bincount(queries.indices)))
    ]
    doc_indices, scores = map(np.concatenate, zip(*results))
    query_keys = queries.dictionary.take(
        parent_indices(lengths_to_offsets([len(top_docs) for top_docs, _ in results]))
    )
    return {"query": query_keys, "doc_id": doc_ids.take(doc_indices), "score": scores}
