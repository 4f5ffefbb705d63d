"""Jobs that run the corpus operators with production settings on tables in a directory or a name-to-path mapping.

When an operator returns texts or ids, its job reports their counts and SHA-256 digests so runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.decontamination import remove_benchmark_spans
from keyflow.llm.digest_index import DigestIndex
from keyflow.llm.lexical_search import LexicalIndex
from keyflow.llm.lines import remove_similar_lines
from keyflow.llm.mixing import plan_mix
from keyflow.llm.periodic_runs import collapse_runs, most_repeated
from keyflow.llm.pieces import PieceModel, encode_pieces, load_model
from keyflow.llm.secrets import PATTERN_RULES, scan_secrets
from keyflow.llm.shingle_join import near_duplicate_groups
from keyflow.llm.substrings import remove_repeated_spans
from keyflow.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from keyflow.llm.url_filter import classify_urls
from keyflow.llm.vector_dedup import vector_duplicates
from keyflow.sources.scratch import new_scratch_path
from keyflow.sources.tables import Source, resolve_table_location, read_table

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>", "label": "string"},
    "pages": {"page_id": "bigint", "url": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}
TOXIC_SCORE = 0.7
MIX = {"weights": (3, 1, 2), "budget": 1.5, "max_rate": 2.0}
PIECE_MODEL_FILE = "piece_bpe_32k.model"
# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def load(spark: SparkSession, source: Source, table: str, *columns: str) -> DataFrame:
    """Read ``columns`` from a corpus table with their declared types. Defaults to all declared columns."""
    return read_table(
        spark,
        resolve_table_location(source, table),
        {name: TABLES[table][name] for name in columns or TABLES[table]},
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the third of the documents whose labels are held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(spark: SparkSession, source: Source) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents that are not held out."""
    labels_df = load(spark, source, "labels").filter(~is_held_out())
    return train_toxicity(load(spark, source, "documents", "doc_id", "text"), labels_df)


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return load_model(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def _normalized_text_digest(text_col: str) -> Column:
    return F.sha2(
        F.trim(
            F.regexp_replace(F.coalesce(text_col, F.lit("")), r"\s\s+|[\x09-\x0D]", " ")
        ),
        256,
    )


def substring_dedup(spark: SparkSession, source: Source) -> DataFrame:
    """Count the words removed per document in spans of 13 or more words that occur in an earlier document."""
    cleaned_df = remove_repeated_spans(
        load(spark, source, "documents", "doc_id", "text"), window=13
    )
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        _normalized_text_digest("text").alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scored_df = score_toxicity(
        load(spark, source, "documents", "doc_id", "text"),
        train_toxicity_model(spark, source),
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def piece_round_trip(
    spark: SparkSession, source: Source, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    documents = load(spark, source, "documents", "doc_id", "text")
    return encode_pieces(
        documents, load_piece_model(tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shingle_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    groups_df = near_duplicate_groups(
        load(spark, source, "documents", "doc_id", "text"), 0.75, width=5
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "component_size")


def embedding_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Link and group near-duplicate embeddings within each label at a cosine similarity threshold of 0.98."""
    return vector_duplicates(load(spark, source, "embeddings"), 0.98, within="label")


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, with source weights cycling 3, 1, 2."""
    plan_df = plan_mix(
        load(spark, source, "documents", "doc_id", "text", "source"), **MIX
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def exact_dedup(
    spark: SparkSession, source: Source, *, index: str | None = None, portions: int = 2
) -> DataFrame:
    """Report the document kept from each group of exact duplicates, adding digests to ``index`` or a new index."""
    documents = load(spark, source, "documents", "doc_id", "text")
    results_df = DigestIndex(spark, index or new_scratch_path(spark)).add(
        documents, portions=portions
    )
    return results_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def secret_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's secrets: counts and a digest of the pattern matches, and the spans of all detections."""
    pattern_kinds = [rule.kind for rule in PATTERN_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return scan_secrets(load(spark, source, "documents", "doc_id", "text")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def line_dedup(spark: SparkSession, source: Source) -> DataFrame:
    """Remove from each document the lines that share 80% of their words with an earlier line."""
    cleaned_df = remove_similar_lines(
        load(spark, source, "documents", "doc_id", "text"), 0.8
    )
    return cleaned_df.select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. Unmatched pages are allowed."""
    rules_df = spark.range(1).select(
        F.inline(F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES]))
    )
    return classify_urls(
        load(spark, source, "pages"), rules_df.toDF("host", "path", "verdict")
    ).drop("url")


def benchmark_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's overlap with ten consecutive words of a benchmark item, or all of a shorter item."""
    documents = load(spark, source, "documents", "doc_id", "text")
    return remove_benchmark_spans(
        documents, load(spark, source, "benchmark"), window=10, coverage=1.0
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            F.concat_ws(",", F.sort_array(F.col("item_ids").cast("array<string>"))), 256
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def benchmark_search(
    spark: SparkSession, source: Source, *, index: str | None = None
) -> DataFrame:
    """Return the top ten documents per benchmark item by BM25. The corpus is indexed at ``index``, if given."""
    documents = load(spark, source, "documents", "doc_id", "text")
    return LexicalIndex.build(documents, index).search(
        load(spark, source, "benchmark"), k=10, key="item_id"
    )


def run_report(documents: DataFrame) -> DataFrame:
    """Report each document's periodic run count, most repeated run, and digests of all runs and the collapsed text."""
    formatted_runs = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    collapsed_df = collapse_runs(
        documents.select("doc_id", "text"), min_length=24, min_repeats=3
    )
    return collapsed_df.withColumn("run", most_repeated(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "run.*",
        F.expr("1000 * run.length div run.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", formatted_runs), 256).alias("runs_sha256"),
        _normalized_text_digest("text").alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def periodic_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the documents' ``run_report``, covering runs of at least 24 words and three repetitions."""
    return run_report(load(spark, source, "documents", "doc_id", "text"))
