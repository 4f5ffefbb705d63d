"""Corpus preprocessing pipeline: toxicity filtering, line and document deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns, regardless of their names. Every stage processes whole texts, needs about 30 times the
size of the longest text in memory, and returns empty output for empty input. Duplicate rows produce identical results
until the near-duplicate stage keeps only one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.jobs import (
    MIX,
    TOXIC_SCORE,
    load,
    load_piece_model,
    train_toxicity_model,
)
from keyflow.llm.lines import remove_similar_lines
from keyflow.llm.mixing import mix_sources
from keyflow.llm.pieces import encode_pieces
from keyflow.llm.shingle_join import drop_near_duplicates
from keyflow.llm.toxicity import score_toxicity
from keyflow.llm.words import WORD_PATTERN
from keyflow.sources.scratch import MaterializedResult, save, tidy


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null or empty text is scored like any text without toxicity cues."""
    scored_df = score_toxicity(_pack_row(docs), train_toxicity_model(spark, sf_dir))
    return (
        scored_df.filter(F.col("score") < TOXIC_SCORE)
        .select(_row_with_updated_text().alias("row"))
        .select("row.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of earlier lines and update ``n_chars``.

    Documents that lose all their words are dropped. Those that lose no lines, such as null or empty text, are unchanged.
    """
    is_unchanged = F.size("removed_lines") == 0
    row = _row_with_updated_text()
    if "n_chars" in docs.columns:
        new_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(new_length)
        )
    cleaned_df = remove_similar_lines(_pack_row(docs), 0.8).filter(
        is_unchanged | F.col("text").rlike(WORD_PATTERN)
    )
    return cleaned_df.select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group. Texts without words are never grouped."""
    return drop_near_duplicates(docs, 0.75, width=5)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, emitting each row 0, 1 or 2 times. Null is treated as its own source."""
    return mix_sources(docs, **MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token IDs round-trip losslessly. Null text is treated as empty."""
    encoded_df = encode_pieces(
        docs.select("doc_id", "source", "text"), load_piece_model(), with_decoded=True
    )
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    n_tokens = F.size("ids").cast("bigint")
    return encoded_df.select(
        "doc_id",
        "source",
        n_tokens.alias("n_tokens"),
        "ids",
        is_lossless.alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared scratch storage."""
    docs = load(spark, sf_dir, "documents")
    previous: MaterializedResult | None = None
    for _, stage in STAGES:
        materialized = save(stage(spark, docs, sf_dir))
        if previous:
            previous.folder.remove()
        docs, previous = materialized.rows, materialized
    return docs


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and nest the rest in a ``row`` struct so added columns cannot overwrite it."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _row_with_updated_text() -> Column:
    return F.col("row").withField("text", F.col("text"))
