"""Small synthetic corpora for tests."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq

from keyflow.llm.blocks import arrow_schema
from keyflow.llm.words import WORD_PATTERN

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    " one\n",
    "Ünï cödé\u00a0glued \U0001f600 二つの 言葉\u2003em",
    "nul\0byte nul\0\0byte nul",
    "x" * 5000,
    "x" * 4999 + "y",
    "ha " * 400,
    "ha " * 20 + "ho",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def terms(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower(text))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def generate_words(rng: Random, num_words: int, vocabulary: int = 3000) -> list[str]:
    """Generate words of varying length with a skewed frequency distribution."""
    ranks = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return [f"w{rank}" + "long" * (rank % 5) for rank in ranks]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    result = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(result) + 1)
        result[index : index + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return result


def join_with_random_whitespace(rng: Random, text: list[str]) -> str:
    return "".join(word + rng.choice(["\n", "\t", "  ", *" " * 20]) for word in text)


def assign_random_ids(
    rng: Random, texts: list[str | None]
) -> list[tuple[int, str | None]]:
    """Pair each text with a unique random id, which may be negative or very large."""
    return list(
        zip(
            rng.sample([*range(-9, 3 * len(texts)), 2**40, 2**63 - 1], len(texts)),
            texts,
        )
    )


def table(schema: str, rows) -> pa.Table:
    pa_schema = arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )


def create_df(spark, rows, schema: str = DOCUMENT_SCHEMA):
    return spark.createDataFrame(table(schema, rows)).repartition(3)


def write(base_dir, table_name: str, rows, schema: str = DOCUMENT_SCHEMA) -> str:
    """Write an input table as three Parquet files and return the directory to pass to a job."""
    (base_dir / f"{table_name}.parquet").mkdir()
    for part in range(3):
        pq.write_table(
            table(schema, rows[part::3]),
            base_dir / f"{table_name}.parquet" / f"{part}.parquet",
        )
    return str(base_dir)


def components(num_nodes: int, edges) -> list[int]:
    """Return the connected component label of each node in the graph defined by ``edges``."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        if (old_label := labels[src]) != (new_label := labels[dst]):
            labels = [new_label if label == old_label else label for label in labels]
    return labels


def min_ids_by_label(ids, labels) -> list[int | None]:
    """For each node, return the smallest non-null id among nodes with the same label."""
    return [
        min(
            (
                i
                for i, other_label in zip(ids, labels)
                if other_label == label and i is not None
            ),
            default=None,
        )
        for label in labels
    ]
