from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpora import create_df, generate_words, write
from tests.support import assert_rows_equal, collect_tuples

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS = ["row", "score", "removed_lines", "component_id", "copies", "ids"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus: ids 0-19 are toxic (placeholder insult), 20-99 clean, and the rest duplicates and edge cases."""
    rng = Random(1)
    words = [generate_words(rng, 40, vocabulary=10**6) for _ in range(100)]
    texts = dict(
        enumerate(
            " ".join(text) + " nitwit" * (doc_id < 20)
            for doc_id, text in enumerate(words)
        )
    )
    texts[100] = texts[50]
    texts[101] = f"{texts[51]} extra\nits own line"
    texts[102] = "\n".join(
        " ".join(words[52][start : start + 10]) for start in range(0, 40, 10)
    )
    texts |= {
        103: None,
        104: "",
        105: " ".join(generate_words(rng, 50_000)),
        None: "without an id",
    }
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write(
        corpus_dir,
        "labels",
        [(doc_id, int(doc_id < 20)) for doc_id in range(100)],
        "doc_id bigint, toxic int",
    )
    return write(corpus_dir, "documents", [*rows, rows[60]], DOCUMENT_SCHEMA), [
        *rows,
        rows[60],
    ]


def test_each_stage_transforms_rows_and_preserves_columns(spark, corpus, tmp_path):
    corpus_dir, rows = corpus
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *[f"{name} string" for name in CONFLICTING_COLUMNS]]
    )
    docs, stage_rows = (
        create_df(spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema),
        {},
    )
    for name, stage in STAGES:
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_rows[name] = Counter(row[:5] for row in collect_tuples(docs.drop("ids")))
        assert name == STAGES[-1][0] or {row[5:] for row in collect_tuples(docs)} == {
            tuple(CONFLICTING_COLUMNS)
        }

    non_toxic_rows = Counter(rows[20:])
    assert stage_rows["toxicity"] == non_toxic_rows
    line_deduped_rows = (
        non_toxic_rows
        - Counter(rows[100:102])
        + Counter([(101, "its own line", None, None, 12)])
    )
    assert stage_rows["line_dedup"] == line_deduped_rows
    assert stage_rows["near_duplicates"] == line_deduped_rows - Counter(
        [rows[102], rows[60]]
    )
    assert (
        set(stage_rows["source_mix"]) <= set(stage_rows["near_duplicates"])
        and max(stage_rows["source_mix"].values()) == 2
    )
    mixed_ids, encoded_ids = (
        Counter(row[0] for row in stage_rows[name].elements())
        for name in ("source_mix", "sentencepiece")
    )
    assert encoded_ids == mixed_ids
    assert all(lossless for *_, lossless in stage_rows["sentencepiece"])
    assert_rows_equal(run(spark, corpus_dir), collect_tuples(docs))


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES])
def test_stage_handles_empty_input(spark, corpus, stage):
    assert_rows_equal(
        stage(spark, create_df(spark, [], DOCUMENT_SCHEMA), corpus[0]), []
    )
