from __future__ import annotations

from collections import defaultdict
from random import Random

import pyarrow.parquet as pq

from keyflow.llm.digest_index import DigestIndex
from keyflow.llm.jobs import exact_dedup
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    digest,
    create_df,
    assign_random_ids,
    split_words,
    write,
)
from tests.support import assert_rows_equal


def test_job_matches_brute_force(spark, tmp_path, sample_texts, either_size):
    rows = assign_random_ids(
        Random(1),
        [
            *sample_texts,
            *EDGE_CASE_TEXTS * 3,
            "o n e",
            "on\te\n",
            "\U0001f600",
            "\U0001f600 ",
        ],
    )
    expected = []
    for doc_id, text in rows:
        normalized = "".join(split_words(text))
        duplicates = [
            (-len(other_text or ""), other_id)
            for other_id, other_text in rows
            if "".join(split_words(other_text)) == normalized
        ]
        expected.append(
            (
                doc_id,
                min(duplicates)[1],
                len(duplicates),
                doc_id == min(duplicates)[1],
                digest(normalized),
            )
        )
    assert_rows_equal(exact_dedup(spark, write(tmp_path, "documents", rows)), expected)


def test_later_batches_deduplicate_against_index_and_replay_is_idempotent(
    spark, tmp_path
):
    DigestIndex(spark, str(tmp_path), buckets=2).add(
        create_df(spark, [(5, "old"), (6, "other")])
    )
    second_batch = create_df(
        spark, [(1, "o l d"), (2, "new"), (2, "new"), (None, "new")]
    )
    for _ in range(2):
        result = (
            DigestIndex(spark, str(tmp_path))
            .add(second_batch, "second")
            .drop("text_key", "digest")
        )
        assert_rows_equal(
            result,
            [(1, 5, 1, False), (2, 2, 3, True), (2, 2, 3, False), (None, 2, 3, False)],
        )
    assert sorted(pq.read_table(tmp_path / "digests")["keep_id"].to_pylist()) == [
        2,
        5,
        6,
    ]
    assert_rows_equal(
        DigestIndex(spark, str(tmp_path)).new_documents(second_batch, "third"), []
    )


def test_index_is_sorted_and_joins_without_shuffle(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "it's here"), buckets=3)
    index.add(create_df(spark, [(doc_id, str(doc_id)) for doc_id in range(200)]))
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.glob("*/digests/*.parquet")
    ]
    assert len(digests_per_file) == 3 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    with index.table() as table_name:
        joined = spark.table(table_name).join(
            spark.table(table_name).hint("merge"), "digest", "left_anti"
        )
        plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_new_documents_preserves_columns_with_conflicting_names(spark, tmp_path):
    rows = [
        (1, "a", "x", None),
        (2, "a ", "y", 1),
        (2, "a ", "y", 1),
        (None, None, None, None),
    ]
    documents = create_df(
        spark, rows, "doc_id bigint, text string, digest string, kept int"
    )
    assert_rows_equal(
        DigestIndex(spark, str(tmp_path)).new_documents(documents), rows[2:]
    )


def test_empty_table(spark, tmp_path):
    assert_rows_equal(DigestIndex(spark, str(tmp_path)).add(create_df(spark, [])), [])


def test_job_deduplicates_across_sub_batches_using_index(spark, tmp_path):
    rows = [
        (1, "copy"),
        (2, "own"),
        (3, "  c o p y  "),
        (4, "very long " * 500_000),
        (5, "another long one"),
    ]
    result = exact_dedup(
        spark, write(tmp_path, "documents", rows), index=str(tmp_path / "index")
    )
    assert_rows_equal(
        result.filter("group_size > 1").select("doc_id", "keep_id", "kept"),
        [(1, 3, False), (3, 3, True)],
    )
    ids_by_write = defaultdict(list)
    for path in tmp_path.glob("index/digests/*.parquet"):
        ids_by_write[path.name.split("-")[2]] += pq.read_table(path)[
            "keep_id"
        ].to_pylist()
    assert sorted(map(sorted, ids_by_write.values())) == [[2], [3, 4, 5]]


def test_compaction_writes_one_file_per_bucket_and_preserves_digests(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "old"), buckets=2)
    index.add(create_df(spark, [(i, "x" * i) for i in range(40)]), portions=3)
    compacted_index = index.compacted(str(tmp_path / "new"))
    assert (
        len([*tmp_path.glob("new/digests/*.parquet")])
        == 2
        < len([*tmp_path.glob("old/digests/*.parquet")])
    )
    rows = [(50, "xxx", "a"), *[(51, "new", source) for source in "dcbe"]]
    assert_rows_equal(
        compacted_index.new_documents(
            create_df(spark, rows, f"{DOCUMENT_SCHEMA}, `its.source` string")
        ),
        [(51, "new", "b")],
    )
