from __future__ import annotations

from collections import Counter
from itertools import cycle
from random import Random

import pytest

from keyflow.llm.jobs import source_mix
from keyflow.llm.mixing import mix_sources, plan_mix, source_targets
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, split_words, write
from tests.support import assert_rows_equal, collect_tuples

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, either_size):
    sizes = {"B": 10, "a": 600, "é": 210, "😀": 0, None: 180}
    documents = create_df(
        spark,
        [(1, "w " * size, source) for source, size in sizes.items()],
        SOURCE_DOCUMENT_SCHEMA,
    )
    # Of 1,500 words, B is capped at 20 and é at 420. Splitting the other 1,060 evenly would exceed the null source's cap of 360.
    expected = [
        ("B", 10, 3, 20),
        ("a", 600, 1, 700),
        ("é", 210, 2, 420),
        ("😀", 0, 3, 0),
        (None, 180, 1, 360),
    ]
    assert_rows_equal(source_targets(documents, (3, 1, 2), budget=1.5), expected)


def test_targets_for_many_sources_match_iterative_redistribution(spark):
    rng = Random(2)
    sizes = {f"s{i:02}": rng.choice([0, 3, 40, 500]) for i in range(30)} | {
        "very long": 1_000_000
    }
    weights, capped_targets = dict(zip(sorted(sizes), cycle([3, 1, 2]))), {}
    while True:
        words_per_weight = (
            1.5 * sum(sizes.values()) - sum(capped_targets.values())
        ) / sum(weights[s] for s in sizes if s not in capped_targets)
        newly_capped = {
            s: 2 * size
            for s, size in sizes.items()
            if s not in capped_targets and weights[s] * words_per_weight > 2 * size
        }
        if not newly_capped:
            break
        capped_targets |= newly_capped
    documents = create_df(
        spark,
        [(1, "w " * size, source) for source, size in sizes.items()],
        SOURCE_DOCUMENT_SCHEMA,
    )
    actual = dict(
        collect_tuples(
            source_targets(documents, (3, 1, 2), budget=1.5).select("source", "target")
        )
    )
    assert actual == pytest.approx(
        {source: weight * words_per_weight for source, weight in weights.items()}
        | capped_targets
    )


def test_named_weights_with_infeasible_budget(spark):
    documents = create_df(
        spark,
        [(1, "a b", "x"), (2, "c", None), (3, "d e f", "unlisted")],
        SOURCE_DOCUMENT_SCHEMA,
    )
    targets = source_targets(documents, {"x": 1, None: 5}, budget=9, max_rate=3)
    assert_rows_equal(targets, [("x", 2, 1, 6), (None, 1, 5, 3), ("unlisted", 3, 0, 0)])


def test_sampling_approximates_targets_and_is_deterministic(spark, tmp_path):
    rng = Random(1)
    texts = ["w " * rng.randrange(60) for _ in range(9000)] + EDGE_CASE_TEXTS
    rows = [
        (doc_id, text, rng.choice([*"abbbcdd", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[0], (None, "no id", "a")]
    input_dir = write(tmp_path, "documents", rows, SOURCE_DOCUMENT_SCHEMA)
    result = collect_tuples(source_mix(spark, input_dir))
    sampled_totals = Counter()
    for _, size, source_size, target, sampled_words, copies, source in result:
        assert (
            copies - int(target / source_size) in (0, 1)
            and sampled_words == copies * size <= 2 * size
        )
        sampled_totals[source, target] += sampled_words
    assert Counter(row[:2] for row in result) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert all(
        total == pytest.approx(target, rel=0.06)
        for (_, target), total in sampled_totals.items()
    )
    assert sum(target for _, target in sampled_totals) == pytest.approx(
        1.5 * sum(row[1] for row in result)
    )
    assert_rows_equal(source_mix(spark, input_dir), result)


def test_mix_replicates_full_rows_with_conflicting_column_names(spark, either_size):
    rows = [
        (1, "a b", "x", "mine", 9),
        (2, None, "x", None, None),
        (3, "c d", "y", "gone", 1),
    ]
    documents = create_df(
        spark, rows * 5, f"{SOURCE_DOCUMENT_SCHEMA}, copies string, size int"
    ).selectExpr("*", "map(1, 2) AS `a.b`")
    assert_rows_equal(
        mix_sources(documents, {"x": 1}), [(*row, [(1, 2)]) for row in rows[:2]] * 10
    )


def test_empty_table(spark):
    assert_rows_equal(
        plan_mix(create_df(spark, [], SOURCE_DOCUMENT_SCHEMA), (3, 1, 2)), []
    )
