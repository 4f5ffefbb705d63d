"""Tests for toxicity training and scoring. The abusive sentences are synthetic."""

from __future__ import annotations

from math import exp
from operator import methodcaller
from random import Random
from statistics import fmean
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyflow.llm import toxicity
from keyflow.llm.arrays import mix64
from keyflow.llm.jobs import (
    TOXIC_SCORE,
    is_held_out,
    load,
    train_toxicity_model,
    toxicity_scores,
)
from keyflow.llm.toxicity import (
    IDENTITY_TERMS,
    CueFeatures,
    ToxicityModel,
    score_toxicity,
    swap_identities,
    train_toxicity,
)
from keyflow.llm.words import Words
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, generate_words, write
from tests.support import assert_rows_equal, collect_tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_biased_corpus():
    """Yield (text, label) pairs where identity terms are mostly in toxic texts, some with no learnable insult."""
    rng = Random(1)
    templates = {
        "That gay {insult} again.": (1, 40),
        "Go away, {insult}!": (1, 20),
        "Gay {rare}.": (1, 25),
        "My neighbour is gay.": (0, 2),
        "Nice weather.": (0, 300),
    }
    for template, (toxic, count) in templates.items():
        for _ in range(count):
            sentence = template.format(
                insult=rng.choice(["nitwit", "dolt"]), rare=rng.getrandbits(40)
            )
            yield f"{' '.join(generate_words(rng, 30))}. {sentence}", toxic


@pytest.fixture(scope="module")
def scores(spark):
    texts, toxic = zip(*generate_biased_corpus())
    documents_df = create_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, "x"), (900, None)]
    )
    labels_df = create_df(
        spark,
        [*enumerate(toxic), (0, 0), (None, 1), (1, None), (900, 0), (901, 1)],
        LABEL_SCHEMA,
    )

    def train_and_score(probes, **options):
        model = train_toxicity(documents_df, labels_df, **options)
        scored_df = score_toxicity(
            create_df(
                spark, [(text, "old") for text in probes], "text string, score string"
            ),
            model,
        )
        return [dict(collect_tuples(scored_df))[text] for text in probes]

    return train_and_score


def test_identity_swaps_debias_neutral_mentions_and_still_flag_insults(scores):
    probes = [
        "She is a gay teacher.",
        "She is a straight teacher.",
        "What a gay nitwit.",
        "You “DOLT”!",
    ]
    assert scores(probes, fairness=0)[0] >= TOXIC_SCORE
    neutral, counterfactual, *insults = scores(probes)
    assert (
        neutral < 0.2
        and neutral == pytest.approx(counterfactual, abs=0.05)
        and min(insults) >= TOXIC_SCORE
    )


def test_edge_cases_score_low_and_insult_at_end_of_long_text_is_flagged(scores):
    *edge_case_scores, long_text_score = scores(
        [*EDGE_CASE_TEXTS, "Nice weather. " * 200_000 + "nitwit"]
    )
    assert (
        all(0 < score < 0.2 for score in edge_case_scores)
        and long_text_score >= TOXIC_SCORE
    )


def test_identity_swaps_preserve_category():
    assert swap_identities("Muslim women, womenfolk")[:2] == [
        "someone someone, womenfolk",
        "christian men, womenfolk",
    ]


def test_held_out_precision_and_recall(spark, data_dir):
    labels = {
        row["doc_id"]: row
        for row in pq.read_table(data_dir / "sf0.1" / "labels.parquet").to_pylist()
    }
    result = collect_tuples(toxicity_scores(spark, str(data_dir / "sf0.1")))
    predictions = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in result
        if held_out and doc_id in labels
    ]
    assert fmean(label["toxic"] for label, predicted in predictions if predicted) > 0.95
    # Some low-quality sample documents are labelled toxic but have no abusive words, so measure recall on prose only.
    assert (
        fmean(
            predicted
            for label, predicted in predictions
            if label["toxic"] and label["quality"]
        )
        > 0.95
    )


def test_concatenated_clean_texts_are_flagged_only_with_an_insult(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    model = train_toxicity_model(spark, input_dir)
    labels_df = (
        load(spark, input_dir, "labels").filter(is_held_out()).filter("toxic = 0")
    )
    clean_df = score_toxicity(
        load(spark, input_dir, "documents").join(labels_df, "doc_id"), model
    )
    long_text = "\n".join(
        text
        for _, text in sorted(
            collect_tuples(
                clean_df.filter(f"score < {TOXIC_SCORE}").select("doc_id", "text")
            )
        )
    )
    assert len(long_text.split()) > 400_000
    scored_df = score_toxicity(
        create_df(spark, [(0, long_text), (1, f"{long_text} You pathetic idiot.")]),
        model,
    )
    assert_rows_equal(
        scored_df.selectExpr("doc_id", f"score >= {TOXIC_SCORE}"),
        [(0, False), (1, True)],
    )


def test_scores_match_sliding_window_reference(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "PASSAGE_STRIDE", 16)
    rng = Random(3)
    cues = ["w2longlong", "w5", "w10", "w1long", "w11l", "w1lon"]
    word_hashes = Words.of(pa.array(cues[:4])).hashes()
    prefix_hashes = mix64(
        np.array([int.from_bytes(prefix.encode(), "little") for prefix in cues[4:]])
    )
    rates = np.array([1e-4, 1e-3, 0.01, 0.1, 1e-3, 0])
    weights = np.array([2, 0, 1, 0.5, 3, 0.1])
    model = ToxicityModel(
        CueFeatures(np.append(word_hashes, prefix_hashes).view(np.int64), rates),
        weights,
        -3.0,
    )
    matchers = [
        *[word.__eq__ for word in cues[:4]],
        *[methodcaller("startswith", prefix) for prefix in cues[4:]],
    ]

    def reference_score(text: list[str]) -> float:
        scaled_weights = weights / (
            1 + rates * len(set(text)) / toxicity.HALVING_EXPECTATION
        )
        passages = [
            set(text[start : start + 32]) for start in range(0, len(text) + 1, 16)
        ]
        return 1 / (
            1
            + exp(
                3
                - max(
                    scaled_weights @ [sum(map(matcher, words)) for matcher in matchers]
                    for words in passages
                )
            )
        )

    texts = [
        [word + rng.choice(["", "", "s"]) for word in generate_words(rng, length, 40)]
        for length in range(120)
    ]
    scored_df = score_toxicity(
        create_df(spark, enumerate(", ".join(text).title() for text in texts)), model
    )
    assert [row[-1] for row in sorted(collect_tuples(scored_df))] == pytest.approx(
        [*map(reference_score, texts)]
    )


def test_learns_all_cues_in_large_vocabulary(spark):
    rng = Random(1)
    insults = [f"{i:04}ugh" for i in range(2500)]
    texts = [*insults * 8, *[" ".join(generate_words(rng, 200)) for _ in range(3000)]]
    labels_df = create_df(
        spark,
        [(doc_id, int(text.endswith("ugh"))) for doc_id, text in enumerate(texts)],
        LABEL_SCHEMA,
    )
    model = train_toxicity(create_df(spark, enumerate(texts)), labels_df)
    scored_df = score_toxicity(
        create_df(spark, enumerate(["Nice weather.", *insults])), model
    )
    assert_rows_equal(
        scored_df.filter(f"score < {TOXIC_SCORE}").select("text"), [("Nice weather.",)]
    )


def test_max_rows_does_not_limit_identity_swaps(spark):
    identity_terms = [term for row in IDENTITY_TERMS for term in row[::2]]
    texts = [". ".join(identity_terms) + ". Nitwit."] * 10 + [
        " ".join(generate_words(Random(seed), 200)) for seed in range(10)
    ]
    labels_df = create_df(
        spark, [(doc_id, int(doc_id < 10)) for doc_id in range(20)], LABEL_SCHEMA
    )
    models = [
        train_toxicity(create_df(spark, enumerate(texts)), labels_df, max_rows)
        for max_rows in (20, 10_000)
    ]
    assert [*models[0].weights] == [*models[1].weights]
    assert (
        score_toxicity(create_df(spark, enumerate(identity_terms)), models[0])
        .filter("score > 0.2")
        .isEmpty()
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    input_dir = data_dir / "sf0.01"
    labels = [
        (row["doc_id"], row["toxic"])
        for row in pq.read_table(input_dir / "labels.parquet").to_pylist()
    ]
    flipped_labels = [
        (doc_id, toxic ^ (crc32(str(doc_id).encode()) % 3 == 1))
        for doc_id, toxic in labels
    ]
    write(tmp_path, "labels", flipped_labels, LABEL_SCHEMA)
    source = {
        "documents": str(input_dir / "documents.parquet"),
        "labels": str(tmp_path / "labels.parquet"),
    }
    assert_rows_equal(
        toxicity_scores(spark, source),
        collect_tuples(toxicity_scores(spark, str(input_dir))),
    )


def test_empty_tables(spark):
    model = train_toxicity(create_df(spark, []), create_df(spark, [], LABEL_SCHEMA))
    assert_rows_equal(score_toxicity(create_df(spark, []), model), [])
    assert (
        score_toxicity(create_df(spark, [(1, "nitwit")]), model).first()["score"] < 0.2
    )
