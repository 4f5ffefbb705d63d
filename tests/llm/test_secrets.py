"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import re
from collections import Counter
from math import log2
from random import Random

import pytest
from pyspark.sql import functions as F

from keyflow.llm.jobs import secret_scan
from keyflow.llm.secrets import ENTROPY_RULES, scan_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, digest, create_df, write
from tests.support import assert_rows_equal, collect_tuples

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
FRAGMENTS = [
    "Token",
    "API_KEY",
    "secret",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "AKIA",
    "Q7ZX9WQ",
    "deadbeef",
    *"0😀é",
]
RANDOM_KEY = "q7Lm2ZxV9tRb4KcW8nYd3HsJ6fPg"


def reference_pattern_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_pattern_spans_match_python_regex(spark, tmp_path, sample_texts):
    rng = Random(1)
    fuzz_texts = [
        "".join(rng.choice(FRAGMENTS) * rng.choice([1, 1, 2]) for _ in range(80))
        for _ in range(400)
    ]
    texts = [
        *sample_texts,
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "token=secret: swallowed_by_the_first",
        "é 0123456789abcdef" * 9000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, fuzz_texts[0])]
    result = secret_scan(spark, write(tmp_path, "documents", rows))
    expected = {}
    for doc_id, text in rows:
        spans = reference_pattern_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in SECRET_PATTERNS
        ]
        expected[doc_id] = (doc_id, *counts, digest(",".join(spans))), spans
    assert_rows_equal(result.drop("spans"), [expected[doc_id][0] for doc_id, _ in rows])
    assert all(
        set(expected[row[0]][1]) <= set(row[-1].split(","))
        for row in collect_tuples(result)
    )
    assert not re.search(
        "Python|Arrow|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("rule", ENTROPY_RULES, ids=lambda rule: rule.kind)
def test_incremental_entropy_matches_per_window_recomputation(spark, rule):
    def compute_entropy(window):
        return -sum(
            count / len(window) * log2(count / len(window))
            for count in Counter(window).values()
        )

    rng = Random(2)
    texts = [
        "".join(rng.choices(rule.alphabet[:size], k=rule.window + size % 30))
        for size in range(1, 80)
    ]
    result = create_df(spark, list(enumerate(texts))).select(
        "text", rule.peak_entropy(F.col("text"))
    )
    for text, peak_entropy in collect_tuples(result):
        windows = [
            text[start : start + rule.window]
            for start in range(len(text) - rule.window + 1)
        ]
        assert peak_entropy == pytest.approx(
            max(map(compute_entropy, windows)), abs=1e-9
        )


def test_entropy_detects_unlabelled_keys_and_allowlist_suppresses_false_positives(
    spark,
):
    cases = {
        f"😀 {RANDOM_KEY}.": [("base64_entropy", 2, 30)],
        "z" * 242 + RANDOM_KEY + "z" * 730: [("base64_entropy", 0, 1000)],
        RANDOM_KEY * 100_000: [("base64_entropy", 0, 2_800_000)],
        "9F3A7C1E5B8D2046A1CF": [("hex_entropy", 0, 20)],
        f"EXAMPLE{RANDOM_KEY}": [],
        "TheQuickBrownFoxJumpsOverLazyDogs /usr/share/jukebox/24/wavy_pixel-font": [],
        "3f2b8c1e-9d47-4a60-b5e2-7c0d19f8a364": [],
        "token=example-example": [("assign", 0, 21)],
    }
    scanned = scan_secrets(
        create_df(
            spark, [(text, "replaced") for text in cases], "text string, secrets string"
        )
    )
    assert {
        text: [tuple(span.values()) for span in spans]
        for text, spans in collect_tuples(scanned)
    } == cases


def test_empty_table(spark):
    assert_rows_equal(scan_secrets(create_df(spark, [])), [])
