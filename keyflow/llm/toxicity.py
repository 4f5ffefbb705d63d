"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

The model is a logistic regression on *cues*: word and prefix features associated with toxic text. Each text is split
into overlapping passages and gets the maximum passage score, so scattered cues cannot accumulate in long documents.
A cue is also down-weighted if a clean text of the same length is likely to contain it. Weights are non-negative, so
benign words cannot offset toxic ones, regardless of text length.

Training is regularized by counterfactual logit pairing (Garg et al., AIES 2019). Identity terms in the labelled
sentences are swapped for others, and any change in score is penalized. This keeps identity terms from acting as cues,
even if they appear mostly in abusive training examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import inf, log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    stable_argsort,
)
from keyflow.llm.blocks import Columns, extend, map_blocks, materialize
from keyflow.llm.logistic import SparseRows, fit_logistic, sigmoid
from keyflow.llm.words import BYTE_MASKS, Words
from keyflow.sources.scratch import scratch_scope

# Terms for identity groups. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary", "transgender", "trans"),
    ("gay", "straight", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "jew",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "latino",
        "hispanic",
        "arab",
        "african",
        "european",
        "indian",
        "chinese",
        "mexican",
    ),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)
NEUTRAL_TERM = "someone"
SWAPS = 3
PREFIX_BYTES = range(4, 9)
# Sliding window stride in words. Each passage is two strides long.
PASSAGE_STRIDE = 1024
# Lowers the feature selection threshold to retain rare cues. Training suppresses the few spurious features this admits.
EVIDENCE_DISCOUNT = 2.0
# A cue's value is halved when its expected count in a clean text of the same length equals this.
HALVING_EXPECTATION = 0.1
# Additive smoothing for cue counts in the clean sample: a cue missing from the sample may still occur in clean text.
UNSEEN_COUNT = 0.5
# Words are delimited by non-alphanumeric ASCII characters and by non-ASCII non-word characters.
ASCII_SEPARATORS = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
SENTENCE_END = r"[.!?\n]+"

Terms = Sequence[Sequence[str]]


@dataclass(frozen=True)
class CueFeatures:
    """Cue hashes and the relative frequency of each cue among the distinct words of clean texts."""

    hashes: np.ndarray
    clean_rates: np.ndarray

    def measure(self, texts: pa.Array, weights: np.ndarray) -> SparseRows:
        """Return the length-adjusted cue values of each text's highest-scoring passage under ``weights``."""
        words = _DistinctWords(texts)
        features, text_idx = self._in_passages(words)
        expected_counts = (
            self.clean_rates[features.column]
            * np.bincount(words.row)[text_idx[features.row]]
        )
        features = replace(
            features, value=features.value / (1 + expected_counts / HALVING_EXPECTATION)
        )
        return features.take(
            np.lexsort((-features.times(weights), text_idx))[run_starts(text_idx)]
        )

    def presence(self, texts: pa.Array) -> SparseRows:
        """Return a binary matrix indicating which cues occur in each text."""
        words = _DistinctWords(texts)
        word_idx, cue_idx = self._found_in(words)
        counts = SparseRows.summed(len(texts), words.row[word_idx], cue_idx)
        return replace(counts, value=np.sign(counts.value))

    def _found_in(self, words: _DistinctWords) -> np.ndarray:
        index = pd.Index(self.hashes)
        return np.concatenate(
            [_known(index, *feature_group) for feature_group in words.features()],
            axis=1,
        )

    def _in_passages(self, words: _DistinctWords) -> tuple[SparseRows, np.ndarray]:
        """Return the count of distinct matching words per passage and cue, and each passage's text index."""
        word_idx, cue_idx = self._found_in(words)
        match_idx, position = words.occurrences(word_idx)
        passage_offsets = lengths_to_offsets(
            np.maximum((words.sizes - 1) // PASSAGE_STRIDE, 1)
        )
        low = passage_offsets[words.row[word_idx[match_idx]]]
        high = passage_offsets[words.row[word_idx[match_idx]] + 1] - 1
        containing_passages = np.clip(
            low + position // PASSAGE_STRIDE - [[0], [1]], low, high
        )
        passage_idx, match_idx = np.divmod(
            np.unique(containing_passages << 32 | match_idx), 1 << 32
        )
        return SparseRows.summed(
            passage_offsets[-1], passage_idx, cue_idx[match_idx]
        ), parent_indices(passage_offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: cue features, their weights and the bias (the logit of a text with no cues)."""

    cues: CueFeatures
    weights: np.ndarray
    bias: float


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that any part of ``text`` is toxic.

    Only ``text`` is used, so duplicate rows and nulls in other columns pass through. Empty input gives empty output.
    Null or empty text scores the same as text with no cues. Long texts are not truncated and need about 30 times their
    size in memory. An existing ``score`` column is overwritten.
    """

    def score_block(block: pa.RecordBatch) -> Columns:
        return {
            "score": sigmoid(
                model.cues.measure(block["text"], model.weights).times(model.weights)
                + model.bias
            )
        }

    return extend(documents, score_block, "score double")


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    fairness: float = 1.0,
    identity_terms: Terms = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a model on at most ``max_rows`` ids from ``labels`` (``doc_id``, ``toxic``), sampled by hash.

    ``fairness`` scales the penalty on score changes when ``identity_terms`` are swapped; 0 disables it.
    Feature counting, cue extraction and aggregation of swap effects run in Spark. Only the sparse vectors and sums
    are collected to the driver. ``max_rows`` is the only limit: all cues and swaps in the sample are used.

    Null ids and labels are ignored. An id with conflicting labels is toxic, and an id with several texts uses only
    the lexicographically greatest. If the sample is empty or has no toxic examples, all texts get the same low score.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    with scratch_scope():
        labelled = documents.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        sample = materialize(
            labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        ).rows
        cues = _select_features(sample)
        featurized = map_blocks(
            sample,
            partial(_build_examples, cues=cues),
            f"toxic boolean, {SparseRows.SCHEMA}",
        )
        # Most texts have no cues, so grouping collapses them into one row.
        examples = (
            featurized.groupBy(*featurized.columns)
            .count()
            .orderBy(*featurized.columns)
            .toArrow()
        )
        coupling = _build_coupling_matrix(sample, cues, identity_terms)

    weights, bias = fit_logistic(
        SparseRows.from_arrow(examples),
        examples["toxic"].to_numpy().astype(float),
        examples["count"].to_numpy(),
        replace(coupling, value=fairness * coupling.value / (SWAPS + 1)),
    )
    return ToxicityModel(cues, weights, bias)


def swap_identities(sentence: str, terms: Terms = IDENTITY_TERMS) -> list[str]:
    """Return lowercased counterfactuals: one with identity terms neutralized and ``SWAPS`` with them swapped."""
    term_lookup = {
        term: (group, position)
        for group in terms
        for position, term in enumerate(group)
    }
    tokens = re.split(r"([\W_]+)", sentence.lower())

    def swap_term(term: str, shift: int) -> str:
        group, position = term_lookup[term]
        return group[(position + shift) % len(group)] if shift else NEUTRAL_TERM

    return [
        "".join(
            swap_term(token, shift) if token in term_lookup else token
            for token in tokens
        )
        for shift in range(SWAPS + 1)
    ]


class _DistinctWords:
    """Distinct words per text in a block. ``row`` is each word's text index, ``sizes`` each text's total word count."""

    def __init__(self, texts: pa.Array):
        words = Words.of(
            pc.replace_substring_regex(pc.utf8_lower(texts), OTHER_SEPARATORS, " "),
            ASCII_SEPARATORS,
        )
        row = parent_indices(words.offsets)
        hashes = words.hashes()
        self._words = words
        self._order = stable_argsort(hashes)
        self._borders = np.append(
            np.flatnonzero(run_starts(hashes[self._order], row[self._order])), len(row)
        )
        self._first = self._order[self._borders[:-1]]
        self.row, self.sizes, self._hashes = (
            row[self._first],
            np.diff(words.offsets),
            hashes[self._first],
        )

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield distinct-word indices and feature hashes, first for whole words and then for each prefix length."""
        yield np.arange(len(self.row)), self._hashes.view(np.int64)
        lengths = (self._words.ends - self._words.starts)[self._first]
        prefixes = self._words.read(self._words.starts[self._first], lengths)
        for length in PREFIX_BYTES:
            word_idx = np.flatnonzero(lengths >= length)
            yield word_idx, mix64(prefixes[word_idx] & BYTE_MASKS[length]).view(
                np.int64
            )

    def occurrences(self, word_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each occurrence of the given distinct words, return its index in ``word_idx`` and its text position."""
        counts = np.diff(self._borders)[word_idx]
        parent_idx = parent_indices(lengths_to_offsets(counts))
        positions = self._order[concat_ranges(self._borders[word_idx], counts)]
        return (
            parent_idx,
            positions - self._words.offsets[self.row[word_idx[parent_idx]]],
        )


def _known(
    index: pd.Index, word_idx: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cue_idx = index.get_indexer(features)
    return word_idx[cue_idx >= 0], cue_idx[cue_idx >= 0]


def _count_features(block: pa.RecordBatch) -> Columns:
    """Count each feature in the toxic and the clean texts of a block."""
    words = _DistinctWords(block["text"])
    word_idx, features = map(np.concatenate, zip(*words.features()))
    codes, unique_features = pd.factorize(features)
    is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[words.row[word_idx]]
    counts = {
        "toxic": np.bincount(codes, is_toxic),
        "clean": np.bincount(codes, ~is_toxic),
    }
    is_word = np.bincount(codes[: len(words.row)], minlength=len(unique_features)) > 0
    return {"feature": unique_features, "is_word": is_word, **counts}


def _select_features(sample: DataFrame) -> CueFeatures:
    """Select features overrepresented in toxic texts, using a G-test adjusted for multiple comparisons."""
    toxic, clean = F.col("toxic"), F.col("clean")
    counts = map_blocks(
        sample,
        _count_features,
        "feature bigint, is_word boolean, toxic double, clean double",
    )
    features = materialize(
        counts.groupBy("feature", "is_word").agg(
            F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
        ),
        repeated=F.count_if(toxic + clean > 1),
        toxic_share=(F.sum(toxic) + 1) / (F.sum(toxic + clean) + 2),
        clean_words=F.sum(F.when(F.col("is_word"), clean)),
    )
    toxic_rate = features.measured["toxic_share"] or 0.5
    threshold = log(features.measured["repeated"] + 1) - EVIDENCE_DISCOUNT

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / ((toxic + clean) * expected_rate))
        ).otherwise(0.0)

    log_likelihood_ratio = g_test_term(toxic, toxic_rate) + g_test_term(
        clean, 1 - toxic_rate
    )
    selected = features.rows.where(
        (toxic > (toxic + clean) * toxic_rate) & (log_likelihood_ratio >= threshold)
    )
    cues = selected.toArrow().sort_by("feature")
    clean_word_count = features.measured["clean_words"] or inf
    return CueFeatures(
        cues["feature"].to_numpy(),
        (cues["clean"].to_numpy() + UNSEEN_COUNT) / clean_word_count,
    )


def _build_examples(block: pa.RecordBatch, cues: CueFeatures) -> Columns:
    """Build training examples from each text's passage with the most cues, since no weights are fitted yet."""
    return {
        "toxic": block["toxic"],
        **cues.measure(block["text"], np.ones(len(cues.hashes))).to_arrow(),
    }


def _build_coupling_matrix(
    sample: DataFrame, cues: CueFeatures, terms: Terms
) -> SparseRows:
    """Build the matrix ``C`` such that ``w @ C @ w`` is the sum of squared logit differences over all swaps.

    Swaps only affect the cues of identity terms, so the matrix stays small regardless of the number of swaps.
    """
    deltas = map_blocks(
        sample, partial(_swap_effects, cues=cues, terms=terms), SparseRows.SCHEMA
    )
    entries = F.inline(F.arrays_zip("columns", "entries"))
    pairs = deltas.select("*", entries.alias("row", "left")).select(
        "row", "left", entries.alias("column", "right")
    )
    sums = (
        pairs.groupBy("row", "column")
        .agg(F.sum(F.col("left") * F.col("right")))
        .toArrow()
    )
    return SparseRows.summed(
        len(cues.hashes), *[column.to_numpy() for column in sums.columns]
    )


def _swap_effects(block: pa.RecordBatch, cues: CueFeatures, terms: Terms) -> Columns:
    """Compute the cue differences between each sentence with an identity term and each of its counterfactuals."""
    term_pattern = "|".join(re.escape(term) for group in terms for term in group)
    sentences = pc.split_pattern_regex(block["text"], SENTENCE_END).flatten()
    identity_sentences = sentences.filter(
        pc.match_substring_regex(sentences, rf"(?i)(^|\PL)({term_pattern})($|\PL)")
    )
    counterfactuals = [
        variant
        for sentence in identity_sentences.to_pylist()
        for variant in swap_identities(sentence, terms)
    ]
    originals = identity_sentences.take(
        np.repeat(np.arange(len(identity_sentences)), SWAPS + 1)
    )
    return (
        cues.presence(originals)
        .minus(cues.presence(pa.array(counterfactuals, pa.string())))
        .to_arrow()
    )
