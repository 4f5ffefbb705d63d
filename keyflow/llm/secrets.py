"""Detect credentials in text with regex and entropy rules, using Spark built-in functions and no shuffle."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from math import floor, log2
from string import ascii_letters, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.literals import collection_literal
from keyflow.llm.columns import evaluate_once

# Long candidates, such as embedded images, are scanned in chunks, stopping at the first high-entropy chunk.
WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class PatternRule:
    """Finds leftmost, non-overlapping Java regex matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def spans(self, text: Column) -> Column:
        def meets_min_length(match: Column) -> Column:
            return (
                F.length(F.regexp_extract(match["value"], self.pattern, self.group))
                >= self.min_length
            )

        return F.filter(_find_matches(text, self.pattern), meets_min_length)


@dataclass(frozen=True)
class EntropyRule:
    """Finds runs of ``alphabet`` characters in which some sliding ``window`` has at least ``min_bits`` of entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    def spans(self, text: Column, allowed: Sequence[str]) -> Column:
        def has_high_entropy(chunk: Column) -> Column:
            # Entropy is at most log2(n) bits for n distinct characters, so padding can skip the full calculation.
            has_enough_symbols = F.size(F.array_distinct(F.split(chunk, ""))) >= floor(
                2**self.min_bits
            )
            return has_enough_symbols & (self.peak_entropy(chunk) >= self.min_bits)

        def is_secret(match: Column) -> Column:
            is_allowlisted = match["value"].rlike(
                "|".join(f"(?:{pattern})" for pattern in allowed) or "(?!)"
            )
            chunk_pattern = f"(?=(.{{{self.window},{WINDOW_BATCH_SIZE + self.window - 1}}})).{{1,{WINDOW_BATCH_SIZE}}}"
            overlapping_chunks = F.regexp_extract_all(
                match["value"], F.lit(chunk_pattern), 1
            )
            return ~is_allowlisted & F.exists(overlapping_chunks, has_high_entropy)

        return F.filter(
            _find_matches(text, f"[{re.escape(self.alphabet)}]{{{self.window},}}"),
            is_secret,
        )

    def peak_entropy(self, candidate: Column) -> Column:
        """Return the maximum Shannon entropy, in bits per character, over all sliding windows of ``candidate``.

        A window of w characters has entropy log2(w) - S / w, where S sums c * log2(c) over its character counts.
        Each step changes two counts, so S is updated with two table lookups. The window starts filled with symbol 0.
        """
        terms = [count * log2(max(count, 1)) for count in range(self.window + 2)]
        term_deltas = collection_literal(
            [after - before for before, after in zip(terms, terms[1:])], "array<double>"
        )
        initial_state = F.struct(
            collection_literal(
                [self.window] + [0] * len(self.alphabet), "array<int>"
            ).alias("counts"),
            F.lit(terms[self.window]).alias("total"),
            F.lit(terms[self.window]).alias("lowest"),
        )

        def slide_window(state: Column, step: Column) -> Column:
            incoming = step["enters"]
            outgoing = step["leaves"]
            counts = state["counts"]
            delta = F.when(
                incoming != outgoing,
                term_deltas[counts[incoming]] - term_deltas[counts[outgoing] - 1],
            ).otherwise(0.0)
            is_full = counts[0] <= 1
            return F.struct(
                F.transform(
                    counts,
                    lambda count, symbol: count
                    + (symbol == incoming).cast("int")
                    - (symbol == outgoing).cast("int"),
                ),
                state["total"] + delta,
                F.least(state["lowest"], F.when(is_full, state["total"] + delta)),
            ).cast("struct<counts: array<int>, total: double, lowest: double>")

        def build_steps(symbols: Column) -> Column:
            def build_step(symbol: Column, index: Column) -> Column:
                outgoing = F.coalesce(F.get(symbols, index - self.window), F.lit(0))
                return F.struct(symbol.alias("enters"), outgoing.alias("leaves"))

            return F.transform(symbols, build_step)

        symbols = F.transform(
            F.split(candidate, ""),
            lambda character: F.instr(F.lit(self.alphabet), character),
        )
        return (
            log2(self.window)
            - F.aggregate(
                evaluate_once(symbols, build_steps), initial_state, slide_window
            )["lowest"]
            / self.window
        )


# Match credential assignments, cloud access key IDs and long hexadecimal strings.
PATTERN_RULES = (
    PatternRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    PatternRule("access", "AKIA[A-Z0-9]{14,}"),
    PatternRule("hex", "[0-9a-f]{16,}"),
)
# Random windows average 3.4 bits in hexadecimal and 4.25 bits in Base64.
ENTROPY_RULES = (
    EntropyRule("hex_entropy", hexdigits, 20, 3.0),
    EntropyRule("base64_entropy", ascii_letters + digits + "+/_-", 24, 4.0),
)
# Common false positives of the entropy rules: words, identifiers and paths; UUIDs; placeholders; alphabets.
ALLOWLIST_PATTERNS = (
    r"^(?:[A-Z]?[a-z]{2,}+|(?<![A-Za-z])[0-9]++|[/_-])++$",
    r"^[A-Z_-]+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|sample|dummy|placeholder|changeme",
    r"(?i)abcdefgh|01234567",
)


def scan_secrets(
    documents: DataFrame,
    patterns: Sequence[PatternRule] = PATTERN_RULES,
    entropies: Sequence[EntropyRule] = ENTROPY_RULES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Add a ``secrets`` array of ``(kind, start, end)`` spans, with zero-based, end-exclusive code point offsets.

    Spans are sorted by start, then by rule order, and may overlap. Entropy rules skip candidates that contain a match
    of any ``allowed`` pattern; matches of ``patterns`` are always reported.
    Null or empty text has no spans. Every row, including duplicates, is scanned independently and in full, regardless
    of its other columns. Empty input returns no rows. An existing ``secrets`` column is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans_by_rule = [rule.spans(text) for rule in patterns] + [
        rule.spans(text, allowed) for rule in entropies
    ]
    kinds = collection_literal(
        [rule.kind for rule in (*patterns, *entropies)], "array<string>"
    )

    def tag_spans(rule_idx: int, spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.array(span["start"], F.lit(rule_idx), span["end"])
        )

    def to_secret_struct(span: Column) -> Column:
        return F.struct(
            kinds[span[1]].alias("kind"), span[0].alias("start"), span[2].alias("end")
        )

    sorted_spans = F.sort_array(
        F.concat(
            *[
                tag_spans(rule_idx, spans)
                for rule_idx, spans in enumerate(spans_by_rule)
            ]
        )
    )
    return documents.withColumn("secrets", F.transform(sorted_spans, to_secret_struct))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return ``(value, start, end)`` for each match. End offsets are cumulative sums of gap and match lengths."""

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(
            F.split(F.when(F.size(values) > 0, text).otherwise(""), pattern),
            1,
            F.size(values),
        )
        ends = evaluate_once(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            _prefix_sums,
        )
        return F.zip_with(values, ends, build_span)

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            value.alias("value"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with doubling strides. Appending the totals one at a time would take quadratic time."""

    def add_stride(totals: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            totals,
            lambda total, index: total
            + F.coalesce(F.get(totals, index - stride), F.lit(0)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int")),
        numbers,
        add_stride,
    )
