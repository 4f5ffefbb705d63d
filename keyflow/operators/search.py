"""Case-insensitive substring search for a single term or a table of terms.

In a *LIKE* search, ``%`` matches any sequence of characters, ``_`` matches one character, and text is uppercased.
A *literal* search has no wildcards, and text is lowercased. In both modes, each column is searched
independently, nulls never match, and an empty term matches all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions import text
from keyflow.functions.literals import collection_literal
from keyflow.operators.relational import count_occurrences
from keyflow.operators.skew import skew_join
from keyflow.sources.scratch import MaterializedResult, save

TERM = "term"
LISTED_TERMS = 256
GRAM_SIZES = (16, 8, 4, 2, 1)


def normalize_search_term(raw_term: Column | str, like: bool) -> Column:
    """Strip and case-fold a search term, replacing null with an empty string."""
    return _fold_case(F.coalesce(text.strip(raw_term), F.lit("")), like)


def search_like(rows: DataFrame, columns: Sequence[str], term: str | None) -> DataFrame:
    """Return the rows that match ``term`` in a LIKE search."""
    normalized = normalize_search_term(F.lit(term), like=True)
    return rows.filter(
        _matches_term(
            [_fold_case(name, like=True) for name in columns],
            normalized,
            _like_regex(normalized),
        )
    )


def search_contains(
    rows: DataFrame, columns: Sequence[str], term: str | None, strip: bool = True
) -> DataFrame:
    """Return the rows that contain ``term`` as a literal substring."""
    normalized = (
        normalize_search_term(F.lit(term), like=False)
        if strip
        else F.lower(F.lit(term or ""))
    )
    return rows.filter(
        _matches_term(
            [_fold_case(name, like=False) for name in columns], normalized, F.lit(None)
        )
    )


class TermIndex:
    """Searches for many terms in one scan.

    Any match must contain the term's longest wildcard-free substring. For up to ``LISTED_TERMS`` terms, these
    substrings are inlined in the query plan and checked directly. Beyond that, each term is indexed by the byte
    n-gram of its substring shared by the fewest other terms, and rows are joined to terms on their n-grams.
    """

    def __init__(self, terms: DataFrame, like: bool):
        self._like = like
        literals = F.split(TERM, "[%_]") if like else F.array(TERM)
        with_lengths = F.transform(
            literals,
            lambda literal: F.struct(F.octet_length(literal), literal.alias("text")),
        )
        parsed_terms = (
            terms.select(TERM)
            .distinct()
            .withColumns(
                {
                    "_piece": F.array_max(with_lengths)["text"],
                    "_regex": F.when(F.lit(like), _like_regex(F.col(TERM))),
                }
            )
        )
        self._listed = [row.asDict() for row in parsed_terms.take(LISTED_TERMS + 1)]
        self._filed = (
            _build_ngram_index(parsed_terms)
            if len(self._listed) > LISTED_TERMS
            else None
        )

    def match(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return each row once per ``term`` that matches any of its ``columns``."""
        folded_cols = {
            f"_folded_{name}": _fold_case(name, self._like) for name in columns
        }
        texts = rows.withColumns(folded_cols).withColumn(
            "_text", F.concat_ws("", *folded_cols)
        )
        is_match = _matches_term(
            [F.col(name) for name in folded_cols], F.col(TERM), F.col("_regex")
        )
        return self._candidates(texts).filter(is_match).select(TERM, *rows.columns)

    def _candidates(self, texts: DataFrame) -> DataFrame:
        if self._filed is None:
            terms = collection_literal(
                self._listed,
                f"array<struct<{TERM}: string, _piece: string, _regex: string>>",
            )
            candidate_terms = F.filter(
                terms, lambda term: F.contains("_text", term["_piece"])
            )
            return texts.withColumn("_near", candidate_terms).select(
                "*", F.inline_outer("_near")
            )
        ngrams = F.concat(
            *[
                _hash_ngrams("_text", F.lit(size))
                for size in sorted(self._filed.measured["sizes"])
            ]
        )
        probes = texts.withColumn("_text", F.col("_text").cast("binary")).withColumn(
            "_grams", F.array_distinct(ngrams)
        )
        probes = probes.withColumn("_gram", F.explode_outer("_grams")).drop(
            "_text", "_grams"
        )
        return skew_join(probes, self._filed.rows, "_gram")


def _build_ngram_index(terms: DataFrame) -> MaterializedResult:
    size = F.coalesce(
        *[F.when(F.length("_piece") >= size, size) for size in GRAM_SIZES], F.lit(0)
    )
    ngrams = terms.withColumn("_piece", F.col("_piece").cast("binary")).select(
        TERM,
        "_regex",
        size.alias("_size"),
        F.explode(F.array_distinct(_hash_ngrams("_piece", size))).alias("_gram"),
    )
    with_counts = skew_join(
        ngrams, count_occurrences(ngrams.select("_gram"), "_sharers"), "_gram"
    )
    rarest_ngram = F.min_by("_gram", F.struct("_sharers", "_gram")).alias("_gram")
    return save(
        with_counts.groupBy(TERM, "_regex", "_size").agg(rarest_ngram),
        sizes=F.collect_set("_size"),
    )


def _fold_case(value: Column | str, like: bool) -> Column:
    return F.upper(value) if like else F.lower(value)


def _hash_ngrams(column: str, size: Column) -> Column:
    """Hash every n-gram of ``size`` bytes. Size 0 yields the empty n-gram, which matches every row."""
    last_start = F.when(size == 0, 1).otherwise(
        F.greatest(F.length(column) - size + 1, F.lit(1))
    )
    return F.transform(
        F.sequence(F.lit(1), last_start),
        lambda start: F.xxhash64(F.substr(column, start, size)),
    )


def _like_regex(term: Column) -> Column:
    """Convert a LIKE term to a regular expression, or return null if it has no wildcards.

    Substrings between percent signs become atomic groups to prevent catastrophic backtracking.
    """
    escaped = F.translate(
        F.regexp_replace(term, r"[\p{Punct}&&[^%_]]", r"\\$0"), "_", "."
    )
    regex = F.concat(
        F.lit(r"(?s)\A(?>.*?"), F.regexp_replace(escaped, "%+", ")(?>.*?"), F.lit(")")
    )
    return F.when(term.rlike("[%_]"), regex)


def _matches_term(values: Sequence[Column], term: Column, regex: Column) -> Column:
    predicates = [
        F.when(regex.isNull(), value.contains(term)).otherwise(F.rlike(value, regex))
        for value in values
    ]
    return reduce(or_, predicates, term == "")
