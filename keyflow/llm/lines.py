"""Removing lines that resemble an earlier line of the corpus, by an exact Jaccard join on their words.

Lines with the same words are collapsed first. Each of the others is then compared with its most promising earlier
candidate, since one match is enough to remove it. Only a line that is still in doubt after that is compared with all
its candidates, so neither copies nor near copies turn into all their pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.blocks import Columns, map_blocks, settle
from keyflow.llm.columns import once
from keyflow.llm.documents import IDENTITY, attach, texts_of, unused_name
from keyflow.llm.prefix_filter import (
    all_candidates,
    describe_sets,
    first_candidates,
    frequency_levels,
    tokens_of,
)
from keyflow.llm.sets import HashSets, Jaccard, digests
from keyflow.llm.words import LOWER_CASE, Words
from keyflow.operators.skew import skew_join
from keyflow.sources.scratch import Saved, tidy

ADDRESS = ["doc_id", "line_no"]
OTHER_ADDRESS = ["other_id", "other_line_no"]
LINE = [*ADDRESS, "text_key"]
DIGEST = ["digest", "digest_rest"]
SET = ["size", "prefix", "bitmap", "spread"]
LINE_SCHEMA = (
    "doc_id bigint, line_no int, text_key bigint, digest bigint, digest_rest bigint, "
    "size int, prefix array<int>, bitmap array<bigint>, spread boolean"
)


@tidy
def remove_similar_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every row with the shortened ``text``, its former ``n_lines`` and the numbers of its ``removed_lines``, from 0.

    Lines end at line feeds. One goes if the Jaccard similarity of its set of words, with A-Z lower-cased, reaches
    ``threshold`` with that of any earlier line, removed or not: earlier in its document or under a smaller ``doc_id``.

    Lines without words always stay. A null text stays null and has no lines. Repeated rows are one document and get
    the same result. A row with a null id neither loses lines nor makes others lose any. No rows give none. A task
    needs about 30 times its longest text in memory. Input columns named like the added ones are replaced.
    """
    name = unused_name()
    marked = attach(
        documents,
        similar_lines(documents, threshold),
        F.sort_array(F.collect_set("line_no")),
        name,
    )
    removed = F.coalesce(F.col(name), F.array())
    lines = F.split("text", "\n")

    def rest(all_lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), removed)
        return F.concat_ws("\n", F.transform(kept, lambda number: all_lines[number]))

    text = F.when(F.size(removed) > 0, once(lines, rest)).otherwise(F.col("text"))
    added = {
        "text": text,
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)),
        "removed_lines": removed,
    }
    return marked.withColumns(added).drop(name)


@tidy
def similar_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``line_no`` and ``text_key`` of the lines that ``remove_similar_lines`` removes."""
    texts = texts_of(documents).filter(F.col("doc_id").isNotNull())
    jaccard = Jaccard.at_least(threshold)
    levels = frequency_levels(
        texts.select("text"), lambda block: tokens_of(_words(block["text"]).hashes())
    )
    distinct, copies = _collapse(
        map_blocks(texts, partial(_lines, levels=levels, jaccard=jaccard), LINE_SCHEMA)
    )
    sets = distinct.rows.select(*LINE, *SET)
    prefix_tokens = distinct.measured["prefix_tokens"] or 0

    candidate = F.struct("distance", *OTHER_ADDRESS)
    best = settle(
        first_candidates(sets, prefix_tokens, levels, jaccard)
        .groupBy(*ADDRESS)
        .agg(
            F.min(candidate).alias("best"),
            (F.max("more") | (F.min(candidate) != F.max(candidate))).alias("more"),
        )
        .select(*ADDRESS, "best.*", "more")
    ).rows
    matched = _verified(best, texts, jaccard)

    unproven = (
        best.filter("more")
        .select(*ADDRESS)
        .union(sets.filter("spread").select(*ADDRESS))
    )
    narrow = (
        sets.select(*LINE)
        .join(unproven, ADDRESS, "left_semi")
        .join(matched, LINE, "left_anti")
    )
    doubtful = settle(narrow, lines=F.count("*"))
    if doubtful.measured["lines"]:
        probes = settle(sets.join(doubtful.rows, LINE, "left_semi")).rows
        rest = all_candidates(probes, sets, levels, jaccard).select(
            *ADDRESS, *OTHER_ADDRESS
        )
        matched = matched.union(_verified(settle(rest.distinct()).rows, texts, jaccard))
    return copies.union(matched)


def _words(texts: pa.Array) -> Words:
    return Words.of(texts, LOWER_CASE)


def _lines(block: pa.RecordBatch, levels: np.ndarray, jaccard: Jaccard) -> Columns:
    """A row for each line that has words."""
    words = _words(block["text"])
    line_feeds = np.flatnonzero(words.data == 0x0A)
    offsets = np.append(0, np.searchsorted(words.starts, line_feeds))
    filled = np.flatnonzero(np.diff(offsets))
    offsets = np.append(offsets[filled], offsets[-1])
    hashes = words.hashes()
    first_lines = np.searchsorted(line_feeds, words.text_starts)
    row = np.searchsorted(first_lines, filled, "right") - 1
    return {
        **{name: block[name].take(row) for name in IDENTITY},
        "line_no": filled - first_lines[row],
        **dict(zip(DIGEST, digests(hashes, offsets))),
        **describe_sets(tokens_of(hashes), offsets, levels, jaccard),
    }


def _collapse(all_lines: DataFrame) -> tuple[Saved, DataFrame]:
    """The first line with each choice of words, and the later ones."""
    lines = settle(all_lines)
    grouped = lines.rows.groupBy(*DIGEST).agg(
        F.min(F.struct(*LINE, *SET)).alias("first"), F.count("*").alias("lines")
    )
    distinct = settle(
        grouped.select(*DIGEST, "first.*", "lines"),
        prefix_tokens=F.sum(F.size("prefix")),
    )
    repeated = distinct.rows.filter("lines > 1").select(
        *DIGEST, F.struct(*ADDRESS).alias("first")
    )
    later = skew_join(lines.rows.select(*DIGEST, *LINE), repeated, DIGEST).filter(
        F.struct(*ADDRESS) > F.col("first")
    )
    copies = settle(later.select(*LINE)).rows
    lines.folder.remove()
    return distinct, copies


def _verified(pairs: DataFrame, texts: DataFrame, jaccard: Jaccard) -> DataFrame:
    """The later lines of those pairs whose words really are similar."""

    def compare(block: pa.RecordBatch) -> Columns:
        later, earlier = (
            HashSets.of(words.hashes(), words.offsets)
            for words in map(_words, block.columns[-2:])
        )
        similar = later.similar_to(earlier, jaccard)
        return {name: block[name].filter(similar) for name in LINE}

    def pick(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda n: F.struct(n.alias("line_no"), F.get(lines, n).alias("line")),
        )

    addresses = pairs.select(*ADDRESS).union(pairs.select(*OTHER_ADDRESS))
    holders = texts.join(
        addresses.groupBy("doc_id").agg(F.collect_set("line_no").alias("wanted")),
        "doc_id",
    )
    lines = settle(
        holders.select(
            *IDENTITY, F.inline(once(F.split("text", "\n"), pick))
        ).distinct()
    )
    others = lines.rows.select(*ADDRESS, "line").toDF(*OTHER_ADDRESS, "other_line")
    both = (
        skew_join(pairs, others, OTHER_ADDRESS)
        .join(lines.rows, ADDRESS)
        .select(*LINE, "line", "other_line")
    )
    matched = settle(
        map_blocks(both, compare, "doc_id bigint, line_no int, text_key bigint")
    ).rows
    lines.folder.remove()
    return matched
