"""Removing passages of benchmark items from training text.

The normalized words of the items make a generalized suffix automaton. Every document is streamed through it, which
gives the longest match at each word, and matches that reach the length limit or the coverage limit are cut out.
Words are compared as they are, never by a hash.

Tasks build one automaton for each *shard* of the items, and one at a time is broadcast. A shard costs one scan of
the documents and no shuffle; only the few matches of earlier shards are joined to the last scan.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.arrays import (
    as_records,
    joined_intervals,
    offsets_of,
    owners_of,
    portions,
    ranges,
)
from keyflow.llm.blocks import Columns, arrow_schema, extend, map_blocks, settle
from keyflow.llm.documents import IDENTITY, attach, texts_of, unused_name
from keyflow.llm.suffix_automaton import SuffixAutomaton
from keyflow.llm.words import LETTERS_AND_DIGITS, Words
from keyflow.sources.scratch import read_together, tidy

# Building a shard takes about 100 times its text in memory, and its broadcast about 12 times.
SHARD_BYTES = 4 << 20
PAIRS_AT_ONCE = 1 << 21
SPANS = "array<struct<start: bigint, length: bigint>>"
AUTOMATON_TABLES = [field.name for field in fields(SuffixAutomaton)]


@tidy
def remove_benchmark_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    coverage: float = 1.0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """``documents`` without the stretches that they share with an item of ``benchmark`` (``item_id``, ``text``).

    A stretch goes if it has ``window`` words, or the share ``coverage`` of the item's words. A word is a run of
    digits, letters and non-ASCII characters, with A-Z lower-cased. What is left of ``text`` is unchanged. Added are
    ``n_words``, the ``spans`` that went (word numbers from 0) with their ``n_hit`` words, the ``longest_match`` among
    them with a single item, and the sorted, distinct ``item_ids`` that they come from.

    A null or empty text has no words, on either side, and stays as it is. Each document row is judged by its text
    alone, so repeated rows and null ids all stay. Items that share an id are listed once, and one with a null id
    removes words without being listed. No documents give no rows; no items leave all texts alone. A task needs about
    40 times its longest document in memory. Input columns with the names of the added ones are replaced.
    """
    if window < 1 or not 0 < coverage <= 1:
        raise ValueError(
            f"window must be positive and coverage in (0, 1], not {window} and {coverage}"
        )
    id_type = benchmark.select("item_id").dtypes[0][1]
    shards, count = _build_shards(benchmark, id_type, window, coverage, shard_bytes)

    def shard(number: int) -> Broadcast:
        # As plain Arrow data, which an executor can unpickle without having this package.
        row = shards.filter(F.col("shard") == number).drop("shard")
        return documents.sparkSession.sparkContext.broadcast(row.toArrow())

    earlier = unused_name()
    found = f"spans {SPANS}, longest_match bigint, item_ids array<{id_type}>"
    if count > 1:
        findings = []
        for number in range(1, count):
            matcher = shard(number)
            schema = f"doc_id bigint, text_key bigint, {found}"
            findings.append(
                settle(
                    map_blocks(
                        texts_of(documents), partial(_findings, shard=matcher), schema
                    )
                )
            )
            matcher.destroy()
        of_all_shards = F.collect_set(F.struct("spans", "longest_match", "item_ids"))
        documents = attach(documents, read_together(findings), of_all_shards, earlier)
    cut = partial(_cut_matches, shard=shard(0), earlier=earlier)
    return extend(
        documents, cut, f"text string, n_words bigint, n_hit bigint, {found}"
    ).drop(earlier)


@dataclass(frozen=True)
class _Shard:
    """The automaton of some items, and their *windows*: the shortest stretches that must go.

    A window is a state and a length, packed into one number; ``windows`` holds them in order. The items that have
    window ``w`` are ``holders[holder_offsets[w]:holder_offsets[w + 1]]``, as places in ``item_ids``.
    """

    vocabulary: pa.Array
    item_ids: pa.Array
    automaton: SuffixAutomaton
    windows: np.ndarray
    holder_offsets: np.ndarray
    holders: np.ndarray
    inherited: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _Shard:
        """A view of the shard in a table of at most one row."""
        row = {
            f.name: (
                table[f.name][0].values if table else pa.array([], f.type.value_type)
            )
            for f in table.schema
        }
        automaton = SuffixAutomaton(
            *[row.pop(name).to_numpy() for name in AUTOMATON_TABLES]
        )
        vocabulary = row.pop("vocabulary")
        item_ids = row.pop("item_ids")
        return cls(
            vocabulary,
            item_ids,
            automaton,
            **{name: values.to_numpy() for name, values in row.items()},
        )

    def matches(self, words: Words) -> _Matches:
        """Where windows occur in a block of texts."""
        tokens = pc.index_in(words.spelled(), self.vocabulary).fill_null(-1).to_numpy()
        starts, lengths = _known_stretches(
            tokens, words.offsets, (self.windows & 0xFFFFFFFF).min(initial=2**31)
        )
        places = ranges(starts, lengths)
        states, matched = self.automaton.read(tokens[places], offsets_of(lengths))
        window = self._longest_window(states, matched)
        ends, matched, window = (
            values[window >= 0] for values in (places + 1, matched, window)
        )

        rows = np.searchsorted(words.offsets, ends) - 1
        longest = np.zeros(len(words.offsets) - 1, np.int64)
        np.maximum.at(longest, rows, matched)
        item_rows, items = self._items(rows, window)
        return _Matches(
            ends - (self.windows[window] & 0xFFFFFFFF),
            ends,
            longest,
            item_rows,
            self.item_ids.take(items),
        )

    def _longest_window(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The number of the longest window that each stretch ends with, or -1."""
        place = np.searchsorted(self.windows, states << 32 | lengths, "right") - 1
        return np.where(
            (place >= 0) & (self.windows[place] >> 32 == states),
            place,
            self.inherited[states],
        )

    def _items(
        self, rows: np.ndarray, window: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of a row and an item that has the row's window, or a shorter one at its end."""
        pairs = np.zeros(0, np.int64)
        while len(rows):
            rows, window = np.divmod(np.unique(rows << 32 | window), 1 << 32)
            first = self.holder_offsets[window]
            counts = self.holder_offsets[window + 1] - first
            # An instruction that thousands of items share must not be multiplied out for a whole block.
            parts = [
                np.unique(
                    np.repeat(rows[part], counts[part]) << 32
                    | self.holders[ranges(first[part], counts[part])]
                )
                for part in portions(counts, PAIRS_AT_ONCE)
            ]
            pairs = np.unique(np.concatenate([pairs, *parts]))
            shorter = self._longest_window(
                *np.divmod(self.windows[window] - 1, 1 << 32)
            )
            rows, window = rows[shorter >= 0], shorter[shorter >= 0]
        return np.divmod(pairs, 1 << 32)


@dataclass(frozen=True)
class _Matches:
    """Stretches of the words of a block, the ``longest`` match of each text, and pairs of a text and an item."""

    starts: np.ndarray
    ends: np.ndarray
    longest: np.ndarray
    item_rows: np.ndarray
    item_ids: pa.Array

    def with_findings(self, findings: pa.Array, words: Words) -> _Matches:
        """Add a list of findings for each text."""
        rows = pc.list_parent_indices(findings).to_numpy()
        found = findings.flatten()
        spans = found.field("spans")
        item_ids = found.field("item_ids")
        starts = (
            words.offsets[rows[pc.list_parent_indices(spans)]]
            + spans.flatten().field("start").to_numpy()
        )
        longest = self.longest.copy()
        np.maximum.at(longest, rows, found.field("longest_match").to_numpy())
        return _Matches(
            np.append(self.starts, starts),
            np.append(self.ends, starts + spans.flatten().field("length").to_numpy()),
            longest,
            np.append(self.item_rows, rows[pc.list_parent_indices(item_ids)]),
            pa.concat_arrays([self.item_ids, item_ids.flatten()]),
        )

    def spans(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, first word and end of each unbroken stretch of words that go."""
        # Half a word more joins stretches that touch, except across the end of a text.
        within = self.ends < words.offsets[np.searchsorted(words.offsets, self.ends)]
        starts, ends = joined_intervals(2 * self.starts, 2 * self.ends + within)
        return np.searchsorted(words.offsets, ends // 2) - 1, starts // 2, ends // 2

    def findings(self, words: Words) -> Columns:
        """``spans``, ``longest_match`` and ``item_ids`` of each text."""
        (rows, starts, ends), borders = self.spans(words), np.arange(len(words.offsets))
        spans = {"start": starts - words.offsets[rows], "length": ends - starts}
        pairs = pa.table({"row": self.item_rows, "id": self.item_ids}).drop_null()
        items = (
            pairs.group_by(["row", "id"])
            .aggregate([])
            .sort_by([("row", "ascending"), ("id", "ascending")])
        )
        item_offsets = np.searchsorted(items["row"].to_numpy(), borders).astype(
            np.int32
        )
        return {
            "spans": as_records(spans, np.searchsorted(rows, borders)),
            "longest_match": pa.array(self.longest),
            "item_ids": pa.ListArray.from_arrays(
                item_offsets, items["id"].combine_chunks()
            ),
        }


def _build_shards(
    benchmark: DataFrame, id_type: str, window: int, coverage: float, shard_bytes: int
) -> tuple[DataFrame, int]:
    """One row for each shard that has items, and the number of shards. Items are dealt to them by hash."""
    distinct = (
        benchmark.select("item_id", F.col("text").cast("string"))
        .filter(F.col("text") != "")
        .distinct()
    )
    items = settle(distinct, size=F.sum(F.octet_length("text")))
    count = max(ceil((items.measured["size"] or 0) / shard_bytes), 1)
    tables = {
        "vocabulary": "binary",
        "item_ids": id_type,
        "windows": "bigint",
        "holder_offsets": "int",
    }
    tables |= dict.fromkeys(["holders", "inherited", *AUTOMATON_TABLES], "int")
    schema = ", ".join(
        ["shard bigint", *[f"{name} array<{kind}>" for name, kind in tables.items()]]
    )
    types = arrow_schema(schema)

    def build(shard):
        lists = {
            name: pa.array(values)
            for name, values in _index_items(shard, window, coverage).items()
        }
        row = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in lists.items()
        }
        return pa.table({"shard": shard["shard"][:1], **row}, types)

    dealt = items.rows.withColumn(
        "shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    )
    return (
        settle(
            dealt.repartition(count, "shard")
            .groupBy("shard")
            .applyInArrow(build, schema)
        ).rows,
        count,
    )


def _index_items(items: pa.Table, window: int, coverage: float) -> Columns:
    """The tables of a ``_Shard``."""
    words = Words.of(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
    encoded = words.spelled().dictionary_encode()
    tokens, item, sizes = (
        encoded.indices.to_numpy(),
        owners_of(words.offsets),
        np.diff(words.offsets),
    )
    automaton = SuffixAutomaton.of(tokens, words.offsets)

    needed = np.clip(np.ceil(np.round(coverage * sizes, 9)), 1, window).astype(
        np.int64
    )[item]
    states, seen = automaton.read(tokens, words.offsets)
    states, needed, item = (values[seen >= needed] for values in (states, needed, item))
    windows, number = np.unique(
        automaton.shortened(states, needed) << 32 | needed, return_inverse=True
    )
    held, holders = np.divmod(np.unique(number << 32 | item), 1 << 32)
    longest_own = np.full(len(automaton.link), -1)
    np.maximum.at(longest_own, windows >> 32, np.arange(len(windows)))
    return {
        "vocabulary": encoded.dictionary,
        "item_ids": items["item_id"].combine_chunks(),
        "windows": windows,
        "holder_offsets": np.searchsorted(held, np.arange(len(windows) + 1)),
        "holders": holders,
        "inherited": automaton.nearest_marked(longest_own),
        **vars(automaton),
    }


def _known_stretches(
    tokens: np.ndarray, offsets: np.ndarray, shortest: int
) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of at least ``shortest`` benchmark words within a text.

    Any other word sends the automaton back to its start, so nothing else can hold a window.
    """
    known = tokens >= 0
    is_border = np.diff(known, prepend=False, append=False)
    is_border[offsets] = True
    borders = np.flatnonzero(is_border)
    starts, lengths = borders[:-1], np.diff(borders)
    long_enough = known[starts] & (lengths >= shortest)
    return starts[long_enough], lengths[long_enough]


def _findings(block: pa.RecordBatch, shard: Broadcast) -> Columns:
    words = Words.of(block["text"], LETTERS_AND_DIGITS)
    matches = _Shard.of(shard.value).matches(words)
    columns = {name: block[name] for name in IDENTITY} | matches.findings(words)
    return {
        name: values.filter(matches.longest > 0) for name, values in columns.items()
    }


def _cut_matches(block: pa.RecordBatch, shard: Broadcast, earlier: str) -> Columns:
    words = Words.of(block["text"], LETTERS_AND_DIGITS)
    matches = _Shard.of(shard.value).matches(words)
    if earlier in block.schema.names:
        matches = matches.with_findings(block[earlier], words)
    rows, starts, ends = matches.spans(words)
    return {
        "text": words.cut_from(
            block["text"], words.starts[starts], words.ends[ends - 1]
        ),
        "n_words": np.diff(words.offsets),
        "n_hit": np.bincount(rows, ends - starts, len(block)).astype(np.int64),
        **matches.findings(words),
    }
