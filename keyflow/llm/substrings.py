"""Removing repeated passages by compacting the De Bruijn graph of a corpus.

Every run of k words is an *edge* from the node of its first k - 1 words to the node of its last k - 1 words, and a
document is a walk along such edges. An edge is named by its *source coordinates*: the earliest document that walks
it and the position there.

1. Fingerprints of all edges are grouped, which gives the source of every repeated edge.
2. Joins compact repeated edges into paths. A node is inside a path if the walk and its source both enter and leave
   it together; where the two branch, a path ends. A passage of any length is then one row.
3. The words at both coordinates of each path are compared, so a fingerprint alone never removes anything.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.arrays import (
    as_binary,
    mix,
    offsets_of,
    owners_of,
    run_starts,
    runs,
    stable_order,
)
from keyflow.llm.blocks import (
    Columns,
    Entries,
    Parcels,
    bucket_of,
    extend,
    map_blocks,
    regroup,
    settle,
)
from keyflow.llm.columns import bit_set
from keyflow.llm.documents import IDENTITY, attach, texts_of, unused_name
from keyflow.llm.words import Words, byte_mask
from keyflow.operators.skew import skew_join
from keyflow.sources.scratch import tidy

# A fingerprint only has to tell apart the edges of one bucket, and most of them.
FINGERPRINT_BITS = 32
BYTES_PER_WORD = 6
SPANS_PER_ROW = 100_000
WALK = ("doc_id", "source_id", "shift")
SPAN = ("doc_id", "position", "edges")


@tidy
def remove_repeated_spans(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word in a run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    All runs are judged on the input. Returns every row with the shortened ``text``, ``n_words`` (before) and
    ``n_removed``. A word goes together with the white space after it; the rest of the layout stays.

    A null text stays null and has no words; a text shorter than the window is unchanged. Rows with the same id
    remove nothing from each other. A row with a null id neither loses words nor makes others lose any. No rows give
    none. A task needs about 30 times its longest text in memory. Input columns named like the added ones are replaced.
    """
    if window < 1:
        raise ValueError(f"A window has at least one word, not {window}")
    name = unused_name()
    marked = attach(
        documents,
        repeated_spans(documents, window),
        F.collect_set(F.struct("position", "edges")),
        name,
    )
    cut = partial(_cut_spans, spans=name, window=window)
    return extend(marked, cut, "text string, n_words bigint, n_removed bigint").drop(
        name
    )


@tidy
def repeated_spans(documents: DataFrame, window: int = 13) -> DataFrame:
    """The verified repeats: from word ``position`` on, a document shares ``edges`` windows with ``source_id``.

    A window that a document holds several times is listed where it first occurs.
    """
    texts = texts_of(documents).filter(F.col("doc_id").isNotNull())
    paths = settle(_compact(_repeated_edges(texts, window))).rows
    source_span = (F.col("source_id"), F.col("source_position"), F.col("edges"))
    digests = _span_digests(
        texts, paths.select(*SPAN).union(paths.select(*source_span)), window
    )
    at_source = (
        digests.select(*SPAN, "digest")
        .distinct()
        .toDF("source_id", "source_position", "edges", "digest")
    )
    checked = settle(
        skew_join(
            paths.join(digests, list(SPAN)),
            at_source.selectExpr("*", "true same"),
            at_source.columns,
            "left",
        ),
        failed=F.count_if(F.col("same").isNull()),
    )
    columns = (*IDENTITY, "position", "edges", "source_id")
    verified = checked.rows.filter("same").select(*columns)
    if checked.measured["failed"]:
        failed = checked.rows.filter(F.col("same").isNull())
        suspects = failed.select(*SPAN).union(failed.select(*source_span))
        verified = verified.union(_sort_out(texts, suspects, window).select(*columns))
    return verified.filter(F.col("source_id") < F.col("doc_id"))


def _repeated_edges(texts: DataFrame, window: int) -> DataFrame:
    """One row per step along a repeated edge. ``shift`` leads from its position to that in the source."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return regroup(
        texts.sortWithinPartitions(*IDENTITY).select("doc_id", "text"),
        partial(_edges, window=window),
        ("fingerprint", "doc_id", "position"),
        size // BYTES_PER_WORD,
        _find_sources,
        "doc_id bigint, source_id bigint, shift int, position int",
    )


def _edges(block: pa.RecordBatch, buckets: int, window: int) -> Parcels:
    """The edges of a block. However frequent one is, only its earliest document here goes to its bucket.

    Later documents need no earlier source than that one, and meet it under a fingerprint salted with its id.
    """
    block = block.sort_by("doc_id")
    hashes, offsets = Words.of(block["text"]).ngrams(window)
    order = stable_order(hashes)
    edge = hashes[order]
    row = owners_of(offsets)[order]
    doc_id = block["doc_id"].to_numpy()[row]
    position = order - offsets[row]
    new = np.flatnonzero(run_starts(edge, row))
    new = new[run_starts(edge[new], doc_id[new], position[new])]
    edge = edge[new]
    doc_id = doc_id[new]
    position = position[new]

    first, walks = runs(edge)
    earliest = np.flatnonzero(doc_id == doc_id[first])
    shared = np.flatnonzero(walks > 1)
    keys = np.concatenate(
        [edge[earliest], mix(edge[shared] + mix(doc_id[first[shared]]))]
    )
    sent = np.concatenate([earliest, shared])
    entries = {
        "fingerprint": keys >> (64 - FINGERPRINT_BITS),
        "doc_id": doc_id[sent],
        "position": position[sent],
    }
    yield bucket_of(keys, buckets), entries


def _find_sources(entries: Entries) -> Columns:
    order = stable_order(mix(entries["fingerprint"]))
    repeated = order[runs(entries["fingerprint"][order])[1] > 1]
    columns = [
        entries[name][repeated] for name in ("position", "doc_id", "fingerprint")
    ]
    order = np.lexsort(columns)
    position, doc_id, fingerprint = (column[order] for column in columns)
    source = runs(fingerprint)[0]
    steps = {
        "doc_id": doc_id,
        "source_id": doc_id[source],
        "shift": position[source] - position,
        "position": position,
    }
    later = (steps["source_id"] != doc_id) | (steps["shift"] != 0)
    return {name: column[later] for name, column in steps.items()}


def _compact(steps: DataFrame) -> DataFrame:
    """The longest paths on which a walk does not branch off from its source.

    Node n of a walk lies between its edges n - 1 and n. A row holds 64 nodes as bits: those that a repeated edge
    leaves, and those that one enters. Joining the two shows where paths begin and end; a second join pairs them up.
    """
    stretch = F.shiftright("position", 6).alias("stretch")
    leaving = steps.groupBy(*WALK, stretch).agg(
        bit_set(F.col("position")).alias("leaves")
    )
    carried = leaving.select(
        *WALK, F.col("stretch") + 1, F.shiftrightunsigned("leaves", 63)
    )
    nodes = leaving.join(
        carried.toDF(*WALK, "stretch", "carry"), [*WALK, "stretch"], "full"
    ).fillna(0)
    leaves = F.col("leaves")
    enters = F.shiftleft("leaves", 1).bitwiseOR(F.col("carry"))

    junctions = nodes.select(
        "*", F.explode(_set_bits(leaves.bitwiseXOR(enters))).alias("bit")
    ).select(*WALK, (F.col("stretch") * 64 + F.col("bit")).alias("node"))
    # Along a walk, beginnings and ends take turns.
    numbered = junctions.withColumn(
        "turn", F.row_number().over(Window.partitionBy(*WALK).orderBy("node"))
    )
    heads = numbered.filter(F.col("turn") % 2 == 1).withColumnRenamed(
        "node", "position"
    )
    paths = heads.join(numbered.withColumn("turn", F.col("turn") - 1), [*WALK, "turn"])
    return paths.select(
        "doc_id",
        "position",
        (F.col("node") - F.col("position")).alias("edges"),
        "source_id",
        (F.col("position") + F.col("shift")).alias("source_position"),
    )


def _set_bits(mask: Column) -> Column:
    return F.when(
        mask != 0,
        F.filter(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit(mask, bit) == 1),
    )


def _span_digests(texts: DataFrame, spans: DataFrame, window: int) -> DataFrame:
    """A digest of the words of each span. A much-copied text gets its many spans in several rows."""
    number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("position", "edges")
    )
    parts = spans.distinct().withColumn("part", F.floor(number / SPANS_PER_ROW))
    wanted = parts.groupBy("doc_id", "part").agg(
        F.collect_list(F.struct("position", "edges")).alias("spans")
    )
    schema = "doc_id bigint, text_key bigint, position int, edges int, digest binary"
    return settle(
        map_blocks(
            texts.join(wanted, "doc_id"), partial(_digest, window=window), schema
        ).distinct()
    ).rows


def _unnest(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, position and number of edges of every span."""
    counts = pc.list_value_length(spans).fill_null(0).to_numpy()
    flat = spans.flatten()
    return (
        owners_of(offsets_of(counts)),
        flat.field("position").to_numpy(),
        flat.field("edges").to_numpy(),
    )


def _digest(block: pa.RecordBatch, window: int) -> Columns:
    words, (row, position, edges) = Words.of(block["text"]), _unnest(block["spans"])
    first = words.offsets[row] + position
    end = first + edges + window - 1
    # A span can overshoot a text only if it was meant for another text with the same id.
    fits = end <= words.offsets[row + 1]
    data, places = words.single_spaced()
    stretches = zip(places[first * fits].tolist(), places[end * fits].tolist())
    digests = pa.array(
        [sha256(data[start:stop]).digest()[:16] for start, stop in stretches],
        pa.binary(),
        mask=~fits,
    )
    spans = {"position": position, "edges": edges, "digest": digests}
    return {name: block[name].take(row) for name in IDENTITY} | spans


def _sort_out(texts: DataFrame, suspects: DataFrame, window: int) -> DataFrame:
    """The true sources of the edges on paths that failed the comparison.

    If two edges share a fingerprint, every walk along the later one fails, so all of them are among the suspects.
    """
    each = F.explode(
        F.sequence("position", F.col("position") + F.col("edges") - 1)
    ).alias("position")
    digests = _span_digests(
        texts, suspects.select("doc_id", each, F.lit(1).alias("edges")), window
    )
    return skew_join(
        digests,
        digests.groupBy("digest").agg(F.min("doc_id").alias("source_id")),
        "digest",
    )


def _cut_spans(block: pa.RecordBatch, spans: str, window: int) -> Columns:
    words = Words.of(block["text"])
    removed = np.flatnonzero(_covered_words(words, block[spans], window))
    row = np.searchsorted(words.offsets, removed, "right") - 1
    line_feeds = words.text_starts[1:] - 1
    starts = words.starts[removed]
    ends = np.append(words.starts, len(words.data))[removed + 1]
    ends = np.minimum(ends, line_feeds[row])
    kept = ~byte_mask(len(words.data), starts, ends)
    kept[line_feeds] = False
    lengths = (
        np.diff(words.text_starts)
        - 1
        - np.bincount(row, ends - starts, len(block)).astype(np.int64)
    )
    text = as_binary(words.data[kept], offsets_of(lengths)).view(pa.string())
    return {
        "text": pc.if_else(block["text"].is_valid(), text, None),
        "n_words": np.diff(words.offsets),
        "n_removed": np.bincount(row, minlength=len(block)),
    }


def _covered_words(words: Words, spans: pa.Array, window: int) -> np.ndarray:
    """Which words lie on an edge of the spans, wherever in its text that edge occurs."""
    hashes, offsets = words.ngrams(window)
    row, position, edges = _unnest(spans)
    on_path = _coverage(len(hashes), offsets[row] + position, edges)
    owner = owners_of(offsets)
    order = stable_order(hashes)
    repeated = order[on_path[order[runs(hashes[order], owner[order])[0]]]]
    return _coverage(
        len(words.starts), repeated + (words.offsets - offsets)[owner[repeated]], window
    )


def _coverage(size: int, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    open_spans = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + lengths, minlength=size + 1
    )
    return np.cumsum(open_spans)[:size] > 0
