from __future__ import annotations

import pyarrow as pa

from keyflow.llm.lines import remove_similar_lines
from keyflow.llm.shingle_join import near_duplicate_groups
from keyflow.llm.substrings import remove_repeated_spans
from keyflow.llm.words import Words
from tests.llm.corpora import create_df
from tests.support import assert_rows_equal

# Synthetic collision case: the last two 8-byte chunks swap values if the hash simply adds each chunk's position to it.
ONE = "xxxxxxxx!!u!')!!z@!'[[e/"
OTHER = "xxxxxxxx\"!u!')!!y@!'[[e/"


def test_similar_long_words_have_different_hashes():
    chunks = ["aaaaaaaa", "aaaaaaab", "baaaaaaa"]
    words = [
        ONE,
        OTHER,
        *[
            first + second + third
            for first in chunks
            for second in chunks
            for third in chunks
        ],
    ]
    assert len({*Words.of(pa.array(words)).hashes()}) == len(words)


def test_deduplication_distinguishes_collision_prone_words(spark):
    documents_df = create_df(spark, [(1, ONE), (2, OTHER)])
    assert_rows_equal(
        near_duplicate_groups(documents_df).select("doc_id", "component_id"),
        [(1, 1), (2, 2)],
    )
    assert_rows_equal(
        remove_similar_lines(documents_df).select("doc_id", "text"),
        [(1, ONE), (2, OTHER)],
    )
    deduplicated_df = remove_repeated_spans(
        create_df(spark, [(1, ONE), (2, f"{ONE} {OTHER}")]), window=1
    )
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), [(1, ONE), (2, OTHER)])
