from __future__ import annotations

import re
from random import Random

import pytest

from keyflow.operators import paging
from keyflow.operators.search import TermIndex, search_contains, search_like
from tests.support import assert_rows_equal, create_df, collect_tuples


def like(term: str, *values: str | None) -> bool:
    pattern = "".join(
        {"%": ".*", "_": "."}.get(character, re.escape(character)) for character in term
    )
    return not term or any(
        value is not None and re.search(pattern, value.upper(), re.DOTALL)
        for value in values
    )


def test_only_like_search_supports_wildcards(spark):
    df = create_df(spark, "name string", zip(["ABC", "a_c", "a\\c", None]))
    assert_rows_equal(search_like(df, ["name"], " a_c\t"), zip(["ABC", "a_c", "a\\c"]))
    assert_rows_equal(search_like(df, ["name"], "\\"), [("a\\c",)])
    assert_rows_equal(search_contains(df, ["name"], " A_C"), [("a_c",)])
    assert search_contains(df, ["name"], " A_C", strip=False).isEmpty()
    assert search_like(df, ["name"], None).count() == 4


@pytest.mark.parametrize("listed_terms", [1000, 10])
def test_term_index_matches_per_term_search(
    spark, either_size, monkeypatch, listed_terms
):
    monkeypatch.setattr("keyflow.operators.search.LISTED_TERMS", listed_terms)
    rng = Random(1)
    texts = [
        "".join(rng.choices("abé😀\\.(\n", k=rng.randrange(25))) for _ in range(80)
    ]
    rows = [*zip(texts[::2], texts[1::2]), (None, "ab"), (None, None)]
    terms = {
        "".join(rng.choices("ABÉ😀\\.(%_", k=rng.randrange(5))) for _ in range(150)
    }
    terms |= {text.upper()[rng.randrange(3) :] for text in texts} | {
        (texts[0] + texts[1]).upper()
    }
    index = TermIndex(create_df(spark, "term string", zip(terms)), like=True)
    matches_df = index.match(create_df(spark, "a string, b string", rows), ["a", "b"])
    assert_rows_equal(
        matches_df, [(term, *row) for term in terms for row in rows if like(term, *row)]
    )


def test_term_with_many_wildcards_does_not_hang(spark):
    assert search_like(
        create_df(spark, "name string", [("a" * 500,)]), ["name"], "a%" * 30 + "b"
    ).isEmpty()


def test_paginates_large_search_results_at_any_offset(spark, either_size):
    names = [f"u{n:04}" for n in range(2600)]
    queries = [
        (term, page, size)
        for term in ("", "1", "0_7")
        for page in (1, 13, 14, 21, 52, 53)
        for size in (5, 50)
    ]
    requests = [
        (request_id, *query)
        for request_id, query in enumerate(queries + queries[:1] * 9)
    ]
    expected = [
        (request_id, row_number, name)
        for request_id, term, page, size in requests
        for row_number, name in enumerate(
            [name for name in names if like(term, name)], start=1
        )
        if (page - 1) * size < row_number <= page * size
    ]
    searches_df = create_df(
        spark, "request_id bigint, term string, page_no bigint, page_size int", requests
    )
    assert_rows_equal(
        paging.get_search_pages(
            searches_df, create_df(spark, "name string", zip(reversed(names))), "name"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("page", "per_page", "expected"),
    [
        (3, 7, range(20, 30)),
        ("x", " 5 ", range(5)),
        (-1, None, range(10)),
        (401, 50, range(20000, 20003)),
        (10**14, 5, []),
    ],
)
def test_paginate_returns_single_page(spark, page, per_page, expected):
    assert collect_tuples(
        paging.paginate(spark.range(20003), ["id"], page, per_page)
    ) == list(zip(expected))


@pytest.mark.parametrize(("rows", "pages"), [(0, 1), (20, 2), (23, 3)])
def test_page_counts(spark, rows, pages):
    assert collect_tuples(paging.page_info(spark.range(rows), per_page=7)) == [
        (rows, pages)
    ]
