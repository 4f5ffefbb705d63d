"""Pagination of search results for a single request or a batch of requests."""

from __future__ import annotations

from collections.abc import Sequence
from math import lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.text import parse_integer, strip
from keyflow.operators.ordering import SLICE, assign_range_slices, with_row_id
from keyflow.operators.relational import count_occurrences, union_rows
from keyflow.operators.search import TERM, TermIndex, normalize_search_term
from keyflow.operators.skew import expansion_partitions, skew_join
from keyflow.sources.scratch import materialize, save

# Supported page sizes.
PAGE_SIZES = (5, 10, 20, 50)
DEFAULT_PAGE_SIZE = 10

PAGE_COLUMNS = (TERM, "page_no", "page_size")
# A multiple of every page size, so that no page spans two blocks.
MATCHES_PER_BLOCK = 10 * lcm(*PAGE_SIZES)
MAX_TOP_K_ROWS = 10_000


def _parse_input_number(raw_value: Column) -> Column:
    return parse_integer(strip(raw_value.cast("string")), r"([+-]?[0-9]{1,15})")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def parse_page_number(raw_value: Column) -> Column:
    """Parse the requested page number, defaulting to 1 if it is invalid or less than 1."""
    return F.greatest(_parse_input_number(raw_value), F.lit(1))


def parse_page_size(raw_value: Column) -> Column:
    """Parse the requested page size, falling back to the default if it is not supported."""
    page_size = _parse_input_number(raw_value)
    return (
        F.when(page_size.isin(*PAGE_SIZES), page_size)
        .otherwise(DEFAULT_PAGE_SIZE)
        .cast("int")
    )


def page_count(total_rows: Column, page_size: Column) -> Column:
    """Return the number of pages. An empty result counts as one page."""
    return F.greatest(_integer_divide(total_rows + page_size - 1, page_size), F.lit(1))


def page_info(
    df: DataFrame, per_page: int | str | None = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return a single row with ``total_rows`` and ``total_pages``."""
    total = F.count("*")
    return df.agg(
        total.alias("total_rows"),
        page_count(total, parse_page_size(F.lit(per_page))).alias("total_pages"),
    )


def paginate(
    df: DataFrame,
    order_by: Sequence[Column | str],
    page: int | str | None = 1,
    per_page: int | str | None = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of ``df``. Small offsets use a top-k query; large offsets number all rows in parallel."""
    page_no, page_size = (
        df.sparkSession.range(1)
        .select(parse_page_number(F.lit(page)), parse_page_size(F.lit(per_page)))
        .first()
    )
    offset = (page_no - 1) * page_size
    if offset < MAX_TOP_K_ROWS:
        return df.orderBy(*order_by).offset(offset).limit(page_size)
    numbered_df = with_row_id(df, order_by, "_number")
    return (
        numbered_df.filter(F.col("_number").between(offset, offset + page_size - 1))
        .orderBy("_number")
        .drop("_number")
    )


def page_with_totals(
    df: DataFrame,
    order_by: Sequence[str],
    page: int | str | None = 1,
    per_page: int | str | None = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page with the ``page_info`` columns appended. An empty page yields one row with only the totals."""
    record = F.struct(
        F.struct(*order_by).alias("order"), F.struct(*df.columns).alias("row")
    )
    page_df = paginate(df, order_by, page, per_page).select(record.alias("line"))
    totals_df = page_info(df, per_page)
    combined_df = union_rows(page_df, totals_df).agg(
        F.sort_array(F.collect_list("line")).alias("lines"),
        *[F.max(name).alias(name) for name in totals_df.columns],
    )
    return combined_df.select(F.inline_outer("lines.row"), *totals_df.columns)


def parse_searches(requests: DataFrame) -> DataFrame:
    """Parse raw LIKE search requests into ``request_id``, ``term``, ``page_no`` and ``page_size``."""
    return requests.select(
        "request_id",
        normalize_search_term("search_text", like=True).alias(TERM),
        parse_page_number(F.col("page")).alias("page_no"),
        parse_page_size(F.col("per_page")).alias("page_size"),
    )


def count_results(searches: DataFrame, df: DataFrame) -> DataFrame:
    """Count the matching rows and pages in ``df`` for each search from ``parse_searches``."""
    matches = TermIndex(searches, like=True).match(df, df.columns)
    totals_df = materialize(count_occurrences(matches.select(TERM), "total_rows"))
    counts_df = (
        skew_join(searches, totals_df, TERM, "left")
        .fillna(0, ["total_rows"])
        .drop(TERM)
    )
    return counts_df.withColumn(
        "total_pages", page_count(F.col("total_rows"), F.col("page_size"))
    )


def get_search_pages(searches: DataFrame, df: DataFrame, key_col: str) -> DataFrame:
    """Return the requested page of ``df`` for each parsed search, with ``match_no`` assigned in ``key_col`` order.

    A term can match the whole table, so its matches are never sorted globally. Instead, the table is
    range-partitioned by key and matches are counted per slice. Only slices containing a requested page are ranked.
    """
    pages = materialize(searches.select(*PAGE_COLUMNS).distinct())
    index = TermIndex(pages, like=True)
    sliced_df = assign_range_slices(df, [key_col], expansion_partitions(df))
    offset = (F.col("page_no") - 1) * F.col("page_size")
    blocks = pages.select(
        TERM, _integer_divide(offset, MATCHES_PER_BLOCK).alias("_block")
    )
    required_slices = save(
        _find_block_slices(index.match(sliced_df, df.columns), blocks),
        slices=F.collect_set(SLICE),
    )

    matches = index.match(
        sliced_df.filter(F.col(SLICE).isin(list(required_slices.measured["slices"]))),
        df.columns,
    )
    rank = F.col("_before") + F.row_number().over(
        Window.partitionBy(TERM, SLICE).orderBy(key_col)
    )
    page_positions = pages.withColumn(
        "match_no", F.explode(F.sequence(offset + 1, offset + F.col("page_size")))
    )
    page_contents = (
        matches.join(required_slices.rows, [TERM, SLICE])
        .withColumn("match_no", rank)
        .join(page_positions, [TERM, "match_no"])
        .groupBy(*PAGE_COLUMNS)
        .agg(F.collect_list(F.struct("match_no", *df.columns)).alias("_lines"))
    )
    return skew_join(searches, materialize(page_contents), PAGE_COLUMNS).select(
        "request_id", F.inline("_lines")
    )


def _find_block_slices(matches: DataFrame, blocks: DataFrame) -> DataFrame:
    """Find the slices that overlap each term's ``blocks``. ``_before`` counts its matches in preceding slices."""
    running_total = F.sum("_matches").over(Window.partitionBy(TERM).orderBy(SLICE))
    offset = F.col("_before")
    count = F.col("_matches")
    block_ids = F.sequence(
        _integer_divide(offset, MATCHES_PER_BLOCK),
        _integer_divide(offset + count - 1, MATCHES_PER_BLOCK),
    )
    return (
        count_occurrences(matches.select(TERM, SLICE), "_matches")
        .withColumn("_before", running_total - count)
        .withColumn("_block", F.explode(block_ids))
        .join(blocks, [TERM, "_block"], "left_semi")
        .select(TERM, SLICE, "_before")
        .distinct()
    )


def run_literal_searches(
    requests: DataFrame,
    df: DataFrame,
    search_cols: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """For each request, return the distinct ``output_cols`` of rows containing its text in any of ``search_cols``."""
    searches = requests.select(
        "request_id", normalize_search_term("search_text", like=False).alias(TERM)
    )
    matches = (
        TermIndex(searches, like=False)
        .match(df, search_cols)
        .select(TERM, *output_cols)
        .distinct()
    )
    return skew_join(searches, materialize(matches), TERM).drop(TERM)
