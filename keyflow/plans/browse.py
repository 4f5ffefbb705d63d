"""Jobs that serve the portal's search and pagination requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import paging
from keyflow.operators.relation import GROUPS, GROUPS_AND_USERS, USERS
from keyflow.operators.relational import union_rows
from keyflow.operators.search import search_contains, search_like
from keyflow.plans.inputs import load_stored_tables
from keyflow.sources.scratch import materialize, tidy
from keyflow.sources.tables import Source, load


def _load_listing_requests(
    spark: SparkSession, source: Source, listing: str
) -> DataFrame:
    requests = load(
        spark,
        source,
        "browse_requests",
        "request_id",
        "listing",
        "search_text",
        "page",
        "per_page",
    )
    return requests.filter(F.col("listing") == listing)


@tidy
def browse_users_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requested page of results for each search on the user table."""
    searches = paging.parse_searches(_load_listing_requests(spark, source, USERS.name))
    return paging.get_search_pages(
        searches, load(spark, source, "user_master", *USERS.columns), USERS.key
    )


@tidy
def browse_groups_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requested page of results for each search on the group table."""
    searches = paging.parse_searches(_load_listing_requests(spark, source, GROUPS.name))
    return paging.get_search_pages(
        searches, load(spark, source, "group_master", *GROUPS.columns), GROUPS.key
    )


@tidy
def browse_page_info(spark: SparkSession, source: Source) -> DataFrame:
    """Return the match count and page count for each user or group search."""
    counts = [
        paging.count_results(
            paging.parse_searches(_load_listing_requests(spark, source, listing)), table
        )
        for listing, table in GROUPS_AND_USERS.by_name(
            load_stored_tables(spark, source)
        ).items()
    ]
    return union_rows(*counts)


@tidy
def catalog_search(spark: SparkSession, source: Source) -> DataFrame:
    """Return the applications whose name or description contains the text of each catalog search."""
    requests = _load_listing_requests(spark, source, "apps")
    catalog = load(spark, source, "app_catalog")
    return paging.run_literal_searches(
        requests, catalog, ["app_name", "description"], ["app_name", "url"]
    )


@tidy
def user_search_page(
    spark: SparkSession,
    source: Source,
    *,
    term: str = "north",
    page: int = 1,
    per_page: int = 50,
) -> DataFrame:
    """Return one page of a LIKE search on the user table, with pagination totals.

    An empty page is returned as a single row containing only the totals.
    """
    matches = materialize(
        search_like(
            load(spark, source, "user_master", *USERS.columns), USERS.columns, term
        )
    )
    return paging.page_with_totals(matches, [USERS.key], page, per_page)


@tidy
def groups_using_folder(
    spark: SparkSession, source: Source, *, text: str = "archive"
) -> DataFrame:
    """Find groups whose home directory or folders contain the literal ``text``, e.g. before retiring a file share."""
    return search_contains(
        load(spark, source, "group_master", *GROUPS.columns), GROUPS.values, text
    )
