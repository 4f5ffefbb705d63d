"""Streaming jobs for replacement rules and price rows. Both results are independent of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.layout import DEFAULT_LAYOUT
from keyflow.operators.chains import FINAL, filter_changed_keys
from keyflow.operators.demand import demand_totals, increment_totals
from keyflow.operators.edges import EDGE_COLUMNS, apply_rules, latest_edges
from keyflow.operators.keys import KEY, build_keyed_rows
from keyflow.operators.rules import (
    select_candidate_rules,
    normalize_rules,
    priced_combinations,
)
from keyflow.operators.skew import will_be_broadcast
from keyflow.sources.publish import Append, Publication, Upsert, cluster_by_key
from keyflow.sources.scratch import materialize, save
from keyflow.streaming.runner import BatchResult, StreamJob

PRODUCT = DEFAULT_LAYOUT.sku[0]


class EdgeStream(StreamJob):
    """Maintains ``edges``, the current replacement per key, for the combinations priced at the first start."""

    input_table = "flip_rules"

    def __init__(self, prices: DataFrame, output: str | None = None):
        super().__init__(prices.sparkSession, output)
        if "combinations" not in self.tables:
            self.tables.commit(
                {
                    "combinations": cluster_by_key(
                        priced_combinations(prices), PRODUCT.column
                    )
                }
            )

    def apply(self, batch: DataFrame, tables: Publication) -> BatchResult:
        rules = save(
            select_candidate_rules(normalize_rules(batch)),
            any_product=F.count_if(F.isnull(PRODUCT.condition)),
        )
        if rules.measured["any_product"]:
            combinations = tables.read("combinations")
        else:
            combinations = tables.lookup(
                "combinations",
                rules.rows.select(PRODUCT.condition).toDF(PRODUCT.column),
            )
        edges = latest_edges(
            apply_rules(combinations, rules.rows).select(*EDGE_COLUMNS)
        )
        if "edges" in tables:
            new_edges = materialize(edges)
            edges = latest_edges(
                tables.lookup("edges", new_edges.select("src")).unionByName(new_edges)
            )
        return BatchResult({"edges": Upsert(edges, ["src"])})


class DemandStream(StreamJob):
    """Maintains ``totals`` per final key using the resolution from the first start. Null-key rows go to ``keyless``."""

    input_table = "price_data"

    def __init__(self, resolution: DataFrame, output: str | None = None):
        super().__init__(resolution.sparkSession, output)
        if "mapping" not in self.tables:
            self.tables.commit(
                {
                    "mapping": cluster_by_key(
                        filter_changed_keys(resolution).select(KEY, FINAL), KEY
                    )
                }
            )

    def apply(self, batch: DataFrame, tables: Publication) -> BatchResult:
        keys = build_keyed_rows(batch).select(KEY)
        # For a large batch, a key lookup would add a shuffle of both the batch and the table on top of the join.
        is_small_batch = will_be_broadcast(keys)
        totals = demand_totals(
            batch,
            (
                tables.lookup("mapping", keys)
                if is_small_batch
                else tables.read("mapping")
            ),
        )
        if "totals" in tables:
            batch_totals = materialize(totals) if is_small_batch else totals
            stored_totals = (
                tables.lookup("totals", batch_totals.select(FINAL))
                if is_small_batch
                else tables.read("totals")
            )
            totals = increment_totals(batch_totals, stored_totals)
        null_key_rows = batch.filter(F.isnull("depot") | F.isnull("sku"))
        return BatchResult(
            {"totals": Upsert(totals, [FINAL]), "keyless": Append(null_key_rows)}
        )
