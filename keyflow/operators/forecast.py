"""Seasonal demand forecasts for the products that remain after replacements are applied."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import accumulate
from statistics import fmean

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from keyflow.functions.layout import DEFAULT_LAYOUT, KeyLayout
from keyflow.functions.literals import collection_literal
from keyflow.operators.chains import FINAL
from keyflow.sources.scratch import materialize

MONTHS_PER_YEAR = 12
OUTLIER_RATIO = 25.0


def forecast_demand(
    demand: DataFrame,
    first_month: date,
    months: int = 3,
    outlier_ratio: float = OUTLIER_RATIO,
    layout: KeyLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Forecast each product in ``monthly_demand`` for ``months`` months, training on all months before ``first_month``.

    Per-product history is too noisy to estimate seasonality, so it is estimated across the whole market as the mean
    total of each calendar month. Months are weighted by product count, so a month with only a misdated row has little
    effect. A product's forecast is the expected market total times its market share since its own history began.

    An isolated quantity of about ``outlier_ratio`` times the product's typical month, or more, is smoothly dampened so
    that one data entry error cannot dominate the market total. A peak that recurs in the same month of another year
    is not treated as an outlier. Pass ``inf`` to disable dampening.

    ``actual_qty`` and ``baseline_qty`` (the trailing twelve-month mean) are included to evaluate the forecast.
    """
    forecast_start = F.trunc(F.lit(first_month), "month")
    month_offset, qty = F.col("month"), F.col("qty")
    monthly_totals = demand.groupBy(
        F.substring(FINAL, layout.depot.width + 1, layout.sku[0].width).alias(
            "product"
        ),
        F.months_between("month_start", forecast_start).cast("int").alias("month"),
    ).agg(F.sum("total_qty").alias("qty"))
    history = materialize(
        monthly_totals.withColumn(
            "learned", _dampen_outliers(F.when(month_offset < 0, qty), outlier_ratio)
        )
    )
    # Collect one row of market totals per month, latest first.
    training_df = history.filter(month_offset < 0)
    market_totals = training_df.groupBy("month").agg(
        F.sum("learned").alias("total"), F.count("*").alias("weight")
    )
    market_history = sorted(market_totals.collect(), reverse=True)
    cumulative_totals = dict(
        zip(
            (row.month for row in market_history),
            accumulate(row.total for row in market_history),
        )
    )

    product_stats = history.groupBy("product").agg(
        F.min("month").alias("first"),
        F.sum("learned").alias("learned"),
        (
            F.sum(F.when(month_offset.between(-MONTHS_PER_YEAR, -1), qty).otherwise(0))
            / MONTHS_PER_YEAR
        ).alias("baseline_qty"),
        F.array(
            *[
                F.sum(F.when(month_offset == horizon, qty).otherwise(0))
                for horizon in range(months)
            ]
        ).alias("actual"),
    )
    market_share = F.try_divide(
        "learned",
        collection_literal(cumulative_totals, "map<string, double>")[
            F.col("first").cast("string")
        ],
    )
    market_forecast = F.lit(
        [_forecast_market_total(market_history, horizon) for horizon in range(months)]
    )[F.col("ahead")]
    return (
        product_stats.filter(F.col("first") < 0)
        .select("*", F.posexplode("actual").alias("ahead", "actual_qty"))
        .select(
            "product",
            F.add_months(forecast_start, "ahead").alias("month_start"),
            "actual_qty",
            "baseline_qty",
            F.greatest(market_share * market_forecast, F.lit(0.0)).alias(
                "forecast_qty"
            ),
        )
    )


def _dampen_outliers(qty: Column, outlier_ratio: float) -> Column:
    """Dampen extreme ``qty`` values to fifth-root growth, preserving those typical for the product or season.

    The result is rounded to an integer so that sums do not depend on row order.
    """
    geometric_mean = F.exp(F.avg(F.log(F.abs(qty))).over(Window.partitionBy("product")))
    same_month_values = F.collect_list(F.abs(qty)).over(
        Window.partitionBy("product", F.pmod("month", F.lit(MONTHS_PER_YEAR)))
    )
    second_largest = F.get(F.sort_array(same_month_values, asc=False), 1)
    threshold_ratio = F.coalesce(
        F.try_divide(qty, F.greatest(geometric_mean, second_largest) * outlier_ratio),
        F.lit(0.0),
    )
    return F.round(qty / (1 + threshold_ratio**4) ** 0.2).cast("bigint")


def _forecast_market_total(market_history: Sequence[Row], horizon: int) -> float:
    """Forecast the total at month offset ``horizon``. Unseen calendar months use the weighted mean of all months."""
    samples = [
        row for row in market_history if (row.month - horizon) % MONTHS_PER_YEAR == 0
    ] or market_history
    return (
        fmean([row.total for row in samples], [row.weight for row in samples])
        if samples
        else 0.0
    )
