"""The four standard views: hourly sales, daily sales, menu performance and satisfaction.

Each view is built in two steps: ``*_totals`` computes additive aggregates, and ``present_*``
derives averages and rates from them. Summary tables store the totals, which lets
:mod:`orderlog.plans.refresh` update them incrementally from the changed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.functions.business import (
    MAX_DETRACTOR_SCORE,
    MIN_PROMOTER_SCORE,
    MIN_SATISFIED_RATING,
    is_paid,
)
from orderlog.functions.numbers import percentage, ratio
from orderlog.functions.times import start_of_day, start_of_hour
from orderlog.operators.keyed import join_lookup
from orderlog.schema import MONEY_SUM

SCORE_AGGREGATES = {
    "feedback_count": "count(*)",
    "rating_sum": "sum(rating)",
    "nps_sum": "sum(nps)",
    "satisfied": f"count_if(rating >= {MIN_SATISFIED_RATING})",
    "promoters": f"count_if(nps >= {MIN_PROMOTER_SCORE})",
    "detractors": f"count_if(nps <= {MAX_DETRACTOR_SCORE})",
}


def _sum_or_null(name: str) -> Column:
    """Return the sum, or null rather than 0 once all its input values have been retracted."""
    return F.expr(f"CASE WHEN {name}_count > 0 THEN {name} END AS {name}")


def hourly_sales(orders: DataFrame) -> DataFrame:
    """Aggregate paid orders by hour, location and service type, latest hour first."""
    return present_hourly(hourly_totals(orders)).orderBy(F.desc("hour"))


def hourly_totals(orders: DataFrame) -> DataFrame:
    return (
        orders.filter(is_paid())
        .groupBy(
            start_of_hour("order_ts").alias("hour"), "location_code", "service_type"
        )
        .agg(
            F.count("*").alias("order_count"),
            *(F.sum(name).alias(name) for name in ("subtotal", "tax", "tip", "total")),
            *(
                F.count(name).alias(f"{name}_count")
                for name in ("subtotal", "tax", "tip")
            ),
        )
    )


def present_hourly(totals: DataFrame) -> DataFrame:
    return totals.select(
        "hour",
        "location_code",
        "service_type",
        "order_count",
        *(_sum_or_null(name) for name in ("subtotal", "tax", "tip")),
        "total",
        ratio("total", "order_count").alias("avg_order_value"),
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate paid orders, revenue and tips by UTC day and location, latest day first."""
    return present_daily(daily_totals(orders)).orderBy(F.desc("day"), "location_code")


def daily_totals(orders: DataFrame) -> DataFrame:
    return (
        orders.filter(is_paid())
        .groupBy(start_of_day("order_ts").alias("day"), "location_code")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("total").alias("total_revenue"),
            F.sum("tip").alias("total_tips"),
            F.count("tip").alias("total_tips_count"),
        )
    )


def present_daily(totals: DataFrame) -> DataFrame:
    return totals.select(
        "day",
        "location_code",
        "order_count",
        "total_revenue",
        ratio("total_revenue", "order_count").alias("avg_order_value"),
        _sum_or_null("total_tips"),
        ratio("total_tips", "total_tips_count").alias("avg_tip"),
    )


def paid_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return line items that belong to an existing, paid order."""
    return join_lookup(
        items, orders.filter(is_paid()).select("order_id"), "order_id", "left_semi"
    )


def menu_performance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute sales count, quantity and average prices per menu item, highest revenue first."""
    return present_menu(menu_totals(items, orders)).orderBy(F.desc("total_revenue"))


def menu_totals(items: DataFrame, orders: DataFrame) -> DataFrame:
    return menu_item_totals(paid_lines(items, orders), weight=F.lit(1))


def menu_item_totals(items: DataFrame, weight: Column) -> DataFrame:
    """Compute weighted totals per menu item. A ``weight`` of -1 retracts a line item."""
    return items.groupBy("category", "item_name").agg(
        F.sum(weight).alias("times_ordered"),
        F.sum(weight * F.col("qty")).alias("total_quantity_sold"),
        F.sum(weight * F.col("extended_price")).cast(MONEY_SUM).alias("total_revenue"),
        F.sum(weight * F.col("unit_price")).cast(MONEY_SUM).alias("unit_price_sum"),
    )


def present_menu(totals: DataFrame) -> DataFrame:
    averages = {
        "avg_unit_price": ratio("unit_price_sum", "times_ordered"),
        "avg_extended_price": ratio("total_revenue", "times_ordered"),
    }
    return totals.withColumns(averages).drop("unit_price_sum")


def satisfaction_summary(feedback: DataFrame) -> DataFrame:
    """Compute daily average scores and satisfaction, promoter and detractor rates, latest first."""
    return present_satisfaction(satisfaction_totals(feedback)).orderBy(F.desc("day"))


def satisfaction_totals(feedback: DataFrame) -> DataFrame:
    return score_totals(feedback, start_of_day("created_ts").alias("day"))


def score_totals(feedback: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Aggregate feedback rows that have both a rating and an NPS score."""
    scored_feedback = feedback.filter("rating IS NOT NULL AND nps IS NOT NULL")
    aggregates = [F.expr(expr).alias(name) for name, expr in SCORE_AGGREGATES.items()]
    return scored_feedback.groupBy(*group_keys).agg(*aggregates)


def present_satisfaction(totals: DataFrame) -> DataFrame:
    return totals.select(
        *(name for name in totals.columns if name not in SCORE_AGGREGATES),
        "feedback_count",
        ratio("rating_sum", "feedback_count").alias("avg_rating"),
        ratio("nps_sum", "feedback_count").alias("avg_nps"),
        percentage("satisfied", "feedback_count").alias("satisfaction_rate"),
        percentage("promoters", "feedback_count").alias("promoter_rate"),
        percentage("detractors", "feedback_count").alias("detractor_rate"),
    )
