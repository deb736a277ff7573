"""Sales reports for location managers, beyond the four standard views.

Window functions run over pre-aggregated rows (days, categories or menu items per location), never
over individual orders, so high-volume locations do not skew the window partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlog.functions.business import daypart, is_paid
from orderlog.functions.numbers import zero_if_null, percentage, ratio
from orderlog.functions.times import start_of_week
from orderlog.operators.keyed import join_lookup
from orderlog.reports.views import (
    SCORE_AGGREGATES,
    daily_totals,
    present_daily,
    score_totals,
)
from orderlog.schema import MONEY_SUM


def local_daily_sales(orders: DataFrame, time_zone: str) -> DataFrame:
    """Compute daily sales by local date in ``time_zone``, accounting for daylight saving time."""
    local_orders = orders.withColumn(
        "order_ts", F.convert_timezone(F.lit("UTC"), F.lit(time_zone), "order_ts")
    )
    daily_summary = present_daily(daily_totals(local_orders))
    return daily_summary.withColumn("day", F.to_date("day")).withColumnRenamed(
        "day", "local_day"
    )


def sales_trend(orders: DataFrame) -> DataFrame:
    """Compute daily revenue trends per location.

    Includes the rolling 7-day sum, month-to-date total and week-over-week change.
    """
    daily_revenue = daily_totals(orders).select(
        "location_code",
        F.to_date("day").alias("day"),
        F.col("total_revenue").alias("revenue"),
    )
    date_window = Window.partitionBy("location_code").orderBy(F.unix_date("day"))
    month_window = Window.partitionBy("location_code", F.trunc("day", "month")).orderBy(
        "day"
    )
    prev_revenue = F.col("previous_week_revenue")
    return daily_revenue.select(
        "*",
        F.sum("revenue")
        .over(date_window.rangeBetween(-6, 0))
        .cast(MONEY_SUM)
        .alias("revenue_7d"),
        F.sum("revenue").over(month_window).cast(MONEY_SUM).alias("month_to_date"),
        F.max("revenue")
        .over(date_window.rangeBetween(-7, -7))
        .alias("previous_week_revenue"),
    ).withColumn(
        "week_change",
        F.when(
            prev_revenue > 0, percentage(F.col("revenue") - prev_revenue, prev_revenue)
        ),
    )


def daypart_category_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each category's sales and revenue share per location and daypart."""
    order_category_totals = items.groupBy("order_id", "category").agg(
        F.sum("qty").alias("quantity"), F.sum("extended_price").alias("revenue")
    )
    paid_orders = orders.filter(is_paid()).select(
        "order_id", "location_code", daypart(F.col("order_ts")).alias("daypart")
    )
    daypart_revenue = F.sum("revenue").over(
        Window.partitionBy("location_code", "daypart")
    )
    return (
        join_lookup(order_category_totals, paid_orders, "order_id")
        .groupBy("location_code", "daypart", "category")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("quantity").alias("quantity"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        )
        .withColumn("revenue_share", percentage("revenue", daypart_revenue))
    )


def payment_method_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate payments by order date, location, method and provider, for provider settlement."""
    order_lookup = orders.select(
        "order_id", F.to_date("order_ts").alias("day"), "location_code"
    )
    daily_amount = F.sum("amount").over(Window.partitionBy("day", "location_code"))
    return (
        join_lookup(payments, order_lookup, "order_id")
        .groupBy("day", "location_code", "method", "provider")
        .agg(F.count("*").alias("payment_count"), F.sum("amount").alias("amount"))
        .withColumn("amount_share", percentage("amount", daily_amount))
    )


def top_items(
    orders: DataFrame, items: DataFrame, feedback: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each location's top menu items by revenue, with the average rating of their orders."""
    item_totals = items.groupBy("order_id", "category", "item_name").agg(
        F.sum("extended_price").alias("revenue"), F.sum("qty").alias("quantity")
    )
    ratings = feedback.groupBy("order_id").agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_count")
    )
    paid_orders = orders.filter(is_paid()).select("order_id", "location_code")
    sort_columns = (F.desc("revenue"), "category", "item_name")
    rank_window = Window.partitionBy("location_code").orderBy(*sort_columns)
    return (
        join_lookup(
            item_totals, paid_orders.join(ratings, "order_id", "left"), "order_id"
        )
        .groupBy("location_code", "category", "item_name")
        .agg(
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
            F.sum("quantity").alias("quantity"),
            ratio(F.sum("rating_sum"), F.sum("rating_count")).alias("avg_rating"),
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "location_code",
            "position",
            "category",
            "item_name",
            "revenue",
            "quantity",
            "avg_rating",
        )
    )


def rollup_by_location(totals: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by ``week_start`` per location and chain-wide (with an empty location code)."""
    scopes = F.expr("stack(2, 'location', location_code, 'chain', '') AS (scope, code)")
    group_keys = ["scope", "week_start", F.col("code").alias("location_code")]
    return totals.select("*", scopes).groupBy(*group_keys).agg(*aggregates)


def weekly_scorecard(orders: DataFrame, feedback: DataFrame) -> DataFrame:
    """Compute weekly sales, tip and satisfaction metrics per location and chain-wide."""
    include_in_tip_rate = is_paid() & F.col("tip").isNotNull() & (F.col("subtotal") > 0)
    aggregates = {
        "order_count": F.count("*"),
        "paid_orders": F.count("total"),
        "revenue": F.sum("total"),
        "tips": F.sum(F.when(include_in_tip_rate, F.col("tip"))),
        "tipped_on": F.sum(F.when(include_in_tip_rate, F.col("subtotal"))),
        **{name: F.sum(name) for name in SCORE_AGGREGATES},
    }
    weekly_totals = (
        orders.join(score_totals(feedback, "order_id"), "order_id", "left")
        .groupBy(start_of_week("order_ts").alias("week_start"), "location_code")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    net_promoters = F.col("promoters") - F.col("detractors")
    return rollup_by_location(
        weekly_totals, *(F.sum(name).alias(name) for name in aggregates)
    ).select(
        "scope",
        "week_start",
        "location_code",
        "order_count",
        "paid_orders",
        F.col("revenue").cast(MONEY_SUM),
        percentage("tips", "tipped_on").alias("tip_rate"),
        zero_if_null("feedback_count"),
        ratio("rating_sum", "feedback_count").alias("avg_rating"),
        percentage(net_promoters, "feedback_count").alias("net_promoter_score"),
    )
