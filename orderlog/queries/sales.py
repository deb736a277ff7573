"""Sales, menu, order and guest reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlog.plans import exports
from orderlog.reports import baskets, estimates, guests, item_sets, orders, sales, views
from orderlog.schema import (
    FEEDBACK,
    ORDER_DELETIONS,
    ORDER_ITEMS,
    ORDER_TABLES,
    ORDERS,
    PAYMENTS,
)
from orderlog.sources.tables import read_table, read_tables, create_scratch_store
from orderlog.storage.scratch import ScratchSpace


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid order counts and amounts by hour, location and service type."""
    return views.hourly_sales(read_table(spark, data_dir, ORDERS))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid order counts, revenue and tips by UTC day and location."""
    return views.daily_sales(read_table(spark, data_dir, ORDERS))


def menu_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales counts, quantities and prices for each menu item in paid orders."""
    return views.menu_performance(*read_tables(spark, data_dir, ORDER_ITEMS, ORDERS))


def satisfaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean scores and the shares of satisfied guests, promoters and detractors."""
    return views.satisfaction_summary(read_table(spark, data_dir, FEEDBACK))


def order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's line count, units and subtotal from its items."""
    return orders.order_metrics(*read_tables(spark, data_dir, ORDERS, ORDER_ITEMS))


def order_metrics_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item metrics for the orders in the deletion requests, to preview the deletion."""
    requests, items = read_tables(spark, data_dir, ORDER_DELETIONS, ORDER_ITEMS)
    return orders.requested_order_metrics(requests, items)


def daily_sales_local_time(
    spark: SparkSession, data_dir: str, zone: str = "America/Toronto"
) -> DataFrame:
    """Return sales by calendar day in the given time zone."""
    return sales.local_daily_sales(read_table(spark, data_dir, ORDERS), zone)


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per location with 7-day and month-to-date sums and weekly change."""
    return sales.sales_trend(read_table(spark, data_dir, ORDERS))


def daypart_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category sales by location and daypart (morning, midday or evening)."""
    return sales.daypart_category_sales(
        *read_tables(spark, data_dir, ORDERS, ORDER_ITEMS)
    )


def location_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales, tip and satisfaction metrics per location and chain-wide."""
    return sales.weekly_scorecard(*read_tables(spark, data_dir, ORDERS, FEEDBACK))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily payment totals by location, payment method and provider."""
    return sales.payment_method_mix(*read_tables(spark, data_dir, PAYMENTS, ORDERS))


def top_items_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's top ten menu items by revenue, with their orders' ratings."""
    return sales.top_items(*read_tables(spark, data_dir, ORDERS, ORDER_ITEMS, FEEDBACK))


def order_fact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one denormalized row per order with item, payment and feedback aggregates."""
    return exports.publish_order_facts(
        create_scratch_store(spark, data_dir, *ORDER_TABLES)
    )


def _load_paid_baskets(spark: SparkSession, data_dir: str) -> baskets.Baskets:
    return baskets.build_paid_baskets(
        *read_tables(spark, data_dir, ORDER_ITEMS, ORDERS), ScratchSpace(spark)
    )


def menu_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence count and lift for each pair of menu items ordered together."""
    return baskets.item_pairs(_load_paid_baskets(spark, data_dir))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of two or more menu items that are frequently ordered together."""
    return item_sets.find_frequent_item_sets(
        _load_paid_baskets(spark, data_dir), ScratchSpace(spark)
    )


def guest_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders placed by the same guests and return each order with its group's totals."""
    tables = read_tables(spark, data_dir, ORDERS, FEEDBACK)
    return guests.guest_order_groups(*tables, ScratchSpace(spark))


def approx_distinct_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly distinct visits per location and chain-wide from stored daily sketches."""
    sketches = exports.publish_visit_sketches(
        create_scratch_store(spark, data_dir, ORDERS)
    )
    return estimates.weekly_visits(sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 order totals by location and service type."""
    return estimates.order_value_quantiles(read_table(spark, data_dir, ORDERS))
