"""Forecast hourly orders per location for the coming week.

The forecast is a location's weekly level, scaled by its weekday and hour-of-day seasonality and the
chain-wide trend. Sparse profiles shrink toward the chain's, and hours of the week with enough orders
apply their own correction. Orders are aggregated by hour first; all later steps use those counts.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlog.functions.numbers import ratio
from orderlog.functions.times import timestamp_literal, seconds_between, start_of_hour
from orderlog.storage.scratch import ScratchSpace

HOURS_PER_WEEK = 168
# Exponential decay: each week's weight relative to the following week.
WEEKLY_DECAY = 0.85
# Prior strengths, in orders, of the chain-wide profile and of the weekday-by-hour baseline.
PROFILE_PRIOR_ORDERS = 20
HOUR_PRIOR_ORDERS = 30
MAX_GROWTH = 0.25


def forecast_demand(
    orders: DataFrame,
    start: datetime,
    scratch: ScratchSpace,
    max_growth: float = MAX_GROWTH,
) -> DataFrame:
    """Return forecast and actual orders for the 168 hours from ``start``, fit on all earlier orders.

    The chain-wide trend changes the level by at most the fraction ``max_growth``, up or down.
    """
    if start != start.replace(minute=0, second=0, microsecond=0):
        raise ValueError(f"a forecast starts on the hour, not at {start}")
    hour_offset = (
        seconds_between(timestamp_literal(start), F.col("hour")) / 3600
    ).cast("bigint")
    hourly_counts = scratch.stage(
        orders.groupBy("location_code", start_of_hour("order_ts").alias("hour"))
        .count()
        .withColumn("week", F.floor(hour_offset / HOURS_PER_WEEK))
        .withColumn("slot", F.pmod(hour_offset, HOURS_PER_WEEK))
        .filter("week <= 0")
    ).rows
    history = hourly_counts.filter("week < 0")

    # Include every week since a location's first order, even weeks with no orders.
    weeks_open = (1 - F.pow(WEEKLY_DECAY, -F.min("week"))) / (1 - WEEKLY_DECAY)
    grid = (
        history.groupBy("location_code")
        .agg(weeks_open.alias("weeks"))
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))))
    )
    weight = F.pow(WEEKLY_DECAY, -1 - F.col("week"))
    slot_totals = hourly_counts.groupBy("location_code", "slot").agg(
        F.sum(F.when(F.col("week") < 0, F.col("count") * weight)).alias("seen"),
        F.sum(F.when(F.col("week") == 0, F.col("count"))).alias("actual_orders"),
    )
    slots = (
        grid.join(slot_totals, ["location_code", "slot"], "left")
        .fillna(0, ["seen", "actual_orders"])
        .withColumns(
            {"day": F.expr("int(slot div 24)"), "hour_of_day": F.pmod("slot", 24)}
        )
    )

    day_shares, hour_shares, growth = _fit_chain_seasonality_and_trend(history)
    growth = min(max(growth, 1 - max_growth), 1 + max_growth)
    baseline = (
        _observed_orders()
        * _seasonal_share("day", day_shares)
        * _seasonal_share("hour_of_day", hour_shares)
    )
    correction = (F.col("seen") + HOUR_PRIOR_ORDERS) / (
        F.col("smooth") + HOUR_PRIOR_ORDERS
    )
    return slots.withColumn("smooth", baseline).select(
        "location_code",
        F.timestamp_add("HOUR", "slot", timestamp_literal(start)).alias("hour"),
        "actual_orders",
        (F.col("smooth") * correction / F.col("weeks") * growth).alias(
            "forecast_orders"
        ),
    )


def _fit_chain_seasonality_and_trend(
    history: DataFrame,
) -> tuple[list[float], list[float], float]:
    """Return chain-wide order shares by weekday and by hour, and next week's growth factor.

    Weeks are weighted by exponential decay. The trend is a least-squares line with the same weights.
    """
    weighted = history.withColumn("weight", F.pow(WEEKLY_DECAY, -1 - F.col("week")))
    weekly_profile = np.full(HOURS_PER_WEEK, 1 / HOURS_PER_WEEK)
    for slot, weighted_orders in (
        weighted.groupBy("slot").agg(F.expr("sum(weight * count)")).collect()
    ):
        weekly_profile[slot] += weighted_orders
    weekly_profile = weekly_profile.reshape(7, 24) / weekly_profile.sum()

    weekly_totals = weighted.groupBy("week", "weight").agg(
        F.sum("count").alias("orders")
    )
    terms = ("week", "orders", "week * week", "week * orders")
    means = [ratio(F.expr(f"sum(weight * {term})"), F.sum("weight")) for term in terms]
    num_weeks, mean_x, mean_y, mean_xx, mean_xy = weekly_totals.agg(
        F.count("*"), *means
    ).first()
    growth = 1.0
    if num_weeks > 2 and mean_y and mean_xx > mean_x**2:
        growth -= mean_x * (mean_xy - mean_x * mean_y) / (mean_xx - mean_x**2) / mean_y
    return (
        weekly_profile.sum(axis=1).tolist(),
        weekly_profile.sum(axis=0).tolist(),
        growth,
    )


def _observed_orders(*period_cols: str) -> Column:
    return F.sum("seen").over(Window.partitionBy("location_code", *period_cols))


def _seasonal_share(period_col: str, chain_shares: list[float]) -> Column:
    """Return the smoothed share of a location's orders for this weekday or hour of the day."""
    prior = F.get(F.lit(chain_shares), period_col) * PROFILE_PRIOR_ORDERS
    return (_observed_orders(period_col) + prior) / (
        _observed_orders() + PROFILE_PRIOR_ORDERS
    )
