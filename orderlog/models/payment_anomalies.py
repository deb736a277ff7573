"""Rank payments by their deviation from the baseline for their location and payment method.

The baseline is the median and the 10th-to-90th-percentile spread of each signal, both of which are
robust to outliers. Each location's baseline is smoothed towards its payment method's, which is in
turn smoothed towards the chain-wide baseline. Smaller samples are smoothed more strongly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.functions.numbers import percentage, ratio
from orderlog.functions.times import seconds_between
from orderlog.operators.keyed import broadcast_if_small, last_by_key, join_lookup
from orderlog.operators.ordered import with_window_columns
from orderlog.storage.scratch import ScratchSpace

# Lower bound on each signal's spread, since some signals are exactly zero for most payments.
MIN_SPREAD = {
    "unusual_amount": 0.1,
    "paid_differs_from_total": 0.05,
    "subtotal_differs_from_items": 0.1,
    "unusual_tip": 0.02,
    "unusual_delay": 0.25,
}
# Prior weight, in payments, for smoothing a baseline towards its parent level.
PRIOR_PAYMENTS = 10
# The z-score assigned to a payment that has no order total to compare against.
MISSING_TOTAL_DEVIATION = 10.0

_PERCENTILES = [0.1, 0.5, 0.9]
_NORMAL_INTERDECILE_RANGE = 2.563


def rank_payments(
    payments: DataFrame, orders: DataFrame, items: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each payment with its anomaly ``score``, top signal as ``reason``, and 1-based rank."""
    signals = scratch.stage(_compute_signals(payments, orders, items))
    baseline = F.struct(*map(_baseline_stats, MIN_SPREAD))
    with_baselines = signals.rows.withColumn(
        "chain_norm", signals.rows.agg(baseline).scalar()
    )
    for level in ("method", "group"):
        baselines = scratch.stage(
            signals.rows.groupBy(level).agg(baseline.alias(f"{level}_norm"))
        )
        with_baselines = join_lookup(
            with_baselines, broadcast_if_small(baselines.rows, baselines.count), level
        )

    z_scores = {name: _robust_z_score(name) for name in MIN_SPREAD}
    z_scores["no_order_total"] = (
        F.col("no_total").cast("double") * MISSING_TOTAL_DEVIATION
    )
    named_scores = [
        F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
        for name in z_scores
    ]
    scored = scratch.stage(
        with_baselines.withColumns(z_scores).select(
            "payment_id",
            "order_id",
            "group.*",
            "amount",
            F.sqrt(sum(F.col(name) ** 2 for name in z_scores)).alias("score"),
            F.greatest(*named_scores)["name"].alias("reason"),
        )
    )
    with_sort_key = scored.rows.withColumn("lowness", -F.col("score"))
    ranked = with_window_columns(
        with_sort_key, ["lowness", "payment_id"], number="rank", row_count=scored.count
    )
    return ranked.select("rank", *scored.rows.columns)


def review_yield(ranked: DataFrame, reviews: DataFrame, bands: int = 20) -> DataFrame:
    """Return the percentage of reviewed payments found irregular in each equal-sized rank band.

    Uses the latest review with a verdict for each payment. Reviews are not an input to the ranking,
    so this shows how far down the ranking manual review is worthwhile.
    """
    decided_reviews = reviews.filter("irregular IS NOT NULL")
    latest_reviews = last_by_key(
        decided_reviews, "payment_id", ["reviewed_at", "review_id"]
    )
    band = F.expr(f"(rank - 1) * {bands} div {max(ranked.count(), 1)} + 1 AS band")
    reviewed_count = F.count("irregular")
    irregular_count = F.count_if("irregular")
    return (
        ranked.join(latest_reviews, "payment_id", "left")
        .groupBy(band)
        .agg(
            F.count("*").alias("payments"),
            F.min("score").alias("lowest_score"),
            reviewed_count.alias("reviewed"),
            irregular_count.alias("found_irregular"),
            percentage(irregular_count, reviewed_count).alias("irregular_rate"),
        )
    )


def _compute_signals(
    payments: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    payment_totals = payments.groupBy("order_id").agg(F.sum("amount").alias("paid"))
    item_totals = items.groupBy("order_id").agg(F.sum("extended_price").alias("rung"))
    order_totals = orders.join(payment_totals, "order_id").join(
        item_totals, "order_id", "left"
    )
    delay_minutes = (
        seconds_between(F.col("order_ts"), F.col("processed_at")).cast("double") / 60
    )
    return join_lookup(payments, order_totals, "order_id", "left").select(
        "payment_id",
        "order_id",
        "amount",
        "method",
        F.struct("location_code", "method").alias("group"),
        F.col("total").isNull().alias("no_total"),
        _signed_log(F.col("amount")).alias("unusual_amount"),
        _relative_difference(F.col("paid"), F.col("total")).alias(
            "paid_differs_from_total"
        ),
        _relative_difference(F.col("subtotal"), F.zeroifnull("rung")).alias(
            "subtotal_differs_from_items"
        ),
        ratio("tip", F.abs("subtotal")).alias("unusual_tip"),
        _signed_log(delay_minutes).alias("unusual_delay"),
    )


def _signed_log(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))


def _relative_difference(left: Column, right: Column) -> Column:
    return ratio(left - right, F.greatest(F.abs(left), F.abs(right)))


def _baseline_stats(signal: str) -> Column:
    percentiles = F.percentile_approx(signal, _PERCENTILES, 500)
    spread = (percentiles[2] - percentiles[0]) / _NORMAL_INTERDECILE_RANGE
    stats = (
        F.count(signal).alias("count"),
        percentiles[1].alias("median"),
        spread.alias("spread"),
    )
    return F.struct(*stats).alias(signal)


def _smoothed_stat(signal: str, stat_name: str) -> Column:
    estimate = F.col(f"chain_norm.{signal}.{stat_name}")
    for level in ("method", "group"):
        level_stats = F.col(f"{level}_norm.{signal}")
        weighted_sum = (
            F.zeroifnull(level_stats["count"] * level_stats[stat_name])
            + PRIOR_PAYMENTS * estimate
        )
        estimate = weighted_sum / (level_stats["count"] + PRIOR_PAYMENTS)
    return estimate


def _robust_z_score(signal: str) -> Column:
    """Return the absolute deviation from the median divided by the spread, or 0 if undefined."""
    spread = F.greatest(_smoothed_stat(signal, "spread"), F.lit(MIN_SPREAD[signal]))
    return F.zeroifnull(
        F.abs(F.col(signal) - _smoothed_stat(signal, "median")) / spread
    )
