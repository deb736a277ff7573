"""Predict tips as the order subtotal times a rate learned per service type and location."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.functions.business import is_paid
from orderlog.functions.numbers import ratio
from orderlog.functions.times import timestamp_literal
from orderlog.operators.keyed import join_lookup
from orderlog.storage.scratch import ScratchSpace

# Prior weights, in orders, for smoothing a group's rate towards its parent group's rate.
SERVICE_PRIOR_ORDERS = 5
LOCATION_PRIOR_ORDERS = 100
# Cap tips at the subtotal, since larger ones are mostly data entry errors.
MAX_RATE = 1.0


def score_tips(
    orders: DataFrame,
    training_cutoff: datetime,
    scratch: ScratchSpace,
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """Train on paid orders before ``training_cutoff`` and return a ``predicted_tip`` for later ones.

    An unseen location falls back to its service type's rate, and an unseen service type to the
    chain-wide rate. During training, tips are capped at ``max_rate`` times the subtotal.
    """
    eligible_orders = orders.filter(
        is_paid() & (F.col("subtotal") > 0) & (F.col("tip") >= 0)
    ).withColumn("outlet", F.struct("service_type", "location_code"))
    is_training = F.col("order_ts") < timestamp_literal(training_cutoff)
    tip_rate = F.least(ratio("tip", "subtotal"), F.lit(max_rate))
    by_outlet = eligible_orders.filter(is_training).groupBy("outlet")
    outlet_stats = scratch.stage(
        by_outlet.agg(F.sum(tip_rate).alias("rates"), F.count("*").alias("n")),
        chain_rate=ratio(F.sum("rates"), F.sum("n")),
    )
    service_stats = outlet_stats.rows.groupBy("outlet.service_type").agg(
        F.sum("rates").alias("service_rates"), F.sum("n").alias("service_n")
    )

    expected_rate = F.lit(outlet_stats.observed["chain_rate"] or 0.0)
    expected_rate = _smoothed_mean(
        "service_rates", "service_n", expected_rate, SERVICE_PRIOR_ORDERS
    )
    expected_rate = _smoothed_mean("rates", "n", expected_rate, LOCATION_PRIOR_ORDERS)
    orders_to_score = join_lookup(
        eligible_orders.filter(~is_training), service_stats, "service_type", "left"
    )
    return join_lookup(orders_to_score, outlet_stats.rows, "outlet", "left").select(
        "order_id", "tip", (F.col("subtotal") * expected_rate).alias("predicted_tip")
    )


def _smoothed_mean(
    sum_column: str, count_column: str, prior: Column, prior_weight: int
) -> Column:
    return (F.zeroifnull(sum_column) + prior * prior_weight) / (
        F.zeroifnull(count_column) + prior_weight
    )
