"""Approximate aggregations using mergeable sketches whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.functions.business import is_paid
from orderlog.functions.times import MICROS_PER_SECOND, micros_between, start_of_week
from orderlog.reports.sales import rollup_by_location
from orderlog.schema import MONEY

# 2**14 HyperLogLog registers give a standard error of 0.8%.
VISIT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def daily_visit_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of visit IDs by day and location."""
    visit_hash = F.when(F.col("visit_id").isNotNull(), F.xxhash64("visit_id"))
    return orders.groupBy(F.to_date("order_ts").alias("day"), "location_code").agg(
        F.count("*").alias("order_count"),
        F.hll_sketch_agg(visit_hash, VISIT_SKETCH_BITS).alias("sketch"),
    )


def weekly_visits(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate weekly distinct visits per location and chain-wide."""
    return rollup_by_location(
        sketches.withColumn("week_start", start_of_week("day")),
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visits"),
    )


def _approx_percentile_columns(value: Column, *percentiles: int) -> dict[str, Column]:
    """Return approximate percentile aggregates that share one sketch, keyed as ``p50`` etc."""
    estimates = F.percentile_approx(
        value, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )

    def snap_to_bounds(estimate: Column) -> Column:
        """Use the exact max or min if it equals the estimate at double precision.

        The sketch stores doubles, so rounding could push a very large value out of range.
        """
        bounds = (F.max(value), F.min(value))
        return F.coalesce(
            *(F.when(estimate.cast("double") == b, b) for b in bounds), estimate
        )

    return {
        f"p{p}": snap_to_bounds(estimates[index]) for index, p in enumerate(percentiles)
    }


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 totals of paid orders by location and service type."""
    percentiles_in_cents = _approx_percentile_columns(
        (F.col("total") * 100).cast("bigint"), 50, 90, 99
    )
    return (
        orders.filter(is_paid())
        .groupBy("location_code", "service_type")
        .agg(
            F.count("*").alias("order_count"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
            *(
                (cents / 100).cast(MONEY).alias(name)
                for name, cents in percentiles_in_cents.items()
            ),
        )
    )


def ingest_lag(raw_log: DataFrame) -> DataFrame:
    """Estimate ingestion lag percentiles in microseconds by day and event type."""
    lag = F.col("lag")
    return (
        raw_log.filter(F.col("ingested_at").isNotNull())
        .withColumn("lag", micros_between(F.col("ts"), F.col("ingested_at")))
        .groupBy(F.to_date("ingested_at").alias("day"), "event_type")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(lag.between(0, MICROS_PER_SECOND - 1)).alias("subsecond_events"),
            F.max(lag).alias("max_lag"),
            *(
                value.alias(name)
                for name, value in _approx_percentile_columns(lag, 50, 95, 99).items()
            ),
        )
    )
