"""Model queries. Each model is trained on earlier data and applied to the rest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlog.models import demand, low_rating, segments, tips
from orderlog.models.payment_anomalies import rank_payments, review_yield
from orderlog.schema import FEEDBACK, ORDER_ITEMS, ORDERS, PAYMENT_REVIEWS, PAYMENTS
from orderlog.sources.tables import read_table, read_tables
from orderlog.storage.scratch import ScratchSpace


def tip_model(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = datetime(2025, 11, 3)
) -> DataFrame:
    """Return the actual and predicted tip for each recent order."""
    return tips.score_tips(
        read_table(spark, data_dir, ORDERS), train_cutoff, ScratchSpace(spark)
    )


def low_rating_model(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = datetime(2025, 10, 27)
) -> DataFrame:
    """Return recent guest feedback with each order's predicted risk of a low rating."""
    *feature_sources, feedback = read_tables(
        spark, data_dir, ORDERS, ORDER_ITEMS, PAYMENTS, FEEDBACK
    )
    features = low_rating.build_order_features(*feature_sources)
    return low_rating.score_low_ratings(
        feedback, features, train_cutoff, ScratchSpace(spark)
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, start: datetime = datetime(2025, 11, 3)
) -> DataFrame:
    """Return forecast and actual hourly order counts per location for one week."""
    return demand.forecast_demand(
        read_table(spark, data_dir, ORDERS), start, ScratchSpace(spark)
    )


def location_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's ordering profile and its assignment to one of three segments."""
    return segments.segment_locations(
        read_table(spark, data_dir, ORDERS), ScratchSpace(spark)
    )


def payment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all payments for review, most anomalous first, each with its main reason."""
    tables = read_tables(spark, data_dir, PAYMENTS, ORDERS, ORDER_ITEMS)
    return rank_payments(*tables, ScratchSpace(spark))


def payment_review_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often manual review found an issue in each 5% bucket of the anomaly ranking."""
    reviews = read_table(spark, data_dir, PAYMENT_REVIEWS)
    return review_yield(payment_anomalies(spark, data_dir), reviews)
