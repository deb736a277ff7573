"""Tests for model accuracy on holdout data, label leakage and valid output on edge cases."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlog.models.demand import forecast_demand
from orderlog.models.low_rating import build_order_features, score_low_ratings
from orderlog.models.payment_anomalies import rank_payments
from orderlog.models.segments import segment_locations
from orderlog.models.tips import score_tips
from orderlog.queries import models
from orderlog.schema import FEEDBACK, ORDER_ITEMS, ORDERS, PAYMENTS
from orderlog.sources.tables import read_table, read_tables
from tests.compare import assert_same_rows, fetch
from tests.samples import (
    START,
    make_df,
    item_row,
    order_row,
    payment_row,
    uid,
    write_tables,
)

SPLIT = datetime(2025, 11, 3)
TIPPED_ORDERS_SQL = (
    "FROM order_headers WHERE total IS NOT NULL AND subtotal > 0 AND tip >= 0"
)


@pytest.fixture
def large(data_root) -> str:
    return str(data_root / "sf0.1")


def test_tip_model_outperforms_mean_baseline(spark, large):
    [(mean_tip,)] = fetch(
        large, f"SELECT avg(tip) {TIPPED_ORDERS_SQL} AND order_ts < '2025-11-03'"
    )
    actual, predicted = np.array(
        models.tip_model(spark, large).drop("order_id").collect(), float
    ).T
    assert np.abs(actual - predicted).mean() <= 0.4 * np.abs(actual - mean_tip).mean()


def test_low_rating_model_meets_auc_threshold(spark, large):
    rows = models.low_rating_model(spark, large).collect()
    unsatisfied_scores = [row.risk for row in rows if row.unsatisfied]
    satisfied_scores = [row.risk for row in rows if not row.unsatisfied]
    assert (
        np.sign(np.subtract.outer(unsatisfied_scores, satisfied_scores)).mean() + 1
    ) / 2 >= 0.8


def test_forecast_outperforms_seasonal_naive_baseline(spark, large):
    sql = """SELECT location_code, date_trunc('hour', order_ts) + INTERVAL 7 DAYS, count(*)
             FROM order_headers GROUP BY ALL"""
    prior_week_counts = {row[:2]: row[2] for row in fetch(large, sql)}
    rows = models.demand_forecast(spark, large).collect()
    actual, forecast, baseline = np.array(
        [(*row[2:], prior_week_counts.get(row[:2], 0)) for row in rows]
    ).T
    assert np.linalg.norm(actual - forecast) <= 0.8 * np.linalg.norm(actual - baseline)
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.1)


def test_segments_explain_most_variance_between_locations(spark, large):
    matrix = np.array(
        [row[1:] for row in models.location_segments(spark, large).collect()]
    )
    profiles, segments = matrix[:, :-1], matrix[:, -1]

    def sum_squared_deviations(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(segments) == {0, 1, 2}
    within_cluster_sse = sum(
        sum_squared_deviations(profiles[segments == segment]) for segment in range(3)
    )
    assert within_cluster_sse <= sum_squared_deviations(profiles) / 4


def test_holdout_labels_do_not_leak_into_predictions(spark, data_root, scratch):
    data_dir = str(data_root / "sf0.01")
    orders_df, items_df, payments_df = read_tables(
        spark, data_dir, ORDERS, ORDER_ITEMS, PAYMENTS
    )
    feedback_df = read_table(spark, data_dir, FEEDBACK)
    features_df = build_order_features(orders_df, items_df, payments_df)
    is_holdout = F.expr("order_ts >= TIMESTAMP_NTZ '2025-11-03'")
    altered_tips_df = orders_df.withColumn(
        "tip", F.when(is_holdout, F.col("tip") * 3).otherwise(F.col("tip"))
    )
    altered_ratings_df = feedback_df.join(orders_df, "order_id").withColumn(
        "rating", F.when(is_holdout, 6 - F.col("rating")).otherwise(F.col("rating"))
    )
    prediction_pairs = [
        [
            score_tips(df, SPLIT, scratch).drop("tip")
            for df in (orders_df, altered_tips_df)
        ],
        [
            forecast_demand(df, SPLIT, scratch)
            for df in (orders_df, orders_df.filter(~is_holdout))
        ],
        [
            score_low_ratings(df, features_df, SPLIT, scratch)
            for df in (feedback_df, altered_ratings_df)
        ],
    ]
    for pair in prediction_pairs:
        original, altered = (
            sorted(df.drop("actual_orders", "unsatisfied").collect()) for df in pair
        )
        assert [row[-1] for row in original] == pytest.approx(
            [row[-1] for row in altered], abs=1e-3
        )


def test_tip_model_scores_all_eligible_holdout_orders(spark, folder):
    rows = models.tip_model(spark, folder).collect()
    expected = fetch(
        folder, f"SELECT order_id, tip {TIPPED_ORDERS_SQL} AND order_ts >= '2025-11-03'"
    )
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= row.predicted_tip < math.inf for row in rows)


def test_low_rating_model_assigns_order_risk_to_all_holdout_ratings(spark, folder):
    rows = models.low_rating_model(spark, folder).collect()
    sql = """SELECT feedback_id, order_id, rating < 4
             FROM feedback JOIN order_headers USING (order_id)
             WHERE rating IS NOT NULL AND order_ts >= '2025-10-27'"""
    assert_same_rows([row[:3] for row in rows], fetch(folder, sql))
    assert all(0 <= row.risk <= 1 for row in rows)
    assert len({(row.order_id, row.risk) for row in rows}) == len(
        {row.order_id for row in rows}
    )


def test_forecast_covers_every_known_location_and_hour(spark, folder):
    rows = models.demand_forecast(spark, folder).collect()
    sql = """SELECT location_code, hour,
                    (SELECT count(*) FROM order_headers o
                     WHERE o.location_code = k.location_code
                       AND date_trunc('hour', order_ts) = hour)
             FROM (SELECT DISTINCT location_code FROM order_headers
                   WHERE order_ts < '2025-11-03') k,
                  range(TIMESTAMP '2025-11-03', TIMESTAMP '2025-11-10', INTERVAL 1 HOUR) h(hour)"""
    assert_same_rows([row[:3] for row in rows], fetch(folder, sql))
    assert all(0 <= row.forecast_orders < math.inf for row in rows)


def test_profiles_match_sql_for_all_valid_location_codes(spark, folder):
    sql = """SELECT location_code, avg((h BETWEEN 6 AND 10)::INT), avg((h BETWEEN 11 AND 14)::INT),
                    avg((h BETWEEN 17 AND 22)::INT), avg((service_type = 'dine_in')::INT),
                    avg((service_type = 'takeout')::INT), avg((service_type = 'delivery')::INT)
             FROM (SELECT *, hour(order_ts) AS h FROM order_headers)
             WHERE regexp_full_match(location_code, 'LOC-ON-[0-9]{3}') GROUP BY ALL"""
    rows = models.location_segments(spark, folder).collect()
    assert_same_rows([row[:-1] for row in rows], fetch(folder, sql))
    assert {row.segment for row in rows} <= {0, 1, 2}


def test_three_distinct_profiles_use_all_segments(spark, scratch):
    service_types = ["dine_in"] * 200 + ["takeout", "delivery"]
    rows = [
        order_row(n, location_code=f"LOC-ON-{n:03d}", service_type=service_type)
        for n, service_type in enumerate(service_types)
    ]
    segment_sizes_df = (
        segment_locations(make_df(spark, ORDERS, rows), scratch)
        .groupBy("segment")
        .count()
    )
    assert sorted(row["count"] for row in segment_sizes_df.collect()) == [1, 1, 200]


def test_models_return_defaults_with_insufficient_training_data(spark, tmp_path):
    tables = {
        ORDERS: [order_row(1, subtotal=10, tip=2)],
        FEEDBACK: [(uid(2), uid(1), None, 1, 1, None, START)],
    }
    data_dir = str(write_tables(tmp_path, tables))
    assert models.tip_model(spark, data_dir).first().predicted_tip == 0
    assert models.low_rating_model(spark, data_dir).first().risk == 0.5
    assert models.location_segments(spark, data_dir).first().segment == 0


def test_all_payments_are_ranked_by_descending_score(spark, folder):
    rows = models.payment_anomalies(spark, folder).sort("rank").collect()
    assert [row.rank for row in rows] == list(
        range(1, len(fetch(folder, "FROM payments")) + 1)
    )
    assert all(
        math.inf > row.score >= next_row.score >= 0
        for row, next_row in zip(rows, rows[1:])
    )


def test_injected_anomalies_rank_first_with_expected_reasons(spark, tmp_path):
    tables = {ORDERS: [], ORDER_ITEMS: [], PAYMENTS: []}
    for n in range(120):
        # An amount of 200 is normal at the second location; inject it once at the first as an outlier.
        is_expensive_location = n >= 60
        amount = Decimal(200 if is_expensive_location or n == 0 else 10) + n % 3
        location_code = "LOC-ON-002" if is_expensive_location else "LOC-ON-001"
        order = order_row(
            n, str(amount), subtotal=amount, tip=0, location_code=location_code
        )
        tables[ORDERS].append(order)
        tables[ORDER_ITEMS].append(item_row(n, n, extended_price=amount))
        tables[PAYMENTS].append(payment_row(n, n, amount=amount))
    tables[PAYMENTS][1]["processed_at"] = START + timedelta(days=3)
    tables[ORDERS][2]["tip"] = 9
    tables[PAYMENTS] += [payment_row(3, 200), payment_row(999, 201)]

    ranked_df = models.payment_anomalies(spark, str(write_tables(tmp_path, tables)))

    assert dict(
        ranked_df.filter("rank <= 6").select("payment_id", "reason").collect()
    ) == {
        uid(0): "unusual_amount",
        uid(1): "unusual_delay",
        uid(2): "unusual_tip",
        uid(3): "paid_differs_from_total",
        uid(200): "paid_differs_from_total",
        uid(201): "no_order_total",
    }


def test_anomaly_scores_change_smoothly_with_group_size(spark, scratch):
    orders, payments = [], []
    for group_size, typical_amount in ((29, 100), (30, 100), (31, 100), (900, 10)):
        for n in range(1000 * group_size, 1001 * group_size):
            amount = Decimal(typical_amount if n % 1000 else 1000)
            orders.append(
                order_row(n, str(amount), location_code=f"LOC-ON-{group_size:03d}")
            )
            payments.append(payment_row(n, n, amount=amount))
    tables = {PAYMENTS: payments, ORDERS: orders, ORDER_ITEMS: []}
    ranked_df = rank_payments(
        *(make_df(spark, *table) for table in tables.items()), scratch
    )
    scores = dict(ranked_df.select("payment_id", "score").collect())
    outlier_scores = [scores[uid(1000 * group_size)] for group_size in (29, 30, 31)]
    assert (
        outlier_scores == sorted(outlier_scores, reverse=True)
        and outlier_scores[0] < 1.02 * outlier_scores[-1]
    )


def test_irregular_payments_are_concentrated_in_top_band(spark, large):
    top_band, *other_bands = (
        models.payment_review_yield(spark, large).sort("band").collect()
    )
    assert len(other_bands) == 19 and all(
        abs(band.payments - top_band.payments) <= 1 for band in other_bands
    )
    baseline_rate = sum(band.found_irregular for band in other_bands) / sum(
        band.reviewed for band in other_bands
    )
    assert top_band.irregular_rate > 3 * 100 * baseline_rate


def test_thirty_week_old_orders_contribute_to_chain_wide_seasonality(spark, scratch):
    old_orders = [
        order_row(n, order_ts=SPLIT - timedelta(weeks=30, hours=-3)) for n in range(200)
    ]
    recent_order = order_row(
        200, order_ts=SPLIT - timedelta(weeks=1), location_code="LOC-ON-002"
    )
    forecast_df = forecast_demand(
        make_df(spark, ORDERS, [*old_orders, recent_order]), SPLIT, scratch
    )
    hourly_rows = (
        forecast_df.filter("location_code = 'LOC-ON-002'").sort("hour").collect()
    )
    assert hourly_rows[3].forecast_orders > 10 * hourly_rows[4].forecast_orders
