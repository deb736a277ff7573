"""Streaming metrics derived from the order tables and their audit log.

Spark does not apply adaptive query execution to stateful streams, so skew on a single order would
stall a stream-stream or stream-static join. Instead, these jobs reduce each micro-batch first and
use batch joins against state tables in the store.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.functions.times import interval_literal, epoch_micros, from_epoch_micros
from orderlog.operators import audit
from orderlog.operators.keyed import join_lookup, narrow_to_batch
from orderlog.operators.totals import compute_net_totals, compute_affected_totals
from orderlog.reports.views import SCORE_AGGREGATES, present_satisfaction, score_totals
from orderlog.schema import (
    BIGINT,
    MONEY,
    MONEY_SUM,
    ORDERS,
    TEXT,
    TIME,
    UUID,
    Field,
    Table,
)
from orderlog.storage.scratch import ScratchSpace
from orderlog.storage.store import Snapshot, Store, append, replace, truncate, upsert
from orderlog.streaming.job import StreamJob, exactly_once_sink

GRACE_PERIOD = timedelta(hours=2)

LOCATION_SATISFACTION = Table.of(
    "location_satisfaction_totals",
    key=("day", "location_code"),
    day="date",
    location_code=TEXT,
    **dict.fromkeys(SCORE_AGGREGATES, BIGINT),
)
LOCATION_REVENUE = Table.of(
    "location_revenue",
    key=("location_code",),
    location_code=TEXT,
    order_count=BIGINT,
    paid_orders=BIGINT,
    revenue=MONEY_SUM,
)
UNPAID_ORDERS = Table.of(
    "unpaid_orders", order_id=UUID, location_code=TEXT, order_ts=TIME, deadline=TIME
)

_LAST_IMAGES = Table(
    "last_order_images",
    key=("order_id",),
    fields=(
        *ORDERS.pick("order_id", "location_code"),
        Field("total", MONEY),
        Field("audit_id", BIGINT),
        Field("operation", TEXT),
    ),
)
_OPEN_ORDERS = Table("orders_awaiting_payment", UNPAID_ORDERS.fields)
_EARLY_PAYMENTS = Table.of("payments_awaiting_order", order_id=UUID, processed_at=TIME)
# Maps each stream's high-water mark (stored in epoch microseconds) to its event-time column.
_CLOCKS = {"order_clock": "order_ts", "payment_clock": "processed_at"}


def satisfaction_stream(
    feedback: DataFrame, orders: DataFrame, store: Store, checkpoint: str
) -> StreamJob:
    """Aggregate feedback, in any order, into daily location totals. See ``live_satisfaction``."""

    def plan_batch(batch_df: DataFrame, snapshot: Snapshot, scratch: ScratchSpace):
        day = F.to_date("created_ts").alias("day")
        staged = scratch.stage(score_totals(batch_df, day, "order_id"))
        locations = narrow_to_batch(
            orders.select("order_id", "location_code"),
            staged.rows,
            "order_id",
            staged.count,
        )
        enriched = join_lookup(staged.rows, locations, "order_id", "left")
        totals = compute_affected_totals(
            LOCATION_SATISFACTION, snapshot.read(LOCATION_SATISFACTION), [enriched]
        )
        return [upsert(LOCATION_SATISFACTION, totals)], {}

    return StreamJob(
        feedback,
        exactly_once_sink(store, LOCATION_SATISFACTION, plan_batch),
        checkpoint,
    )


def live_satisfaction(store: Store) -> DataFrame:
    """Return scores per day and location. Feedback with no matching order has a null location."""
    return present_satisfaction(store.read(LOCATION_SATISFACTION))


def revenue_stream(audit_log: DataFrame, store: Store, checkpoint: str) -> StreamJob:
    """Maintain order counts and revenue per location from audit entries arriving in any order.

    An entry newer than the order's stored row image retracts that image from the totals and adds
    its own values. Deletes are kept as tombstones so that an older entry cannot restore an order.
    """

    def plan_batch(batch_df: DataFrame, snapshot: Snapshot, scratch: ScratchSpace):
        latest_changes = audit.get_latest_order_changes(batch_df)
        fields = ("location_code", "total")
        staged = scratch.stage(
            audit.with_order_image(latest_changes, "new_values", *fields)
        )
        stored_images = narrow_to_batch(
            snapshot.read(_LAST_IMAGES), staged.rows, "order_id", staged.count
        )
        updates = staged.rows.join(
            stored_images.selectExpr("order_id", "struct(*) AS before"),
            "order_id",
            "left",
        ).filter("before IS NULL OR audit_id > before.audit_id")
        totals = compute_net_totals(
            LOCATION_REVENUE,
            plus=[
                snapshot.read(LOCATION_REVENUE),
                _aggregate_revenue_by_location(updates),
            ],
            minus=[_aggregate_revenue_by_location(updates.select("before.*"))],
        )
        return [upsert(_LAST_IMAGES, updates), replace(LOCATION_REVENUE, totals)], {}

    return StreamJob(
        audit_log, exactly_once_sink(store, LOCATION_REVENUE, plan_batch), checkpoint
    )


def _aggregate_revenue_by_location(images: DataFrame) -> DataFrame:
    return (
        images.filter(F.col("operation") != audit.DELETE)
        .groupBy("location_code")
        .agg(
            F.count("*").alias("order_count"),
            F.count("total").alias("paid_orders"),
            F.coalesce(F.sum("total"), F.lit(0)).alias("revenue"),
        )
    )


def unpaid_orders_stream(
    orders: DataFrame,
    payments: DataFrame,
    store: Store,
    checkpoint: str,
    grace: timedelta = GRACE_PERIOD,
) -> StreamJob:
    """Flag orders still unpaid when the payment stream's event time passes their deadline.

    Each stream must arrive in event-time order, but either may lag the other. State between batches
    is limited to unpaid orders within their grace period and payments whose order may still arrive.
    """

    def plan_batch(batch_df: DataFrame, snapshot: Snapshot, scratch: ScratchSpace):
        max_time_exprs = {
            mark: F.max(epoch_micros(column)) for mark, column in _CLOCKS.items()
        }
        staged = scratch.stage(batch_df, **max_time_exprs)
        high_water_marks = {
            mark: _max_timestamp(snapshot.marks.get(mark), staged.observed[mark])
            for mark in _CLOCKS
        }
        max_order_ts, max_payment_ts = (
            from_epoch_micros(F.lit(micros)) for micros in high_water_marks.values()
        )

        def union_state_with_batch(table: Table, time_column: str) -> DataFrame:
            new_rows = staged.rows.filter(F.col(time_column).isNotNull()).select(
                *table.columns
            )
            return snapshot.read(table).union(new_rows)

        received_payments = union_state_with_batch(_EARLY_PAYMENTS, "processed_at")
        unpaid = _filter_unpaid_orders(
            union_state_with_batch(_OPEN_ORDERS, "order_ts"), received_payments
        )
        is_overdue = F.coalesce(F.col("deadline") < max_payment_ts, F.lit(False))
        is_early = F.coalesce(F.col("processed_at") >= max_order_ts, F.lit(True))
        changes = [
            append(UNPAID_ORDERS, unpaid.filter(is_overdue)),
            replace(_OPEN_ORDERS, unpaid.filter(~is_overdue)),
            replace(_EARLY_PAYMENTS, received_payments.filter(is_early)),
        ]
        return changes, high_water_marks

    orders_with_deadline = orders.withColumn(
        "deadline", F.col("order_ts") + interval_literal(grace)
    )
    events = orders_with_deadline.select(*UNPAID_ORDERS.columns).unionByName(
        payments.select(*_EARLY_PAYMENTS.columns), allowMissingColumns=True
    )
    return StreamJob(
        events, exactly_once_sink(store, UNPAID_ORDERS, plan_batch), checkpoint
    )


def close_unpaid_orders(store: Store) -> None:
    """At the end of input, flag the orders whose deadline the payment stream never reached."""
    snapshot = store.snapshot()
    store.commit(
        snapshot,
        [append(UNPAID_ORDERS, snapshot.read(_OPEN_ORDERS)), truncate(_OPEN_ORDERS)],
    )


def _filter_unpaid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    matched_payments = join_lookup(payments, orders, "order_id")
    on_time_payments = matched_payments.filter(
        "processed_at BETWEEN order_ts AND deadline"
    )
    payment_counts = on_time_payments.groupBy("order_id").count()
    return orders.join(payment_counts, "order_id", "left").filter("count IS NULL")


def _max_timestamp(*timestamps: int | None) -> int | None:
    return max((ts for ts in timestamps if ts is not None), default=None)
