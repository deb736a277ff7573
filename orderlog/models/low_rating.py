"""Predict an order's risk of a low rating from features available before feedback arrives."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.functions.business import MIN_SATISFIED_RATING
from orderlog.functions.times import timestamp_literal, seconds_between
from orderlog.operators.keyed import join_lookup
from orderlog.storage.scratch import ScratchSpace

FEATURES = ["service_type", "location_code", "wait", "rough_wait", "size"]
# Payments later than this were delayed in transit and do not reflect the guest's wait time.
MAX_WAIT_MINUTES = 180
LARGE_ORDER_LINES = 5


def build_order_features(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    max_wait_minutes: int = MAX_WAIT_MINUTES,
    large_order_lines: int = LARGE_ORDER_LINES,
) -> DataFrame:
    """Build categorical features for each order. Time to payment is binned per service type.

    Waits above ``max_wait_minutes`` are treated as unknown, and order size is capped at
    ``large_order_lines``.
    """
    line_counts = items.groupBy("order_id").agg(F.count("*").alias("lines"))
    first_payments = payments.groupBy("order_id").agg(
        F.min("processed_at").alias("paid_at")
    )
    wait_minutes = (
        seconds_between(F.col("order_ts"), F.col("paid_at")).cast("double") / 60
    )
    log_wait = F.when(
        wait_minutes.between(0, max_wait_minutes), F.log2(wait_minutes + 1)
    )
    return (
        orders.join(line_counts, "order_id", "left")
        .join(first_payments, "order_id", "left")
        .select(
            "order_id",
            "order_ts",
            "service_type",
            "location_code",
            F.concat_ws("/", "service_type", F.floor(log_wait * 3)).alias("wait"),
            F.concat_ws("/", "service_type", F.floor(log_wait)).alias("rough_wait"),
            F.least(F.zeroifnull("lines"), F.lit(large_order_lines))
            .cast("string")
            .alias("size"),
        )
    )


def score_low_ratings(
    feedback: DataFrame,
    features: DataFrame,
    train_cutoff: datetime,
    scratch: ScratchSpace,
) -> DataFrame:
    """Train on rated orders before ``train_cutoff`` and score the ``risk`` of the remaining feedback.

    The model is a logistic regression on the output of ``build_order_features``. Identical examples
    are aggregated into one weighted row, so iteration cost does not grow with feedback volume.
    """
    rated = feedback.filter("rating IS NOT NULL").select(
        "feedback_id",
        "order_id",
        (F.col("rating") < MIN_SATISFIED_RATING).alias("unsatisfied"),
    )
    is_train = F.col("order_ts") < timestamp_literal(train_cutoff)
    labelled = scratch.stage(
        join_lookup(rated, features, "order_id"),
        past=F.count_if(is_train),
        past_unsatisfied=F.count_if(is_train & F.col("unsatisfied")),
    )
    train_count = labelled.observed["past"]
    positive_count = labelled.observed["past_unsatisfied"]
    holdout = labelled.rows.filter(~is_train)
    if positive_count in (0, train_count):
        return holdout.select(
            *rated.columns,
            F.lit((positive_count + 1) / (train_count + 2)).alias("risk"),
        )

    label = F.col("unsatisfied").cast("double").alias("label")
    examples = labelled.rows.filter(is_train).groupBy(label, *FEATURES).count()
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=2**13)
    # Dividing the penalty by the training row count makes it a fixed prior on each coefficient.
    model = LogisticRegression(
        weightCol="count", regParam=2 / train_count, standardization=False, tol=1e-4
    ).fit(hasher.transform(examples))
    # A newly fitted model references its training session, which cannot be serialized for tasks.
    # Saving and reloading the model drops that reference.
    path = scratch.new_path("model")
    model.save(path)
    scored = LogisticRegressionModel.load(path).transform(hasher.transform(holdout))
    return scored.select(
        *rated.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )
