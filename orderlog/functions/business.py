"""The chain's business rules: prices, tax, dayparts, location codes and feedback scores."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TAX_RATE = Decimal("0.13")
# Maximum allowed difference between a payment and its order's total.
TOLERANCE = Decimal("0.01")
# Inclusive UTC hour range of each daypart; all remaining hours are "other".
DAYPARTS = {"morning": (6, 10), "midday": (11, 14), "evening": (17, 22)}
SERVICE_TYPES = ("dine_in", "takeout", "delivery")
LOCATION_CODE_PATTERN = r"^LOC-ON-[0-9]{3}\z"
# Feedback thresholds: ratings range from 1 to 5, recommendation scores from 0 to 10.
MIN_SATISFIED_RATING = 4
MIN_PROMOTER_SCORE = 9
MAX_DETRACTOR_SCORE = 6


def is_paid() -> Column:
    """Return whether a payment has set the order's total, so that it counts as a sale."""
    return F.col("total").isNotNull()


def line_price(unit_price: Column, qty: Column) -> Column:
    return unit_price * qty


def sales_tax(subtotal: Column) -> Column:
    return F.round(subtotal * F.lit(TAX_RATE), 2)


def order_total(subtotal: Column, tax: Column, tip: Column) -> Column:
    return subtotal + tax + F.coalesce(tip, F.lit(0))


def daypart(timestamp: Column) -> Column:
    hour = F.hour(timestamp)
    cases = [
        F.when(hour.between(*hour_range), name) for name, hour_range in DAYPARTS.items()
    ]
    return F.coalesce(*cases, F.lit("other"))


def is_location_code(text: Column) -> Column:
    return F.coalesce(text.rlike(LOCATION_CODE_PATTERN), F.lit(False))
