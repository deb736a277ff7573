"""Find the k-th largest value of a column when k is too large for a single-task top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTOGRAM_BITS = 12


def kth_largest(df: DataFrame, column: str, k: int) -> int | None:
    """Return the k-th largest value of an integer column, or None if it has fewer than k values.

    Each pass builds a histogram of a few thousand bins and narrows the range to the bin containing
    the result. Only counts are shuffled, and the range filter is pushed down to the scan.
    """
    value = F.col(column)
    count, low, high = df.agg(F.count(value), F.min(value), F.max(value)).first()
    if count < k:
        return None
    while low < high:
        shift = max(0, (high - low).bit_length() - HISTOGRAM_BITS)
        histogram = (
            df.filter(value.between(low, high))
            .groupBy(F.shiftright(value, shift))
            .count()
        )
        for bin_id, bin_count in sorted(histogram.collect(), reverse=True):
            if k <= bin_count:
                low = max(low, bin_id << shift)
                high = min(high, ((bin_id + 1) << shift) - 1)
                break
            k -= bin_count
    return low
