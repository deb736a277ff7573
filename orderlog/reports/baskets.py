"""Market basket analysis. A basket is the set of item names in a paid order.

Menu items are hashed into buckets (tiles) of a few hundred items, and each basket is stored as one
row per tile. Row and group sizes are therefore bounded by the tile size, however large an order
is. A typical menu fits in a single tile.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.functions.numbers import ratio
from orderlog.operators.keyed import join_lookup
from orderlog.operators.ordered import choose_slice_count
from orderlog.reports.views import paid_lines
from orderlog.session import runs_in_tasks
from orderlog.storage.scratch import ScratchSpace

DISHES_PER_TILE = 1024

_BASKETS_PER_MATMUL = 4096


@dataclass(frozen=True)
class Baskets:
    """Baskets stored as one row per ``order_id`` and ``tile``, with item names in ``dishes``."""

    rows: DataFrame
    count: int
    tiles: int

    def dish_counts(self) -> DataFrame:
        return (
            self.rows.select(F.explode("dishes").alias("dish")).groupBy("dish").count()
        )


def build_paid_baskets(
    items: DataFrame, orders: DataFrame, scratch: ScratchSpace
) -> Baskets:
    num_distinct_items = items.agg(F.approx_count_distinct("item_name")).first()[0]
    num_tiles = max(1, math.ceil(num_distinct_items / DISHES_PER_TILE))
    tiled = items.groupBy(
        "order_id", F.pmod(F.hash("item_name"), num_tiles).alias("tile")
    ).agg(F.collect_set("item_name").alias("dishes"))
    staged = scratch.stage(paid_lines(tiled, orders))
    num_baskets = (
        staged.count
        if num_tiles == 1
        else staged.rows.select("order_id").distinct().count()
    )
    return Baskets(staged.rows, num_baskets, num_tiles)


def item_pairs(baskets: Baskets) -> DataFrame:
    """Return the co-occurrence count and lift for each pair of items that share a basket.

    To avoid exploding baskets into pairs, counts are computed as ``X.T @ X``, where ``X`` is the
    basket-item incidence matrix. Tasks process one tile pair and one shard of baskets at a time.
    """
    left = baskets.rows.selectExpr("order_id", "tile AS tile_a", "dishes AS dishes_a")
    right = baskets.rows.selectExpr("order_id", "tile AS tile_b", "dishes AS dishes_b")
    tile_pairs = left.filter("size(dishes_a) > 1").selectExpr(
        "*", "tile_a AS tile_b", "dishes_a AS dishes_b"
    )
    if baskets.tiles > 1:
        tile_pairs = tile_pairs.union(
            left.join(right, "order_id").filter("tile_a < tile_b")
        )
    shard_id = F.pmod(F.hash("order_id"), choose_slice_count(tile_pairs, baskets.count))
    pairs = (
        tile_pairs.withColumn("share", shard_id)
        .drop("order_id")
        .groupBy("tile_a", "tile_b", "share")
        .applyInArrow(_count_co_occurrences, "a string, b string, together bigint")
        .groupBy(
            F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b")
        )
        .agg(F.sum("together").alias("together"))
    )
    item_counts = baskets.dish_counts()
    pairs = join_lookup(pairs, item_counts.toDF("item_a", "baskets_a"), "item_a")
    pairs = join_lookup(pairs, item_counts.toDF("item_b", "baskets_b"), "item_b")
    expected_count = ratio("baskets_a", F.lit(baskets.count)) * F.col("baskets_b")
    return pairs.withColumn("lift", ratio("together", expected_count))


@runs_in_tasks
def _count_co_occurrences(factors: pa.Table) -> pa.Table:
    names_a, names_b = (
        pc.unique(pc.list_flatten(factors[f"dishes_{side}"])) for side in "ab"
    )
    co_occurrences = np.zeros((len(names_a), len(names_b)))
    for batch in factors.to_batches(_BASKETS_PER_MATMUL):
        co_occurrences += _build_incidence_matrix(
            batch["dishes_a"], names_a
        ).T @ _build_incidence_matrix(batch["dishes_b"], names_b)
    if factors["tile_a"][0] == factors["tile_b"][0]:
        co_occurrences = np.triu(co_occurrences, 1)
    idx_a, idx_b = np.nonzero(co_occurrences)
    counts = co_occurrences[idx_a, idx_b].astype(np.int64)
    return pa.table(
        {"a": names_a.take(idx_a), "b": names_b.take(idx_b), "together": counts}
    )


def _build_incidence_matrix(baskets: pa.Array, item_names: pa.Array) -> np.ndarray:
    matrix = np.zeros((len(baskets), len(item_names)), np.float32)
    item_indices = pc.index_in(pc.list_flatten(baskets), item_names)
    matrix[pc.list_parent_indices(baskets).to_numpy(), item_indices.to_numpy()] = 1
    return matrix
