"""Frequent itemset mining over order baskets."""

from __future__ import annotations

import math
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.functions.numbers import ratio
from orderlog.operators.keyed import join_lookup, union_all
from orderlog.reports.baskets import Baskets, item_pairs
from orderlog.storage.scratch import ScratchSpace

MIN_SUPPORT = Fraction("0.0005")
MIN_BASKETS = 3


def find_frequent_item_sets(
    baskets: Baskets,
    scratch: ScratchSpace,
    min_support: Fraction = MIN_SUPPORT,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Find all itemsets of two or more items that meet ``min_support`` and ``min_baskets``.

    Large baskets are not truncated.
    """
    min_count = max(min_baskets, math.ceil(min_support * baskets.count))
    pruned = _prune_infrequent_items(baskets, min_count, scratch)
    merged_baskets = pruned.rows.groupBy("order_id").agg(
        F.flatten(F.collect_list("dishes")).alias("dishes")
    )
    item_sets = _extend_frequent_item_sets(
        merged_baskets, item_pairs(pruned), min_count, scratch
    )
    return item_sets.select(
        F.array_join(F.sort_array("items"), " | ").alias("item_set"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("basket_count"),
        ratio("freq", F.lit(baskets.count)).alias("support"),
    )


def _prune_infrequent_items(
    baskets: Baskets, min_count: int, scratch: ScratchSpace
) -> Baskets:
    """Drop items that appear in fewer than ``min_count`` baskets.

    They cannot be part of a frequent itemset. The support threshold bounds how many items remain.
    """
    basket_items = baskets.rows.select(
        "order_id", "tile", F.explode("dishes").alias("dish")
    )
    frequent_items = baskets.dish_counts().filter(F.col("count") >= min_count)
    grouped = join_lookup(basket_items, frequent_items, "dish", "left_semi").groupBy(
        "order_id", "tile"
    )
    pruned = grouped.agg(F.collect_list("dish").alias("dishes"))
    return replace(baskets, rows=scratch.stage(pruned).rows)


def _extend_frequent_item_sets(
    merged_baskets: DataFrame, pairs: DataFrame, min_count: int, scratch: ScratchSpace
) -> DataFrame:
    """Extend the frequent pairs one item at a time, in name order.

    Each intermediate row holds a frequent itemset in one basket (``items``) and its candidate
    extensions (``rest``): the basket's remaining items that form a frequent pair with every member.
    """
    pairs = scratch.stage(pairs.filter(F.col("together") >= min_count)).rows
    paired_items = pairs.groupBy(F.col("item_a").alias("dish")).agg(
        F.collect_list("item_b").alias("partners")
    )

    def extend_by_one_item(df: DataFrame) -> DataFrame:
        extended = join_lookup(
            df.withColumn("dish", F.explode("rest")), paired_items, "dish"
        ).selectExpr(
            "array_append(items, dish) AS items",
            "array_intersect(rest, partners) AS rest",
        )
        return extended.filter("size(rest) > 0")

    item_set_dfs = [
        pairs.selectExpr("array(item_a, item_b) AS items", "together AS freq")
    ]
    seeds = merged_baskets.selectExpr(
        "CAST(array() AS array<string>) AS items", "dishes AS rest"
    )
    candidates = extend_by_one_item(seeds.filter("size(rest) > 2"))
    while True:
        candidates = scratch.stage(
            extend_by_one_item(candidates.filter("size(rest) > 1"))
        ).rows
        grouped = candidates.select("items", F.explode("rest").alias("dish")).groupBy(
            "items", "dish"
        )
        frequent = scratch.stage(grouped.count().filter(F.col("count") >= min_count))
        if not frequent.count:
            return union_all(item_set_dfs)
        extended_items = F.array_append("items", F.col("dish")).alias("items")
        item_set_dfs.append(
            frequent.rows.select(extended_items, F.col("count").alias("freq"))
        )
        frequent_extensions = frequent.rows.groupBy("items").agg(
            F.collect_list("dish").alias("allowed")
        )
        candidates = join_lookup(candidates, frequent_extensions, "items").selectExpr(
            "items", "array_intersect(rest, allowed) AS rest"
        )
