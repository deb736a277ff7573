"""Exact deduplication: group by a 128-bit content hash, then confirm by comparing bytes.

Built-in functions only. Copies are counted by aggregates that combine before each shuffle, so a
group may be of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.llm.frames import broadcast_if_small, join_groups
from orderlog.storage.scratch import ScratchSpace

Expression = Callable[[Column], Column]


def content_hash(content: Column) -> Column:
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    scratch: ScratchSpace,
    keep: Expression = F.min,
    describe: Mapping[str, Expression] | None = None,
    hashed: Expression = content_hash,
) -> DataFrame:
    """For every row: ``doc_id``, its group's ``keep_id`` and ``group_size``, and ``kept``.

    Rows with byte-identical texts form a group, of which the aggregate ``keep`` chooses one id,
    by default the smallest. ``describe`` names further columns to derive from the text in the
    same scan. The result does not depend on ``hashed``: texts that collide are told apart.

    A null text equals the empty text, and texts of any length are compared whole. Repeated rows
    all count and share one verdict. A null id is chosen only if its group has no other. An
    empty table gives an empty result.
    """
    describe = describe or {}
    content = F.coalesce("text", F.lit("")).cast("binary")
    digest = hashed(content).alias("digest")
    described = [derive(content).alias(name) for name, derive in describe.items()]
    rows = scratch.stage(docs.select("doc_id", digest, *described)).rows

    winner = [keep(F.col("doc_id")).alias("keep_id"), F.count("*").alias("members")]
    groups = scratch.stage(
        rows.groupBy("digest").agg(*winner).filter("members > 1"),
        members=F.sum("members"),
    )
    placed = join_groups(rows, groups, ["digest"])

    # Only rows that share a hash are compared; each task sends each of their texts once.
    suspects = placed.filter("members > 1").selectExpr("doc_id AS suspect").distinct()
    suspects = broadcast_if_small(suspects, groups.observed["members"] or 0)
    compared = docs.select("doc_id", "text").join(
        suspects, F.expr("doc_id <=> suspect"), "semi"
    )
    compared = compared.select("doc_id", digest, content.alias("content"), *described)
    variants = compared.groupBy("digest", "content").agg(*winner)
    collisions = scratch.stage(variants.groupBy("digest").count().filter("count > 1"))
    if collisions.count:
        collided = broadcast_if_small(collisions.rows, collisions.count)
        separated = compared.join(collided, "digest", "semi").join(
            variants, ["digest", "content"]
        )
        placed = placed.join(collided, "digest", "anti").unionByName(
            separated.drop("content")
        )

    keep_id = F.coalesce("keep_id", "doc_id")
    return placed.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("members", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        *describe,
    )
