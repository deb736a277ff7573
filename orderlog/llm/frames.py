"""DataFrame utilities shared by the operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.llm.arrays import bounded_slices
from orderlog.operators.keyed import narrow_to_batch
from orderlog.storage.scratch import ScratchSpace, StagedTable

# Bytes of text a task processes at a time. Intermediate arrays use a few dozen times more memory.
SLICE_BYTES = 4 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BROADCAST_ROWS = 500_000
HEAVY_GROUPS = 20_000
ROWS_PER_SALT = 100_000


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, treating null as empty. Pure ASCII text takes a fast path."""
    text = F.coalesce(text, F.lit(""))
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def readable(text: Column | str) -> Column:
    """Make text safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``limit`` bytes each, without splitting any text."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), limit)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at SLICE_BYTES unless the session already configures a size.

    Spark's default-sized batches are held in several off-heap copies, in the JVM and in Python.
    """
    if not spark.conf.get(ARROW_BATCH_SETTING, None):
        spark.conf.set(ARROW_BATCH_SETTING, SLICE_BYTES)


def map_batches(
    rows: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a bounded batch size."""
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Compute one value per text by applying ``func`` to Arrow arrays of bounded size."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_slices(texts, limit)]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_slices, return_type)(readable(text))


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if ``count`` is at most BROADCAST_ROWS. Assumes narrow rows."""
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows


def join_groups(
    rows: DataFrame, groups: StagedTable, join_keys: list[str]
) -> DataFrame:
    """Left-join each row to its group, handling skew. The ``members`` column is the group size.

    If there are too many groups to broadcast, only the largest are broadcast. Each key left to the
    shuffle join then holds less than 1 / HEAVY_GROUPS of the rows.
    """
    if groups.count <= BROADCAST_ROWS:
        return rows.join(F.broadcast(groups.rows), join_keys, "left")
    hot_groups_df = F.broadcast(
        groups.rows.orderBy(F.desc("members"), *join_keys).limit(HEAVY_GROUPS)
    )
    non_skewed_df = rows.join(hot_groups_df, join_keys, "left_anti").join(
        groups.rows, join_keys, "left"
    )
    return non_skewed_df.unionByName(rows.join(hot_groups_df, join_keys))


def join_salted(
    rows: DataFrame,
    right_df: DataFrame,
    key: str,
    salt_by: str,
    scratch: ScratchSpace,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join for hot keys when ``right_df`` is too large to broadcast.

    The rows of each of the hottest keys are hashed on ``salt_by`` into buckets of about
    ROWS_PER_SALT rows, and the matching ``right_df`` rows are replicated to every bucket. Only the
    bucket counts are broadcast.
    """
    salt_counts_df = rows.groupBy(key).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("salts")
    )
    top_keys_df = (
        salt_counts_df.filter("salts > 1")
        .orderBy(F.desc("salts"), key)
        .limit(HEAVY_GROUPS)
    )
    hot_keys_df = F.broadcast(scratch.stage(top_keys_df).rows)
    num_salts = F.coalesce("salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(salt_by), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = rows.join(hot_keys_df, key, "left").withColumn("salts", row_salt)
    replicated_df = right_df.join(hot_keys_df, key, "left").withColumn(
        "salts", all_salts
    )
    return salted_df.join(replicated_df, [key, "salts"], how).drop("salts")


def with_labels(docs: DataFrame, labels: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(doc_id, text, label)`` for documents labelled 0 or 1 in ``labels (doc_id, label)``.

    Other labels and null ids are ignored. Conflicting labels for an id resolve to 1. The corpus
    is scanned once, and unlabelled documents are filtered out before any shuffle.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    valid_labels_df = (
        labels.filter("label IN (0, 1)")
        .groupBy(doc_id)
        .agg(F.expr("int(max(label)) AS label"))
    )
    texts_df = docs.select(doc_id, readable("text").alias("text"))
    label_count = labels.count()
    if label_count > BROADCAST_ROWS:
        texts_df = narrow_to_batch(texts_df, valid_labels_df, "doc_id", label_count)
    return scratch.stage(
        texts_df.join(broadcast_if_small(valid_labels_df, label_count), "doc_id")
    ).rows


def bounded_sample(examples: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Return a deterministic sample within the row and byte limits, keeping at least one row.

    The added ``draw`` column provides a sort order that does not depend on partitioning.
    """
    hashed_df = examples.withColumn("draw", F.xxhash64("doc_id"))
    candidates = (
        hashed_df.select("draw", F.octet_length("text"))
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    hashes, sizes = (column.to_numpy() for column in candidates.columns)
    if not len(hashes):
        return hashed_df
    sample_size = max(1, int(np.cumsum(sizes).searchsorted(max_bytes, "right")))
    return hashed_df.filter(
        F.col("draw") <= int(hashes[sample_size - 1])
    ).dropDuplicates(["draw"])


def filter_kept_documents(
    docs: DataFrame, keep_flags: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Filter ``docs`` to the rows marked kept in ``keep_flags (doc_id, kept)``, with all columns.

    Rows that share an id (including null) are retained if any of them is marked kept, and are
    then deduplicated by text.
    """
    flags_by_id = keep_flags.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected = scratch.stage(
        flags_by_id.filter("NOT kept OR rows > 1"), shared=F.count_if("kept")
    )
    affected_ids = broadcast_if_small(affected.rows, affected.count)
    join_condition = docs["doc_id"].eqNullSafe(affected_ids["doc_id"])
    unaffected_df = docs.join(affected_ids, join_condition, "left_anti")
    if not affected.observed["shared"]:
        return unaffected_df
    duplicate_id_df = docs.join(
        affected_ids.filter("kept"), join_condition, "left_semi"
    )
    return unaffected_df.union(duplicate_id_df.dropDuplicates(["doc_id", "text"]))
