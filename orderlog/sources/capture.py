"""Read feed captures from a directory of plain UTF-8 text files, such as ``curl`` output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from orderlog.functions.times import from_epoch_micros
from orderlog.operators.keyed import join_lookup
from orderlog.operators.ordered import with_window_columns
from orderlog.schema import (
    BIGINT,
    BOOLEAN,
    EVENT_COLUMNS,
    EVENTS_RAW,
    FEED_LINES,
    TEXT,
    Field,
    Table,
)
from orderlog.sources.feed import DATA_PREFIX, extract_after_prefix, with_envelope
from orderlog.storage.scratch import ScratchSpace

# Partitioned by kind: 'event' for parsed events, 'dropped' for unparseable data lines.
CAPTURE_LANDING = Table(
    "capture_landing",
    (
        *EVENTS_RAW.pick(*EVENT_COLUMNS),
        Field("well_formed", BOOLEAN),
        Field("dropped_line", TEXT),
        Field("byte_count", BIGINT),
        Field("file_path", TEXT),
        Field("kind", TEXT),
    ),
)

log = logging.getLogger(__name__)


def read_capture(
    reader: DataFrameReader | DataStreamReader, text_dir: str
) -> DataFrame:
    """Read each ``line`` with its file path and block offset.

    Accepts ``spark.read`` or ``spark.readStream``. ``received_at`` is the file modification time.
    """
    return reader.text(text_dir).select(
        F.col("value").alias("line"),
        from_epoch_micros(F.unix_micros("_metadata.file_modification_time")).alias(
            "received_at"
        ),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )


def load_capture(spark: SparkSession, text_dir: str, landing_dir: str) -> DataFrame:
    """Write captured events to a new landing directory and summarize all input lines.

    Returns line and byte counts by event type and kind: 'event', 'dropped', 'blank' or 'other'.
    """
    lines = read_capture(spark.read, text_dir).withColumn(
        "byte_count", F.octet_length("line").cast(BIGINT)
    )
    is_data = F.col("line").startswith(DATA_PREFIX)
    is_event = F.col("is_event")
    parsed = with_envelope(
        lines.filter(is_data), extract_after_prefix(DATA_PREFIX)
    ).withColumns(
        {
            "kind": F.when(is_event, "event").otherwise("dropped"),
            "dropped_line": F.when(~is_event, F.col("line")),
        }
    )
    observation = Observation()
    parsed = parsed.observe(observation, F.count_if(~is_event).alias("dropped"))
    parsed.select(*CAPTURE_LANDING.columns).write.partitionBy("kind").parquet(
        landing_dir
    )
    if dropped_count := observation.get["dropped"]:
        log.warning(
            "dropped %d unreadable lines; see %s/kind=dropped",
            dropped_count,
            landing_dir,
        )

    landed_lines = spark.read.schema(CAPTURE_LANDING.schema).parquet(landing_dir)
    non_data_lines = lines.filter(~is_data).withColumn(
        "kind", F.when(F.btrim("line", F.lit(" \t")) == "", "blank").otherwise("other")
    )
    return (
        landed_lines.unionByName(non_data_lines, allowMissingColumns=True)
        .groupBy("kind", F.coalesce("event_type", F.lit("")).alias("event_type"))
        .agg(F.count("*").alias("line_count"), F.sum("byte_count").alias("byte_count"))
    )


def assign_line_numbers(
    raw_lines: DataFrame, scratch: ScratchSpace, last_line_no: int = 0
) -> DataFrame:
    """Convert ``read_capture`` rows to feed lines, numbered by file path and position in the file.

    Each file is one run. Line numbers are stable as long as new files sort after existing ones, so
    re-ingesting a directory applies only the new data.
    """
    staged = scratch.stage(
        raw_lines.withColumn("read_order", F.monotonically_increasing_id())
    )
    sort_columns = ["file_path", "file_block_start", "read_order"]
    lines = with_window_columns(
        staged.rows, sort_columns, number="place", row_count=staged.count
    )
    runs = with_window_columns(
        staged.rows.select("file_path").distinct(), ["file_path"], number="run_id"
    )
    numbered_lines = join_lookup(lines, runs, "file_path").withColumn(
        "line_no", F.col("place") + last_line_no
    )
    return numbered_lines.select(*FEED_LINES.columns)
