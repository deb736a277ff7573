"""Streaming sources over Parquet directories, and replay of a stored table as a file stream."""

from __future__ import annotations

import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from orderlog.storage.files import SharedPath
from orderlog.storage.scratch import ScratchSpace


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that processes files oldest first, by default all new files in one batch."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    # By default Spark silently skips files a week older than the newest one it has seen.
    return spark.readStream.options(maxFileAge="36500d", **rate_limit)


def stream_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)
    )


def stream_table_files(
    spark: SparkSession, path: str, schema: str, batches: int
) -> DataFrame:
    """Stream a table's files in roughly ``batches`` micro-batches, with no ordering guarantee."""
    batch_bytes = SharedPath(spark, path).size() // batches + 1
    reader = create_file_stream_reader(spark).option("maxBytesPerTrigger", batch_bytes)
    return reader.schema(schema).parquet(path)


class StreamReplay:
    """Replays existing rows unchanged into a streaming job, for backfills or tests on past data.

    The rows are written to files range-partitioned by ``order_by``. ``deliver`` moves files into
    the inbox directory that ``stream`` reads. Each batch spans many files for parallel processing.
    """

    def __init__(
        self,
        rows: DataFrame,
        scratch: ScratchSpace,
        order_by: Sequence[str] = (),
        batches: int = 2,
    ):
        self._spark = rows.sparkSession
        self._waiting = scratch.new_path("waiting")
        self.inbox = scratch.new_path("inbox")
        num_partitions = rows.rdd.getNumPartitions()
        if order_by:
            num_files = max(
                num_partitions, batches * self._spark.sparkContext.defaultParallelism
            )
            rows = rows.repartitionByRange(num_files, *order_by)
        elif num_partitions < batches:
            rows = rows.repartition(batches)
        rows.write.parquet(self._waiting)
        SharedPath(self._spark, self.inbox).make_folder()

        self._files = SharedPath(self._spark, f"{self._waiting}/part-*").matches()
        self._files.sort(key=lambda name: int(name.split("-")[1]))
        self._files_per_batch = math.ceil(len(self._files) / batches)
        self._delivered = 0
        self._start_millis = int(time.time() * 1000)
        self.stream = stream_inbox(
            self._spark, self.inbox, rows.schema, self._files_per_batch
        )

    @property
    def finished(self) -> bool:
        return self._delivered == len(self._files)

    def deliver(self, batches: int | None = None) -> StreamReplay:
        """Move the files for the next ``batches`` into the inbox, by default all remaining."""
        num_files = (
            len(self._files) if batches is None else batches * self._files_per_batch
        )
        for name in self._files[self._delivered : self._delivered + num_files]:
            file = SharedPath(self._spark, f"{self._waiting}/{name}")
            # The file source processes files in modification time order.
            file.set_modified(self._start_millis + self._delivered)
            file.move_to(SharedPath(self._spark, f"{self.inbox}/{name}"))
            self._delivered += 1
        return self
