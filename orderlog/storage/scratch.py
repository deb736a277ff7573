"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing an intermediate result truncates its lineage and protects it from executor loss.
Parquet also enables column pruning on read and gives the planner size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlog.session import is_local_mode
from orderlog.storage.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the temp dir."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


@dataclass(frozen=True)
class StagedTable:
    """A materialized intermediate table and the metrics observed during its write."""

    rows: DataFrame
    count: int
    observed: dict[str, Any]
    path: str


class ScratchSpace:
    """A per-job temporary directory, deleted after a ``with`` block or on application exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
        self.root = self._folder.qualified()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self, prefix: str) -> str:
        return f"{self.root}/{prefix}-{uuid.uuid4().hex[:12]}"

    def stage(self, rows: DataFrame, **aggregates: Column) -> StagedTable:
        """Materialize ``rows``, computing the row count and ``aggregates`` in the same pass."""
        path = self.new_path("stage")
        observation = Observation()
        metric_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        observed_rows = rows.observe(
            observation, F.expr("count(*) AS count"), *metric_exprs
        )
        # Disabling dictionary encoding speeds up the write and improves planner size estimates.
        observed_rows.write.option("parquet.enable.dictionary", "false").parquet(path)
        metrics = observation.get
        staged_rows = self.spark.read.schema(rows.schema).parquet(path)
        return StagedTable(staged_rows, metrics.pop("count"), metrics, path)

    def read_all(self, tables: Sequence[StagedTable]) -> DataFrame:
        """Read staged tables that share a schema in a single scan."""
        reader = self.spark.read.schema(tables[0].rows.schema)
        return reader.parquet(*(table.path for table in tables))
