"""Helpers for building small result DataFrames from job metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.functions.times import timestamp_literal
from orderlog.schema import (
    BIGINT,
    MONEY_SUM,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    TIME,
    Table,
)

_MONEY_COLUMNS = {ORDERS: "total", ORDER_ITEMS: "extended_price", PAYMENTS: "amount"}


def metric_literal(value: int | str | datetime | None) -> Column:
    """Convert a metric to a bigint, string or timestamp literal. Only timestamps can be null."""
    if isinstance(value, int):
        return F.lit(value).cast(BIGINT)
    if isinstance(value, str):
        return F.lit(value)
    return timestamp_literal(value) if value else F.lit(None).cast(TIME)


def build_metrics_row(spark: SparkSession, metrics: Mapping[str, Any]) -> DataFrame:
    columns = [metric_literal(value).alias(name) for name, value in metrics.items()]
    return spark.range(1, numPartitions=1).select(*columns)


def summarize_tables(
    spark: SparkSession,
    names: Sequence[str],
    dfs_by_table: Mapping[Table, Sequence[DataFrame]],
) -> DataFrame:
    """Return one row per table with its DataFrames' row counts in the columns ``names``.

    ``money`` sums the amount column of the table's last DataFrame. All metrics are computed in a
    single aggregation, and a table appears in the result even if its DataFrames are empty.
    """
    table_names = F.explode(F.lit([table.name for table in dfs_by_table])).alias(
        "table_name"
    )
    tagged_dfs = [
        spark.range(1)
        .select(table_names)
        .selectExpr("*", "'' AS figure", "NULL AS money")
    ]
    for table, dfs in dfs_by_table.items():
        for name, df in zip(names, dfs, strict=True):
            amount_expr = (
                _MONEY_COLUMNS.get(table, "NULL") if name == names[-1] else "NULL"
            )
            tagged_dfs.append(
                df.selectExpr(f"'{table.name}'", f"'{name}'", amount_expr)
            )
    counts = [F.expr(f"count_if(figure = '{name}') AS {name}") for name in names]
    total = F.sum("money").cast(MONEY_SUM).alias("money")
    return reduce(DataFrame.union, tagged_dfs).groupBy("table_name").agg(*counts, total)
