"""Add and subtract additive aggregates to maintain summary tables incrementally."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.operators.keyed import union_all
from orderlog.schema import Table


def compute_net_totals(
    table: Table, plus: Iterable[DataFrame], minus: Iterable[DataFrame] = ()
) -> DataFrame:
    """Sum ``plus`` and subtract ``minus`` per key, using the schema of ``table``.

    The first non-key column must be the group's row count. Groups with no rows left are dropped.
    """
    return drop_empty_groups(
        table, _sum_by_key(table, _union_signed_totals(table, plus, minus))
    )


def compute_affected_totals(
    table: Table,
    stored: DataFrame,
    plus: Iterable[DataFrame],
    minus: Iterable[DataFrame] = (),
) -> DataFrame:
    """Return updated totals for only the groups in ``plus`` or ``minus``, including empty ones."""
    deltas = _union_signed_totals(table, plus, minus).withColumn("touched", F.lit(1))
    combined = deltas.unionByName(stored, allowMissingColumns=True)
    return _sum_by_key(table, combined).filter("touched > 0").drop("touched")


def drop_empty_groups(table: Table, totals: DataFrame) -> DataFrame:
    return totals.filter(F.col(table.omit(*table.key)[0].name) > 0)


def _union_signed_totals(
    table: Table, plus: Iterable[DataFrame], minus: Iterable[DataFrame]
) -> DataFrame:
    measures = [field.name for field in table.omit(*table.key)]
    return union_all(
        totals.selectExpr(*table.key, *(f"{sign}{name} AS {name}" for name in measures))
        for sign, dfs in (("+", plus), ("-", minus))
        for totals in dfs
    )


def _sum_by_key(table: Table, totals: DataFrame) -> DataFrame:
    sums = [
        F.expr(f"sum({name}) AS {name}")
        for name in totals.columns
        if name not in table.key
    ]
    return totals.groupBy(*table.key).agg(*sums)
