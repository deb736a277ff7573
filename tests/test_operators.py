"""Tests for distributed operators against brute force, with sizes reduced to cover every code path."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlog.operators import runs
from orderlog.operators.graph import resolve_chain_ends, connected_components
from orderlog.operators.ordered import with_window_columns
from orderlog.operators.threshold import kth_largest
from orderlog.schema import BIGINT, FEED_LINES, TEXT, Table
from tests import brute_force
from tests.compare import assert_same_rows
from tests.samples import START, make_df

ROWS = Table.of("rows", key=("id",), id=BIGINT, label=TEXT, value=BIGINT)
EDGES = Table.of("edges", a=BIGINT, b=BIGINT)


@pytest.mark.parametrize("group_by", [[], ["label"]])
def test_with_window_columns_matches_native_window(spark, tiny_slices, group_by):
    rng = random.Random(1)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(10**12), 400)]
    labels = ["hot"] * 20 + [None] * 8 + ['a "b"\n', "", *map(str, range(30))]
    df = make_df(
        spark, ROWS, [(n, rng.choice(labels), rng.choice([None, n])) for n in ids]
    )

    actual_df = with_window_columns(
        df,
        ["id"],
        group_by=group_by,
        number="n",
        previous=["value"],
        following=["id", "value"],
    )

    window = Window.partitionBy(*group_by).orderBy("id")
    window_exprs = (
        F.row_number(),
        F.lag(F.struct("value")),
        F.lead(F.struct("id", "value")),
    )
    expected_df = df.select("*", *(expr.over(window) for expr in window_exprs))
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_kth_largest_handles_full_bigint_range(spark):
    values = [2**63 - 1, 2**40 + 1, 2**40, 7, 7, 0, -1, -(2**63)]
    df = make_df(spark, ROWS, [(value,) for value in [*values, None]])
    assert [kth_largest(df, "id", k) for k in range(1, 10)] == [*values, None]


def test_connected_components_handles_path_star_and_random_graphs(spark, scratch):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1000, 1200)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    labels_df = connected_components(make_df(spark, EDGES, edges), scratch)
    components = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    actual = [sorted(nodes) for _, nodes in components]
    assert sorted(actual) == [
        component for component in brute_force.components(edges) if len(component) > 1
    ]


def test_resolve_chain_ends_handles_long_and_merging_chains(spark, scratch):
    links = (
        {n: n + 1 for n in range(70)} | {-n: 40 for n in range(1, 30)} | {500: 2**60}
    )
    ends_df = resolve_chain_ends(
        make_df(spark, EDGES, links.items()).toDF("node", "target"), scratch
    )
    assert_same_rows(
        ends_df.collect(),
        [(node, *brute_force.follow_links(links, node)) for node in links],
    )


@pytest.mark.parametrize(
    ("max_events", "gaps"), [(7, [0]), (5, [0, 0, 0, 1, 2, 3, 4]), (1, [1])]
)
def test_split_into_runs_matches_brute_force_across_blocks(
    spark, scratch, tiny_slices, monkeypatch, max_events, gaps
):
    monkeypatch.setattr(runs, "RUNS_PER_BLOCK", 1)
    monkeypatch.setattr(runs, "FAN_IN", 4)
    rng, ts, events = random.Random(3), START, []
    for line_no in rng.sample(range(10**6), 601):
        ts += timedelta(seconds=rng.choice(gaps))
        events.append((ts, line_no))
    df = make_df(spark, FEED_LINES, [(line_no, 1, ts, "") for ts, line_no in events])

    actual_df = runs.split_into_runs(df, max_events, timedelta(seconds=3), scratch)

    assert_same_rows(
        actual_df.collect(), brute_force.runs(events, max_events, timedelta(seconds=3))
    )
