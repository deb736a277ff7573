"""Tests for accessing the store through the SQL catalog, from Python and from the CLI."""

from __future__ import annotations

import json
import math

import pytest

from orderlog.cli import main
from orderlog.plans.compaction import compact
from orderlog.plans.deletion import delete_orders
from orderlog.plans.ingest import ingest
from orderlog.plans.refresh import refresh
from orderlog.plans.retention import expire_raw_log
from orderlog.reports import views
from orderlog.reports.monitoring import get_latest_offset
from orderlog.reports.orders import single_order_metrics
from orderlog.reports.quality import check_consistency
from orderlog.schema import (
    EVENTS_RAW,
    FEED_LINES,
    ORDER_DELETIONS,
    ORDER_TABLES,
    ORDERS,
)
from orderlog.storage.store import Store
from orderlog.storage.warehouse import VIEWS, WAREHOUSE_TABLES, Warehouse
from tests.compare import assert_same_rows
from tests.samples import (
    START,
    AdversarialTableGenerator,
    created,
    data_line,
    make_df,
    uid,
    write_tables,
)


def test_catalog_objects_reflect_every_commit(spark, tmp_path, scratch):
    tables = {
        table: make_df(spark, table, rows)
        for table, rows in AdversarialTableGenerator(seed=5).tables().items()
    }
    initial_tables = {table: tables[table] for table in WAREHOUSE_TABLES}
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), "t_")
    warehouse.load(initial_tables)
    assert spark.table("t_analytics.orders").count() == 40

    ingest(warehouse, tables[FEED_LINES])
    delete_orders(warehouse, tables[ORDER_DELETIONS], scratch)
    assert expire_raw_log(warehouse, START, days=0.01)
    compact(warehouse, [ORDERS], 1, math.inf)
    assert (
        spark.table("t_analytics.order_headers_parts")
        .filter(f"order_id = '{uid(1)}'")
        .isEmpty()
    )
    version = refresh(warehouse).version
    Warehouse(spark, warehouse.root, "t_").load(initial_tables)
    assert warehouse.snapshot().version == version

    orders_df, items_df, payments_df, feedback_df = map(warehouse.read, ORDER_TABLES)
    spark.catalog.setCurrentDatabase("t_analytics")
    order_id = items_df.first().order_id
    expected = {
        **{
            f"t_{table.area}.{table.name}": warehouse.read(table)
            for table in WAREHOUSE_TABLES
        },
        "t_analytics.hourly_sales": views.hourly_sales(orders_df),
        "t_analytics.daily_sales": views.daily_sales(orders_df),
        "t_analytics.menu_performance": views.menu_performance(items_df, orders_df),
        "t_analytics.satisfaction_summary": views.satisfaction_summary(feedback_df),
        "validate_data_consistency()": check_consistency(
            orders_df, items_df, payments_df
        ),
        f"calculate_order_metrics('{order_id}')": single_order_metrics(
            items_df, order_id
        ),
        f"calculate_order_metrics('{uid(999)}')": single_order_metrics(
            items_df, uid(999)
        ),
    }
    expected |= {f"stored_{view}": expected[f"t_analytics.{view}"] for view in VIEWS}
    for name, expected_df in expected.items():
        actual_df = spark.sql(f"SELECT * FROM {name}")
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df.collect(), expected_df.collect())
    actual_offset = spark.sql("SELECT t_analytics.get_latest_offset()").first()[0]
    assert actual_offset == get_latest_offset(warehouse.read(EVENTS_RAW))


def test_two_stores_cannot_share_catalog_prefix(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one"), "shared_")
    with pytest.raises(ValueError, match="another store"):
        Warehouse(spark, str(tmp_path / "other"), "shared_")


def test_prefix_must_be_valid_identifier(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), "a; b")


@pytest.fixture
def command(tmp_path, capsys, settings):
    """Provide a function that runs a CLI command against a per-test store and returns stdout."""
    settings({"spark.sql.session.timeZone": "UTC"})

    def run(*args) -> str:
        common_args = (
            "--store",
            tmp_path / "store",
            "--prefix",
            tmp_path.name,
            "--now",
            "2025-11-10",
        )
        main([*map(str, common_args + args)])
        return capsys.readouterr().out

    return run


@pytest.mark.parametrize("name", ["ingest", "stream"])
def test_cli_ingests_plain_text(spark, tmp_path, command, name):
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "capture.txt").write_text(
        f"id: 1\n{data_line(1, created(1))}\n\n"
    )
    command(name, tmp_path / "text", "--text")
    assert Store(spark, str(tmp_path / "store")).read(ORDERS).first().order_id == uid(1)


def test_cli_end_to_end_workflow(spark, tmp_path, command):
    data_dir = write_tables(
        tmp_path / "data", AdversarialTableGenerator(seed=6).tables()
    )
    store_root = tmp_path / "store"
    assert "|150 " in command("load", data_dir)
    assert "loaded" in command("drain-staging")
    assert (
        json.loads(command("backfill-pages", data_dir / "feed_pages.parquet"))["added"]
        > 0
    )
    report = json.loads(command("run", data_dir / "feed_lines.parquet"))
    assert report["status"] == "healthy" and report["events_processed"] > 0
    assert json.loads(command("cleanup")) == {"deleted_events": 0}
    assert "unlinked" in command("delete-orders", data_dir / "order_deletions.parquet")
    assert json.loads(command("compact"))["unused_folders"]
    count_output = command(
        "sql", f"SELECT count(*) FROM {tmp_path.name}raw_data.events_raw"
    )
    assert f"|{report['kept_events']} " in count_output
    assert json.loads(command("export-pages", tmp_path / "pages")) == {"pages": 1}
    assert json.loads(command("replay", tmp_path / "rebuilt"))["order_headers"] > 0
    with pytest.raises(SystemExit, match="another store"):
        command("replay", store_root)
    with pytest.raises(ValueError, match="negative"):
        command("cleanup", "--days", -1)
    command("reset-raw-log")
    assert Store(spark, str(store_root)).read(EVENTS_RAW).count() == 0
