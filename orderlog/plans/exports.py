"""Publish tables and files for downstream systems."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlog.functions.json_text import to_json_object, with_json, with_json_fields
from orderlog.operators.ordered import (
    with_window_columns,
    choose_slice_count,
    with_slice,
)
from orderlog.reports.estimates import daily_visit_sketches
from orderlog.reports.log_reading import DEFAULT_PAGE_SIZE, check_page_size
from orderlog.reports.orders import order_facts
from orderlog.schema import (
    BIGINT,
    EVENT_COLUMNS,
    MONEY,
    MONEY_SUM,
    ORDER_TABLES,
    ORDERS,
    TEXT,
    UUID,
    Table,
)
from orderlog.storage.scratch import ScratchSpace, StagedTable
from orderlog.storage.store import Store, replace

ORDER_FACTS = Table.of(
    "order_facts",
    order_id=UUID,
    order_date="date",
    location_code=TEXT,
    service_type=TEXT,
    total=MONEY,
    item_count=BIGINT,
    item_revenue=MONEY_SUM,
    main_category=TEXT,
    payment_count=BIGINT,
    paid=MONEY_SUM,
    feedback_count=BIGINT,
    avg_rating="double",
)
VISIT_SKETCHES = Table.of(
    "visit_sketches",
    day="date",
    location_code=TEXT,
    order_count=BIGINT,
    sketch="binary",
)


def publish_order_facts(store: Store) -> DataFrame:
    """Overwrite and return the dashboard fact table, which has one denormalised row per order."""
    snapshot = store.snapshot()
    facts = order_facts(*(snapshot.read(table) for table in ORDER_TABLES))
    return store.commit(snapshot, [replace(ORDER_FACTS, facts)]).read(ORDER_FACTS)


def publish_visit_sketches(store: Store) -> DataFrame:
    """Overwrite and return the daily visit sketches, which can be merged over any date range."""
    snapshot = store.snapshot()
    sketches = daily_visit_sketches(snapshot.read(ORDERS))
    return store.commit(snapshot, [replace(VISIT_SKETCHES, sketches)]).read(
        VISIT_SKETCHES
    )


def export_pages(
    raw_log: DataFrame,
    output_dir: str,
    scratch: ScratchSpace,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Write the log to a new directory in the paginated endpoint's format, one page per line.

    Returns the page index with each page's cursors, event count and time range.
    """
    check_page_size(page_size)
    events = raw_log.filter("event_offset > 0").select(*EVENT_COLUMNS)
    index = scratch.stage(build_page_index(events, page_size))
    build_page_bodies(events, index, page_size).write.text(output_dir)
    return index.rows


def build_page_index(events: DataFrame, page_size: int) -> DataFrame:
    """Build one index row per page using only event offsets and timestamps."""
    event_times = events.select("event_offset", "ts")
    numbered = with_window_columns(
        event_times, ["event_offset"], number="place", previous=["event_offset"]
    )
    return numbered.groupBy(
        F.expr(f"(place - 1) div {page_size} + 1").alias("page_no")
    ).agg(
        F.min(F.zeroifnull("previous.event_offset")).alias("since"),
        F.max("event_offset").alias("next_since"),
        F.count("*").alias("event_count"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def build_page_bodies(
    events: DataFrame, index: StagedTable, page_size: int
) -> DataFrame:
    """Build the JSON body of each page.

    The log is range-partitioned on page boundaries, so payloads are shuffled only once.
    """
    pages_per_slice = max(
        1, math.ceil(index.count / choose_slice_count(events, index.count * page_size))
    )
    boundary_pages = index.rows.filter(
        f"page_no % {pages_per_slice} = 0 AND page_no < {index.count}"
    )
    boundary_json = F.to_json(F.struct((F.col("next_since") + 1).alias("event_offset")))
    boundaries = sorted(boundary_pages.select("page_no", boundary_json).collect())
    sliced = with_slice(
        events,
        events.select("event_offset").schema,
        [boundary for _, boundary in boundaries],
    )

    row_number = F.row_number().over(
        Window.partitionBy("_slice").orderBy("event_offset")
    )
    paged = _with_event_json(sliced).withColumn(
        "page", F.floor((row_number - 1) / page_size)
    )
    sorted_events = F.sort_array(F.collect_list(F.struct("event_offset", "json")))
    events_json = F.array_join(sorted_events["json"], ",")
    body = F.concat(
        F.lit('{"events":['),
        events_json,
        F.lit('],"next_since":'),
        F.max("event_offset"),
        F.lit("}"),
    )
    return paged.groupBy("_slice", "page").agg(body.alias("body")).select("body")


def _with_event_json(raw_log: DataFrame) -> DataFrame:
    """Add a ``json`` column with each event serialised on a single line.

    Object payloads are embedded as stored, without line breaks. The rare non-object payloads are
    re-serialised, with malformed JSON encoded as a string so that it cannot corrupt the page.
    """
    payload = F.col("payload")
    is_object = F.col("object").isNotNull()
    parsed = with_json_fields(raw_log, "object", payload, [])
    parsed = with_json(parsed, "other", F.when(~is_object, payload), "variant")

    envelope = [
        F.expr("event_offset AS offset"),
        "event_id",
        "event_type",
        "ts",
        "partition_key",
    ]
    single_line_payload = F.replace(F.replace(payload, F.lit("\n")), F.lit("\r"))
    concatenated_json = F.concat(
        F.lit('{"payload":'),
        single_line_payload,
        F.lit(","),
        F.substr(to_json_object(*envelope), F.lit(2)),
    )
    fallback_payload = F.coalesce("other", payload.cast("variant")).alias("payload")
    event_json = F.when(is_object, concatenated_json).otherwise(
        to_json_object(*envelope, fallback_payload)
    )
    return parsed.select(*raw_log.columns, event_json.alias("json"))
