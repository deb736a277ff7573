"""Responses from the feed's paginated endpoint: ``{"events": [...], "next_since": offset}``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.functions.convert import to_whole_number
from orderlog.functions.json_text import escape_numbers, with_json_fields
from orderlog.schema import EVENT_COLUMNS
from orderlog.sources.feed import with_envelope

_STRING_ENCODED_OBJECT_PATTERN = r'"\s*\{\s*\\"'


def read_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per array entry, with a 1-based ``position`` and event columns.

    A page without entries yields one row with a null position. ``readable`` indicates whether the
    body is a single complete JSON object with an events array.
    """
    # Numbers in the entries stay escaped until the envelopes are parsed.
    body = escape_numbers(F.col("body"))
    parsed = with_json_fields(pages, "page", body, ["events"], "array<string>")
    # A string-encoded event is not a valid event, but from_json would strip its quotes.
    variant_entries = F.try_variant_get(
        F.try_parse_json(body), "$.events", "array<variant>"
    )
    requoted = F.when(
        F.col("page.events").isNotNull()
        & F.col("body").rlike(_STRING_ENCODED_OBJECT_PATTERN),
        F.transform(variant_entries, lambda entry: F.to_json(entry)),
    )
    entries = parsed.select(
        "page_id",
        "fetched_at",
        "since",
        F.col("page.events").isNotNull().alias("readable"),
        F.coalesce(requoted, "page.events").alias("entries"),
    ).select("*", F.posexplode_outer("entries").alias("index", "entry"))
    return with_envelope(entries.drop("entries"), F.col("entry")).select(
        "page_id",
        "fetched_at",
        "since",
        "readable",
        (F.col("index") + 1).alias("position"),
        *EVENT_COLUMNS,
        "well_formed",
    )


def extract_page_cursors(pages: DataFrame) -> DataFrame:
    """Return each page's request cursor and its response cursor (null if unparseable)."""
    parsed = with_json_fields(pages, "page", F.col("body"), ["next_since"])
    return parsed.select(
        "since", to_whole_number("page.next_since").alias("next_since")
    )
