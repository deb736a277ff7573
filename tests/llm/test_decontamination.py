from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlog.llm import decontamination, queries
from orderlog.llm.decontamination import (
    INDEX_BYTES,
    drop_contaminated,
    find_contamination,
)
from orderlog.llm.piece_index import substring_edit_distance
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    edit_distance_last_row,
    generate_text,
    rows_equal,
)

ITEMS_SCHEMA = "item_id long, text string"


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == min(
        edit_distance_last_row(pattern, text, free_start=True)
    )


@pytest.mark.parametrize(
    "edit_rate, index_bytes", [(0, 10**6), (0.2, 10**6), (0.4, 150)]
)
def test_finds_all_matches_within_edit_rate(spark, edit_rate, index_bytes):
    rng = random.Random(1)
    items = [rng.choices("abcde", k=rng.randint(5, 20)) for _ in range(15)]
    texts = [rng.choices("abcde", k=rng.randint(0, 40)) for _ in range(120)]
    for text in texts[::2]:
        edited = rng.choice(items)[:]
        insert_pos = rng.randint(0, len(text))
        for _ in range(rng.randint(0, 4)):
            edit_pos = rng.randrange(len(edited))
            edited[edit_pos : edit_pos + rng.randint(0, 1)] = rng.choices(
                "abx", k=rng.randint(0, 1)
            )
        text[insert_pos:insert_pos] = edited

    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark = make_documents_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    actual = find_contamination(
        docs, benchmark, edit_rate=edit_rate, index_bytes=index_bytes
    )
    for (_, contaminated, matches), text in zip(
        sorted(actual.collect()), texts, strict=True
    ):
        distances = [
            min(edit_distance_last_row(item, text, free_start=True)) for item in items
        ]
        expected = [
            (distance, n)
            for n, distance in enumerate(distances)
            if distance <= edit_rate * len(items[n])
        ]
        assert (contaminated, matches) == (bool(expected), sorted(expected))


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 1])
def test_handles_edge_case_documents_and_benchmark_items(spark, index_bytes):
    # The benchmark items are synthetic.
    question = "Wie groß ist die Straße, die nach Süden führt?"
    chinese = "这条路通向哪里"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, ""),
        (4, "one"),
        (None, chinese),
    ]
    contaminated_rows = [
        (
            20,
            f"{generate_text(1, 50_000)} WIE GROSS IST DIE STRASSE -- DIE NACH\nSÜDEN FÜHRT",
        ),
        (21, "(wie groß ist der Straße,die nach Süden führt)"),
        (22, f"请问{chinese}呢"),
    ]
    partial_match_rows = [(23, "wie groß ist die"), (24, "Straße die nach Süden führt")]
    docs = make_documents_df(
        spark, EDGE_CASE_ROWS + contaminated_rows + partial_match_rows
    )
    benchmark = make_documents_df(spark, items, ITEMS_SCHEMA)
    actual = find_contamination(docs, benchmark, index_bytes=index_bytes).collect()
    assert len(actual) == docs.count()
    flagged = [
        (row.doc_id, *map(tuple, row.matches)) for row in actual if row.contaminated
    ]
    assert rows_equal(flagged, [(20, (0, 1)), (21, (1, 1)), (22, (0, None))])
    assert (
        not find_contamination(docs, make_documents_df(spark, [], ITEMS_SCHEMA))
        .filter("contaminated")
        .count()
    )


def test_large_benchmark_is_not_collected_to_driver(spark, either_join, monkeypatch):
    monkeypatch.delattr(decontamination, "_scanned")
    # The synthetic items share a prefix to mimic items generated from a single template.
    prefix = generate_text(0, 10, "bb")
    items = [(n, f"{prefix} {generate_text(n, 20)}") for n in range(1, 30)]
    clean_rows = [
        (100 + n, f"{prefix} {generate_text(n, 20, 'cc')}") for n in range(20)
    ] + EDGE_CASE_ROWS
    contaminated_rows = [(200 + n, f"before {items[0][1]} after") for n in range(20)]
    docs = make_documents_df(spark, clean_rows + contaminated_rows)
    benchmark = make_documents_df(spark, items, ITEMS_SCHEMA)
    decontaminated = drop_contaminated(docs, benchmark, index_bytes=1000)
    assert decontaminated.columns == docs.columns
    assert rows_equal(
        decontaminated.collect(), make_documents_df(spark, clean_rows).collect()
    )


def test_join_path_handles_empty_input_and_too_short_items(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    benchmark = make_documents_df(spark, [(1, generate_text(1, 9))], ITEMS_SCHEMA)
    assert find_contamination(docs.limit(0), benchmark, index_bytes=1).collect() == []
    short_items = make_documents_df(spark, [(1, "one")], ITEMS_SCHEMA)
    assert drop_contaminated(docs, short_items, index_bytes=1).count() == len(
        EDGE_CASE_ROWS
    )


def test_sample_documents_match_substring_search(spark, sample_dir):
    items = [
        row.text.casefold()
        for row in queries.read(spark, sample_dir, "benchmark").collect()
    ]
    docs = queries.read(spark, sample_dir, "documents").collect()
    expected = [
        (row.doc_id, any(map(row.text.casefold().count, items))) for row in docs
    ]
    actual = queries.contaminated_documents(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert rows_equal(actual.collect(), expected) and any(
        contaminated for _, contaminated in expected
    )
