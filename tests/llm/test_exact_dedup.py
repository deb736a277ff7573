from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlog.llm import queries
from orderlog.llm.exact_dedup import content_hash, find_exact_duplicates
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, lowered, rows_equal
from tests.llm.duck import query_documents

ROWS = EDGE_CASE_ROWS + [
    (100 + n, f"copy {n % 4}" if n % 3 else "hot") for n in range(90)
]
ROWS += [(None, "hot"), (100, "an id with two texts")]


def brute_force_dedup(rows, select_id, normalize):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if normalize(other_text) == normalize(text)
        ]
        keep_id = select_id(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id


@pytest.mark.parametrize("hashed", [content_hash, F.length], ids=["md5", "colliding"])
def test_duplicate_groups_match_brute_force_despite_hash_collisions(
    spark, scratch, either_join, hashed
):
    actual = find_exact_duplicates(
        make_documents_df(spark, ROWS), scratch, hashed=hashed
    )
    assert rows_equal(
        actual.collect(), brute_force_dedup(ROWS, min, lambda text: text or "")
    )


def test_dedup_ignores_only_ascii_case_and_keeps_max_id(spark, scratch, capsys):
    actual = queries.find_duplicate_groups(make_documents_df(spark, ROWS), scratch)
    assert rows_equal(actual.collect(), brute_force_dedup(ROWS, max, lowered))
    actual.explain()
    assert "Python" not in capsys.readouterr().out


def test_sample_documents_match_sql(spark, sample_dir):
    actual = queries.exact_copies(spark, sample_dir).collect()
    assert rows_equal(actual, query_documents(sample_dir, queries.DUPLICATE_GROUPS_SQL))
