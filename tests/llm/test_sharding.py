from __future__ import annotations

import zlib
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderlog.llm import queries
from orderlog.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, rows_equal
from tests.llm.duck import query_documents


def shard_documents(spark, scratch, rows, num_shards):
    return assign_shards(
        make_documents_df(spark, rows),
        F.col("doc_id"),
        F.length("text"),
        num_shards,
        scratch,
    )


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sharded_df.orderBy("shard", "slot").collect():
        assert row.slot == len(shards[row.shard]) and row.size == "extra"
        shards[row.shard].append((row.doc_id, row.text))
    return shards


def test_sample_document_shards_match_reference_sql(spark, sample_dir):
    rows = queries.document_shards(spark, sample_dir).collect()
    actual = [(row.doc_id, row.size, row.shard, row.slot) for row in rows]
    assert rows_equal(
        actual, query_documents(sample_dir, queries.BYTE_BALANCED_SHARDS_SQL)
    )
    text_by_id = dict(query_documents(sample_dir, "SELECT doc_id, text FROM documents"))
    for row in rows:
        assert row.text_crc32 == zlib.crc32(text_by_id[row.doc_id].encode())
        assert (row.law, row.grown_shard) == ("bytes", None)


def test_edge_case_rows_are_sharded_in_key_order(spark, scratch):
    shards = group_by_shard(shard_documents(spark, scratch, EDGE_CASE_ROWS, 40))
    ordered_rows = [row for shard in sorted(shards) for row in shards[shard]]
    assert ordered_rows == sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0])
    )
    assert set(shards) <= set(range(40))


def test_shards_stay_balanced_with_skewed_key(spark, scratch, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(7 if n % 4 else n, "x" * (1 + n % 9)) for n in range(600)]
    shards = group_by_shard(shard_documents(spark, scratch, rows, 6))
    target_size = sum(len(text) for _, text in rows) / 6
    assert all(
        abs(sum(len(text) for _, text in shards[n]) - target_size) <= 9
        for n in range(6)
    )


def test_written_shards_read_back_in_order(spark, scratch, tmp_path):
    write_shards(
        shard_documents(spark, scratch, [(-n, "x") for n in range(90)], 3),
        f"{tmp_path}/out",
    )
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    doc_ids = [
        n for file in files for n in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert doc_ids == list(range(-89, 1))
