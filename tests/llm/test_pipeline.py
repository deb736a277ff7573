from __future__ import annotations

import pytest

import corpus_pipeline
from orderlog.llm import queries
from tests.llm.corpus import make_documents_df, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_ITEM = generate_text(99, 30)
ROWS = [
    *(
        (n, generate_text(n, 60, lang), lang, "web")
        for n, lang in enumerate(["aa", "bb"] * 5)
    ),
    (10, None, "aa", None),
    (11, "", None, "web"),
    (12, "404 ---", "aa", "web"),
    (13, "γειά σου κόσμε", None, "web"),
    (14, generate_text(0, 60).upper(), None, None),
    (15, generate_text(15, 20_000), "aa", "web"),
    (16, generate_text(15, 20_000) + " ka", "aa", "web"),
    (
        17,
        f"{generate_text(17, 40)} {BENCHMARK_ITEM.replace(' ', ' zu ', 2)}",
        "aa",
        "web",
    ),
    *[(18, generate_text(18, 50), "aa", "web")] * 3,
    (None, generate_text(2, 60), "aa", "web"),
]


@pytest.fixture(scope="module")
def empty_dir(spark, sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ("documents", "pages", "labels", "benchmark"):
        queries.read(spark, sample_dir, table).limit(0).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, scratch, tmp_path, either_join):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs_df, expected_ids = make_documents_df(spark, ROWS, DOCUMENTS_SCHEMA), [
        row[0] for row in ROWS
    ]
    input_rows = set(docs_df.collect())
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    dropped_ids_by_stage = [[10, 11, 12, 13], [0, 18, 18, None], [16], [17]]
    for (_, stage), dropped_ids in zip(
        filter_stages, dropped_ids_by_stage, strict=True
    ):
        filtered_df = scratch.stage(stage(spark, docs_df, str(tmp_path))).rows
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        rows = filtered_df.collect()
        assert sorted((row.doc_id for row in rows), key=str) == sorted(
            expected_ids, key=str
        )
        assert filtered_df.dtypes == docs_df.dtypes and set(rows) <= input_rows
        docs_df = filtered_df
    assert {
        row.doc_id for row in packing_stage(spark, docs_df, str(tmp_path)).collect()
    } == set(expected_ids)


def test_pipeline_packs_most_uncontaminated_documents_without_duplicates(
    spark, sample_dir
):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, sample_dir).collect()
    }
    docs = queries.read(spark, sample_dir, "documents").collect()
    benchmark_items = [
        row.text for row in queries.read(spark, sample_dir, "benchmark").collect()
    ]
    clean_texts = {
        row.text
        for row in docs
        if not any(item in row.text for item in benchmark_items)
    }
    texts = [row.text for row in docs if row.doc_id in packed_ids]
    assert set(texts) <= clean_texts and len(set(texts)) == len(texts) >= 0.98 * len(
        clean_texts
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.page_texts,
        queries.quality_scores,
        queries.exact_copies,
        queries.packed_documents,
        queries.document_languages,
        queries.near_copies,
        queries.toxicity_scores,
        queries.language_model_scores,
        queries.contaminated_documents,
        queries.document_shards,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
