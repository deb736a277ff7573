"""Entry points that run each operator with production parameters, given ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``pages``, ``labels`` and ``benchmark`` as ``<table>.parquet``.
The SQL constants are DuckDB reference queries that tests use for operators expressible in SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.llm.decontamination import find_contamination
from orderlog.llm.exact_dedup import find_exact_duplicates
from orderlog.llm.frames import ascii_lower
from orderlog.llm.html_extraction import extract_main_text
from orderlog.llm.language_id import fit_language_profiles, identify_language
from orderlog.llm.language_model import score_texts
from orderlog.llm.packing import tokenize_and_chunk, pack_chunks
from orderlog.llm.quality import fit_quality, quality_score
from orderlog.llm.sharding import assign_shards
from orderlog.llm.simhash import find_near_duplicates
from orderlog.llm.toxicity import assess_toxicity, fit_toxicity
from orderlog.session import repartition_small_scan
from orderlog.storage.scratch import ScratchSpace

DECISION_THRESHOLD = 0.7
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 2
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
SHARDS, RECORD_OVERHEAD = 40, 16

DUPLICATE_GROUPS_SQL = """
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM lowered WINDOW same AS (PARTITION BY text)
"""

BYTE_BALANCED_SHARDS_SQL = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size FROM documents),
cut AS (
    SELECT doc_id, size,
           (2 * sum(size) OVER (ORDER BY doc_id) - size) * 40 // (2 * sum(size) OVER ()) AS shard
    FROM sized
)
SELECT doc_id, size, shard::INT AS shard,
       row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM cut
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning so that even a single file uses all cores."""
    return repartition_small_scan(read(spark, data_dir, "documents"), "doc_id")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate for membership in ``fold``, based on the CRC32 of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels_df = read(spark, data_dir, "labels").filter(~held_out)
    return labels_df.selectExpr("doc_id", f"{label_col} AS label")


def _predicted_label() -> Column:
    return (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    pages_df = repartition_small_scan(read(spark, data_dir, "pages"), "page_id")
    texts_df = pages_df.select(
        "page_id", "url", extract_main_text(F.col("html")).alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a quarter of the labels."""
    docs_df = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = fit_quality(
        docs_df, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    score = quality_score(F.col("text"), model).alias("score")
    return docs_df.select("doc_id", held_out.alias("held_out"), score).select(
        "*", _predicted_label()
    )


def find_duplicate_groups(
    docs_df: DataFrame, scratch: ScratchSpace, **describe
) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id as the one to keep."""
    lowercased_df = docs_df.select("doc_id", ascii_lower(F.col("text")).alias("text"))
    return find_exact_duplicates(lowercased_df, scratch, keep=F.max, describe=describe)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its group's canonical id and the SHA-256 of its lowercased text."""
    docs_df = read(spark, data_dir, "documents")
    return find_duplicate_groups(
        docs_df, ScratchSpace(spark), text_sha256=lambda text: F.sha2(text, 256)
    )


def build_packed_chunks(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each chunk's token ids with a checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks_df = tokenize_and_chunk(
        docs_df, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksums_df = chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_chunks(
        checksums_df, SEQUENCE_TOKENS, ScratchSpace(docs_df.sparkSession)
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return build_packed_chunks(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding out a quarter of the documents."""
    docs_df = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    prediction = identify_language(
        F.col("text"), fit_language_profiles(docs_df.filter(~held_out))
    )
    return docs_df.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.spans"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    docs_df = read_documents(spark, data_dir)
    groups_df = find_near_duplicates(
        docs_df, ScratchSpace(spark), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups_df.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a third of the labels."""
    docs_df = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_toxicity(
        docs_df, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    score = assess_toxicity(F.col("text"), model)["score"].alias("score")
    return docs_df.select("doc_id", held_out.alias("held_out"), score).select(
        "*", _predicted_label()
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a bigram language model, holding out a tenth of the documents."""
    scores_df = score_texts(read(spark, data_dir, "documents"), train=~in_fold(10, 0))
    return scores_df.withColumn("trained", ~F.col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains."""
    return find_contamination(
        read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of near-equal byte size, each a contiguous ``doc_id`` range."""
    records_df = read(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"coalesce(octet_length(text), 0) + {RECORD_OVERHEAD}L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
    )
    sharded_df = assign_shards(
        records_df, F.col("doc_id"), F.col("size"), SHARDS, ScratchSpace(spark)
    )
    return sharded_df.withColumn("grown_shard", F.lit(None).cast("int"))
